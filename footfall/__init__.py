"""People-flow analytics for camera-monitored zones, built on Apache Spark.

Converts tracked bounding boxes into zone enter and exit events, then derives live occupancy,
alerts, hourly rollups and weekly reports from those events.
"""

from footfall.session import build_session, prepare
from footfall.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "prepare"]
