"""Default timestamps and dates for the named queries."""

from datetime import UTC, date, datetime

NOW = datetime(2025, 3, 9, 18, tzinfo=UTC)

FIRST_HOUR = datetime(2025, 3, 7, 5, tzinfo=UTC)
LAST_HOUR = datetime(2025, 3, 9, 17, tzinfo=UTC)
ROLLUP_HOUR = datetime.fromisoformat("2025-03-08T13:00:00-05:00")
LAST_BACKLOG_HOUR = datetime(2025, 3, 10, 4, tzinfo=UTC)
QUEUE_END = datetime(2025, 3, 10, 5, tzinfo=UTC)

FOOTAGE_END = datetime(2025, 3, 17, 5, tzinfo=UTC)

REPORT_DAY = date(2025, 3, 2)
CURRENT_WEEK_START = date(2025, 3, 3)

FORECAST_START = datetime(2025, 3, 3, 5, tzinfo=UTC)
PREDICTION_START = datetime(2025, 3, 9, 5, tzinfo=UTC)
