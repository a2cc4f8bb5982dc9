"""Data sources and sinks: table definitions, queue and document readers, and the warehouse."""
