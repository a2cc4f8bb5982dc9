"""Idempotent batch jobs. Each reads from a warehouse, applies operators and writes its output tables."""
