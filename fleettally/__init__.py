"""Windowed aggregation of device telemetry on Spark, with reconciliation checks."""

__version__ = "0.1.0"
