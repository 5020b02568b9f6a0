"""furrow: soil-telemetry and irrigation-decision jobs on Spark.

The package turns raw sensor posts, weather-service replies and an exported
event-topic log into validated reading events, forecast events, per-zone
moisture windows, irrigation decisions and approval outcomes.  Every job is a
composition of DataFrame operators, so the same code serves batch runs and
Structured Streaming queries.
"""

__all__ = ["contracts", "session"]
