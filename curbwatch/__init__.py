"""curbwatch: parking-violation analytics on Spark.

Drone telemetry and city ticket exports become one observation schema; urgent
alerts are routed, de-duplicated and tracked until an operator dismisses them;
reports count violations by code, weekday and time of day; heat maps bin map
points on a fixed grid.  Every job is a DataFrame or Structured Streaming plan.

Layout:
  sources    readers for the raw tables and streams
  functions  Column -> Column building blocks (parsing, time parts, geo maths)
  operators  DataFrame -> DataFrame steps
  plans      end-to-end jobs that read a table folder and return a result
  streaming  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
