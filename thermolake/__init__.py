"""thermolake: sensor-telemetry enrichment and analytics on Spark.

Every job is a function from DataFrames to a DataFrame, built from
built-in Spark SQL expressions so Catalyst can prune, push down and
codegen the whole plan.  The same operators serve stored tables
(batch) and live message streams (Structured Streaming).
"""

__version__ = "0.1.0"
