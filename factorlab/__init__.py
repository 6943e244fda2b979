"""factorlab: equity factor research on Spark.

Panels keyed by (date, symbol) are cleaned and aligned, turned into factors,
normalised per date, scored, turned into benchmark-aware portfolios and measured,
all as DataFrame -> DataFrame operators that run every date, factor and
portfolio in one Spark plan.

Layout:
  functions/  column expressions (safe division, clipping, parsing, row means)
  sources/    table readers with declared schemas, ingest jobs and sinks
  operators/  reusable DataFrame operators grouped by concern
  plans/      query jobs of the form job(spark, data_dir) -> DataFrame
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
