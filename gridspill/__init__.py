"""gridspill: curtailment analytics for power grids on Apache Spark.

The package turns raw grid feeds (curtailment reports, fuel mix, system load,
weather documents, plant registry) into hourly tables, features, forecasts
and operator-facing insights. Every job is a Spark DataFrame plan, so the
same code serves one region or thousands.

Layout:

- ``sources``: declared-schema readers for the raw feeds, weather document
  parsing and the table store (replace, append, upsert, ordered read).
- ``functions``: column expressions (missing values, reason split, local
  calendar fields, date spines).
- ``operators``: reusable DataFrame operators (hourly sums and means, gap
  filling, time-shift joins, rolling means, runs of hours, ranking).
- ``plans``: the jobs themselves, each taking ``(spark, source_dir, ...)``.
- ``streaming``: Structured Streaming ingest of the same feeds.
"""

__version__ = "0.1.0"
