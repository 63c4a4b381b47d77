"""trellis: Spark-native jobs that turn raw operational exports into trustworthy metrics.

The package is organised in layers:

* ``trellis.sources``   -- typed readers for the raw tables and writers for the targets.
* ``trellis.functions`` -- column expressions (time parsing, list and unit parsing, rounding).
* ``trellis.operators`` -- schema-independent ``DataFrame -> DataFrame`` building blocks
  (profiling, deduplication, key loading, cleaning, ranking, cohorts).
* ``trellis.plans``     -- the domain jobs: app telemetry, delivery, epidemic series,
  property sales and loyalty, each composed from the operators.
* ``trellis.streaming`` -- the continuous session-fact ingest.

Every job is a lazy DataFrame plan: Catalyst prunes columns, pushes filters into the
Parquet scans and chooses join strategies; nothing runs row by row in Python.
"""

__version__ = "0.1.0"
