"""factloom: fact and activity modelling on Spark.

Deduplicates raw event and box-score rows into typed fact tables, builds
cumulative activity snapshots and 32-bit activity masks, nests activity into
per-user browser maps, reduces daily metrics to monthly day-indexed arrays,
and derives and queries a property graph, with key checks and repeatable
upserts on plain Parquet.
"""

__version__ = "0.1.0"
