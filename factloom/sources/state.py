"""Tables that a job advances day by day without moving what they hold.

Rows are stored in buckets by their key. Joined to a day's new rows on that key,
the stored rows stay where they are and only the new rows are shuffled; the
result is already dealt by key, so it is written back bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import kept_buckets, table_exists

BUCKET_KEYS = 100_000  # keys in a bucket of a new table


class StateTable:
    """A Parquet table at ``path`` in folders by ``partition_by``, each dealt into buckets by ``key``.

    Spark knows buckets only from its catalog, so the folder is registered there
    under a name of its own; a new session or another catalog registers it again.
    The number of buckets is settled when the table is first written: that of
    shuffle partitions, or one for every ``BUCKET_KEYS`` of the ``expected`` keys,
    so that a step has as many tasks as its rows are worth. It is kept beside the
    table in ``{path}_buckets``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, key: str, partition_by: list[str], expected: Callable[[], int] | None = None
    ):
        self.spark, self.path, self.schema, self.partition_by, self.key = spark, path.rstrip("/"), schema, partition_by, key
        self.name = f"state_{sha256(self.path.encode()).hexdigest()[:24]}"
        if spark.catalog.tableExists(self.name):
            return
        written = table_exists(spark, self.path)
        if written and not table_exists(spark, f"{self.path}_buckets"):
            raise ValueError(f"{self.path} was written without buckets")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = kept_buckets(spark, self.path, lambda: max(4, -(-expected() // BUCKET_KEYS)) if expected else partitions)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        folders = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({folders}) "
            f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{self.path}'"
        )
        if written:
            spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """New rows dealt like the stored ones, so that a join on the key leaves those where they are."""
        return rows.repartition(kept_buckets(self.spark, self.path, lambda: 0), self.key)

    def read(self, **partition) -> DataFrame:
        """The rows of one partition, named by its columns; none if it doesn't exist."""
        rows = self.spark.table(self.name)
        for column, value in partition.items():
            rows = rows.where(F.col(column) == F.lit(value))
        return rows.select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, **partition) -> None:
        """Make ``rows``, which are all of the named partition, its new content. They are computed once."""
        seen = Observation()
        stored = self.spark.table(self.name).columns  # partition columns stand last
        rows.select(*stored).observe(seen, F.count(F.lit(1)).alias("count")).write.insertInto(self.name, overwrite=True)
        if not seen.get["count"]:  # a partition without new rows would keep its old ones
            values = ", ".join(f"`{column}` = '{value}'" for column, value in partition.items())
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.schema if f.name not in partition)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({values}) SELECT {nulls} FROM range(0)")
