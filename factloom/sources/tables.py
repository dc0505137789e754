"""Reading raw tables and writing modelled ones.

Tables are plain Parquet directories. Keyed writes follow three patterns:

* ``overwrite_table``: a rebuild replaces the whole table; a failed one leaves the old partitions.
* ``replace_partitions``: dynamic partition overwrite; only the partitions
  present in the new rows are replaced, each at job commit.
* ``upsert``: rows whose key is in the batch are replaced, every other row is
  kept. Only partitions the batch touches are read and rewritten, with dynamic
  partition overwrite: Spark writes the merged rows to a staging folder and
  swaps each touched partition in at job commit, so no partition is replaced
  before the merged rows are complete. Plain Parquet has no multi-partition
  transaction: a failure during the commit itself can leave some partitions new
  and others old; re-running the same batch repairs that, since an upsert is
  idempotent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .checks import assert_key
from .schemas import RAW_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = schema or RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read the table ``{data_dir}/{name}.parquet`` as a stream, oldest file first.

    The table is a folder that receives files, or a single file. No other file
    of ``data_dir`` is read.
    """
    data_dir = data_dir.rstrip("/")
    files = read_table(spark, data_dir, name).inputFiles()
    stream = spark.readStream.schema(RAW_TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return stream.parquet(f"{data_dir}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh folder under the system temp folder;
    on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="factloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_table_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, for one run's output tables."""
    return f"{shared_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a result is both checked and written, so the work behind it is
    not done twice, and a lost executor does not force recomputing it.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # Spark raises AnalysisException for a missing or empty path
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its declared column order and types."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partition(spark: SparkSession, path: str, schema: T.StructType, **values) -> DataFrame:
    """Read one partition of a written table, named by its columns in folder order.

    Only that folder is listed, so a step that reads yesterday's partition
    costs the same however many partitions the table has accumulated. A
    missing partition reads as no rows.
    """
    part = "/".join([path.rstrip("/"), *[f"{column}={value}" for column, value in values.items()]])
    if not table_exists(spark, part):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(part).select(*schema.fieldNames())


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Rebuild: replace the whole table at ``path``.

    The new rows of a partitioned table are complete before any old partition
    goes, so a rebuild that fails leaves the old table readable. Partitions
    without new rows are emptied last. A table without partitions is replaced
    as a whole; write it to a new place and publish that (see ``versions``) if
    readers must not notice.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return
    replace_listed(df, path, partition_by, partitions_of(df.sparkSession, path, partition_by))


def _values(partition_by: list[str]) -> F.Column:
    return F.array(*[F.col(c).cast("string") for c in partition_by])


def _folder(path: str, partition_by: list[str], values: tuple) -> str:
    """The folder of a partition whose values are given as text; dates, numbers and plain words need no escapes."""
    parts = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_by, values)]
    return "/".join([path.rstrip("/"), *parts])


def partitions_of(spark: SparkSession, path: str, partition_by: list[str]) -> list[tuple]:
    """The partitions of a table as text, one for each folder."""
    if not table_exists(spark, path):
        return []
    return [tuple(r[0]) for r in spark.read.parquet(path).select(_values(partition_by)).distinct().collect()]


def replace_listed(df: DataFrame, path: str, partition_by: list[str], listed: list[tuple]) -> None:
    """Replace the partitions of ``df`` and empty those ``listed`` for which it has no rows. ``df`` is computed once."""
    seen = Observation()  # notes the partitions while they are written
    replace_partitions(df.observe(seen, F.collect_set(_values(partition_by)).alias("parts")), path, partition_by)
    written = {tuple(r) for r in seen.get["parts"]}
    for values in listed:
        folder = _folder(path, partition_by, values)
        if values not in written and table_exists(df.sparkSession, folder):
            df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, column: str, days: list) -> None:
    """Replace the partitions of ``days``, also those for which ``df`` has no rows: they become empty."""
    replace_listed(df, path, [column], [(str(day),) for day in days])


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: list[str],
    partition_by: list[str],
    schema: T.StructType,
    check_batch_key: bool = True,
    partitions: list[dict] | None = None,
) -> None:
    """Upsert ``batch`` into the table at ``path`` on ``key``.

    A key repeated or null within the batch is an error (the check can be
    skipped for batches unique by construction, such as a full outer join of
    two keyed inputs). Every partition column must be part of the key, so a
    key's old and new rows share a partition. ``partitions`` names the
    partitions the batch can touch when the caller knows them (e.g. one day or
    one month), so that the batch isn't asked for them. Only their folders are
    listed and read.

    Old and new rows are merged in one pass: both are shuffled by key and the
    new row wins, so the batch is computed once.
    """
    missing = [c for c in partition_by if c not in key]
    if missing:
        raise ValueError(f"partition columns {missing} must be part of the key {key}")
    batch = batch.to(schema)  # by name; a type that can't hold the values is an error
    single = partitions is not None and len(partitions) == 1
    if check_batch_key:
        batch = materialize(spark, batch)
        assert_key(batch, key, "upsert batch")
    if partitions is None:
        touched = [tuple(r[0]) for r in batch.select(_values(partition_by)).distinct().collect()]  # one for each folder
    else:
        touched = [tuple(str(p[c]) for c in partition_by) for p in partitions]
    stored = [folder for folder in (_folder(path, partition_by, values) for values in touched) if table_exists(spark, folder)]
    if stored:
        old = spark.read.schema(schema).option("basePath", path).parquet(*stored).select(*schema.fieldNames())
        both = old.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
        newest = Window.partitionBy(*key).orderBy(F.col("_new").desc())
        # Rows of a single known partition land in one folder whatever the
        # shuffle, so only multi-partition merges are range-clustered.
        merged = both if single else clustered(both, partition_by, key)
        merged = merged.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
        merged = merged.drop("_rank", "_new")
    else:
        merged = batch if single else clustered(batch, partition_by, key)
    replace_partitions(merged, path, partition_by)


def clustered(df: DataFrame, partition_by: list[str], key: list[str]) -> DataFrame:
    """Range-partition rows on the partition columns, then the rest of the key.

    Each task then holds a contiguous run of keys within one or two table
    partitions, so it writes a few files rather than one per partition, and a
    large partition still spreads over several tasks. A keyed merge over the
    result needs no further shuffle: every key lies within one range.
    """
    order = [*partition_by, *[c for c in key if c not in partition_by]]
    return df.repartitionByRange(*[F.col(c) for c in order])


def kept_buckets(spark: SparkSession, path: str, first: Callable[[], int]) -> int:
    """The number of buckets of the table at ``path``: settled by ``first`` when asked for the first time, then kept beside the table."""
    kept = f"{path.rstrip('/')}_buckets"
    if not table_exists(spark, kept):
        spark.range(1).select(F.lit(first()).alias("buckets")).write.parquet(kept)
    return spark.read.parquet(kept).first()["buckets"]


def bucket_column(key_cols: list[str], buckets: int) -> F.Column:
    """A stable hash bucket of the key, used to partition keyed tables that have
    no natural partition column so that upserts rewrite only touched buckets."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int")

