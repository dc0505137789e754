"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.sources.tables import new_table_root

SLICE_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back."""
    path = new_table_root(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, column: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, picked by a hash of ``column``: the same ones each time.

    Each task passes on only its share of the sample, however many tasks there are.
    """
    code = F.xxhash64(column)
    share = min(1.0, 1.5 * limit / max(df.count(), 1))
    return df.where(F.pmod(code, F.lit(1 << 30)) < int(share * (1 << 30))).orderBy(code).limit(limit)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text at most (a longer text comes alone), to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column: the next ``counts[i]`` of ``values`` for row i."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any run of ``lengths`` places from ``starts`` on."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` over each stretch from ``first[i]`` to ``first[i + 1]``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])
