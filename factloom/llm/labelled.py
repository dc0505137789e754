"""Labelled documents: which to learn from, and which to keep for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sample_by_hash


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, longest: int | None = None) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` labelled documents that are not held out.

    They are picked by a hash of their ids. With ``longest``, documents of more
    characters are left out of the training.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    picked = sample_by_hash(known, "doc_id", limit)
    texts = docs.select("doc_id", "text")
    if longest is not None:
        texts = texts.where(F.length("text") <= longest)
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label")  # as many rows as the limit at most
