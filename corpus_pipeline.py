"""Turn the raw documents of a data folder into packed training sequences.

Toxic documents go first, then all but one of each group of near duplicates,
then passages that repeat across documents, then documents that hold benchmark
items. What is left is packed. Each stage is a function of (spark, docs,
data_dir) and works on what the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.common import read, saved
from factloom.llm.decontaminate import drop_contaminated
from factloom.llm.neardup import drop_near_duplicates
from factloom.llm.packing import pack_documents
from factloom.llm.substrings import without_repeats
from factloom.llm.toxicity import drop_toxic, learn_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels table does not find toxic."""
    return drop_toxic(docs, learn_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return drop_near_duplicates(spark, docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once; n_chars counts what is left."""
    return without_repeats(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each piece of a document, with its sequence and its place in it."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
