"""Score the quality of documents by boosted trees over statistics of their texts.

The trees are grown on histograms: each statistic is cut into bins once, and a
split is looked for between bins. A finished tree is two flat arrays, the
statistic and the limit of each node, so a whole batch of documents walks down
one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, slices, sums
from .labelled import held_out, training_rows
from .words import split_words, utf8

MAX_LABELLED = 20_000  # documents from which the trees are learned
KEEP_FROM = 0.3  # score from which a document counts as good

#: Kinds of bytes whose share in the text is a statistic.
BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*@^~=+<>\\/{}[]_", b"|", b",;:", b".", b"\n", bytes(range(128, 256))]


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; all zero for one without words."""
    data, offsets = utf8(texts)
    words = split_words(texts)
    n = np.maximum(words.counts, 1)
    length = words.end - words.start
    text = words.text_of()
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    distinct = np.array([len(np.unique(words.codes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], dtype=float)
    columns = [np.log1p(words.counts), sums(length, words.first) / n, sums(length > 12, words.first) / n, sums(length <= 3, words.first) / n]
    columns += [sums(length.astype(float) ** 2, words.first) / n, sums(again, words.first) / n, distinct / n, distinct / np.sqrt(n)]
    for kind in BYTE_KINDS:
        columns.append(sums(np.isin(np.arange(256), list(kind))[data], offsets) / np.maximum(np.diff(offsets), 1))
    return np.where(words.counts[:, None] > 0, np.stack(columns, axis=1), 0.0)


class BoostedTrees:
    """Gradient boosting for a label of 0 or 1, with trees of a fixed depth."""

    def __init__(self, trees: int = 120, depth: int = 4, bins: int = 64, rate: float = 0.1, ridge: float = 5.0):
        self.trees, self.depth, self.bins, self.rate, self.ridge = trees, depth, bins, rate, ridge
        self.start = 0.0
        self.feature: list[np.ndarray] = []  # by tree: the statistic of each node, level by level
        self.limit: list[np.ndarray] = []  # values above it go right
        self.leaf: list[np.ndarray] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        positive = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(positive / (1 - positive)))
        if not len(labels) or labels.min() == labels.max():
            return self
        cuts = [np.unique(np.quantile(x, np.linspace(0, 1, self.bins + 1)[1:-1])) for x in rows.T]
        binned = np.stack([np.searchsorted(cut, x, side="left") for cut, x in zip(cuts, rows.T)], axis=1)
        total = np.full(len(labels), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            total += self._grow(binned, cuts, labels - chance, chance * (1 - chance))
        return self

    def _grow(self, binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        feature, limit = np.zeros(2**self.depth - 1, dtype=np.int64), np.full(2**self.depth - 1, np.inf)
        node = np.zeros(len(binned), dtype=np.int64)
        for level in range(self.depth):
            nodes, first = 2**level, 2**level - 1
            best = np.full(nodes, 1e-6)
            bin_limit = np.full(nodes, self.bins)
            for k, cut in enumerate(cuts):
                place = (node - first) * self.bins + binned[:, k]
                g, h = (np.bincount(place, x, nodes * self.bins).reshape(nodes, -1).cumsum(axis=1) for x in (slope, weight))
                value = lambda a, b: a * a / (b + self.ridge)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain = gain[:, : len(cut)]
                if gain.size:
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(nodes), at] > best)
                    best[better] = gain[better, at[better]]
                    feature[first + better], limit[first + better], bin_limit[better] = k, cut[at[better]], at[better]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > bin_limit[node - first])
        leaf = node - (2**self.depth - 1)
        g, h = (np.bincount(leaf, x, 2**self.depth) for x in (slope, weight))
        self.feature.append(feature)
        self.limit.append(limit)
        self.leaf.append(self.rate * g / (h + self.ridge))
        return self.leaf[-1][leaf]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The estimated chance that each row's label is 1."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> BoostedTrees:
    """Trees learned from ``labels.quality`` of up to ``limit`` documents that are not held out."""
    names = [f"s{k}" for k in range(8 + len(BYTE_KINDS))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = [batch.column("label"), *map(pa.array, statistics(batch.column("text")).T)]
            yield pa.RecordBatch.from_arrays(columns, names=["label", *names])

    sample = training_rows(docs, labels, "quality", limit)
    rows = sample.mapInArrow(measure, f"label int, {', '.join(f'{x} double' for x in names)}").toPandas()
    rows = rows.sort_values(list(rows.columns))  # the same trees whatever order the rows come in
    return BoostedTrees().fit(rows[names].to_numpy(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, trees: BoostedTrees, keep_from: float = KEEP_FROM) -> DataFrame:
    """The quality of each document in ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``keep_from``
    on). Null and empty texts get the score of a text without words. Equal
    texts get equal scores; repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = trees.score(statistics(batch.column("text")))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= keep_from).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document of the documents table, as its labels mark it."""
    docs = read(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs, read(spark, data_dir, "labels")))
