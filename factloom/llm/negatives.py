"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Vectors are searched by an inverted multi-index. Each half of a vector goes to
the nearest entry of a codebook for that half; the pair of entries is its cell.
For a query, half-scores have bounds: the entry's own score plus the query's
length times the entry's radius, which is the largest distance of a vector half
from it. A heap goes through the cells by the sum of both bounds, the highest
first, and stops as soon as no cell that is left can change any result. So
results are exact. The better the vectors cluster, the fewer cells are read.

Queries and rows meet in blocks. A task holds a bounded number of queries with
their best results so far and reads its share of the rows in segments of a
bounded size, each indexed on arrival.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import sample_by_hash, saved, shuffle_partitions

SCALE = 256  # scores are whole numbers: components are rounded down to 1 / SCALE
LONGEST = 2.0**23  # length of a vector from which on scores might not fit 64 bits
ENTRIES = 8  # entries of each codebook
TRAINING_ROWS = 8192  # vectors from which codebooks are learned
SEGMENT = 32_768  # rows indexed at a time
QUERIES = 16_384  # queries in a task
TASK_ROWS = 1 << 22  # rows that a task reads at most, or so
LEAST_ROWS = 8192  # fewer rows are not split over more tasks


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def learn_codebook(halves: np.ndarray, entries: int = ENTRIES, rounds: int = 10) -> np.ndarray:
    """Centres of ``halves`` by k-means, started from rows that are far from each other."""
    if not len(halves):
        return np.zeros((1, halves.shape[1]))
    centres = halves[:1]
    while len(centres) < min(entries, len(halves)):
        far = _distances(halves, centres).min(axis=1)
        centres = np.vstack([centres, halves[far.argmax()]])
    for _ in range(rounds):
        nearest = _distances(halves, centres).argmin(axis=1)
        centres = np.array([halves[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for each row's own square."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


class Segment:
    """Rows in the order of their cells, with the radius of each codebook entry among them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, codebooks: list[np.ndarray]):
        cut = codebooks[0].shape[1]
        self.codebooks, self.halves = codebooks, (slice(None, cut), slice(cut, None))
        codes, self.radii = [], []
        for part, book in zip(self.halves, codebooks):
            nearest = _distances(rows[:, part], book).argmin(axis=1)
            apart = np.linalg.norm(rows[:, part] - book[nearest], axis=1)
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, nearest, apart)
            codes.append(nearest)
            self.radii.append(radius)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort([ids, cells])
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        found, begins = np.unique(cells[order], return_index=True)
        self.cells = dict(zip(found.tolist(), zip(begins.tolist(), [*begins[1:].tolist(), len(ids)])))
        self.longest = np.linalg.norm(rows, axis=1).max(initial=0)

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """The cells by falling upper bound of their scores: upper bound, lower bound, first and last row."""
        sides = []
        for part, book, radius in zip(self.halves, self.codebooks, self.radii):
            score, spread = book @ query[part], np.linalg.norm(query[part]) * radius
            used = np.flatnonzero(np.isfinite(radius))
            used = used[np.argsort(-(score + spread)[used], kind="stable")]
            sides.append(((score + spread)[used].tolist(), (score - spread)[used].tolist(), used.tolist()))
        (high, low, code), (other_high, other_low, other_code) = sides
        heap, width = [(-high[0] - other_high[0], 0, 0)], len(self.codebooks[1])
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(other_high):
                heapq.heappush(heap, (-high[i] - other_high[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high):
                heapq.heappush(heap, (-high[i + 1] - other_high[0], i + 1, 0))
            cell = self.cells.get(code[i] * width + other_code[j])
            if cell:
                yield -bound, low[i] + other_low[j], *cell


@dataclass
class Best:
    """The first ``size`` rows found with a score from ``low`` to ``high``: higher scores first, then smaller ids."""

    size: int
    low: float = -np.inf
    high: float = np.inf
    target: tuple | None = None
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    least: float = -np.inf  # a row below this changes nothing

    def __post_init__(self):
        self.least = self.low

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        chosen = np.flatnonzero((scores >= self.least) & (scores <= self.high))
        if not len(chosen):
            return
        ids, scores = np.concatenate([self.ids, ids[chosen]]), np.concatenate([self.scores, scores[chosen]])
        first = np.lexsort([ids, -scores])[: self.size]
        self.ids, self.scores = ids[first], scores[first]
        if len(first) == self.size:
            self.least = self.scores[-1]


@dataclass
class Query:
    anchor: int
    label: int
    vector: np.ndarray
    same_label: bool
    results: list[Best]

    def read(self, segment: Segment, rows: np.ndarray) -> int:
        """Bring the results up to date with a segment, whose vectors are ``rows``; returns how many cells were read."""
        vector, highest, count = self.vector.astype(rows.dtype), max(r.high for r in self.results), 0
        least = min(r.least for r in self.results)
        for upper, lower, begin, end in segment.visit(self.vector):
            slack = 1 + 1e-9 * abs(upper)  # bounds are rounded, scores are not
            if upper + slack < least:
                break
            if lower - slack > highest:
                continue
            count += 1
            scores = rows[begin:end] @ vector
            if scores.max() < least:
                continue
            ids, labels = segment.ids[begin:end], segment.labels[begin:end]
            chosen = ((labels == self.label) == self.same_label) & (ids != self.anchor)
            for result in self.results:
                result.offer(ids[chosen], scores[chosen])
            least = min(r.least for r in self.results)
        return count


def exact_type(longest: float, other: float) -> type:
    """The quickest number type in which products of two vectors of these lengths are exact."""
    product = longest * other
    return np.float32 if product < 2**24 else np.float64 if product < 2**53 else np.int64


def usable(vectors: DataFrame) -> DataFrame:
    """One row per vec_id, without rows that can't be scored."""
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square < LONGEST**2))
    least = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least.alias("_")).select("vec_id", "_.*")


def search(
    spark: SparkSession, rows: DataFrame, queries: DataFrame, codebooks: list[np.ndarray], width: int, count: int, size: int, window: tuple[int, int] | None = None
) -> DataFrame:
    """The first ``size`` rows for each query.

    Without a ``window`` these are the highest scores among rows of the query's
    label. With one, ``queries`` have a column ``targets`` (id, score); for each
    target they are the highest scores of other labels between these
    hundredths of the target's score. Returns anchor_id, target_id,
    target_score, vec_id and score. There may be up to ``size`` rows from each task that
    reads a part of the rows; the first ``size`` of all are the result.
    """
    groups = -(-queries.count() // QUERIES) or 1
    parts = max(-(-count // TASK_ROWS), min(shuffle_partitions(spark), -(-count // LEAST_ROWS)) // groups, 1)

    def spread(df: DataFrame, own: int, other: int, task: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias("mine")
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("theirs")).withColumn("task", F.expr(task).cast("int"))

    asked = spread(queries, groups, parts, f"mine * {parts} + theirs").withColumn("is_row", F.lit(False))
    stored = spread(rows, parts, groups, f"theirs * {parts} + mine").withColumn("is_row", F.lit(True))
    both = asked.unionByName(stored, allowMissingColumns=True)
    if "targets" not in both.columns:
        both = both.withColumn("targets", F.lit(None).cast("array<struct<id: bigint, score: bigint>>"))
    both = both.select("task", "is_row", "vec_id", "label", "embedding", "targets")
    both = both.repartitionById(groups * parts, "task").sortWithinPartitions("task", "is_row")

    def results_for(targets: list[dict] | None) -> list[Best]:
        if window is None:
            return [Best(size)]
        limits = [(-(-window[0] * t["score"] // 100), window[1] * t["score"] // 100, (t["id"], t["score"])) for t in targets]
        return [Best(size, low, high, target) for low, high, target in limits if low <= high]

    def found(queries: list[Query]) -> Iterator[pa.RecordBatch]:
        results = [(q.anchor, r) for q in queries for r in q.results if len(r.ids)]
        for at in range(0, len(results), 4096):
            some = results[at : at + 4096]
            sizes = [len(r.ids) for _, r in some]
            targets = [r.target or (None, None) for _, r in some]
            repeated = [pa.array(x, pa.int64()).take(pa.array(np.repeat(np.arange(len(some)), sizes))) for x in [[a for a, _ in some], *zip(*targets)]]
            ids, scores = (np.concatenate(x).astype(np.int64) for x in ([r.ids for _, r in some], [r.scores for _, r in some]))
            yield pa.RecordBatch.from_arrays([*repeated, pa.array(ids), pa.array(scores)], names=["anchor_id", "target_id", "target_score", "vec_id", "score"])

    def read_segment(queries: list[Query], pieces: list[tuple]) -> None:
        if not (queries and pieces):
            return
        segment = Segment(*(np.concatenate(x) for x in zip(*pieces)), codebooks)
        kind = exact_type(segment.longest, max(np.linalg.norm(q.vector) for q in queries))
        rows = segment.rows.astype(kind)
        for query in queries:
            query.read(segment, rows)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, queries, pieces = None, [], []
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if tasks[begin] != task:
                    read_segment(queries, pieces)
                    yield from found(queries)
                    task, queries, pieces = tasks[begin], [], []
                is_row = part.column("is_row").to_numpy(zero_copy_only=False)
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                vectors = matrix(part.column("embedding"), width)
                for k in np.flatnonzero(~is_row).tolist():
                    results = results_for(part.column("targets")[k].as_py())
                    if results:
                        queries.append(Query(int(ids[k]), int(labels[k]), vectors[k], window is None, results))
                pieces.append((ids[is_row], labels[is_row], vectors[is_row]))
                if sum(len(p[0]) for p in pieces) >= SEGMENT:
                    read_segment(queries, pieces)
                    pieces = []
        read_segment(queries, pieces)
        yield from found(queries)

    return both.mapInArrow(answer, "anchor_id long, target_id long, target_score long, vec_id long, score long")


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Hard negatives for each anchor and positive.

    ``vectors`` has vec_id, label and embedding; other columns are not read.
    Anchors are the rows for which ``is_anchor`` holds. A row's score is its
    inner product with the anchor in whole numbers (see SCALE); higher scores
    come first, ties by smaller vec_id. An anchor's positives are its first
    ``positives`` other rows of the same label. Negatives are the first
    ``negatives`` rows of other labels whose score is between ``window``
    hundredths of the positive's score.

    Rows with a null vec_id, label or vector, or with a null, endless or
    undefined component take no part, nor do vectors longer than LONGEST. Of
    rows with the same vec_id the smallest counts. Shorter vectors count as if
    they ended with zeros. Anchors without positives and positives without
    negatives have no row. Codebooks are learned from up to TRAINING_ROWS rows;
    they affect the speed alone.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = saved(spark, usable(vectors), "vectors")
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(width, 2)
    sample = sample_by_hash(rows, "vec_id", TRAINING_ROWS).select("embedding").toArrow().column("embedding").combine_chunks()
    sample = matrix(sample, width)
    codebooks = [learn_codebook(sample[:, : width // 2]), learn_codebook(sample[:, width // 2 :])]
    anchors = saved(spark, rows.where(is_anchor), "anchors")

    def first(df: DataFrame, keys: list[str], size: int) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
        return df.groupBy(*keys).agg(F.slice(in_order, 1, size).alias("best"))

    near = first(search(spark, rows, anchors, codebooks, width, count, positives), ["anchor_id"], positives)
    targets = F.transform("best", lambda r: F.struct(r["vec_id"].alias("id"), (-r["below"]).alias("score")))
    asked = saved(spark, anchors.join(near.select(F.col("anchor_id").alias("vec_id"), targets.alias("targets")), "vec_id"), "queries")
    keys = ["anchor_id", "target_id", "target_score"]
    hard = first(search(spark, rows, asked, codebooks, width, count, negatives, window), keys, negatives)
    return hard.select(*keys, F.posexplode("best").alias("place", "row")).select(
        "anchor_id",
        F.col("target_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("row.vec_id").alias("negative_id"),
        F.col("target_score").alias("positive_score"),
        (-F.col("row.below")).alias("negative_score"),
    )
