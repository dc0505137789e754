"""Fingerprints of documents that can be compared and merged whatever their lengths.

A fingerprint keeps every hash of a text's character windows that lies below a
fixed limit, so it grows with the text. Below that limit two fingerprints hold
all hashes of both texts, which estimates how much of one text is in the other,
also if one is a thousand times longer. Texts with few windows keep their
smallest hashes beyond the limit too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, shuffle_partitions, slices
from .words import mix, window_codes

WINDOW = 16  # characters
SCALE = 32  # one hash in so many is kept
LEAST = 16  # hashes that are kept at least, if there are as many
_LIMIT = 2**32 // SCALE


def sketch(text: str) -> np.ndarray:
    """The kept 32-bit hashes of a text, ascending, each once; none for an empty text."""
    codes = mix(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))
    hashes = (window_codes(codes, min(WINDOW, len(codes))) >> np.uint64(32)).astype(np.uint32) if len(codes) else codes.astype(np.uint32)
    kept = np.unique(hashes[hashes < _LIMIT])
    return kept if len(kept) >= LEAST else np.unique(hashes)[:LEAST]


def _limit(kept: np.ndarray) -> int:
    """Up to this hash a sketch is complete."""
    return 2**32 if len(kept) < LEAST else max(_LIMIT - 1, int(kept[-1]))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts together."""
    both = np.union1d(a, b)
    below = int(np.searchsorted(both, min(_limit(a), _limit(b)), side="right"))
    return both[: max(below, 1)] if len(both) else both


def compare(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Estimates from two sketches: shared windows among those of both texts, among the first's, among the second's."""
    if not len(a) or not len(b):
        return (float(len(a) == len(b)),) * 3
    limit = min(_limit(a), _limit(b))
    a, b = (x[: np.searchsorted(x, limit, side="right")] for x in (a, b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared), shared / max(len(a), 1), shared / max(len(b), 1)


def fingerprint(kept: np.ndarray) -> str:
    """A sketch as text, eight hexadecimal digits for each hash."""
    return kept.astype(">u4").tobytes().hex()


def _range_of(key: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are below ``key``, by way of every n-th bound first."""
    step = max(1, int(len(bounds) ** 0.5))
    blocks = F.array(*(F.array(*map(F.lit, bounds[k : k + step])) for k in range(0, len(bounds), step)))
    block = F.size(F.filter(F.array(*map(F.lit, bounds[step - 1 :: step])), lambda x: x < key))
    inner = F.size(F.filter(F.coalesce(F.get(blocks, block), F.array(F.lit(bounds[0]))), lambda x: x < key))
    return F.when(key.isNull(), 0).when(block * step >= len(bounds), len(bounds)).otherwise(block * step + inner).cast("int")


def with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents in partitions by descending doc_id, each partition ended by the row that follows its last.

    Adds ``follows``, true for those further rows; behind the last document comes
    the first again. Each text is shuffled once.
    """
    tasks = shuffle_partitions(spark)
    shares = [k / tasks for k in range(1, tasks)] or [0.5]
    bounds, last = docs.agg(F.percentile_approx("doc_id", shares, 100 * tasks), F.max("doc_id")).first()
    bounds = sorted({x for x in bounds or [] if x is not None and x < last})
    own = _range_of(F.col("doc_id"), bounds) if bounds else F.lit(0)
    # The highest document of each range is a bound, and follows the lowest one of the range above.
    after = F.when(F.col("doc_id").eqNullSafe(F.lit(last)), 0)
    if bounds:
        after = after.when(_is_bound(F.col("doc_id"), own, bounds), own + 1)
    places = F.array_compact(F.array(F.struct(own.alias("at"), F.lit(False).alias("follows")), F.when(after.isNotNull(), F.struct(after.alias("at"), F.lit(True).alias("follows")))))
    rows = docs.select("doc_id", "text", F.inline(places)).repartitionById(len(bounds) + 1, F.col("at"))
    return rows.drop("at").sortWithinPartitions("follows", F.desc_nulls_last("doc_id"), "text")


def _is_bound(key: Column, own: Column, bounds: list) -> Column:
    return key == F.get(F.array(*map(F.lit, bounds)), own)


def edit_robustness(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare both with the document that comes next.

    ``docs`` has a numeric doc_id and text; other columns are not read. The
    edited text has its last third replaced by as many characters from the
    start of the next document in descending order of doc_id; the last is
    followed by the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (shared windows among those of
    both texts), kept_in_edited and kept_in_next (shared among the document's
    own). Null texts read as empty; two empty texts are alike, an empty and
    another text are not. Rows with the same doc_id follow each other by text.
    """
    id_type = docs.schema["doc_id"].dataType

    def compared(ids: list, texts: list[str], kept: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for k, text in enumerate(texts[:-1]):
            third = len(text) // 3
            edited = text[: len(text) - third] + texts[k + 1][:third]
            other = sketch(edited)
            (near, within, _), (near_next, within_next, _) = compare(kept[k], other), compare(kept[k], kept[k + 1])
            digest = sha256(edited.encode()).hexdigest()
            rows.append((len(text), digest, fingerprint(kept[k]), fingerprint(other), near, near_next, within, within_next))
        kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 4]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays([pa.array(ids), *columns], names=names)

    fields = [f"doc_id {id_type.simpleString()}", "n_chars long", "edited_sha256 string", "fingerprint string", "edited_fingerprint string"]
    fields += [f"{x} double" for x in ("near_edited", "near_next", "kept_in_edited", "kept_in_next")]
    names = [x.split()[0] for x in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, kept, ids, ended = [], [], [], False
        for batch in slices(batches, "text"):
            for doc_id, text, follows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "follows"))):
                if ended:
                    break
                texts.append(text or "")
                kept.append(sketch(texts[-1]))
                ids.append(doc_id)
                ended = follows
            if len(ids) > 1:
                result = compared(ids[:-1], texts, kept)
                yield result.set_column(0, "doc_id", result.column(0).cast(batch.schema.field("doc_id").type))
                texts, kept, ids = texts[-1:], kept[-1:], ids[-1:]

    return with_next(spark, docs).mapInArrow(run, ", ".join(fields))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when a third of the text changes."""
    return edit_robustness(spark, read(spark, data_dir, "documents"))
