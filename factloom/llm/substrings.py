"""Remove passages that occur more than once in a collection of documents.

A passage is 35 words. Hashing all of them would take a row for every word, so
shorter anchors are compared first, and only at certain places: those whose
number modulo 21 is in a difference cover. For any two places in the text there
is a shift of at most 20 words that brings both into the cover, so two equal
passages always share an anchor. Around the anchors that occur twice, the match
is extended: the whole passages there are compared.

Each task sends an anchor or passage once, however often its own documents hold
it, so one that is everywhere does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import covered, read, shuffle_partitions, slices, sums
from .words import Words, split_words, window_codes

PASSAGE = 35
PERIOD = 21
COVER = [0, 1, 4, 14, 16]  # every number below 21 is a difference of two of these, modulo 21
ANCHOR = PASSAGE - PERIOD + 1

_DEALT = "task int, codes binary, docs binary, places binary, sure_docs binary, sure_places binary"
_FOUND = "task int, docs binary, places binary"
_GATHERED = "doc long, places binary"


def _split(values: np.ndarray, task: np.ndarray, tasks: int) -> pa.Array:
    """One binary value for each task, of its part of ``values``, which are sorted by task."""
    ends = np.searchsorted(task, np.arange(tasks + 1)) * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), tasks, [None, pa.py_buffer(ends.astype(np.int32)), data])


def _deal(codes: np.ndarray, docs: np.ndarray, places: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Send each code to the task that compares it, once; places whose code repeats here go to any task as sure."""
    order = np.argsort(codes, kind="stable")
    codes, docs, places = codes[order], docs[order], places[order]
    new = np.ones(len(codes) + 1, dtype=bool)
    new[1:-1] = codes[1:] != codes[:-1]
    head = np.flatnonzero(new)
    size = np.diff(head)
    sure = np.repeat(size > 1, size)
    head = head[:-1]
    task = (codes[head] % np.uint64(tasks)).astype(np.int64)
    place = np.where(size > 1, -1, places[head]).astype(np.int32)
    by = np.lexsort((docs[head], task))
    sure_docs, sure_places = docs[sure], places[sure].astype(np.int32)
    sure_task = sure_docs % tasks
    sure_by = np.lexsort((sure_docs, sure_task))
    columns = [pa.array(np.arange(tasks, dtype=np.int32))]
    columns += [_split(x[by], task[by], tasks) for x in (codes[head], docs[head], place)]
    columns += [_split(x[sure_by], sure_task[sure_by], tasks) for x in (sure_docs, sure_places)]
    names = [x.split()[0] for x in _DEALT.split(", ")]
    batch = pa.RecordBatch.from_arrays(columns, names=names)
    return batch.filter(pa.array((np.bincount(task, minlength=tasks) + np.bincount(sure_task, minlength=tasks)) > 0))


def _arrays(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> Iterator[np.ndarray]:
    """The arrays that are packed in the rows of some columns, each column joined to one."""
    parts: dict[str, list[bytes]] = {k: [] for k in kinds}
    for batch in batches:
        for k, own in parts.items():
            own += [x.as_py() for x in batch.column(k)]
    return (np.frombuffer(b"".join(parts.pop(k)), dtype=kind) for k, kind in kinds.items())


def _repeated(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """Of what one task was dealt, the places whose code came more than once, packed by the task that gathers them."""
    kinds = {"codes": np.uint64, "docs": np.int64, "places": np.int32, "sure_docs": np.int64, "sure_places": np.int32}
    codes, docs, places, sure_docs, sure_places = _arrays(batches, kinds)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    same = np.zeros(len(codes) + 1, dtype=bool)
    same[1:-1] = codes[1:] == codes[:-1]
    found = order[(same[1:] | same[:-1]) & (places[order] >= 0)]
    docs, places = np.concatenate([docs[found], sure_docs]), np.concatenate([places[found], sure_places])
    task = docs % tasks
    by = np.lexsort((places, docs, task))
    columns = [pa.array(np.arange(tasks, dtype=np.int32)), *(_split(x[by], task[by], tasks) for x in (docs, places))]
    batch = pa.RecordBatch.from_arrays(columns, names=["task", "docs", "places"])
    yield batch.filter(pa.array(np.bincount(task, minlength=tasks) > 0))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, with its places in order."""
    docs, places = _arrays(batches, {"docs": np.int64, "places": np.int32})
    by = np.lexsort((places, docs))
    each, which = np.unique(docs[by], return_inverse=True)
    yield pa.RecordBatch.from_arrays([pa.array(each), _split(places[by], which, len(each))], names=["doc", "places"])


def _places(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """The places listed in a batch's rows, counted from the batch's first word."""
    rows = [np.frombuffer(x or b"", dtype=np.int32) for x in batch.column("places").to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *(own + begin for own, begin in zip(rows, words.first.tolist()))])


def _matches(dealt: DataFrame, tasks: int) -> DataFrame:
    """Compare what was dealt: per document, the places that repeat."""
    found = dealt.repartitionById(tasks, F.col("task")).mapInArrow(lambda batches: _repeated(batches, tasks), _FOUND)
    return found.repartitionById(tasks, F.col("task")).mapInArrow(_gathered, _GATHERED)


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, ``doc`` and ``places``: where its repeated passages start.

    ``places`` is null without any, else the packed 32-bit numbers of their first words.
    """
    tasks = shuffle_partitions(spark)
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            text = words.text_of()
            place = np.arange(len(text)) - words.first[text]
            take = np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & (place + ANCHOR <= words.counts[text])
            at = np.flatnonzero(take & (words.counts[text] >= PASSAGE))
            if len(at):
                yield _deal(window_codes(words.codes, ANCHOR)[at], batch.column("doc").to_numpy()[text[at]], place[at], tasks)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            text = words.text_of()
            place = np.arange(len(text)) - words.first[text]
            anchor = _places(batch, words)
            first = np.maximum(anchor - (PERIOD - 1), words.first[text[anchor]])
            near = covered(first, anchor + 1 - first, len(text))
            at = np.flatnonzero(near & (place + PASSAGE <= words.counts[text]))
            if len(at):
                yield _deal(window_codes(words.codes, PASSAGE)[at], batch.column("doc").to_numpy()[text[at]], place[at], tasks)

    shared = _matches(docs.select("doc", "text").mapInArrow(anchors, _DEALT), tasks)
    repeated = _matches(docs.join(shared, "doc").mapInArrow(passages, _DEALT), tasks)
    return docs.join(repeated, "doc", "left")


def _kept(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The words of a batch, and which of them are in no repeated passage."""
    words = split_words(batch.column("text"))
    return words, ~covered(_places(batch, words), PASSAGE, len(words.codes))


def removal_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """What is left of each document without its repeated passages.

    ``docs`` has doc_id and text; other columns are not read. Words are runs of
    anything but white space. A word goes if it lies in 35 consecutive words of
    its document that also start anywhere else, in the same document too; the
    first occurrence goes like the others. Returns doc_id, n_words, n_removed
    and kept_sha256, of the kept words joined by a space. Null and empty texts
    have no words. Equal rows are copies of each other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, keep = _kept(batch)
            data, left = words.data.tobytes(), sums(keep, words.first)
            start, end = words.start[keep].tolist(), words.end[keep].tolist()
            stop, hashes = 0, []
            for n in left.tolist():
                own = zip(start[stop : stop + n], end[stop : stop + n])
                hashes.append(sha256(b" ".join([data[a:b] for a, b in own])).hexdigest())
                stop += n
            counts = words.counts.astype(np.int64)
            columns = [batch.column("doc_id"), pa.array(counts), pa.array(counts - left), pa.array(hashes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = repeated_passages(spark, docs.select("doc_id", "text"))
    return found.mapInArrow(digest, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string")


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (any columns, doc_id and text among them) with repeated passages cut out of the texts.

    The stretches that stay keep their spacing and are joined by a line break.
    Texts without repeated passages stay as they are; one that is nothing else
    becomes empty. No row is dropped.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, keep = _kept(batch)
            data, texts = words.data.tobytes(), batch.column("text").to_pylist()
            for k in np.flatnonzero(sums(~keep, words.first)).tolist():
                first, last = words.first[k], words.first[k + 1]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], keep[first:last], [False]]).astype(np.int8))) + first
                runs = zip(words.start[edges[::2]].tolist(), words.end[edges[1::2] - 1].tolist())
                texts[k] = b"\n".join(data[a:b] for a, b in runs).decode()
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, batch.schema.field("text").type))
            yield batch.select(columns)

    columns = [f"c{k}" if c != "text" and c != "doc_id" else c for k, c in enumerate(docs.columns)]
    found = repeated_passages(spark, docs.toDF(*columns))
    return found.mapInArrow(cut, docs.toDF(*columns).schema).toDF(*docs.columns)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the documents table, how much of it repeats, and a digest of the rest."""
    return removal_digest(spark, read(spark, data_dir, "documents"))
