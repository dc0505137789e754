"""Find benchmark items inside training documents, and remove the documents that hold any.

Each task sorts the suffixes of its own documents, taken as word sequences,
into a suffix array, and looks up every window of every benchmark item in it
by binary search. The array is searched where it is built, so documents are
never shuffled, and a passage that is everywhere costs no more than others.

Suffixes that start with two words that no item has next to each other are
left out of the array before it is sorted: no search could end at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import covered, lists, read, slices, sums
from .words import ALPHANUMERIC, Words, split_words, window_codes

WINDOW = 10
BLOCK_BYTES = 16 << 20  # of item text that is sent to the tasks at once
_FILTER = np.uint64((1 << 22) - 1)


@dataclass
class Windows:
    """The distinct windows of a block of items, as rows of word codes."""

    keys: np.ndarray  # 0 after the last word of an item that is shorter than a window
    lengths: np.ndarray
    items: np.ndarray  # the item of each window
    item_ids: list[str]
    begins: np.ndarray  # by the low bits of a code: whether an item has such a word pair, or is such a single word


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A code for each word with the next one, 0 standing behind the last."""
    return window_codes(np.append(codes, np.uint64(0)), 2)


def _rows(codes: np.ndarray, at: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The ``lengths`` codes from each of ``at`` on, with 0 up to the width of a window."""
    place = np.arange(window)
    found = codes[np.minimum(at[:, None] + place, len(codes) - 1)]
    return np.where(place < lengths[:, None], found, np.uint64(0))


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of codes as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * rows.shape[1]}").ravel()


def item_windows(items: pa.Table, window: int = WINDOW) -> Windows:
    """All windows of the items; an item of fewer words is one window of its own length."""
    words = split_words(items["text"], ALPHANUMERIC, lower=True)
    item, counts = words.text_of(), words.counts
    place = np.arange(len(item)) - words.first[item]
    at = np.flatnonzero((place == 0) | (place + window <= counts[item]))
    lengths = np.minimum(counts[item[at]], window)
    begins = np.zeros(int(_FILTER) + 1, dtype=bool)
    if len(at):
        begins[np.where(lengths > 1, _pairs(words.codes)[at], words.codes[at]) & _FILTER] = True
    keys = _rows(words.codes, at, lengths, window) if len(at) else np.zeros((0, window), dtype=np.uint64)
    return Windows(keys, lengths, item[at], [x or "" for x in items["item_id"].cast(pa.string()).to_pylist()], begins)


def find_windows(texts: pa.Array, windows: Windows) -> tuple[Words, np.ndarray, np.ndarray]:
    """Every place where a window occurs: the words of the texts, the index of its first word, the window's index."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    none = np.zeros(0, dtype=np.int64)
    if not len(words.codes) or not len(windows.keys):
        return words, none, none
    single = windows.begins[words.codes & _FILTER] if (windows.lengths == 1).any() else False
    at = np.flatnonzero(windows.begins[_pairs(words.codes) & _FILTER] | single)
    if not len(at):
        return words, none, none
    width = windows.keys.shape[1]
    left = np.minimum(words.first[np.searchsorted(words.first, at, side="right")] - at, width)
    suffixes = _sortable(_rows(words.codes, at, left, width))
    order = np.argsort(suffixes, kind="stable")
    suffixes, at = suffixes[order], at[order]
    lowest = np.searchsorted(suffixes, _sortable(windows.keys), side="left")
    after = np.where(windows.keys > 0, windows.keys, np.uint64(2**64 - 1))
    counts = np.searchsorted(suffixes, _sortable(after), side="right") - lowest
    which = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words, at[lowest[which] + within], which


def _longest(words: Words, at: np.ndarray, which: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the most words in a row that it shares with an item, and the first of them."""
    longest, start = np.zeros(len(words.counts), dtype=np.int64), np.full(len(words.counts), -1)
    if len(at):
        order = np.lexsort((at, at - which))  # windows of an item are numbered in a row, so a longer match is a run here
        at, which = at[order], which[order]
        text = np.searchsorted(words.first, at, side="right") - 1
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(which) != 1) | (np.diff(text) != 0) | (np.diff(windows.items[which]) != 0)
        head = np.flatnonzero(new)
        length = np.diff(np.append(head, len(at))) - 1 + windows.lengths[which[head]]
        by = np.lexsort((-at[head], length))
        longest[text[head][by]] = length[by]
        start[text[head][by]] = (at[head] - words.first[text[head]])[by]
    return longest, start


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The items in blocks of a bounded size of text."""
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for k in range(count):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).toArrow()


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which words of which documents repeat a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    not read. Words are runs of letters and digits, with A-Z lower-cased. A
    document word is hit if it lies in ``window`` consecutive words of an item,
    or in a whole item of fewer words. Returns one row per document row:
    doc_id, n_words, hits (from, to: word ranges that are hit, in order),
    items (ids, sorted as strings, each once), longest_match (most words in a
    row shared with one item) and match_start (its first word, -1 if none).
    Null and empty texts have no words and no hits; items without words match
    nothing; an item id of null reads as an empty string.
    """
    schema = (
        "doc_id {}, text string, n_words long, hits array<struct<from:int,to:int>>, items array<string>, "
        "longest_match long, match_start long"
    ).format(docs.schema["doc_id"].dataType.simpleString())
    found = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<from:int,to:int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.lit(0).cast("long").alias("longest_match"), F.lit(-1).cast("long").alias("match_start"),
    )
    for block in _blocks(items, block_bytes):
        windows = item_windows(block, window)

        def search(batches, windows=windows):
            for batch in slices(batches, "text"):
                yield _add_matches(batch, windows)

        found = found.mapInArrow(search, schema)
    return found.drop("text")


def _add_matches(batch: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    words, at, which = find_windows(batch.column("text"), windows)
    before = batch.column("hits")
    begin, end = (before.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    base = np.repeat(words.first[:-1], before.value_lengths().to_numpy(zero_copy_only=False))
    starts = np.concatenate([at, base + begin])
    hit = covered(starts, np.concatenate([windows.lengths[which], end - begin]), len(words.codes))
    text = words.text_of()
    edge = np.ones(len(hit) + 1, dtype=bool)
    edge[1:-1] = (hit[1:] != hit[:-1]) | (text[1:] != text[:-1])
    runs = np.flatnonzero(edge)
    keep = hit[runs[:-1]] if len(hit) else np.zeros(0, dtype=bool)
    begin, end = (runs[:-1][keep], runs[1:][keep]) if len(hit) else (runs[:0], runs[:0])
    own = text[begin]
    ranges = pa.StructArray.from_arrays(
        [pa.array((x - words.first[own]).astype(np.int32)) for x in (begin, end)], names=["from", "to"]
    )
    ids = batch.column("items").to_pylist()
    if len(at):
        for doc, item in np.unique(np.stack([text[at], windows.items[which]], axis=1), axis=0).tolist():
            ids[doc] = [*ids[doc], windows.item_ids[item]]
    longest, start = _longest(words, at, which, windows)
    earlier = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("longest_match", "match_start")]
    better = longest > earlier[0]
    columns = {
        "doc_id": batch.column("doc_id"),
        "text": batch.column("text"),
        "n_words": pa.array(words.counts.astype(np.int64)),
        "hits": lists(ranges, np.bincount(own, minlength=batch.num_rows)),
        "items": pa.array([sorted(set(x)) for x in ids], pa.list_(pa.string())),
        "longest_match": pa.array(np.where(better, longest, earlier[0])),
        "match_start": pa.array(np.where(better, start, earlier[1])),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` (any columns, text among them) that repeat no benchmark item, unchanged."""
    for block in _blocks(items, block_bytes):
        windows = item_windows(block, window)

        def clean(batches, windows=windows):
            for batch in slices(batches, "text"):
                words, at, _ = find_windows(batch.column("text"), windows)
                hit = np.zeros(len(words.codes), dtype=np.int64)
                hit[at] = 1
                yield batch.filter(pa.array(sums(hit, words.first) == 0))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat items of the benchmark table, and a digest of those items."""
    found = benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["to"] - x["from"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "longest_match", "match_start",
    )
