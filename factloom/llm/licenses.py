"""Find license notices, headers and texts in documents, with built-in Spark functions alone.

Texts are cut into overlapping windows, at least half as long again as a known
passage. Windows and passages get min-hashes of their two-word shingles, and a
window that agrees with a passage in any band is a candidate; the share of the
passage's shingles that it holds then decides, together with the words that tell
the passage's license from similar ones. A window around a whole passage has
over three tenths of its shingles in common with it, so all bands miss it about
once in ten thousand times.

A window that holds enough of a passage must hold one of any few of its shingles.
Windows are made only around those few, the longest ones, as long words are rare.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .license_passages import PASSAGES, Passage

BANDS = 24  # of one min-hash each
HELD = 0.8  # share of a passage's shingles that a window must hold
BESIDE = 40  # words on either side of a window in which the telling words may stand


def words_of(text: Column) -> Column:
    """The words of a text: letters and digits, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[^a-z0-9\x{80}-\x{10FFFF}]+"), lambda w: w != "")


def shingle_codes(words: Column) -> Column:
    """A code for each two words in a row; null for the last word alone."""
    return F.zip_with(words, F.slice(words, 2, 2**30), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def bands(codes: Column) -> Column:
    """The min-hash of each band, with the band's number."""
    smallest = lambda k: F.array_min(F.transform(codes, lambda c: F.xxhash64(c, F.lit(k))))
    return F.array(*(F.struct(F.lit(k).alias("band"), smallest(k).alias("hash")) for k in range(BANDS)))


def window_length(shingles: int) -> int:
    """Passages share windows with those up to half as long again: 1, 2, 3, 5, 8, 12, 18, ..."""
    length = 1
    while length < shingles:
        length += (length + 1) // 2
    return length


def license_matches(docs: DataFrame, passages: list[Passage] = PASSAGES, held: float = HELD) -> DataFrame:
    """Which licenses are stated in which documents (doc_id, text; other columns are not read).

    Returns a row for each document row and license found in it: doc_id, license,
    found_at (the first word of the window that holds most of a passage) and held
    (the share of the passage's two-word shingles there). A passage has two words
    at least. Null and empty texts state no license. Repeated rows give repeated
    results. Of two licenses named after one "under", the first is found.
    """
    spark = docs.sparkSession
    rows = F.array(*(F.struct(F.lit(k).alias("passage"), *(F.lit(v).alias(n) for n, v in p._asdict().items())) for k, p in enumerate(passages)))
    words = words_of(F.col("wording"))
    pairs = F.zip_with(words, F.slice(words, 2, 2**30), lambda a, b: F.when(b.isNotNull(), F.struct((-F.length(a) - F.length(b)).alias("letters"), F.xxhash64(a, b).alias("code"))))
    known = spark.range(1).select(F.inline(rows)).withColumn("pairs", F.filter(pairs, lambda p: p.isNotNull()))
    known = known.select("passage", "license", "tells", F.size("pairs").alias("size"), F.array_sort(F.array_distinct("pairs")).alias("pairs"))

    anchors: dict[int, set[int]] = {}  # by window length; as many as the caller has listed
    for r in known.select("size", "pairs.code").collect():
        if not r.code:
            raise ValueError("a passage has two words at least")
        spare = len(r.code) - ceil(held * len(r.code) - 1e-9)
        anchors.setdefault(window_length(r.size), set()).update(r.code[: spare + 1])
    lengths = {r.passage: window_length(r.size) for r in known.select("passage", "size").collect()}

    text = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    text = text.withColumn("codes", shingle_codes(F.col("words")))
    every = sorted(set().union(*anchors.values()))
    hits = F.filter(F.transform("codes", lambda c, i: F.when(c.isin(every), F.struct(i.alias("at"), c.alias("code")))), lambda h: h.isNotNull())

    def windows(length: int) -> Column:
        """The windows for passages of up to ``length`` shingles that hold a hit: they start every half length."""
        step = (length + 1) // 2
        last = lambda i: F.floor(i / step).cast("int")
        around = lambda h: F.transform(F.sequence(F.greatest(last(h.at) - (length + step - 1) // step, F.lit(0)), last(h.at)), lambda k: k * step)
        own = F.filter("hits", lambda h: h.code.isin(sorted(anchors[length])))
        said = lambda s: F.array_join(F.slice("words", F.greatest(s - BESIDE, F.lit(0)) + 1, length + step + 1 + 2 * BESIDE), " ")
        return F.transform(
            F.array_distinct(F.flatten(F.transform(own, around))),
            lambda s: F.struct(s.alias("found_at"), F.lit(length).alias("length"), F.slice("codes", s + 1, length + step).alias("window"), said(s).alias("said")),
        )

    found = text.withColumn("hits", hits).where(F.size("hits") > 0).select("doc_id", "row", F.inline(F.concat(*map(windows, sorted(anchors)))))
    banded = found.withColumn("window", F.filter("window", lambda c: c.isNotNull())).withColumn("at", F.explode(bands(F.col("window"))))
    length = F.element_at(F.create_map(*(F.lit(v) for item in lengths.items() for v in item)), F.col("passage"))
    listed = known.select("license", "tells", length.alias("length"), F.col("pairs.code").alias("own"))
    listed = listed.withColumn("at", F.explode(bands(F.col("own"))))
    candidates = banded.join(F.broadcast(listed), ["length", "at"])  # a short row for each passage and band
    share = F.size(F.array_intersect("window", "own")) / F.size("own")
    matches = candidates.withColumn("held", share).where((F.col("held") >= held) & F.expr("said RLIKE tells"))
    best = matches.groupBy("row", "doc_id", "license").agg(F.max(F.struct("held", (-F.col("found_at")).alias("before"))).alias("best"))
    return best.select("doc_id", "license", (-F.col("best.before")).alias("found_at"), "best.held")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses stated in all documents of the documents table."""
    return license_matches(read(spark, data_dir, "documents"))
