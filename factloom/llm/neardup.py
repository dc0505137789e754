"""Group documents that share most of their five-word shingles.

An LSH forest finds the candidates. Each document has a signature of 128 one-byte
min-hashes. Signatures are sorted in several orders, each starting at another
hash; documents whose longest common prefix is long enough meet in a cell,
where all their signatures are compared. How long it must be differs from region
to region: where many unrelated documents share a prefix, cells go deeper, so the
work for a document stays the same as the table grows. Where copies of one text
crowd a cell, more depth would only part some of them. Such a cell is split into
parts, and every two parts meet. What the signatures show to be alike is then
confirmed on the full shingle sets.

Near copies of one text are alike in every combination, and confirming a few pairs
of each document usually joins them all. So only the most alike pairs are confirmed
at first. Documents with pairs that were put off then meet once more with their full
shingle sets, and all likely pairs that are still in different groups are compared.

Documents with equal sets are one node from the start, so a text that has
thousands of copies is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read, saved, slices
from .components import components
from .words import mix, split_words, window_codes

SHINGLE = 5  # words
SIMILAR = 75  # per cent of the shingles of both documents
HASHES = 128
ORDERS = 16
DEPTH = 2  # hashes that documents in a cell have in common at least; 0.75 alike, two miss each other in all orders twice in a million times
DEEPEST = 4  # in crowded regions; there, two miss each other in all orders twice in a thousand times
PART = 2048  # documents of a crowded cell that stay together
PART_SHINGLES = 1 << 24  # their shingles, where whole sets are compared
TOGETHER = 128  # documents to compare at once, from several small cells
LIKELY = 0.6  # share of equal hashes from which a pair is confirmed; 0.75 minus four standard deviations
SURE = 0.88  # share from which it is similar almost surely
NEAREST = 8  # pairs of each document in a cell that are confirmed at first
_FACTORS = np.random.default_rng(5).integers(0, 2**31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle codes of each text, ascending; of a shorter text, one code for all its words."""
    words = split_words(texts, lower=True)
    codes = window_codes(words.codes, SHINGLE)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= SHINGLE:
            yield np.unique(codes[begin : end - SHINGLE + 1])
        else:
            yield window_codes(words.codes[begin:end], end - begin) if end > begin else codes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte for each hash function: that of the smallest hash of any shingle."""
    smallest = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 8192):
        smallest = np.minimum(smallest, (short[k : k + 8192] * _FACTORS[:, None]).min(axis=1))
    return (smallest * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8)


def set_codes(sets: list[np.ndarray]) -> pa.Array:
    """One number for each shingle set, the same for equal sets."""
    return pa.array(np.array([mix(x).sum() for x in sets], dtype=np.uint64).view(np.int64))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text")))
        columns = [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), set_codes(sets)]
        columns.append(pa.array([signature(x).tobytes() if len(x) else None for x in sets], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "signature"])


def _numbered(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows with the number of the shingle set of their column ``text`` in front."""
    for batch in slices(batches, text):
        codes = set_codes(list(shingle_sets(batch.column(text))))
        yield pa.RecordBatch.from_arrays([codes, *batch.columns], names=["node", *batch.schema.names])


def _prefix(depth: int) -> F.Column:
    """The first hashes of a signature in the order of column ``order``, which starts at its own hash."""
    return F.substring(F.concat("signature", "signature"), F.col("order") * (HASHES // ORDERS) + 1, F.lit(depth))


def _regions(nodes: DataFrame) -> DataFrame:
    """Each node once for each order, with the prefix that its cell shares.

    A crowded region is one of copies if more than half of it also share the next hash; it stays whole.
    """
    rows = nodes.select("*", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order")).withColumn("start", _prefix(DEPTH))
    for depth in range(DEPTH + 1, DEEPEST + 1):
        crowded = rows.groupBy("order", "start").count().where(F.col("count") > PART).select("order", "start")
        inner = rows.join(crowded, ["order", "start"], "left_semi").groupBy("order", "start", _prefix(depth).alias("next")).count()
        mixed = inner.groupBy("order", "start").agg(F.sum("count").alias("all"), F.max("count").alias("most")).where("2 * most < all")
        mixed = saved(nodes.sparkSession, mixed.select("order", "start", F.lit(True).alias("mixed")), "regions")
        if mixed.isEmpty():
            break
        deeper = F.when(F.col("mixed"), _prefix(depth)).otherwise(F.col("start"))
        rows = rows.join(mixed, ["order", "start"], "left").withColumn("start", deeper).drop("mixed")
    return rows


def _cells(nodes: DataFrame) -> DataFrame:
    """Each node once for each order and, where its cell is crowded, for each part that its own part meets."""
    rows = _regions(nodes)
    shingles = F.sum("n_shingles") / PART_SHINGLES if "shingles" in nodes.columns else F.lit(0)
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART, shingles)).cast("int")
    crowded = rows.groupBy("order", "start").agg(parts.alias("parts")).where("parts > 1")
    rows = rows.join(crowded, ["order", "start"], "left")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.xxhash64("order", "start", F.least(part, k), F.greatest(part, k)))
    cells = F.when(F.col("parts").isNull(), F.array(F.xxhash64("order", "start"))).otherwise(meets)
    return rows.select(*nodes.columns, F.explode(cells).alias("cell")).repartition("cell").sortWithinPartitions("cell")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by cell, in tables of one or more whole cells."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        begin = 0
        for end in (np.flatnonzero(np.diff(rest["cell"].to_numpy())) + 1).tolist():
            if end - begin >= TOGETHER:
                yield rest.slice(begin, end - begin)
                begin = end
        rest = rest.slice(begin)
    if rest is not None and rest.num_rows:
        yield rest


def equal_hashes(signatures: np.ndarray) -> np.ndarray:
    """How many hashes each two signatures have in common."""
    hashes = np.ascontiguousarray(signatures.T)
    counts = np.zeros((len(signatures), len(signatures)), dtype=np.uint8)
    step = max(1, (1 << 17) // len(signatures))  # rows that stay in the processor's cache
    for k in range(0, len(signatures), step):
        block = counts[k : k + step]
        same = np.empty(block.shape, dtype=bool)
        for values in hashes:
            np.equal(values[k : k + step, None], values, out=same)
            block += same.view(np.uint8)
    return counts


def _trees(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the connected part that each row of a matrix of links is in, and just enough links to connect it."""
    tree, kept = np.arange(len(linked)), np.zeros_like(linked)
    new = linked.any(axis=1)
    for root in np.flatnonzero(new).tolist():
        stack = [root] if new[root] else []
        new[root] = False
        while stack:
            x = stack.pop()
            found = np.flatnonzero(linked[x] & new)
            new[found], tree[found], kept[x, found] = False, root, True
            stack += found.tolist()
    return tree, kept


def _likely(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different nodes of ``rows``, a row of each, their equal hashes, and which are likely similar but of different components."""
    nodes, at = np.unique(rows["node"].to_numpy(), return_index=True)
    component, sizes = rows["component"].to_numpy()[at], rows["n_shingles"].to_numpy()[at]
    alike = equal_hashes(np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)[at])
    likely = alike >= LIKELY * HASHES
    likely &= component[:, None] != component
    if likely.any():
        likely &= (100 * sizes[:, None] >= SIMILAR * sizes) & (100 * sizes >= SIMILAR * sizes[:, None])
    return nodes, at, alike, likely


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most alike likely pairs of each node. A node with pairs put off is paired with itself.

    Pairs that are surely similar join their nodes; further pairs between those are put off.
    """
    for rows in _whole_cells(batches):
        nodes, _, alike, likely = _likely(rows)
        if not likely.any():
            continue
        tree, kept = _trees(likely & (alike >= SURE * HASHES))
        others = likely & (tree[:, None] != tree)
        asking = np.flatnonzero(others.any(axis=1))
        if NEAREST < len(nodes):
            best = np.argpartition(np.where(others[asking], alike[asking], 0), len(nodes) - NEAREST, axis=1)[:, -NEAREST:]
            kept[asking[:, None], best] |= others[asking[:, None], best]
        else:
            kept |= others
        kept |= kept.T
        a, b = np.nonzero(np.triu(kept))
        later = nodes[(likely & ~kept).any(axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(nodes[a], later)), pa.array(np.append(nodes[b], later))], names=["a", "b"])


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components, from all likely pairs by their full shingle sets; just enough to connect what they link."""
    for rows in _whole_cells(batches):
        nodes, at, _, likely = _likely(rows)
        asking = np.flatnonzero(likely.any(axis=1))
        if not len(asking):
            continue
        packed = rows["shingles"].take(pa.array(at[asking])).to_pylist()
        sizes = np.array([len(x) // 8 for x in packed])
        codes = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)[1]
        first = np.cumsum(sizes) - sizes
        linked, own = likely[np.ix_(asking, asking)], np.zeros(len(codes), dtype=bool)
        for k, (begin, size) in enumerate(zip(first.tolist(), sizes.tolist())):
            own[codes[begin : begin + size]] = True
            shared = np.add.reduceat(own[codes], first, dtype=np.int64)
            linked[k] &= 100 * shared >= SIMILAR * (size + sizes - shared)
            own[codes[begin : begin + size]] = False
        a, b = np.nonzero(_trees(linked)[1])
        yield pa.RecordBatch.from_arrays([pa.array(nodes[asking[a]]), pa.array(nodes[asking[b]])], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        packed = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), packed], names=["node", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= SIMILAR * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _grouped(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id, n_shingles and node (the number of its shingle set), and the group of each node.

    A group is named by its first document: first_id, the smallest id or null if
    none has any, and first_node. Texts without words are in no group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(spark, docs.mapInArrow(_signed, "doc_id long, n_shingles long, node long, signature binary"), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
    nodes = saved(spark, nodes, "nodes")

    groups = _connected(spark, docs, nodes)
    placed = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")
    first = placed.groupBy("component").agg(first).select("component", F.col("first.doc_id").alias("first_id"), F.col("first.node").alias("first_node"))
    return signed.drop("signature"), placed.join(first, "component").select("node", "first_id", "first_node")


def _connected(spark: SparkSession, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The component of each node that is similar to any other."""
    near = _cells(nodes.select("node", F.col("node").alias("component"), "n_shingles", "signature"))
    pairs = saved(spark, near.mapInArrow(_candidates, "a long, b long").distinct(), "pairs")
    sets = saved(spark, _asked_sets(docs, nodes, pairs), "sets")  # whatever is put off has another pair here, too
    first, second = sets.toDF("a", "x"), sets.toDF("b", "y")
    links = pairs.where("a <> b").join(first, "a").join(second, "b").select("a", "b", "x", "y")
    groups = components(spark, links.mapInArrow(_confirmed, "a long, b long")).toDF("node", "component")

    later = nodes.join(pairs.where("a = b").select(F.col("a").alias("node")), "node", "left_semi").join(groups, "node", "left")
    later = later.withColumn("component", F.coalesce("component", "node")).join(sets, "node")
    later = _cells(later.select("node", "component", "n_shingles", "signature", "shingles"))
    links = saved(spark, later.mapInArrow(_remaining, "a long, b long").distinct(), "links")
    if links.isEmpty():
        return groups
    return components(spark, links.unionByName(groups.toDF("a", "b"))).toDF("node", "component")


def _named(column: str) -> tuple[F.Column, F.Column]:
    """A doc_id as two columns that can be joined on, nulls included."""
    return F.coalesce(F.col(column).cast("long"), F.lit(0)).alias("id"), F.col(column).isNull().alias("unnamed")


def _asked_sets(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The full shingle sets of all nodes in ``pairs``, each from its first document, so that copies don't gather."""
    key = ["node", "id", "unnamed"]
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", *_named("doc_id")), "node")
    texts = docs.mapInArrow(lambda batches: _numbered(batches, "text"), "node long, doc_id long, text string").select("node", *_named("doc_id"), "text")
    # The list grows with the documents, so the plan does not depend on whether it happens to be small.
    texts = texts.join(asked.hint("merge"), key).dropDuplicates(key)
    return texts.select("node", "text").mapInArrow(_sets, "node long, shingles binary")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The group of near duplicates that each document is in.

    ``docs`` has a whole-numbered doc_id and text; other columns are not read.
    Words are runs of anything but white space, with A-Z lower-cased. Two
    documents are linked if they share at least 75 % of the distinct five-word
    shingles of both; a document of fewer words is one shingle. Returns doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to) and kept
    (whether that is its own). Null texts and those without words are linked
    with nothing. Repeated rows are one document, all kept or none; a null
    doc_id is a group's smallest only if the group has no other.
    """
    rows, groups = _grouped(spark, docs)
    found = rows.join(groups, "node", "left")
    group = F.when(F.col("first_node").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (any columns, doc_id and text among them) with exactly one row of each group of near duplicates.

    It is a row with the group's smallest doc_id. Of rows without words, one for each doc_id stays.
    """
    rows, groups = _grouped(spark, docs)
    wordless = rows.where("n_shingles = 0").select("doc_id", "node")
    first = groups.where("node = first_node").select(F.col("first_id").alias("doc_id"), "node").unionByName(wordless).distinct()
    key = ["node", "id", "unnamed"]
    columns = [f"c{k}" for k in range(len(docs.columns))]
    doc_id, text = (columns[docs.columns.index(c)] for c in ("doc_id", "text"))
    plain = docs.toDF(*columns)
    schema = T.StructType([T.StructField("node", T.LongType()), *plain.schema.fields])
    numbered = plain.mapInArrow(lambda batches: _numbered(batches, text), schema).select("*", *_named(doc_id))
    one = numbered.join(first.select("node", *_named("doc_id")).hint("merge"), key).dropDuplicates(key)
    return one.select(*columns).toDF(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates among all documents of the documents table."""
    return near_duplicates(spark, read(spark, data_dir, "documents"))
