"""Build the trie of shared beginnings of conversations.

A conversation may have been forked from another one: its first turns are then
those of its base, and only the turns after them are its own. The trie is over
the conversations as a reader sees them, but no such text is put together.

A run of turns has a fingerprint: the sum of its turns' codes, each times a
power of a base number that stands for its place. Fingerprints form a monoid:
that of a head followed by a tail comes from the two parts alone. So the
beginnings of a fork get theirs from the base's head and its own tail.

Beginnings with equal fingerprints are one node of the trie. Each row keeps a
reference to its last turn and to the beginning before it. A node is only
accepted if these are equal for all its rows, and a turn's reference only if
it stands for one text; so equal fingerprints of different texts stop the job.

Everything runs on Spark's own functions, but for SHA-256 over long lists of
ids, which a task reads as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import saved

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_220_703_125, 1_812_433_253, 1_566_083_941)  # one for each part of a fingerprint
BUCKET = 65_536  # ids that are joined into one text
NODE = ["depth", "print_a", "print_b"]
WORD = r"[^\x20\x09-\x0D]+"


def _power(base: int, exponent: str) -> str:
    """SQL for ``base`` to the power of an exponent below 2**30, modulo PRIME, from the exponent's digits to the base 32."""
    result = "1L"
    for digit in range(0, 30, 5):
        powers = ", ".join(f"{pow(base, k << digit, PRIME)}L" for k in range(32))
        result = f"({result} * get(array({powers}), shiftright({exponent}, {digit}) & 31) % {PRIME})"
    return result


def _terms(place: str) -> Column:
    """What a turn at ``place`` adds to the four parts of a fingerprint."""
    codes = ["turn.a", "shiftrightunsigned(turn.a, 32)", "turn.b", "shiftrightunsigned(turn.b, 32)"]
    terms = [f"(({code}) & 4294967295L) % {PRIME} * {_power(base, place)} % {PRIME}" for code, base in zip(codes, BASES)]
    return F.expr(f"array({', '.join(terms)})")


def _sums(terms: str, window: Window) -> Column:
    return F.array(*[F.sum(F.col(terms)[k]).over(window) % PRIME for k in range(4)])


def _texts() -> tuple[Column, Column]:
    return F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")


def check_codes(conversations: DataFrame) -> None:
    """Stop if two different turns share their codes."""
    turns = conversations.select(*_texts()).distinct()
    codes = turns.groupBy(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit("turn"), "text", "role").alias("b"))
    if not codes.count().where("count > 1").isEmpty():
        raise ValueError("two different turns have the same codes")


def own_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's own turns in order, by two 64-bit codes, and the fingerprints that end with them.

    ``whole`` is the fingerprint from the conversation's first turn on, ``tail``
    that from its first turn after the forked head on.
    """
    role, text = _texts()
    turn = F.struct(
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("turn"), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").alias("number"), turn.alias("turn"),
        F.col("base_id").cast("long"), F.greatest(F.coalesce("head_turns", F.lit(0)), F.lit(0)).alias("head_turns"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("number").asc_nulls_first(), "turn")
    turns = turns.withColumn("place", F.row_number().over(in_order) - 1).withColumn("after", F.col("place") - F.col("head_turns"))
    turns = turns.withColumn("term", _terms("place")).withColumn("tail_term", F.when(F.col("after") >= 0, _terms("after")))
    so_far = Window.partitionBy("conv_id").orderBy("place")
    return turns.select("*", _sums("term", so_far).alias("whole"), _sums("tail_term", so_far).alias("tail")).drop("number")


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation, from no turn up to all, from the result of ``own_turns``.

    Returns conv_id, depth, print_a, print_b, those of the beginning one turn
    shorter (before_a, before_b), the last turn, and whether the conversation ends there.
    """
    conversations = turns.where("place = 0").select("conv_id", "base_id", "head_turns")
    base = turns.select(F.col("conv_id").alias("base_id"), "place", "turn", F.col("whole").alias("print"), "term")
    heads = conversations.join(base, "base_id").where(F.col("place") < F.col("head_turns"))
    zero = F.expr("array(0L, 0L, 0L, 0L)")
    parts = (
        conversations.select("conv_id", F.lit(0).alias("depth"), zero.alias("print"), zero.alias("term"))
        .unionByName(heads.select("conv_id", (F.col("place") + 1).alias("depth"), "print", "term", "turn"), allowMissingColumns=True)
        .unionByName(turns.where("after >= 0").select("conv_id", "after", F.col("tail").alias("print"), F.col("tail_term").alias("term"), "turn"), allowMissingColumns=True)
    )
    conversation = Window.partitionBy("conv_id")
    head = F.max(F.when(F.col("depth").isNotNull(), F.struct("depth", "print"))).over(conversation)
    parts = parts.withColumn("head", head).withColumn("head_depth", F.col("head.depth"))
    shifts = F.when(F.col("depth").isNull(), F.expr(f"array({', '.join(_power(base, 'head_depth') for base in BASES)})"))

    def joined(run: Column) -> Column:
        """The monoid's product of the head and a tail; heads stay as they are."""
        return F.when(F.col("shifts").isNull(), run).otherwise(
            F.array(*[(F.col("head.print")[k] + run[k] * F.col("shifts")[k]) % PRIME for k in range(4)])
        )

    shorter = F.array(*[F.pmod(F.col("print")[k] - F.col("term")[k], F.lit(PRIME)) for k in range(4)])
    depth = F.coalesce("depth", F.col("head_depth") + F.col("after") + 1).cast("long")
    rows = parts.withColumn("shifts", shifts).select("conv_id", depth.alias("depth"), "turn", joined(F.col("print")).alias("print"), joined(shorter).alias("before"))
    pairs = {f"{new}_{half}": F.shiftleft(F.col(old)[k], 31) + F.col(old)[k + 1] for old, new in [("print", "print"), ("before", "before")] for half, k in [("a", 0), ("b", 2)]}
    ends = F.col("depth") == F.max("depth").over(conversation)
    return rows.select("conv_id", "depth", *[c.alias(name) for name, c in pairs.items()], "turn", ends.alias("ends"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of ``ends``, ascending and joined by commas.

    Ids are first joined in buckets of at most BUCKET, where they are spread
    over all tasks. One task then reads a node's buckets in order, one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    buckets = ends.groupBy(*NODE, F.floor(F.col("conv_id") / BUCKET).alias("bucket")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield from _digest_rows(done)
        yield from _digest_rows([(*node, state.hexdigest())] if node else [])

    in_order = buckets.repartition(*NODE).sortWithinPartitions(*NODE, "bucket").select(*NODE, "ids")
    return in_order.mapInArrow(digest, "depth long, print_a long, print_b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[*NODE, "ends_sha256"])


def checked_nodes(rows: DataFrame) -> DataFrame:
    """One row per distinct beginning; stops if rows with equal fingerprints refer to different turns."""
    references = {"turn_a": F.col("turn.a"), "turn_b": F.col("turn.b"), "before_a": F.col("before_a"), "before_b": F.col("before_b")}
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("turn.words").alias("words"),
        F.min("ends").alias("leaf"),
        *[F.min(c).alias(name) for name, c in references.items()],
        *[F.max(c).alias(f"other_{name}") for name, c in references.items()],
    )
    same = reduce(lambda x, y: x & y, [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in references])
    count = F.when(same, F.col("n_convs")).otherwise(F.raise_error(F.lit("two different beginnings have the same fingerprint")).cast("long"))
    return nodes.select(*NODE, "conv_id", count.alias("n_convs"), "words", "leaf", "before_a", "before_b")


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The trie over all conversations.

    ``conversations`` has a row for each turn: conv_id, turn, role, text, and,
    alike in all rows of a conversation, base_id and head_turns; other columns
    are not read. The first head_turns turns of a conversation are replaced by
    as many of base_id (all if it has fewer, none if it doesn't exist). These are
    the base's own turns, even if it is a fork itself.

    Turns are put in order of their number, null first; turns with the same
    number follow in a fixed order, and repeated rows are turns like any other.
    Null roles and texts count as empty, a null head_turns as 0. Rows without a
    conv_id are left out, and an empty table has no node. Returns per node:

    conv_id: the smallest id of a conversation that begins with it; depth;
    parent_conv_id: conv_id of the node one turn shorter; n_convs; n_children;
    n_leaves: childless nodes below it, itself included; saved_tokens: words
    that are stored once and not once for each conversation, in all nodes from
    here on; ends_sha256: digest of the ids of conversations that end here.
    """
    check_codes(conversations)
    rows = saved(spark, beginnings(saved(spark, own_turns(conversations), "turns")), "beginnings")
    nodes = saved(spark, checked_nodes(rows), "nodes")

    # A node's own figures go to its smallest conversation. What a node's members then hold from its depth on adds up to its subtree.
    repeated_words = (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))
    own = nodes.select("conv_id", "depth", repeated_words.alias("saved"), F.col("leaf").cast("long").alias("leaf"), F.lit(1).alias("node"))
    places = rows.select("conv_id", *NODE).unionByName(own, allowMissingColumns=True)
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    from_here = by_depth.rangeBetween(0, Window.unboundedFollowing)
    figures = {
        "n_children": F.sum("node").over(by_depth.rangeBetween(1, 1)),
        "n_leaves": F.sum("leaf").over(from_here),
        "saved_tokens": F.sum("saved").over(from_here),
    }
    held = places.select(*NODE, *[c.alias(name) for name, c in figures.items()]).where(F.col("print_a").isNotNull())
    totals = held.groupBy(*NODE).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in figures])

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("print_a").alias("before_a"), F.col("print_b").alias("before_b"), F.col("conv_id").alias("parent_conv_id")
    )
    result = nodes.join(totals, NODE).join(id_digests(rows.where("ends")), NODE, "left").join(parents, ["depth", "before_a", "before_b"], "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", *figures, digest)
