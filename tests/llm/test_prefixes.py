import hashlib
import re
from collections import defaultdict

from factloom.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, base_id long, head_turns int"


def expected(rows: list[tuple]) -> list[tuple]:
    """The trie from conversations put together in memory."""
    turns, forks = defaultdict(list), {}
    for conv, number, role, text, base, head in rows:
        turns[conv].append((number is not None, number or 0, role or "", text or ""))
        forks[conv] = base, head or 0
    turns = {c: [t[2:] for t in sorted(ts, key=lambda t: t[:2])] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        base, head = forks[c]
        whole = tuple(turns.get(base, [])[:head] + own[head:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
        ends[whole].append(c)
    result = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(y and y[:-1] == x for y in members)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        result.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, digest))
    return sorted(result, key=str)


def trie(spark, rows):
    return sorted((tuple(r) for r in prefix_trie(spark, spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_forks_equal_a_plain_trie(spark):
    # Invented turns: few different ones, so that many conversations share their beginning.
    rows = [
        (c, t, "user" if t % 2 == 0 else "bot", f"turn {c * t % 3} of{' more' * (c % 2)}", c - c % 20, c % 5)
        for c in range(70) if c != 40 for t in range(c % 7 + 1)
    ]
    assert trie(spark, rows) == expected(rows)


def test_odd_rows(spark):
    # Invented turns with nulls, an empty text, numbers out of order and a base that doesn't exist.
    rows = [
        (20, 1, "user", "b c", None, None), (20, None, None, None, None, None), (20, 0, "user", "", None, None),
        (21, 0, "user", "b c", 20, 9), (65, 3, "bot", "x\ty", 60, 1), (65, 1, None, "x", 60, 1), (66, 1, "", "x", 60, 1),
    ]
    assert trie(spark, rows) == expected(rows)
    assert trie(spark, [(None, 0, "user", "no id", None, 0)]) == []
    repeated = [(7, 0, "user", "a", 7, 2)] * 5
    assert trie(spark, repeated) == expected(repeated)


def test_extra_columns_and_many_equal_conversations(spark):
    rows = [(c, t, "user", f"same {t}", 0, 2) for c in range(0, 300_000, 1000) for t in range(3)]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", depth int, node int")
    assert sorted((tuple(r) for r in prefix_trie(spark, frame).collect()), key=str) == expected(rows)
