import re

from factloom.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window):
    """Compare every window with every place."""
    rows = {}
    for doc_id, text in docs:
        words, hit, ids = fold(text), set(), set()
        for item_id, item in items:
            item = fold(item)
            n = min(window, len(item))
            for i in range(len(item) - n + 1) if n else []:
                for k in range(len(words) - n + 1):
                    if words[k : k + n] == item[i : i + n]:
                        hit |= set(range(k, k + n))
                        ids.add(str(item_id))
        rows[doc_id] = (len(words), sorted(hit), sorted(ids))
    return rows


ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog."), (2, "Über Größe"), (3, "one"), (4, None), (5, "..."),
    (6, "a a a a"), (7, "quick brown fox jumps"), (7, "quick brown fox jumps"), (10, "lazy dog and 42 more words"),
]
DOCS = [
    (1, "A QUICK brown-fox jumps, over the lazy dog and 42 more"), (2, "über größe"), (3, None), (4, ""),
    (5, "a a a a a b a a a"), (6, "One"), (7, "the quick brown"), (8, "fox jumps over the lazy"), (9, "x " * 3000 + "jumps over the lazy dog"),
    (9, "quick brown fox jumps over"), (11, "the quick"), (12, "brown fox jumps"),
]


def check(spark, block_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    docs = docs.selectExpr("doc_id", "text", "'x' as items", "1 as n_words").coalesce(1)
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), 4, block_bytes)
    rows = found.collect()
    assert len(rows) == len(DOCS)
    for doc, row in zip(DOCS, rows):
        hits = [k for a, b in row.hits for k in range(a, b)]
        assert {row.doc_id: (row.n_words, hits, row["items"])} == expected([doc], ITEMS, 4)
        assert row.longest_match <= len(hits) and (row.match_start >= 0) == bool(hits)


def test_matches_equal_brute_force(spark):
    check(spark, 1 << 20)


def test_items_in_many_blocks_give_the_same(spark):
    check(spark, 40)


def test_longest_match_is_located(spark):
    docs = spark.createDataFrame([(1, "see the quick brown fox jumps over it")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    row = decontaminate.benchmark_matches(docs, items, 4).first()
    assert (row.longest_match, row.match_start) == (6, 1)


def test_only_contaminated_documents_go(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "doc_id as hits")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, items, 4)
    assert kept.columns == docs.columns
    clean = [d for d in DOCS if not expected([d], ITEMS, 4)[d[0]][1]]
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted((i, t or "") for i, t in clean)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k}_id long, text string") for k in ("doc", "item"))
    assert decontaminate.benchmark_matches(docs, items).count() == 0
    some = spark.createDataFrame(DOCS, docs.schema)
    assert decontaminate.benchmark_matches(some, items).where("size(hits) > 0").count() == 0
    assert decontaminate.drop_contaminated(some, items).count() == len(DOCS)
