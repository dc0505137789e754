import random
import re
from collections import Counter
from hashlib import sha256

from factloom.llm import substrings


def brute_force(texts):
    """Count every passage of the whole collection."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    n = substrings.PASSAGE
    seen = Counter(tuple(own[k : k + n]) for own in words for k in range(len(own) - n + 1))
    for own in words:
        gone = {j for k in range(len(own) - n + 1) if seen[tuple(own[k : k + n])] > 1 for j in range(k, k + n)}
        yield own, gone


def made_texts():
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choice(["Über", "a", "b", "word", "x" * 300, "日本", "c\x00"]) + str(rng.randint(0, 999)) for _ in range(n))
    shared = [prose(n) for n in (34, 35, 36, 50, 120)]
    texts = [None, "", " \n ", "one", "same " * 34, "Same " * 36, prose(20_000)]
    for k in range(120):
        texts.append("\n".join(x for _ in range(3) for x in (prose(rng.randint(0, 60)), rng.choice([*shared, ""]))))
    return texts + texts[10:14] + [shared[1], shared[0]]


def test_removed_words_equal_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as doc", "2 as places")
    rows = {r.doc_id: r for r in substrings.removal_digest(spark, docs.repartition(6)).collect()}
    assert len(rows) == len(texts)
    for k, (words, gone) in enumerate(brute_force(texts)):
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (rows[k].n_words, rows[k].n_removed, rows[k].kept_sha256) == (len(words), len(gone), sha256(kept.encode()).hexdigest())


def test_texts_without_their_repeats(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("text", "doc_id", "1 as doc", "'y' as places")
    result = substrings.without_repeats(spark, docs)
    assert result.columns == docs.columns
    rows = {r.doc_id: r.text for r in result.collect()}
    for k, (words, gone) in enumerate(brute_force(texts)):
        if gone:
            assert rows[k].split() == [w for j, w in enumerate(words) if j not in gone]
        else:
            assert rows[k] == texts[k]


def test_equal_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (None, text + " x"), (2, " ".join(map(str, range(50, 90))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_removed for r in substrings.removal_digest(spark, docs).collect()) == [0, 40, 40, 40]
    assert substrings.removal_digest(spark, docs.limit(0)).count() == 0


def test_cover_has_every_difference():
    cover, period = substrings.COVER, substrings.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
