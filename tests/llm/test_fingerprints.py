import random
from hashlib import sha256

import numpy as np

from factloom.llm import fingerprints as fp


def letters(seed, n):
    return "".join(random.Random(seed).choices("abcdefghij klmnop é🙂", k=n))


def test_every_document_meets_the_next(spark):
    texts = {k * 7: letters(k, random.Random(k).randint(0, 900)) for k in range(300)} | {5000: None, 6000: "", 7000: letters(1, 200_000), 7001: letters(2, 900), 7002: letters(2, 900)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as follows", "2 as at").repartition(5)
    rows = {r.doc_id: r for r in fp.edit_robustness(spark, docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, other, row = texts[doc_id] or "", texts[after] or "", rows[doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fp.fingerprint(fp.sketch(text)), fp.fingerprint(fp.sketch(edited)))
        assert 0 <= row.near_next <= 1 and (row.near_edited > row.near_next or text == other or len(text) < 60 or row.near_next == 1)
    assert rows[7002].near_next == 1


def test_estimates_are_close_for_unequal_texts():
    long = letters(3, 400_000)
    part = long[100_000:120_000]
    near, in_long, in_part = fp.compare(fp.sketch(long), fp.sketch(part))
    assert in_part > 0.99 and abs(in_long - 0.05) < 0.02 and abs(near - 0.05) < 0.02


def test_merged_sketches_are_those_of_both_texts():
    a, b = letters(5, 50_000), letters(6, 3000)
    hashes = np.union1d(fp.sketch(a), fp.sketch(b))
    assert (fp.merge(fp.sketch(a), fp.sketch(b)) == hashes).all()
    assert len(fp.merge(fp.sketch(""), fp.sketch(""))) == 0


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fp.edit_robustness(spark, empty).count() == 0
    one = fp.edit_robustness(spark, spark.createDataFrame([(3, "abc" * 40)], empty.schema)).collect()
    assert len(one) == 1 and one[0].near_next == 1
    same = spark.createDataFrame([(3, "a"), (3, "a"), (3, None), (None, "b"), (4, "c")], empty.schema)
    assert fp.edit_robustness(spark, same).count() == 5
