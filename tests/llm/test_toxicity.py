import os

import numpy as np
import pyarrow as pa

from factloom.llm import toxicity
from factloom.llm.common import read


def made_texts(n, seed):
    """Made-up sentences for the test; every other one holds an insult."""
    rng = np.random.default_rng(seed)
    plain = ["".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(60)]
    texts, labels = [rng.choice(plain, rng.integers(1, 25)).astype(object) for _ in range(n)], np.arange(n) % 2
    for k in np.flatnonzero(labels):
        texts[k][-1] = ["nincompoop", "blockhead"][k // 2 % 2]
    return [" ".join(words) for words in texts], labels


def test_insults_are_found_with_letters_put_in_or_left_out():
    model = toxicity.learn_from(*made_texts(400, 1))
    texts, labels = made_texts(100, 1)
    assert ((model.score(pa.array(texts)) >= 0.5) == labels).all()
    for other in ("n.i.n.c.o.m.p.o.o.p", "nincxompoop", "NINCOMPOOP", "nincompop", "nnincompoop"):
        hidden = [t.replace("nincompoop", other) for t in texts if "nincompoop" in t]
        assert (model.score(pa.array(hidden)) >= 0.5).mean() > 0.9


def test_a_score_does_not_depend_on_the_other_texts():
    model = toxicity.learn_from(*made_texts(200, 2))
    texts = ["nincompoop", "", None, "a", "nincom", "poop", "word " * 20_000, "日本語 é"]
    together = model.score(pa.array(texts))
    alone = np.concatenate([model.score(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone, atol=1e-4)


def test_held_out_documents_are_scored_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = toxicity.document_toxicity(spark, folder).join(read(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    found, toxic = rows.predicted == 1, rows.toxic == 1
    assert (found & toxic).sum() > 0.8 * toxic.sum() and (found & ~toxic).sum() < 0.03 * (~toxic).sum()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x")], "doc_id long, text string").selectExpr("*", "1 as label", "'s' as score")
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert toxicity.score_toxicity(docs, model).count() == 4 and toxicity.score_toxicity(docs.limit(0), model).count() == 0
    kept = toxicity.drop_toxic(docs, toxicity.learn_from(*made_texts(100, 3)))
    assert kept.columns == docs.columns and kept.count() == 4
