import os

import numpy as np
import pytest

from factloom.llm import quality
from factloom.llm.common import read


def test_trees_learn_a_rule_and_flat_arrays_agree_with_single_rows():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 4)).round(1)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(int)
    trees = quality.BoostedTrees().fit(rows[:2000], labels[:2000])
    score = trees.score(rows[2000:])
    assert ((score > 0.5) == labels[2000:]).mean() > 0.97
    for row, wanted in zip(rows[2000:2020], score):
        total = trees.start
        for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        assert abs(1 / (1 + np.exp(-total)) - wanted) < 1e-9


def test_labels_that_teach_nothing():
    for labels in ([], [1, 1, 1], [0]):
        score = quality.BoostedTrees().fit(np.zeros((len(labels), 2)), np.array(labels)).score(np.zeros((2, 2)))
        assert score[0] == score[1] and 0 < score[0] < 1


def test_held_out_documents_are_scored_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = quality.document_quality(spark, folder).join(read(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows.quality).mean() > 0.97


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "\n"), (None, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    trees = quality.learn_quality(docs, labels)
    rows = quality.score_quality(docs.selectExpr("*", "'?' as score", "0 as held_out"), trees).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1
    assert quality.score_quality(docs.limit(0), trees).count() == 0


@pytest.mark.parametrize("text, share", [("AB cd", 0.4), ("", 0.0)])
def test_statistics_count_capitals(text, share):
    import pyarrow as pa

    assert quality.statistics(pa.array([text, "x"]))[0, 8] == share
