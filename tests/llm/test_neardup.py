import random
import re

import numpy as np
import pyarrow as pa
import pytest

from factloom.llm import components, neardup, substrings


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Compare all pairs, then follow the links."""
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def made_texts(seed):
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(n)]
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "a b c d e", "É a b c d", "é a b c d", "x " * 9000]
    for size in (6, 12, 30, 80, 300):
        for _ in range(6):
            first = prose(size)
            texts.append(" ".join(first))
            for _ in range(rng.randint(0, 12)):
                words = list(first)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
                texts.append(" ".join(words[: rng.randint(size - size // 10, size)]))
    rng.shuffle(texts)
    return {3 * k + 5: t for k, t in enumerate(texts)}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    texts = made_texts(seed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as node", "2 as signature")
    rows = neardup.near_duplicates(spark, docs.repartition(7)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts)
    kept = neardup.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in brute_force(texts).items() if v[2]}


def test_odd_tables(spark):
    text = "to be or not to be"
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (9, text), (None, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in neardup.near_duplicates(spark, docs).collect())
    assert rows == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True), (9, 2, False)]
    assert neardup.near_duplicates(spark, docs.limit(0)).count() == 0


def changed(words, places, name):
    return [f"{name}at{k}" if k in places else w for k, w in enumerate(words)]


def test_copies_that_only_their_original_joins(spark):
    rng = random.Random(4)
    first = [f"w{k}" for k in range(200)]
    places = lambda: {40 * j + rng.randint(5, 34) for j in range(5)}  # 0.77 alike the original, 0.6 each other
    rows = [(0, " ".join(first))] + [(k, " ".join(changed(first, places(), f"c{k}"))) for k in range(1, 2501)]
    groups = neardup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("component_id <> 0").count() == 0


def on_one_template(count):
    """Texts 0.7 alike, with more alike pairs among them."""
    template, texts = [f"w{k}" for k in range(300)], {}
    for k in range(count):
        rng = random.Random(k // 2)
        own = changed(template, {50 * j + rng.randint(5, 44) for j in range(5)}, f"p{k // 2}")
        rng = random.Random(1000 + k)
        texts[k] = " ".join(changed(own, {60 * j + rng.randint(5, 54) for j in range(4)}, f"d{k}"))
    return texts


def test_pairs_among_documents_on_one_template(spark):
    texts = on_one_template(200)
    rows = neardup.near_duplicates(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts)


def test_pairs_put_off_are_compared_on_full_sets():
    texts = on_one_template(100)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(texts), "text": list(texts.values())})
    signed = next(neardup._signed(iter([batch])))
    packed = [x.tobytes() for x in neardup.shingle_sets(batch.column("text"))]
    columns = [batch.column("doc_id"), batch.column("doc_id"), signed["n_shingles"], signed["signature"], pa.array(packed), pa.array([7] * 100)]
    rows = pa.RecordBatch.from_arrays(columns, names=["node", "component", "n_shingles", "signature", "shingles", "cell"])
    group = {k: k for k in texts}
    for links in neardup._remaining(iter([rows.slice(0, 30), rows.slice(30)])):
        for a, b in zip(*(c.to_pylist() for c in links.columns)):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    wanted = {k: v[1] for k, v in brute_force(texts).items()}
    assert group == wanted and len(set(wanted.values())) < 100


@pytest.mark.parametrize("part", [20, 200, 2048])
def test_crowded_regions_go_deeper(spark, monkeypatch, part):
    """However deep cells go, nearly all pairs at the limit meet, and texts don't meet more cells as unrelated ones are added."""
    monkeypatch.setattr(neardup, "PART", part)
    rng = np.random.default_rng(5)
    first = rng.integers(0, 8, (6000, neardup.HASHES)).astype(np.uint8)  # few values, so that many share a prefix
    second = np.where(rng.random(first.shape) < 0.75, first, rng.integers(100, 108, first.shape)).astype(np.uint8)
    rows = [(k, 9, x.tobytes()) for k, x in enumerate(np.concatenate([first, second]))]
    cells = neardup._cells(spark.createDataFrame(rows, "node long, n_shingles long, signature binary")).select("node", "cell").toPandas()
    met = cells.merge(cells, on="cell").query("node_x + 6000 == node_y")["node_x"].nunique()
    assert met >= 0.99 * 6000
    assert len(cells) <= 1.6 * neardup.ORDERS * len(rows)


def test_one_row_of_each_group_stays_and_keeps_its_text(spark):
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(60))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (3, text(2) + " more"), (None, text(3)), (None, text(3)), (None, text(4)), (4, text(5)), (4, text(6)), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("text", "1 as node", "doc_id", "2 as c0")
    kept = neardup.drop_near_duplicates(spark, docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    left = substrings.without_repeats(spark, kept).collect()
    wanted = [(1, text(1)), (2, text(2)), (None, text(3)), (None, text(4)), (4, text(5)), (4, text(6)), (5, None)]
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == sorted(wanted, key=str)


def test_components_of_paths_stars_and_rings(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 540)] + [(3, 539)]
    ring = [(700 + k * 7 % 11, 700 + (k * 7 + 7) % 11) for k in range(11)]
    rows = components.components(spark, spark.createDataFrame(path + star + ring + path[:3] + [(900, 900)], "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    assert all(found[k] == 100 for k in range(100, 161)) and all(found[k] == 3 for k in [3, *range(500, 540)])
    assert all(found[a] == 700 for a, _ in ring) and 900 not in found
