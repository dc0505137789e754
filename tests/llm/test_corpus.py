import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_raw_documents_to_sequences(spark, sf0001, scratch):
    """Odd rows go through all stages: copies leave one row, benchmark texts go, clean texts stay whole."""
    rng = random.Random(2)
    words = "garden river window bread morning letter table winter music paper train bridge orange summer island".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))  # made up for the test
    clean, other = prose(80), prose(90)
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    item = benchmark.orderBy(F.length("text").desc()).first().text
    rows = [(90001, clean), (90001, clean), (90002, clean + " again"), (90003, other), (90004, None), (90005, ""), (90006, f"{prose(30)} {item} {prose(30)}")]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    documents.unionByName(odd, allowMissingColumns=True).write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens")).collect()
    packed = {r.doc_id: r.packed for r in pieces}
    assert all(r.packed == r.tokens for r in pieces)
    assert {90001, 90003, 90004, 90005} <= packed.keys() and not {90002, 90006} & packed.keys()
    assert packed[90001] > 80 and packed[90003] > 90 and packed[90004] == packed[90005] == 1
