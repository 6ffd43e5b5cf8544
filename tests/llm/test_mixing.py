import math

import pytest
from pyspark.sql import functions as F

from koinonia.llm import mixing


def test_steps_are_the_poisson_distribution(spark):
    means = [0.01, 0.5, 1.0, 7.3, 900.0]
    rows = spark.createDataFrame([(m,) for m in means], "mean double").select("mean", mixing.poisson_steps(F.col("mean")).alias("steps")).collect()
    for r in rows:
        total = 0.0
        for k, step in enumerate(r["steps"]):
            total += math.exp(k * math.log(r["mean"]) - r["mean"] - math.lgamma(k + 1))
            assert abs(step - total) < 1e-9
        assert abs(total - 1) < 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 20).alias("text"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    mixed = mixing.mix(docs, ["doc_id"], weights={"hot": 1, "s0": 1, "s1": 4}).cache()
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    before = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    named = sum(before[s] for s in ("hot", "s0", "s1"))
    for source, share in {"hot": named / 6, "s0": named / 6, "s1": named * 4 / 6, "s2": before["s2"], "s3": before["s3"]}.items():
        assert abs(shares[source] - share) < 5 * math.sqrt(share)
    again = mixing.mix(docs.repartition(5), ["doc_id"], weights={"hot": 1, "s0": 1, "s1": 4})
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_a_tiny_source_with_a_large_weight(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 20).alias("text"), F.when(F.col("id") < 4, "tiny").otherwise("large").alias("source"))
    counts = [r["count"] for r in mixing.mix(docs, ["doc_id"], weights={"tiny": 1, "large": 1}).where("source = 'tiny'").groupBy("doc_id").count().collect()]
    assert len(counts) == 4 and all(abs(count - 500) < 6 * math.sqrt(500) for count in counts)


def test_copies_are_spread(spark, documents):
    docs = documents([(i, "text", "small") for i in range(50)] + [(i, "text" * 50, "large") for i in range(100, 1100)])
    ids = [r["doc_id"] for r in mixing.mix(docs, ["doc_id"], smoothing=0.0).collect()]
    assert sum(i < 50 for i in ids) > 500
    neighbours = sum(a == b for a, b in zip(ids, ids[1:]))
    assert neighbours < len(ids) / 10


def test_odd_rows(spark, documents):
    docs = documents([(1, None, None), (2, "", "s"), (3, "abc", "s"), (3, "abc", "s"), (None, "x", "t")]).withColumn("rate", F.lit("mine"))
    mixed = mixing.mix(docs.withColumn("mixed_copy", F.lit("mine")), ["doc_id"], weights={"s": 1.0}, copy="copy")
    assert mixed.columns == [*docs.columns, "mixed_copy", "copy"]
    assert mixed.where("mixed_copy != 'mine'").count() == 0
    own = docs.withColumn("copy", F.lit("mine"))
    assert mixing.mix(own, ["doc_id"], weights={"s": 1.0}).where("copy = 'mine'").count() == mixed.count()
    with pytest.raises(ValueError):
        mixing.mix(own, ["doc_id"], copy="copy")
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts.get(3, 0) % 2 == 0
    assert mixing.mix(docs.limit(0), ["doc_id"]).count() == 0
