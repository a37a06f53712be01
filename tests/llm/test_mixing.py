import math

from pyspark.sql import functions as F

from encore.llm import mixing


def test_counts_follow_the_poisson_distribution(spark):
    rate = 1.7
    rows = spark.range(40_000).select(mixing.poisson_count(mixing.poisson_table(F.lit(rate)), (F.col("id") + 0.5) / 40_000).alias("n"))
    got = {r["n"]: r["count"] for r in rows.groupBy("n").count().collect()}
    for n in range(8):
        assert abs(got[n] - 40_000 * math.exp(-rate) * rate**n / math.factorial(n)) <= 1.01


def test_target_weights_are_met(documents):
    docs = documents([(i, "word " * 10, "en", "big" if i % 4 else "small") for i in range(8000)])
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small": 1})
    assert mixed.columns == docs.columns
    got = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(got["big"] - 4000) < 250 and abs(got["small"] - 4000) < 250
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), weights={"big": 1, "small": 1}).collect())


def test_order_is_shuffled(documents):
    ids = [r["doc_id"] for r in mixing.mix_sources(documents([(i, "same") for i in range(2000)])).collect()]
    rises = sum(a < b for a, b in zip(ids, ids[1:], strict=False))
    assert 0.4 < rises / len(ids) < 0.6


def test_odd_rows(documents):
    docs = documents([(1, None, "en", None), (2, "", "en", "s"), (None, "x", "en", "s"), (3, "y" * 100_000, "en", "long")])
    assert set(mixing.mix_sources(docs).columns) == set(docs.columns)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, weights={"absent": 1.0}).where("source is not null").count() == 0


def test_small_sources_reach_large_targets(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'some text' AS text", "if(id % 100 = 0, 'rare', 'web') AS source")
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs, weights={"rare": 1.0, "web": 1.0}).groupBy("source").count().collect()}
    assert abs(counts["rare"] - 10_000) < 400 and abs(counts["web"] - 10_000) < 400  # means of 50 and 0.505
    repeats = mixing.mix_sources(docs.where("source = 'rare'")).groupBy("doc_id").count()
    assert repeats.count() < 200 and repeats.agg({"count": "max"}).first()[0] < 10


def test_counts_equal_inverted_distribution(spark):
    def inverted(mean, u):
        term = total = math.exp(-mean)
        k = 0
        while total <= u:
            k += 1
            term *= mean / k
            total += term
        return k

    rows = [(mean, u / 997) for mean in (0.0, 0.3, 1.0, 7.9) for u in range(1, 997, 31)]
    found = spark.createDataFrame(rows, "mean double, u double").select("mean", "u", mixing.poisson_count(mixing.poisson_table(F.col("mean")), F.col("u")).alias("k")).collect()
    assert [r["k"] for r in found] == [inverted(*x) for x in rows]
