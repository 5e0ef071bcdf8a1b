"""Sharding, mixing, top-k search and the pipeline on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from cairn.llm import mixing, nearest, sharding


def test_growing_by_a_shard_moves_rows_only_into_it(spark):
    ids = spark.range(3000).withColumn("key", F.when(F.col("id") > 0, F.col("id")))
    shards = {n: [r[0] for r in ids.orderBy("id").select(sharding.jump_shard(F.col("key"), n)).collect()] for n in (1, 7, 8)}
    assert set(shards[1]) == {0} and set(shards[7]) == set(range(7))
    moved = [b for a, b in zip(shards[7], shards[8]) if a != b]
    assert set(moved) == {7} and 250 < len(moved) < 500


def test_slots_have_no_gaps_even_among_equal_rows(spark):
    rows = spark.range(500).select((F.col("id") % 3).cast("int").alias("shard"), (F.col("id") % 5 == 0).alias("x"), F.lit(None).cast("long").alias("y"))
    slots = sharding.with_slots(rows, "shard", buckets=4).collect()
    for shard in range(3):
        own = sorted(r["slot"] for r in slots if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_source_targets_follow_weights_up_to_the_cap(spark):
    sizes = {None: 10, "a": 1000, "b": 50, "c": 400, "d": 0}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"), "source", "size").collect()
    weights, left, capped = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, sum(sizes.values()), {}
    while True:
        share = left / sum(w for s, w in weights.items() if s not in capped)
        over = [s for s, w in weights.items() if s not in capped and share * w > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            capped[s] = 3 * sizes[s]
            left -= 3 * sizes[s]
    for r in rows:
        assert abs(r["target"] - capped.get(r["source"], share * weights[r["source"]])) < 1e-6


def test_mix_comes_near_targets_and_agrees_with_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "ab"[i % 4 == 0]) for i in range(800)] + [(900, None, None), (901, "", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.copies_in_mix(documents.repartition(n)).orderBy("doc_id").collect() for n in (2, 5))
    assert first == again and len(first) == len(rows) and all(0 <= r["copies"] <= 3 for r in first)
    taken, targets = {}, {}
    for r in first:
        taken[r["source_size"]] = taken.get(r["source_size"], 0) + r["size"] * r["copies"]
        targets[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t + 1 for s, t in targets.items())


def test_preferences_change_the_odds(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(10).cast("long").alias("size"), (F.col("id") % 2).alias("liked"))
    targets = spark.createDataFrame([("a", 20_000, 8_000.0)], "source string, size long, target double")
    mixed = mixing.take_to_targets(rows, "source", "size", [F.col("doc_id")], targets, preference=F.col("liked") + 1)
    n = {r["liked"]: r["n"] for r in mixed.groupBy("liked").agg(F.sum("copies").alias("n")).collect()}
    assert sum(n.values()) == 800 and 1.6 < n[1] / n[0] < 2.6


def test_top_k_equals_all_inner_products(spark):
    draw = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in draw.normal(size=(300, 8))]
    vectors[10:40] = [vectors[0]] * 30
    bad = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (350, [1.0, 2.0])]
    rows = spark.createDataFrame([*enumerate(vectors), *bad], "vec_id long, embedding array<double>")
    found = nearest.top_k(nearest.usable_vectors(rows, "vec_id", "embedding", 256.0), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array(vectors)).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, scores[i]) for i in order]
    assert not [r for r in found if r["query_id"] >= 300]


def test_stages_keep_columns_that_share_their_names(spark, sf0001):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"copies": F.lit(7), "_row": F.lit("r"), "toxicity": F.lit(None).cast("int")})
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == documents.columns, name
    assert docs.select("copies", "_row").distinct().collect() == [(7, "r")]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).where("not exact").count() == 0
