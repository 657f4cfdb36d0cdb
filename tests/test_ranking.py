"""Rank statistics on values that crowd together, against plain computations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from trackfold.functions.ranking import auc_exact, log_bucket, nearest_rank_quantiles, score_bucket


def test_crowded_values_spread_over_many_buckets(spark):
    """No bucket of 10,000 values in a narrow range holds more than a few percent of them."""
    even = spark.range(10_000).select((F.col("id") / 10_000).alias("x"))
    narrow = {
        "near 0": score_bucket(0.01 + F.col("x") / 100), "near 1": score_bucket(0.99 + F.col("x") / 1000), "middle": score_bucket(0.6 + F.col("x") / 1000),
        "delays": log_bucket(100 + F.col("x")), "distances": log_bucket(0.01 + F.col("x") / 100),
    }
    for name, bucket in narrow.items():
        assert even.groupBy(bucket.alias("b")).count().agg(F.max("count")).first()[0] < 500, name


def test_buckets_follow_the_order_of_values(spark):
    rng = random.Random(1)
    odd = [-math.inf, -0.3, -0.0, 0.0, 5e-324, 1e-300, 0.5, math.nextafter(0.5, 1), math.nextafter(0.5, 0), math.nextafter(1, 0), 1.0, 1.2, math.inf, math.nan]
    values = odd + [rng.random() for _ in range(2000)] + [2.0 ** -rng.uniform(0, 80) for _ in range(2000)] + [1 - 2.0 ** -rng.uniform(0, 50) for _ in range(2000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", score_bucket("v").alias("a"), log_bucket("v").alias("b")).collect()
    rows.sort(key=lambda r: (math.isnan(r.v), 0 if math.isnan(r.v) else r.v))
    assert [r.a for r in rows] == sorted(r.a for r in rows)
    assert [r.b for r in rows] == sorted(r.b for r in rows)


def test_crowded_scores_and_delays_equal_plain_computations(spark):
    rng = random.Random(2)
    rows = [("a", 0.01 + rng.randrange(300) / 30_000, rng.randrange(2), 100 + rng.random()) for _ in range(800)]
    table = spark.createDataFrame(rows, "g string, score double, label int, delay double")
    pos, neg = ([s for _, s, y, _ in rows if y == k] for k in (1, 0))
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert auc_exact(table, ["g"]).first()["auc"] == pytest.approx(wins / len(pos) / len(neg))
    got = nearest_rank_quantiles(table, ["g"], "delay", {"half": 0.5, "most": 0.9}).first()
    delays = sorted(d for *_, d in rows)
    assert (got["half"], got["most"]) == (delays[399], delays[719])
