"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salelens import schemas
from salelens.operators.sketches import heavy_hitters
from salelens.plans import estimates
from salelens.sources import tables


@pytest.fixture(scope="module")
def big_log(spark, data_root):
    return tables.user_log(spark, f"{data_root}/sf0.1")


def test_daily_distinct_users(spark, big_log):
    est = {r.time_stamp: r.est_users for r in estimates.approx_daily_distinct_users(big_log).collect()}
    exact = {r.time_stamp: r.n for r in big_log.groupBy("time_stamp").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n >= 1000:
            assert abs(est[day] - n) <= 0.06 * n


def test_distinct_buyers_per_merchant(spark, big_log):
    est = {r.merchant_id: r.est_buyers for r in estimates.approx_distinct_buyers_per_merchant(big_log).collect()}
    exact = {r.m: r.n for r in big_log.where("time_stamp = '1111' AND action_type = 2")
             .groupBy(F.col("seller_id").alias("m")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[m] - n) <= math.ceil(0.05 * n) for m, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_repeated_rows_do_not_change_estimates(spark, sf001):
    log = tables.user_log(spark, sf001)
    once = {r.time_stamp: r.est_users for r in estimates.approx_daily_distinct_users(log).collect()}
    twice = {r.time_stamp: r.est_users for r in estimates.approx_daily_distinct_users(log.unionAll(log)).collect()}
    assert once == twice


def test_pair_log_quantiles(spark, sf001):
    log = tables.user_log(spark, sf001)
    got = {r.merchant_id: (r.p50, r.p90) for r in estimates.approx_pair_log_quantiles(log).collect()}
    pairs = log.groupBy("user_id", "seller_id").count().groupBy("seller_id").agg(
        F.sort_array(F.collect_list("count")).alias("cs")).collect()
    for r in pairs:
        cs = r.cs
        n = len(cs)
        p50, p90 = got[r.seller_id]
        assert cs[0] <= p50 <= p90 <= cs[-1]
        tol = max(1, 0.01 * n)
        for value, q in ((p50, 0.5), (p90, 0.9)):
            ranks = [i + 1 for i, c in enumerate(cs) if c == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= tol + 1


def test_heavy_hitters_against_exact(spark, big_log):
    eng = big_log.where("time_stamp = '1111' AND action_type IN (1, 2, 3)")
    n_all = eng.count()
    exact = {r.item_id: r.n for r in eng.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.item_id: r.est_n for r in estimates.approx_top_items(big_log).collect()}
    assert len(got) <= 100
    for item, n in exact.items():
        if n > 0.01 * n_all:
            assert item in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n_all
        assert exact[item] >= 0.005 * n_all


def test_heavy_hitters_with_tiny_summaries(spark):
    # A skewed column: key 1 holds a third of the rows, the rest are spread thin.
    rows = [(1,)] * 3000 + [(i % 2000 + 2,) for i in range(6000)]
    df = spark.createDataFrame(rows, "item_id long").repartition(4)
    got = {r.item_id: r.est_n for r in heavy_hitters(df, "item_id", top=10, min_share=0.1, k=50).collect()}
    assert list(got) == [1] and abs(got[1] - 3000) <= 9000 / 51


def test_log_schema_is_used(spark, sf001):
    assert tables.user_log(spark, sf001).schema == schemas.USER_LOG
