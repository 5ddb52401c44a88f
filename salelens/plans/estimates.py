"""Approximate reports with bounded memory per group or per task.

These answer the same questions as exact counts at a fraction of the state:
a HyperLogLog++ register array per day or merchant instead of a set of user ids, a quantile
summary per merchant instead of all pair counts, and k counters per task
instead of one counter per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.operators.filters import filter_action, filter_engagement
from salelens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from salelens.schemas import PURCHASE, SALE_DAY
from salelens.sources import tables


def approx_daily_distinct_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active users per day (under 1% relative standard error at the default)."""
    return approx_distinct(log, ["time_stamp"], "user_id", "est_users", rsd)


def approx_distinct_buyers_per_merchant(log: DataFrame, day: str = SALE_DAY, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct ``day`` buyers per merchant, with a fixed register array of about 3 KB each."""
    buyers = filter_action(log, PURCHASE, day).select(F.col("seller_id").alias("merchant_id"), "user_id")
    return approx_distinct(buyers, ["merchant_id"], "user_id", "est_buyers", rsd)


def approx_pair_log_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per merchant, approximate median and 90th percentile of its pairs' log row counts."""
    pairs = log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(F.count(F.lit(1)).alias("c"))
    return approx_quantiles(pairs, ["merchant_id"], "c", [0.5, 0.9], ["p50", "p90"], accuracy)


def approx_top_items(log: DataFrame, day: str = SALE_DAY, top: int = 100, k: int = 10000) -> DataFrame:
    """Heavy-hitter items of ``day``'s engagement rows in one pass with k counters per task."""
    return heavy_hitters(filter_engagement(log, day), "item_id", top=top, k=k)


def approx_daily_distinct_users_at(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_distinct_users(tables.user_log(spark, base))


def approx_distinct_buyers_per_merchant_at(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_buyers_per_merchant(tables.user_log(spark, base))


def approx_pair_log_quantiles_at(spark: SparkSession, base: str) -> DataFrame:
    return approx_pair_log_quantiles(tables.user_log(spark, base))


def approx_top_items_at(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_items(tables.user_log(spark, base))
