"""Where a merchant's buyers go next, and how much it may sell on the sale day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelens.operators.aggregates import action_count_exprs
from salelens.operators.filters import filter_action
from salelens.plans.features import ACTION_FEATURES
from salelens.schemas import PURCHASE, SALE_DAY
from salelens.session import materialize
from salelens.sources import tables

# --------------------------------------------------------------------------
# Switching
# --------------------------------------------------------------------------


def merchant_switching(log: DataFrame) -> DataFrame:
    """Moves of buyers between merchants from one purchase day in a category to their next one in it.

    Every merchant of the one day is combined with every merchant of the next;
    staying is a move to the same merchant.  ``share`` is the part of a
    merchant's moves that goes to the other.  Repeated rows are dropped first,
    and only the days of a user and category are put in order, not its rows.
    """
    visit = ["user_id", "cat_id", "time_stamp"]
    bought = materialize(filter_action(log, PURCHASE).select(*visit, "seller_id").distinct(), "bought-by-day")
    in_order = Window.partitionBy("user_id", "cat_id").orderBy("time_stamp")
    days = bought.select(*visit).distinct().withColumn("next_day", F.lead("time_stamp").over(in_order)).where("next_day IS NOT NULL")
    left = bought.join(days, visit).select("user_id", "cat_id", F.col("next_day").alias("time_stamp"), F.col("seller_id").alias("from_merchant_id"))
    moves = left.join(bought.withColumnRenamed("seller_id", "to_merchant_id"), visit)
    counted = moves.groupBy("from_merchant_id", "to_merchant_id").agg(F.count(F.lit(1)).alias("n_moves"))
    return counted.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_merchant_id")))


def merchant_switching_at(spark: SparkSession, base: str) -> DataFrame:
    return merchant_switching(tables.user_log(spark, base))


MERCHANT_SWITCHING_SQL = """
WITH b AS (SELECT DISTINCT user_id, cat_id, time_stamp AS d, seller_id AS m FROM user_log WHERE action_type = 2),
n AS (SELECT x.user_id, x.cat_id, x.d, min(y.d) AS next FROM b x JOIN b y ON x.user_id = y.user_id AND x.cat_id = y.cat_id AND y.d > x.d GROUP BY ALL),
c AS (SELECT x.m AS f, y.m AS t, count(*) AS n FROM n JOIN b x USING (user_id, cat_id, d)
      JOIN b y ON y.user_id = n.user_id AND y.cat_id = n.cat_id AND y.d = n.next GROUP BY ALL)
SELECT f AS from_merchant_id, t AS to_merchant_id, n AS n_moves, n / sum(n) OVER (PARTITION BY f) AS share FROM c
"""

# --------------------------------------------------------------------------
# Sale-day forecast
# --------------------------------------------------------------------------

# Logarithms are summed as whole thousandths: such sums don't depend on the order of rows.
_UNITS = 1000


def _log_units(count: Column) -> Column:
    return F.round(F.log1p(count) * _UNITS).cast("long")


def forecast_sale_purchases(log: DataFrame, sale_day: str = SALE_DAY, folds: int = 10, seed: int = 0) -> DataFrame:
    """Each merchant's expected sale-day purchases beside the ``actual`` ones.

    A linear model on a logarithmic scale learns from the rows per action
    before the sale day.  Merchants are dealt into folds, and each is forecast
    by a model of the other folds, so its own sale never enters its forecast.
    One aggregation gives every fold's sums of products; the driver only solves
    one small system per fold.  Errors are even on the logarithmic scale, so a
    forecast is nearer to the median to be expected than to the mean.
    """
    earlier = F.col("time_stamp") < sale_day
    sold = (F.col("time_stamp") == sale_day) & (F.col("action_type") == PURCHASE)
    before = log.where(earlier).groupBy("seller_id").agg(*action_count_exprs())
    on_day = log.where(sold).groupBy("seller_id").agg(F.count(F.lit(1)).alias("actual"))
    terms = [F.lit(_UNITS).cast("long"), *[_log_units(F.col(c)) for c in ACTION_FEATURES]]
    merchants = materialize(before.join(on_day, "seller_id", "left").fillna(0, ["actual"]).select(
        F.col("seller_id").alias("merchant_id"), "actual", F.pmod(F.xxhash64("seller_id", F.lit(seed)), F.lit(folds)).cast("int").alias("fold"),
        *[t.alias(f"x{i}") for i, t in enumerate(terms)], _log_units(F.col("actual")).alias("y")), "merchant-counts")
    names = [f"x{i}" for i in range(len(terms))]
    products = [F.sum(F.col(a) * F.col(b)) for a in names for b in [*names, "y"]]
    sums = np.zeros((folds, len(names), len(names) + 1))
    for fold, *values in merchants.groupBy("fold").agg(*products).collect():  # one row per fold
        sums[fold] = np.reshape(values, sums.shape[1:]) / _UNITS ** 2
    weights = []
    for fold in range(folds):
        others = sums[np.arange(folds) != fold].sum(0)
        # The small ridge keeps the system solvable when a count is the same for everybody.
        weights.append(np.linalg.solve(others[:, :-1] + 1e-3 * np.eye(len(names)), others[:, -1]))
    own = F.get(F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in weights]), F.col("fold"))
    scaled = sum((F.get(own, F.lit(i)) * F.col(x) / _UNITS for i, x in enumerate(names)), F.lit(0.0))
    return merchants.select("merchant_id", F.expm1(F.greatest(scaled, F.lit(0.0))).alias("forecast"), "actual")


def forecast_sale_purchases_at(spark: SparkSession, base: str) -> DataFrame:
    return forecast_sale_purchases(tables.user_log(spark, base))
