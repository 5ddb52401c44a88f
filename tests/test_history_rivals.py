"""First purchases of the past, moves between merchants, recommendations and the sale forecast; small tables are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salelens.plans import  rivals
from salelens.schemas import FEATURE_COLUMNS, USER_INFO, USER_LOG
from salelens.sources import tables
from tests.conftest import assert_same_rows, duck_rows


def log_rows(spark, rows):
    """Log rows from (user, item, category, merchant, day, action)."""
    return spark.createDataFrame([(u, i, c, m, 1, d, a) for u, i, c, m, d, a in rows], USER_LOG)


@pytest.mark.parametrize("query, sql", [
    (rivals.merchant_switching_at, rivals.MERCHANT_SWITCHING_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), duck_rows(base, sql), digits=8)


def test_moves_go_to_the_next_day_of_the_category(spark):
    rows = [(1, 1, 1, 10, "0601", 2), (1, 1, 2, 99, "0602", 2), (1, 1, 1, 10, "0603", 2), (1, 1, 1, 11, "0603", 2), (1, 1, 1, 12, "0701", 2)]
    moves = {(10, 10, 1, 1 / 3), (10, 11, 1, 1 / 3), (10, 12, 1, 1 / 3), (11, 12, 1, 1.0)}
    for log in (rows, rows * 3, rows + [(1, 1, 1, 77, "0602", 0)]):
        assert {tuple(r) for r in rivals.merchant_switching(log_rows(spark, log)).collect()} == moves


def test_forecast_ignores_the_merchants_own_sale(spark):
    rng = random.Random(3)
    rows = []
    for m in range(60):
        size = rng.randint(1, 25)
        rows += [(u, 1, 1, m, "0801", rng.choice([0, 0, 2])) for u in range(size)] + [(u, 1, 1, m, "1111", 2) for u in range(size // 2)]
    rows.append((1, 1, 1, 500, "1111", 2))  # sells on the sale day only
    log = log_rows(spark, rows)
    before = {r.merchant_id: r for r in rivals.forecast_sale_purchases(log).collect()}
    after = {r.merchant_id: r for r in rivals.forecast_sale_purchases(log.unionByName(log_rows(spark, [(1, 1, 1, 7, "1111", 2)] * 900))).collect()}
    assert set(before) == set(range(60)) and after[7].actual == before[7].actual + 900
    assert after[7].forecast == before[7].forecast and any(after[m].forecast != before[m].forecast for m in before)
    actual = np.array([r.actual for r in before.values()])
    error = np.abs([r.forecast - r.actual for r in before.values()]).mean()
    assert error < np.abs(actual - np.median(actual)).mean() / 2 and min(r.forecast for r in before.values()) >= 0


def test_forecast_beats_any_single_number(spark, data_root):
    rows = rivals.forecast_sale_purchases(tables.user_log(spark, f"{data_root}/sf0.1"))
    median = rows.agg(F.median("actual")).first()[0]
    error, constant = rows.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("actual") - median))).first()
    assert error < constant
