"""Rankings and demographics against their DuckDB SQL and the hand-made golden tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salelens import schemas
from salelens.plans import reports
from tests.conftest import assert_same_rows, duck_rows

SQL_CASES = [
    (reports.top_items_at, reports.TOP_ITEMS_SQL),
    (reports.top_merchants_young_at, reports.TOP_MERCHANTS_YOUNG_SQL),
    (reports.top_merchants_young_strict_at, reports.TOP_MERCHANTS_YOUNG_STRICT_SQL),
    (reports.top_brands_at, reports.TOP_BRANDS_SQL),
    (reports.top_items_per_category_at, reports.TOP_ITEMS_PER_CATEGORY_SQL),
    (reports.top_items_by_action_at, reports.TOP_ITEMS_BY_ACTION_SQL),
    (reports.merchant_daily_rank_at, reports.MERCHANT_DAILY_RANK_SQL),
    (reports.buyer_gender_share_at, reports.BUYER_GENDER_SHARE_SQL),
    (reports.buyer_age_share_at, reports.BUYER_AGE_SHARE_SQL),
    (reports.buyer_demographics_at, reports.BUYER_DEMOGRAPHICS_SQL),
    (reports.buyer_demographics_sql_at, reports.BUYER_DEMOGRAPHICS_SQL),
    (reports.demographics_by_merchant_at, reports.DEMOGRAPHICS_BY_MERCHANT_SQL),
    (reports.young_engagement_share_by_merchant_at, reports.YOUNG_ENGAGEMENT_SHARE_SQL),
    (reports.category_purchase_share_at, reports.CATEGORY_PURCHASE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


# Hand-made golden tables: each row exercises one null or tie rule.
GOLDEN_LOG = [
    (1, 10, 1, 100, 7, "0511", 0), (1, 10, 1, 100, 7, "1111", 0), (1, 10, 1, 100, 7, "1111", 2),
    (1, 10, 1, 100, 7, "1111", 2), (1, 11, 2, 100, None, "1111", 3), (1, 12, 2, 100, 7, "1110", 1),
    (2, 10, 1, 100, 7, "1111", 1), (2, 20, 3, 200, 8, "1111", 2), (3, 20, 3, 200, 8, "1111", 2),
    (3, 40, 5, 400, 6, "1110", 2), (4, 20, 3, 200, 8, "1111", 2), (5, 30, 4, 300, 9, "1111", 2),
    (6, 30, 4, 300, 9, "1111", 2), (7, 11, 2, 100, 7, "1111", 2), (8, 40, 5, 400, None, "1111", 2),
    (9, 30, 4, 300, 9, "1111", 3), (10, 12, 2, 100, 7, "1111", 2), (11, 10, 1, 100, 7, "1111", 0),
]
GOLDEN_INFO = [
    (1, 2, 0), (2, 3, 1), (3, 5, 0), (4, 0, 1), (5, None, 1), (6, 6, None), (7, 1, 2), (8, 8, 1),
    (10, 2, 0), (11, 4, 1),
]


@pytest.fixture(scope="module")
def golden(spark):
    log = spark.createDataFrame(GOLDEN_LOG, schemas.USER_LOG)
    info = spark.createDataFrame(GOLDEN_INFO, schemas.USER_INFO)
    return log, info


def test_golden_top_items(golden):
    log, _ = golden
    rows = [tuple(r) for r in reports.top_items(log).orderBy("rank").collect()]
    assert rows == [(1, 10, 3), (2, 20, 3), (3, 30, 3), (4, 11, 2), (5, 12, 1), (6, 40, 1)]


def test_golden_top_merchants_young(golden):
    log, info = golden
    default = [tuple(r) for r in reports.top_merchants_young(log, info).orderBy("rank").collect()]
    assert default == [(1, 100, 6), (2, 300, 3), (3, 200, 1)]
    strict = [tuple(r) for r in reports.top_merchants_young(log, info, strict=True).orderBy("rank").collect()]
    assert [(m, n) for _, m, n in strict] == [(100, 6), (200, 1)]


def test_golden_demographics(golden):
    log, info = golden
    rows = {(r.dimension, r.bucket): (r.n, round(r.ratio, 9)) for r in reports.buyer_demographics(log, info).collect()}
    assert rows == {
        ("gender", 0): (3, 0.6), ("gender", 1): (2, 0.4),
        ("age_range", 2): (2, 0.4), ("age_range", 3): (1, 0.2), ("age_range", 5): (1, 0.2), ("age_range", 8): (1, 0.2),
    }
    lines = [r.line for r in reports.demographics_report_lines(reports.buyer_demographics(log, info))
             .orderBy("section", "bucket").collect()]
    assert lines[0] == "性别:0,比例:0.6" and lines[2] == "年龄段:2,比例:0.4"


def test_top_k_is_prefix_of_top_k_plus_one(spark, sf001):
    from salelens.sources import tables

    log = tables.user_log(spark, sf001)
    small = [tuple(r) for r in reports.top_items(log, k=40).orderBy("rank").collect()]
    large = [tuple(r) for r in reports.top_items(log, k=41).orderBy("rank").collect()]
    assert large[:40] == small


def test_no_rows_without_buyers(golden):
    log, info = golden
    assert reports.buyer_demographics(log.where(F.col("action_type") != 2), info).count() == 0


def test_top_items_plan_uses_take_ordered(spark, sf001):
    from salelens.sources import tables

    plan = reports.top_items(tables.user_log(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_young_merchants_same_on_both_join_paths(spark, sf001):
    from salelens.operators import joins
    from salelens.sources import tables

    log, info = tables.user_log(spark, sf001), tables.user_info(spark, sf001)
    small = {tuple(r) for r in reports.top_merchants_young(log, info).collect()}
    # A bound of 0 takes the shuffle path: checkpointed per-pair sums, then a sort-merge anti join.
    big = {tuple(r) for r in joins.filter_by_key_set(
        reports._engagement_per_user_merchant(log, "1111"),
        info.where("gender IS NOT NULL AND age_range IS NOT NULL AND age_range NOT IN (1, 2, 3)"),
        ["user_id"], keep=False, max_broadcast_rows=0).collect()}
    per_merchant = {}
    for _, seller, n in big:
        per_merchant[seller] = per_merchant.get(seller, 0) + n
    top = sorted(per_merchant.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert {(i + 1, m, n) for i, (m, n) in enumerate(top)} == small


def test_shares_sum_to_one_per_dimension(spark, odd):
    rows = reports.buyer_demographics_at(spark, odd).collect()
    for dim in ("gender", "age_range"):
        assert abs(sum(r.ratio for r in rows if r.dimension == dim) - 1.0) < 1e-9
    n = {dim: sum(r.n for r in rows if r.dimension == dim) for dim in ("gender", "age_range")}
    assert n["gender"] == n["age_range"]


def test_semi_and_anti_join_partition_the_rows(spark, odd):
    from salelens.operators import joins
    from salelens.operators.filters import filter_engagement, filter_not_young
    from salelens.sources import tables

    log = filter_engagement(tables.user_log(spark, odd))
    excluded = filter_not_young(tables.user_info(spark, odd)).select("user_id")
    kept = joins.join_anti(log, excluded)
    dropped = joins.join_semi(log, excluded)
    assert kept.count() + dropped.count() == log.count()
    assert kept.unionAll(dropped).exceptAll(log).count() == 0
