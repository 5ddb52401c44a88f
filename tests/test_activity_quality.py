"""Activity analytics, data-quality checks, profile cleaning and label statistics."""

from __future__ import annotations

import pytest

from salelens import schemas
from salelens.plans import quality
from tests.conftest import assert_same_rows, duck_rows

SQL_CASES = [
    (quality.validate_user_log_at, quality.VALIDATE_USER_LOG_SQL),
    (quality.validate_pairs_at, quality.VALIDATE_PAIRS_SQL),
    (quality.profile_validity_counts_at, quality.PROFILE_VALIDITY_COUNTS_SQL),
    (quality.dedupe_user_info_at, quality.DEDUPE_USER_INFO_SQL),
    (quality.label_balance_at, quality.LABEL_BALANCE_SQL),
    (quality.merchant_repeat_rate_at, quality.MERCHANT_REPEAT_RATE_SQL),
    (quality.label_rate_by_demographic_at, quality.LABEL_RATE_BY_DEMOGRAPHIC_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


def test_check_tables_have_one_row_per_check(spark, odd):
    log_checks = [r.check for r in quality.validate_user_log_at(spark, odd).collect()]
    assert sorted(log_checks) == sorted(["null_brand", "null_action", "bad_action", "bad_day", "outside_span",
                                         "item_conflict", "repeated_row"])
    pair_checks = [r.check for r in quality.validate_pairs_at(spark, odd).collect()]
    assert len(pair_checks) == len(set(pair_checks)) == 10


def test_dedupe_law_identical_rows(spark):
    info = spark.createDataFrame([(1, 3, 0), (1, 3, 0), (2, None, 1), (2, 4, 1), (2, 5, None)], schemas.USER_INFO)
    got = {r.user_id: (r.age_range, r.gender, r.n_rows, r.conflict) for r in quality.dedupe_user_info(info).collect()}
    assert got == {1: (3, 0, 2, False), 2: (None, 1, 3, True)}


def test_validate_user_log_on_hand_made_rows(spark):
    rows = [
        (1, 10, 1, 100, 5, "0601", 0),
        (1, 10, 1, 100, 5, "0601", 0),    # repeated row
        (2, 11, 1, 100, None, "0230", 1),  # null brand, not a real day
        (3, 12, 2, 200, 6, "1311", None),  # not a real day, null action
        (4, 13, 3, 300, 7, "0401", 7),     # before the span, unknown action
        (5, 14, 4, 300, 8, "1231", 2),     # after the span
        (6, 10, 9, 100, 5, "0602", 2),     # item 10 with a second category
    ]
    log = spark.createDataFrame(rows, schemas.USER_LOG)
    got = {r.check: r.n_rows for r in quality.validate_user_log(log).collect()}
    assert got == {"null_brand": 1, "null_action": 1, "bad_action": 1, "bad_day": 2, "outside_span": 2,
                   "item_conflict": 3, "repeated_row": 1}
