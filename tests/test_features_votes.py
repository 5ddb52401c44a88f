"""Pair features, the training matrix and the vote metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salelens import schemas
from salelens.plans import evaluation, features
from tests.conftest import assert_same_rows, duck_rows
from tests.test_reports import GOLDEN_INFO, GOLDEN_LOG

SQL_CASES = [
    (features.pair_features_at, features.PAIR_FEATURES_SQL),
    (features.scoring_features_at, features.SCORING_FEATURES_SQL),
    (features.training_matrix_at, features.TRAINING_MATRIX_SQL),
    (features.feature_summary_stats_at, features.FEATURE_SUMMARY_STATS_SQL),
    (evaluation.majority_vote_at, evaluation.MAJORITY_VOTE_SQL),
    (evaluation.vote_accuracy_at, evaluation.VOTE_ACCURACY_SQL),
    (evaluation.confusion_counts_at, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.roc_curve_at, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc_at, evaluation.ROC_AUC_SQL),
    (evaluation.select_best_size_at, evaluation.SELECT_BEST_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


GOLDEN_TRAIN = [(1, 100, 1), (2, 200, 0), (2, 999, 0), (3, 200, 0), (4, 200, None), (5, 300, 1), (6, 300, 0),
                (7, 100, 1), (8, 400, 0), (9, 300, 0)]

GOLDEN_FEATURES = [
    (1, 100, 1, 2, 0, 5, 2, 2, 3, 2, 1, 2, 0),
    (2, 200, 0, 3, 1, 1, 1, 1, 1, 0, 0, 1, 0),
    (2, 999, 0, 3, 1, None, None, 0, None, 0, 0, 0, 0),
    (3, 200, 0, 5, 0, 1, 1, 1, 1, 0, 0, 1, 0),
    (5, 300, 1, None, None, 1, 1, 1, 1, 0, 0, 1, 0),
    (6, 300, 0, None, None, 1, 1, 1, 1, 0, 0, 1, 0),
    (7, 100, 1, 1, 2, 1, 1, 1, 1, 0, 0, 1, 0),
    (8, 400, 0, 8, 1, None, None, 0, None, 0, 0, 0, 0),
    (9, 300, 0, None, None, 1, 1, 1, 1, 0, 0, 0, 1),
]


def test_golden_pair_features(spark):
    log = spark.createDataFrame(GOLDEN_LOG, schemas.USER_LOG)
    info = spark.createDataFrame(GOLDEN_INFO, schemas.USER_INFO)
    train = spark.createDataFrame(GOLDEN_TRAIN, schemas.TRAIN_PAIRS)
    got = features.pair_features(train, log, info)
    assert_same_rows(got, GOLDEN_FEATURES)
    assert features.training_matrix(got).count() == 4


def test_action_counts_sum_to_total(spark, odd):
    pf = features.pair_features_at(spark, odd).where(F.col("total_logs").isNotNull())
    bad = pf.where(F.col("one_clicks") + F.col("shopping_carts") + F.col("purchase_times") + F.col("favourite_times")
                   != F.col("total_logs"))
    assert bad.count() == 0


def test_scoring_features_have_no_nulls(spark, odd):
    sf = features.scoring_features_at(spark, odd)
    assert sf.dropna().count() == sf.count()
    assert sf.count() == sf.select("user_id", "merchant_id").distinct().count()


def test_pair_features_scan_log_once(spark, sf001):
    plan = features.pair_features_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("user_log.parquet") == 1


# Golden votes with known metrics: accuracy 4/6, hard AUC 0.625, vote-share AUC 0.6875.
GOLDEN_VOTES = [(1.0, 1, 1, 0), (1.0, 0, 0, 1), (0.0, 0, 0, 0), (0.0, 1, 0, 0), (0.0, 1, 1, 1), (0.0, 0, 0, 0)]


def test_golden_votes(spark):
    voters = spark.createDataFrame(
        [(i, 0, lab, a, b, c) for i, (lab, a, b, c) in enumerate(GOLDEN_VOTES)],
        "user_id long, merchant_id long, label double, v1 int, v2 int, v3 int")
    preds = [r.prediction for r in evaluation.majority_vote(voters).orderBy("user_id").collect()]
    assert preds == [1.0, 0.0, 0.0, 0.0, 1.0, 0.0]
    acc = {r.num_voters: r.accuracy for r in evaluation.vote_accuracy(spark, voters).collect()}
    assert acc[3] == pytest.approx(4 / 6)
    auc = {r.num_voters: (r.auc_hard, r.auc_score) for r in evaluation.auc_by_size(spark, voters).collect()}
    assert auc[3][0] == pytest.approx(0.625) and auc[3][1] == pytest.approx(0.6875)
    assert auc[1][0] == pytest.approx(auc[1][1])


def test_roc_curve_laws(spark, sf001):
    pts = evaluation.roc_curve_at(spark, sf001).orderBy(F.col("threshold").desc()).collect()
    fprs, tprs = [p.fpr for p in pts], [p.tpr for p in pts]
    assert fprs == sorted(fprs) and tprs == sorted(tprs)
    assert fprs[-1] == pytest.approx(1.0) and tprs[-1] == pytest.approx(1.0)
