"""Model jobs: fold and bootstrap laws, prediction ranges, learnt signal and repeatability."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salelens.plans import features, model
from tests.conftest import assert_same_rows, duck_rows


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    return model._matrix_at(spark, sf001)


def test_folds_match_duckdb_sql(spark, sf001):
    assert_same_rows(model.assign_folds_at(spark, sf001), duck_rows(sf001, model.ASSIGN_FOLDS_SQL))


def test_folds_ignore_partitioning(matrix):
    a = {(r.user_id, r.merchant_id, r.fold) for r in model.assign_folds(matrix).collect()}
    b = {(r.user_id, r.merchant_id, r.fold) for r in model.assign_folds(matrix.repartition(3)).collect()}
    assert a == b and {f for _, _, f in a} == {0, 1, 2, 3, 4}


def test_bootstrap_laws(spark, data_root):
    big = model._matrix_at(spark, f"{data_root}/sf0.1")
    n = big.count()
    sample = model.bootstrap_sample(big, seed=7)
    rows = sample.collect()
    assert abs(len(rows) - n) <= 0.05 * n
    distinct_in = big.distinct().count()
    distinct_out = len({(r.user_id, r.merchant_id, r.label, tuple(r.features)) for r in rows})
    assert 0.60 <= distinct_out / distinct_in <= 0.66
    again = model.bootstrap_sample(big.repartition(5), seed=7).collect()

    def key(r):
        return (r.user_id, r.merchant_id, r.label, tuple(r.features))

    assert sorted(map(key, rows)) == sorted(map(key, again))
    inputs = {key(r) for r in big.collect()}
    assert all(key(r) in inputs for r in rows)


def test_tree_and_forest_predictions(matrix):
    majority_share = max(matrix.where("label = 1").count(), matrix.where("label = 0").count()) / matrix.count()
    tree = model.decision_tree_predict(matrix, seed=3)
    rows = tree.collect()
    assert {r.prediction for r in rows} <= {0.0, 1.0} and len(rows) == matrix.count()
    assert sum(r.prediction == r.label for r in rows) / len(rows) >= majority_share
    again = model.decision_tree_predict(matrix, seed=3).collect()
    assert sorted((r.user_id, r.merchant_id, r.prediction) for r in rows) == \
        sorted((r.user_id, r.merchant_id, r.prediction) for r in again)
    forest = model.random_forest_predict(matrix, num_trees=5, seed=3).collect()
    assert all(0 <= r.votes <= 5 and r.prediction == float(2 * r.votes > 5) for r in forest)
    assert sum(r.prediction == r.label for r in forest) / len(forest) >= majority_share


def test_every_ensemble_size_counts_its_own_trees(spark):
    df = spark.createDataFrame([(0, 1.0, [1.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0])], "fold int, label double, tree_votes array<double>")
    got = {r.num_voters: (r.votes, r.prediction) for r in model.ensemble_votes(df, (1, 3, 5)).collect()}
    assert got == {1: (1, 1.0), 3: (1, 0.0), 5: (3, 1.0)}


def test_tuning_marks_the_best_setting(matrix):
    grid = {"max_depth": (2, 6), "feature_subset": (3,)}
    rows = model.tune_forest(matrix, grid, sizes=(1, 3)).collect()
    assert sorted((r.max_depth, r.feature_subset, r.num_voters) for r in rows) == [(d, 3, n) for d in (2, 6) for n in (1, 3)]
    assert [r for r in rows if r.best] == [min(rows, key=lambda r: (-r.auc, r.num_voters, r.max_depth))]
    assert all(0 <= x <= 1 for r in rows for x in (r.auc, r.acc, r.auc_score, r.acc_mean))


def test_rows_for_fitting_are_bounded(matrix):
    n = matrix.count()
    assert model.at_most(matrix, n).count() == n
    fewer = model.at_most(matrix, n // 2).collect()
    assert abs(len(fewer) - n / 2) < 4 * n ** 0.5
    assert sorted(fewer) == sorted(model.at_most(matrix.repartition(3), n // 2).collect())


def test_planted_signal_is_learnt_and_shuffled_labels_are_not(spark, data_root):
    big = model._matrix_at(spark, f"{data_root}/sf0.1")
    sizes = (3, 5)
    res = {r.num_voters: r for r in model.cv_sweep(big, sizes=sizes, seed=1).collect()}
    assert all(0.0 <= r.auc <= 1.0 and 0.0 <= r.acc <= 1.0 for r in res.values())
    assert all(r.auc > 0.5 and r.auc_score > 0.5 for r in res.values())
    shuffled = big.withColumn("label", (F.rand(11) < 0.1).cast("double"))
    res_s = model.cv_sweep(shuffled, sizes=sizes, seed=1).collect()
    assert all(abs(r.auc - 0.5) < 0.03 and abs(r.auc_score - 0.5) < 0.05 for r in res_s)


def test_bootstrap_of_a_large_group_of_copies(spark):
    # One row repeated 5,000 times plus 100 distinct rows; chunks of 700 copies spread the big group.
    rows = [(1, 1, 1.0, [1.0] * 10)] * 5000 + [(i, 2, 0.0, [0.0] * 10) for i in range(2, 102)]
    df = spark.createDataFrame(rows, "user_id long, merchant_id long, label double, features array<double>")
    sample = model.bootstrap_sample(df, seed=3, chunk=700).collect()
    big = sum(1 for r in sample if r.user_id == 1)
    assert abs(big - 5000) <= 4 * 5000 ** 0.5
    again = model.bootstrap_sample(df.repartition(7), seed=3, chunk=700).count()
    assert again == len(sample)


def test_forest_does_not_depend_on_session_settings(spark):
    rows = [(i, i % 7, float(i % 3 == 0), [float((i * j) % 11) for j in range(1, 11)]) for i in range(200)]
    matrix = spark.createDataFrame(rows, "user_id long, merchant_id long, label double, features array<double>")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in (before, "5"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(sorted(map(tuple, model.random_forest_predict(matrix, num_trees=3).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_best_size_is_the_best_row_of_the_kept_sweep(spark, sf001, tmp_path):
    from salelens.sources import tables

    given = tables.train_pairs(spark, sf001), tables.user_log(spark, sf001), tables.user_info(spark, sf001)
    got = model.repeat_buyer_model(*given, sweep_path=str(tmp_path / "sweep")).collect()
    best = min(spark.read.parquet(str(tmp_path / "sweep")).collect(), key=lambda r: (-r.auc, r.num_voters))
    assert [tuple(r) for r in got] == [(best.num_voters, best.auc, best.acc)]
