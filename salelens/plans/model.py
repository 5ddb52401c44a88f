"""Bagged entropy trees that predict repeat buyers.

Training rows are the complete labelled feature rows (``training_matrix``).
Trees split on information gain, try three random features per split and grow
to depth 30; feature values are put into at most 32 bins.  ``forests`` grows
them in parallel tasks, so the session never holds a tree.

Repeatability: folds and bootstrap copies are functions of the rows and the
seed, never of row order, partitions or session settings.

Ensembles vote explicitly: every tree of a fitted forest casts a hard 0/1 vote
and the prediction is the strict majority (a tie is negative).  In the size
sweep every size has trees of its own.  The trees of a forest are independent
of each other, so the trees of all sizes and folds are grown together.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelens.operators import votes as V
from salelens.plans.features import TRAINING_MATRIX_SQL, pair_features, scoring_features, training_matrix
from salelens.plans.forests import Forest, TreeSettings, predict_with_forests
from salelens.schemas import FEATURE_COLUMNS
from salelens.session import materialize, scratch_path
from salelens.sources import tables

SWEEP_SIZES = tuple(range(3, 16, 2))
NUM_FOLDS = 5
FOLD_SEED = 0


DEFAULT_TREES = TreeSettings()

# --------------------------------------------------------------------------
# Folds and bootstrap samples
# --------------------------------------------------------------------------


def fold_of(seed: int = FOLD_SEED, k: int = NUM_FOLDS) -> Column:
    """Fold 0..k-1 from a hash of the seed and the pair ids; independent of row order."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("merchant_id").cast("string"))
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % k).cast("int")


def assign_folds(matrix: DataFrame, k: int = NUM_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Each training row with its cross-validation fold; rows of one pair share a fold."""
    return matrix.withColumn("fold", fold_of(seed, k))


def _poisson_one_cdf(max_copies: int = 12) -> list[float]:
    """Cumulative probabilities of a Poisson(1) count being 0, 1, ..., max_copies - 1."""
    total, out = 0.0, []
    for n in range(max_copies):
        total += exp(-1.0) / factorial(n)
        out.append(total)
    return out


def _uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in [0, 1) hashed from the seed and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


# Copies of one identical row regenerated per task when drawing a bootstrap sample.
BOOTSTRAP_CHUNK = 100_000


def bootstrap_sample(matrix: DataFrame, seed: int = 0, chunk: int = BOOTSTRAP_CHUNK) -> DataFrame:
    """A sample with replacement about as large as the input (Poisson(1) copies of each row).

    Identical rows are counted with an aggregation, split into chunks of at
    most ``chunk`` copies that are spread over the tasks, and regenerated
    with their copy number there, so even a group of identical rows holding a
    large share of the input is drawn in parallel.  Each copy's number of
    draws comes from a hash of the seed, the pair ids and the copy number, so
    the same seed gives the same sample on any partitioning.
    """
    cols = list(matrix.columns)
    counted = matrix.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    chunks = counted.select(*cols, "_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / chunk))).alias("_k"))
    spread = chunks.repartition("user_id", "merchant_id", "_k")
    first = F.col("_k") * chunk + 1
    last = F.least(F.col("_c"), (F.col("_k") + 1) * chunk)
    copies = spread.select(*cols, F.explode(F.sequence(first, last)).alias("_occ"))
    u = _uniform(seed, F.col("user_id"), F.col("merchant_id"), F.col("_occ"))
    cdf = _poisson_one_cdf()
    draws = F.lit(len(cdf))
    for n, p in reversed(list(enumerate(cdf))):
        draws = F.when(u < F.lit(p), F.lit(n)).otherwise(draws)
    return (
        copies.withColumn("_draws", draws)
        .where(F.col("_draws") > 0)
        .select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_draws"))).alias("_copy"))
        .drop("_copy")
    )


# --------------------------------------------------------------------------
# Fitting and voting
# --------------------------------------------------------------------------


def at_most(rows: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """``rows``, or about ``max_rows`` of them chosen by a hash of the pair ids if there are more."""
    n = rows.count()
    return rows if n <= max_rows else rows.where(_uniform(seed, F.col("user_id"), F.col("merchant_id")) < max_rows / n)


def _fitted_votes(matrix: DataFrame, num_trees: int, seed: int, settings: TreeSettings, bootstrap: bool) -> DataFrame:
    """Every row with the votes of a forest fitted on all rows."""
    return predict_with_forests(matrix.withColumn("part", F.lit(0)), [Forest([0], [0], seed)], num_trees, settings, bootstrap)


def decision_tree_predict(matrix: DataFrame, seed: int = 0, settings: TreeSettings = DEFAULT_TREES) -> DataFrame:
    """Fit one tree on all rows (no resampling) and predict each row's class."""
    voted = _fitted_votes(matrix, 1, seed, settings, bootstrap=False)
    return voted.select("user_id", "merchant_id", "label", F.get("tree_votes", F.lit(0)).cast("double").alias("prediction"))


def vote_count() -> Column:
    """How many of a row's ``tree_votes`` are 1."""
    return F.aggregate("tree_votes", F.lit(0), lambda total, vote: total + vote)


def random_forest_predict(matrix: DataFrame, num_trees: int = 15, seed: int = 0,
                          settings: TreeSettings = DEFAULT_TREES) -> DataFrame:
    """Fit ``num_trees`` bootstrap trees and predict each row by hard majority vote."""
    voted = _fitted_votes(matrix, num_trees, seed, settings, bootstrap=True).withColumn("votes", vote_count())
    return voted.select("user_id", "merchant_id", "label", "votes", V.majority("votes", num_trees).alias("prediction"))


# --------------------------------------------------------------------------
# Cross-validated size sweep
# --------------------------------------------------------------------------


def held_out_votes(rows: DataFrame, num_trees: int, seed: int = 0, folds: int = NUM_FOLDS, settings: TreeSettings = DEFAULT_TREES,
                   shallower: Sequence[int] = ()) -> DataFrame:
    """Every row of ``rows`` (with its ``fold``) with the votes of a forest fitted on the other folds."""
    forests = [Forest([g for g in range(folds) if g != f], [f], seed + f) for f in range(folds)]
    return predict_with_forests(rows.withColumn("part", F.col("fold")), forests, num_trees, settings, shallower=shallower)


def ensemble_votes(fold_votes: DataFrame, sizes: Sequence[int], extra: Sequence[str] = ()) -> DataFrame:
    """One row per held-out row and ensemble size: votes of that size's own trees.

    ``tree_votes`` holds the trees of the first size, then those of the next, and so on.
    """
    per_size = F.array(*[
        F.struct(F.lit(m).alias("num_voters"),
                 F.aggregate(F.slice("tree_votes", before + 1, m), F.lit(0.0), lambda acc, x: acc + x).cast("int").alias("votes"))
        for before, m in zip(accumulate(sizes, initial=0), sizes)
    ])
    return (
        fold_votes.select(*extra, "fold", "label", F.inline(per_size))
        .withColumn("prediction", V.majority("votes", F.col("num_voters")))
        .withColumn("score", F.col("votes") / F.col("num_voters").cast("double"))
    )


def sweep_metrics(scored: DataFrame, group: Sequence[str] = ("num_voters",), last_fold: int = NUM_FOLDS - 1) -> DataFrame:
    """Per group: mean hard AUC, last-fold accuracy, mean vote-share AUC and mean accuracy over folds."""
    keys = list(group) + ["fold"]
    counted = scored.groupBy(*keys, "label", "prediction", "score").agg(F.count(F.lit(1)).alias("n_rows"))
    scored = materialize(counted, "vote-counts")
    conf = V.confusion_counts(scored, keys, n_rows="n_rows").select(*keys, V.hard_auc().alias("auc_fold"))
    acc = V.accuracy(scored, keys, n_rows="n_rows")
    soft = V.roc_auc(scored, keys, "label", "score", n_rows="n_rows").withColumnRenamed("auc", "auc_score_fold")
    per_fold = conf.join(acc, keys).join(soft, keys)
    return per_fold.groupBy(*group).agg(
        F.avg("auc_fold").alias("auc"),
        F.max(F.when(F.col("fold") == last_fold, F.col("accuracy"))).alias("acc"),
        F.avg("auc_score_fold").alias("auc_score"),
        F.avg("accuracy").alias("acc_mean"),
        F.count_if(F.col("auc_fold").isNull()).alias("_one_class_folds"),
    )


def _check_folds(results: DataFrame) -> DataFrame:
    bad = results.where(F.col("_one_class_folds") > 0).limit(1).collect()
    if bad:
        raise ValueError("a cross-validation fold holds only one class; AUC is undefined")
    return results.drop("_one_class_folds")


def cv_sweep(matrix: DataFrame, sizes: Sequence[int] = SWEEP_SIZES, folds: int = NUM_FOLDS, seed: int = 0,
             settings: TreeSettings = DEFAULT_TREES) -> DataFrame:
    """Cross-validated AUC and accuracy of bagged ensembles of each size.

    ``auc`` is the mean over folds of the hard-vote AUC, (TPR + TNR) / 2;
    ``acc`` the accuracy on the last fold; ``auc_score`` the mean fold AUC of
    the vote share; ``acc_mean`` the mean fold accuracy.
    """
    spark = matrix.sparkSession
    voted = held_out_votes(assign_folds(matrix, folds, FOLD_SEED), sum(sizes), seed, folds, settings)
    fold_votes = materialize(voted.select("fold", "label", "tree_votes"), "fold-votes")
    results = sweep_metrics(ensemble_votes(fold_votes, sizes), ["num_voters"], folds - 1)
    path = scratch_path(spark, "cv-sweep")
    results.write.parquet(path)
    return _check_folds(spark.read.parquet(path)).select("num_voters", "auc", "acc", "auc_score", "acc_mean")


def best_size(results: DataFrame) -> DataFrame:
    """The sweep row with the highest ``auc``; the smallest size wins a tie."""
    return V.select_best(results, "auc", "num_voters").select("num_voters", "auc", "acc")


def repeat_buyer_model(train: DataFrame, log: DataFrame, info: DataFrame, features_path: str | None = None,
                       sweep_path: str | None = None, seed: int = 0) -> DataFrame:
    """Features, the size sweep and the best size with its AUC and last-fold accuracy.

    ``features_path`` and ``sweep_path``, when given, receive the feature table
    (CSV parts with headers, written in parallel) and the sweep results for
    all sizes (Parquet).
    """
    features = materialize(pair_features(train, log, info), "pair-features")
    if features_path:
        features.write.option("header", True).option("encoding", "UTF-8").csv(features_path)
    sweep = cv_sweep(training_matrix(features), seed=seed)
    if sweep_path:
        sweep.write.parquet(sweep_path)
    return best_size(sweep)


# --------------------------------------------------------------------------
# Scoring and tuning
# --------------------------------------------------------------------------


def fit_and_score(matrix: DataFrame, candidates: DataFrame, num_trees: int, seed: int = 0,
                  settings: TreeSettings = DEFAULT_TREES) -> DataFrame:
    """Fit a forest on ``matrix`` and give each candidate row its probability of class 1."""
    known = matrix.select(F.lit(0).alias("part"), "label", "features", F.lit(None).cast(candidates.schema).alias("candidate"))
    asked = candidates.select(
        F.lit(1).alias("part"), F.lit(None).cast("double").alias("label"), F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.struct(*candidates.columns).alias("candidate"))
    return predict_with_forests(known.union(asked), [Forest([0], [1], seed)], num_trees, settings).select("candidate.*", F.col("share").alias("prob"))


def score_candidates(train: DataFrame, test: DataFrame, log: DataFrame, info: DataFrame, seed: int = 0,
                     num_trees: int | None = None) -> DataFrame:
    """Probability of a repeat purchase for every distinct unlabelled pair.

    The ensemble size is the cross-validated best unless ``num_trees`` is given.
    """
    matrix = materialize(training_matrix(pair_features(train, log, info)), "training-matrix")
    if num_trees is None:
        num_trees = int(best_size(cv_sweep(matrix, seed=seed)).collect()[0]["num_voters"])
    candidates = scoring_features(test, log, info)
    return fit_and_score(matrix, candidates, num_trees, seed).select("user_id", "merchant_id", "prob")


TUNING_GRID = {
    "max_depth": (10, 30),
    "feature_subset": (3, 5),
}


def tune_forest(matrix: DataFrame, grid: dict | None = None, sizes: Sequence[int] = SWEEP_SIZES,
                folds: int = NUM_FOLDS, seed: int = 0) -> DataFrame:
    """Cross-validate every (depth, features per split) setting over all ensemble sizes.

    Returns one row per setting and size.  ``best`` marks the one with the
    highest mean hard AUC; ties go to the smaller ensemble, then the shallower
    trees, then the fewer features.
    """
    grid = grid or TUNING_GRID
    spark = matrix.sparkSession
    rows = materialize(assign_folds(matrix, folds, FOLD_SEED), "folds")
    votes = None
    deepest, *shallower = sorted(set(grid["max_depth"]), reverse=True)
    for subset in grid["feature_subset"]:
        voted = held_out_votes(rows, sum(sizes), seed, folds, TreeSettings(max_depth=deepest, feature_subset=subset), shallower)
        by_depth = F.array(*[
            F.struct(F.lit(depth).alias("max_depth"), tree_votes.alias("tree_votes"))
            for depth, tree_votes in [(deepest, F.col("tree_votes")), *((d, F.get("shallow_votes", F.lit(i))) for i, d in enumerate(shallower))]
        ])
        part = materialize(voted.select("fold", "label", F.inline(by_depth), F.lit(subset).alias("feature_subset")), "fold-votes")
        votes = part if votes is None else votes.unionByName(part)
    scored = ensemble_votes(votes, sizes, extra=("max_depth", "feature_subset"))
    results = sweep_metrics(scored, ["max_depth", "feature_subset", "num_voters"], folds - 1)
    path = scratch_path(spark, "tune-forest")
    results.write.parquet(path)
    order = Window.orderBy(F.col("auc").desc(), "num_voters", "max_depth", "feature_subset")
    return _check_folds(spark.read.parquet(path)).select(
        "max_depth", "feature_subset", "num_voters", "auc", "acc", "auc_score", "acc_mean",
        (F.row_number().over(order) == 1).alias("best"))


def _matrix_at(spark: SparkSession, base: str) -> DataFrame:
    return training_matrix(pair_features(tables.train_pairs(spark, base), tables.user_log(spark, base),
                                         tables.user_info(spark, base)))


def assign_folds_at(spark: SparkSession, base: str) -> DataFrame:
    return assign_folds(_matrix_at(spark, base)).select("user_id", "merchant_id", "fold")


def bootstrap_sample_at(spark: SparkSession, base: str) -> DataFrame:
    return bootstrap_sample(_matrix_at(spark, base))


def decision_tree_predict_at(spark: SparkSession, base: str) -> DataFrame:
    return decision_tree_predict(_matrix_at(spark, base))


def random_forest_predict_at(spark: SparkSession, base: str) -> DataFrame:
    return random_forest_predict(_matrix_at(spark, base))


def cv_sweep_at(spark: SparkSession, base: str) -> DataFrame:
    return cv_sweep(_matrix_at(spark, base))


def repeat_buyer_model_at(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "repeat-buyer-model")
    return repeat_buyer_model(tables.train_pairs(spark, base), tables.user_log(spark, base),
                              tables.user_info(spark, base), features_path=f"{out}/features", sweep_path=f"{out}/sweep")


def publish_scores(spark: SparkSession, scores: DataFrame, prediction_table: str, submission_path: str) -> DataFrame:
    """Upsert scores into a prediction table keyed by (user_id, merchant_id) and write a submission.

    The submission has CSV parts with the columns user_id, merchant_id, prob,
    for the pairs of this run only.  Returns those scores.
    """
    from salelens.sources.sinks import upsert_snapshot, write_csv

    scores = materialize(scores.select("user_id", "merchant_id", "prob"), "scores")
    upsert_snapshot(spark, prediction_table, scores, ["user_id", "merchant_id"])
    write_csv(scores, submission_path)
    return scores


def score_candidates_at(spark: SparkSession, base: str) -> DataFrame:
    scores = score_candidates(tables.train_pairs(spark, base), tables.test_pairs(spark, base),
                              tables.user_log(spark, base), tables.user_info(spark, base))
    out = scratch_path(spark, "scores")
    return publish_scores(spark, scores, f"{out}/predictions", f"{out}/submission")


def tune_forest_at(spark: SparkSession, base: str) -> DataFrame:
    return tune_forest(_matrix_at(spark, base))


ASSIGN_FOLDS_SQL = "WITH tm AS (" + TRAINING_MATRIX_SQL + """)
SELECT user_id, merchant_id,
       CAST(CAST('0x' || substr(md5(concat_ws(':', '0', CAST(user_id AS VARCHAR), CAST(merchant_id AS VARCHAR))), 1, 8)
            AS BIGINT) % 5 AS INTEGER) AS fold
FROM tm
"""
