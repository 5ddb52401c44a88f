"""Vote combination and metrics with fixed stand-in voters.

Three threshold rules on the complete labelled rows stand in for trained
trees: ``v1 = total_logs >= 5``, ``v2 = browse_days >= 4`` and
``v3 = one_clicks >= 2``.  An ensemble of size m uses the first m voters.
Because the voters are fixed, every metric here has an exact expected value,
which pins down the vote and metric code the model sweep relies on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.operators import votes as V
from salelens.plans.features import pair_features_at, training_matrix
from salelens.schemas import FEATURE_COLUMNS

CANDIDATE_SIZES = (1, 3)


def _feature(name: str):
    return F.col("features")[FEATURE_COLUMNS.index(name)]


def stand_in_voters(matrix: DataFrame) -> DataFrame:
    """The training rows with the three stand-in 0/1 votes."""
    return matrix.select(
        "user_id", "merchant_id", "label",
        (_feature("total_logs") >= 5).cast("int").alias("v1"),
        (_feature("browse_days") >= 4).cast("int").alias("v2"),
        (_feature("one_clicks") >= 2).cast("int").alias("v3"),
    )


def votes_by_size(voters: DataFrame, sizes: Sequence[int] = CANDIDATE_SIZES) -> DataFrame:
    """One row per training row and ensemble size with its vote count and majority prediction."""
    cols = ["v1", "v2", "v3"]
    per_size = F.array(*[
        F.struct(F.lit(m).alias("num_voters"), sum((F.col(c) for c in cols[:m]), F.lit(0)).alias("votes"))
        for m in sizes
    ])
    return voters.select("user_id", "merchant_id", "label", F.inline(per_size)).withColumn(
        "prediction", V.majority("votes", F.col("num_voters")))


def _sizes(spark: SparkSession, sizes: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(m,) for m in sizes], "num_voters int")


def majority_vote(voters: DataFrame, num_voters: int = 3) -> DataFrame:
    """Each row's vote count and strict-majority prediction with the first ``num_voters`` voters."""
    return votes_by_size(voters, (num_voters,)).select("user_id", "merchant_id", "label", "votes", "prediction")


def vote_accuracy(spark: SparkSession, voters: DataFrame, sizes: Sequence[int] = CANDIDATE_SIZES) -> DataFrame:
    """Accuracy per ensemble size; null when there are no rows."""
    acc = V.accuracy(votes_by_size(voters, sizes), ["num_voters"])
    return _sizes(spark, sizes).join(acc, "num_voters", "left")


def confusion_by_size(spark: SparkSession, voters: DataFrame, sizes: Sequence[int] = CANDIDATE_SIZES) -> DataFrame:
    """tp, fp, tn, fn per ensemble size."""
    counts = V.confusion_counts(votes_by_size(voters, sizes), ["num_voters"])
    return _sizes(spark, sizes).join(counts, "num_voters", "left").fillna(0, ["tp", "fp", "tn", "fn"])


def vote_share_roc_curve(voters: DataFrame, num_voters: int = 3) -> DataFrame:
    """ROC points of the vote share ``votes / num_voters``."""
    rows = votes_by_size(voters, (num_voters,)).withColumn("score", F.col("votes") / F.lit(float(num_voters)))
    return V.roc_curve(rows, (), "label", "score")


def auc_by_size(spark: SparkSession, voters: DataFrame, sizes: Sequence[int] = CANDIDATE_SIZES) -> DataFrame:
    """Hard-prediction AUC and vote-share AUC per ensemble size."""
    rows = votes_by_size(voters, sizes).withColumn("score", F.col("votes") / F.col("num_voters").cast("double"))
    hard = V.confusion_counts(rows, ["num_voters"]).select("num_voters", V.hard_auc().alias("auc_hard"))
    soft = V.roc_auc(rows, ["num_voters"], "label", "score").withColumnRenamed("auc", "auc_score")
    return _sizes(spark, sizes).join(hard, "num_voters", "left").join(soft, "num_voters", "left")


def select_best_size(spark: SparkSession, voters: DataFrame, sizes: Sequence[int] = CANDIDATE_SIZES) -> DataFrame:
    """The size with the highest hard AUC (smaller wins a tie) with its AUC and accuracy."""
    results = auc_by_size(spark, voters, sizes).join(vote_accuracy(spark, voters, sizes), "num_voters")
    return V.select_best(results.select("num_voters", F.col("auc_hard").alias("auc"), F.col("accuracy").alias("acc")))


def _voters_at(spark: SparkSession, base: str) -> DataFrame:
    """The stand-in votes of the training rows, written once for the several metrics that read them."""
    from salelens.session import materialize

    return materialize(stand_in_voters(training_matrix(pair_features_at(spark, base))), "stand-in-votes")


def majority_vote_at(spark: SparkSession, base: str) -> DataFrame:
    return majority_vote(_voters_at(spark, base))


def vote_accuracy_at(spark: SparkSession, base: str) -> DataFrame:
    return vote_accuracy(spark, _voters_at(spark, base))


def confusion_counts_at(spark: SparkSession, base: str) -> DataFrame:
    return confusion_by_size(spark, _voters_at(spark, base))


def roc_curve_at(spark: SparkSession, base: str) -> DataFrame:
    return vote_share_roc_curve(_voters_at(spark, base))


def roc_auc_at(spark: SparkSession, base: str) -> DataFrame:
    return auc_by_size(spark, _voters_at(spark, base))


def select_best_size_at(spark: SparkSession, base: str) -> DataFrame:
    return select_best_size(spark, _voters_at(spark, base))


def _voters_sql() -> str:
    from salelens.plans.features import TRAINING_MATRIX_SQL

    return f"""
WITH tm AS ({TRAINING_MATRIX_SQL}),
v AS (SELECT user_id, merchant_id, label,
             CAST(features[3] >= 5 AS INTEGER) AS v1, CAST(features[6] >= 4 AS INTEGER) AS v2,
             CAST(features[7] >= 2 AS INTEGER) AS v3 FROM tm),
s AS (SELECT user_id, merchant_id, label, 1 AS m, v1 AS votes FROM v
      UNION ALL SELECT user_id, merchant_id, label, 3 AS m, v1 + v2 + v3 AS votes FROM v),
p AS (SELECT *, CASE WHEN 2 * votes > m THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction,
             votes::DOUBLE / m AS score FROM s),
sizes AS (SELECT 1 AS m UNION ALL SELECT 3),
conf AS (SELECT m, count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
                count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
                count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
                count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
                avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
         FROM p GROUP BY m),
sc AS (SELECT m, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM p GROUP BY m, score),
wb AS (SELECT m, score, pos, neg,
              coalesce(sum(neg) OVER (PARTITION BY m ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS neg_below FROM sc),
auc AS (SELECT m, sum(pos * (CAST(neg_below AS DOUBLE) + CAST(neg AS DOUBLE) / 2.0))
                  / nullif(CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE), 0) AS auc_score
        FROM wb GROUP BY m),
hard AS (SELECT m, (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2.0 AS auc_hard
         FROM conf)
"""


MAJORITY_VOTE_SQL = _voters_sql() + """
SELECT user_id, merchant_id, label, CAST(votes AS INTEGER) AS votes, prediction FROM p WHERE m = 3
"""

VOTE_ACCURACY_SQL = _voters_sql() + """
SELECT CAST(sizes.m AS INTEGER) AS num_voters, conf.accuracy FROM sizes LEFT JOIN conf ON sizes.m = conf.m
"""

CONFUSION_COUNTS_SQL = _voters_sql() + """
SELECT CAST(sizes.m AS INTEGER) AS num_voters, CAST(coalesce(tp, 0) AS BIGINT) AS tp, CAST(coalesce(fp, 0) AS BIGINT) AS fp,
       CAST(coalesce(tn, 0) AS BIGINT) AS tn, CAST(coalesce(fn, 0) AS BIGINT) AS fn
FROM sizes LEFT JOIN conf ON sizes.m = conf.m
"""

ROC_CURVE_SQL = _voters_sql() + """,
t AS (SELECT score, pos, neg FROM sc WHERE m = 3)
SELECT a.score AS threshold,
       CAST(sum(b.neg) AS DOUBLE) / nullif((SELECT sum(neg) FROM t), 0) AS fpr,
       CAST(sum(b.pos) AS DOUBLE) / nullif((SELECT sum(pos) FROM t), 0) AS tpr
FROM t a JOIN t b ON b.score >= a.score
GROUP BY a.score
"""

ROC_AUC_SQL = _voters_sql() + """
SELECT CAST(sizes.m AS INTEGER) AS num_voters, hard.auc_hard, auc.auc_score
FROM sizes LEFT JOIN hard ON sizes.m = hard.m LEFT JOIN auc ON sizes.m = auc.m
"""

SELECT_BEST_SIZE_SQL = _voters_sql() + """
SELECT CAST(hard.m AS INTEGER) AS num_voters, hard.auc_hard AS auc, conf.accuracy AS acc
FROM hard JOIN conf ON hard.m = conf.m
WHERE hard.auc_hard IS NOT NULL
ORDER BY hard.auc_hard DESC, hard.m
LIMIT 1
"""
