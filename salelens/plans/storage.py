"""Keeping the log, the profiles and the pair features up to date.

* ``write_log_by_day`` stores the log partitioned by day with dynamic
  partition overwrite: day filters prune to their folders, and rewriting a day
  replaces only that day.
* ``ingest_log_delivery`` appends delivered text files to a log table, one
  partition per delivered file.  Files already present are skipped, and a
  rerun after a failure rewrites only the files whose partitions never
  committed, so every file lands exactly once.
* ``upsert_user_profiles`` merges a profile delivery into a snapshot table
  keyed by user; the newest delivered line of a user wins.
* ``PairFeatureState`` keeps per-pair counters and the distinct items,
  categories and days each pair has seen, one partition per delivery, so a
  new delivery only adds its own rows and distinct counts stay exact.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salelens import schemas
from salelens.operators.aggregates import action_count_exprs
from salelens.operators.filters import drop_null_rows
from salelens.operators.joins import restrict_to_keys
from salelens.plans.features import assemble_pair_features
from salelens.plans.quality import dedupe_user_info
from salelens.session import is_local_path, local_path, scratch_path
from salelens.sources import tables, text
from salelens.sources.sinks import read_snapshot, upsert_snapshot, write_snapshot

LOG_COLUMNS = [f.name for f in schemas.USER_LOG.fields]


def partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of partition ``column`` that have a folder under ``table``."""
    prefix = f"{column}="
    if is_local_path(table):
        root = local_path(table)
        names = os.listdir(root) if os.path.isdir(root) else []
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(table)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(unquote(n[len(prefix):]) for n in names if n.startswith(prefix))


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


# --------------------------------------------------------------------------
# Log partitioned by day
# --------------------------------------------------------------------------


def write_log_by_day(log: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write the log partitioned by ``time_stamp``; days present in ``log`` replace their folders.

    Rows are range-partitioned on (day, a hash of the row) into ``tasks``
    balanced tasks first: each task writes one or a few days, so a day gets
    few files, and a hot day (the sale day) is split across several tasks
    instead of landing in one.  The hash keeps the split the same when a task
    is retried.
    """
    n = tasks or int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = log.select(*LOG_COLUMNS).withColumn("_spread", F.xxhash64(*LOG_COLUMNS))
    balanced = spread.repartitionByRange(n, "time_stamp", "_spread").drop("_spread")
    _overwrite_partitions(balanced, path, "time_stamp")


def read_log_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned log with the log schema (days stay text, ``0511`` not 511)."""
    return spark.read.schema(schemas.USER_LOG).parquet(path).select(*LOG_COLUMNS)


def day_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("time_stamp").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.count_distinct("user_id").alias("n_users"))


def write_log_by_day_at(spark: SparkSession, base: str) -> DataFrame:
    path = scratch_path(spark, "log-by-day")
    write_log_by_day(tables.user_log(spark, base), path)
    return day_summary(read_log_by_day(spark, path))


# --------------------------------------------------------------------------
# Exactly-once delivery ingest
# --------------------------------------------------------------------------


def ingest_log_delivery(spark: SparkSession, raw: DataFrame, log_table: str, quarantine_table: str) -> list[str]:
    """Append the valid lines of not-yet-ingested log files to ``log_table``.

    Each delivered file becomes partition ``delivery=<file>`` of the log table
    and of the quarantine, written with dynamic partition overwrite.  A file
    counts as ingested only once its ledger entry (``<log_table>/_ledger``) is
    written, after both tables committed; a run stopped half-way leaves no
    entry, and the rerun rewrites that file's partitions, so every file lands
    exactly once.  Returns the files written in this run.
    """
    ledger = f"{log_table.rstrip('/')}/_ledger"
    done = set(partition_values(spark, ledger, "delivery"))
    files = [r[0] for r in raw.where(F.col("file_name").startswith(text.LOG_PREFIX))
             .select("file_name").distinct().collect()]
    todo = sorted(f for f in files if f not in done)
    if not todo:
        return []
    classified = text.classify_lines(raw.where(F.col("file_name").isin(todo))).persist()
    typed = text.typed_log_rows(classified, extra=("file_name",)).withColumnRenamed("file_name", "delivery")
    _overwrite_partitions(typed, log_table, "delivery")
    _overwrite_partitions(
        text.quarantined(classified).withColumn("delivery", F.col("file_name")), quarantine_table, "delivery")
    classified.unpersist()
    entries = spark.createDataFrame([(True, f) for f in todo], "complete boolean, delivery string")
    _overwrite_partitions(entries, ledger, "delivery")
    return todo


def read_log_table(spark: SparkSession, base_log: DataFrame, log_table: str) -> DataFrame:
    """The base log plus every ingested delivery."""
    done = partition_values(spark, f"{log_table.rstrip('/')}/_ledger", "delivery")
    if not done:
        return base_log.select(*LOG_COLUMNS)
    stored = T.StructType([*schemas.USER_LOG.fields, T.StructField("delivery", T.StringType())])
    delivered = spark.read.schema(stored).parquet(log_table).where(F.col("delivery").isin(done)).select(*LOG_COLUMNS)
    return base_log.select(*LOG_COLUMNS).unionByName(delivered)


def ingest_log_delivery_at(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "ingest")
    log_table, quarantine = f"{root}/log", f"{root}/quarantine"
    raw = tables.raw_lines(spark, base)
    ingest_log_delivery(spark, raw, log_table, quarantine)
    ingest_log_delivery(spark, raw, log_table, quarantine)
    final = read_log_table(spark, tables.user_log(spark, base), log_table)
    return final.groupBy("time_stamp", "action_type").agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------------------------
# Profile upsert
# --------------------------------------------------------------------------


def latest_profile_updates(raw: DataFrame) -> DataFrame:
    """The newest valid delivered profile line of each user, whole (null fields included)."""
    rows = text.load_user_info_text(raw)
    newest = rows.groupBy("user_id").agg(F.max_by(F.struct("age_range", "gender"), F.col("line_id")).alias("p"))
    return newest.select("user_id", F.col("p.age_range").alias("age_range"), F.col("p.gender").alias("gender"),
                         F.lit("update").alias("source"))


def upsert_user_profiles(spark: SparkSession, table: str, raw: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Merge a profile delivery into the snapshot table ``table``, creating it from ``info`` if empty."""
    if read_snapshot(spark, table) is None:
        if info is None:
            raise ValueError(f"profile table {table} is empty and no base profiles were given")
        base = dedupe_user_info(info).select("user_id", "age_range", "gender", F.lit("base").alias("source"))
        write_snapshot(base, table)
    return upsert_snapshot(spark, table, latest_profile_updates(raw), ["user_id"])


def upsert_user_profiles_at(spark: SparkSession, base: str) -> DataFrame:
    table = scratch_path(spark, "profiles")
    raw = tables.raw_lines(spark, base)
    upsert_user_profiles(spark, table, raw, tables.user_info(spark, base))
    return upsert_user_profiles(spark, table, raw)


# --------------------------------------------------------------------------
# Incremental pair features
# --------------------------------------------------------------------------

_DISTINCT_DIMS = {"items": ("item_id", "long"), "cats": ("cat_id", "long"), "days": ("time_stamp", "string")}


class PairFeatureState:
    """State of every (user, merchant) pair in the log, under one folder.

    ``counts`` holds each delivery's row and action counts per pair; ``items``,
    ``cats`` and ``days`` hold the (pair, value) tuples first seen in it.  Each
    attempt to apply a delivery writes partitions of its own, and ``applied``
    names the attempt that finished, so what a stopped run left behind is never
    read.  All pairs are kept: one that is labelled later has its full history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def applied(self) -> set[str]:
        return set(partition_values(self.spark, self._path("applied"), "delivery"))

    def _finished(self, name: str, schema: str) -> DataFrame | None:
        """Rows of a state table that finished attempts wrote; None before the first."""
        if not self.applied():
            return None
        attempts = self.spark.read.schema("attempt string, delivery string").parquet(self._path("applied")).select("attempt")
        stored = self.spark.read.schema(f"user_id long, merchant_id long, {schema}, attempt string").parquet(self._path(name))
        return stored.join(F.broadcast(attempts), "attempt", "left_semi").drop("attempt")

    def apply(self, delivery: str, log_rows: DataFrame) -> bool:
        """Fold a delivery of log rows into the state; a delivery already applied is skipped."""
        if delivery in self.applied():
            return False
        attempt = uuid.uuid4().hex
        kept = drop_null_rows(log_rows.select(*LOG_COLUMNS)).select(
            "user_id", F.col("seller_id").alias("merchant_id"), "item_id", "cat_id", "time_stamp", "action_type")
        counts = kept.groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("total_logs"), *action_count_exprs())
        writes = [(counts, self._path("counts"))]
        for dim, (col, kind) in _DISTINCT_DIMS.items():
            new = kept.select("user_id", "merchant_id", col).distinct()
            seen = self._finished(dim, f"{col} {kind}")
            if seen is not None:
                new = new.join(seen, ["user_id", "merchant_id", col], "left_anti")
            writes.append((new, self._path(dim)))
        # The four tables are independent: write them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            done = [pool.submit(_overwrite_partitions, df.withColumn("attempt", F.lit(attempt)), path, "attempt")
                    for df, path in writes]
            for future in done:
                future.result()
        marker = self.spark.range(1).select(F.lit(attempt).alias("attempt"), F.lit(delivery).alias("delivery"))
        _overwrite_partitions(marker, self._path("applied"), "delivery")
        return True

    def log_features(self) -> DataFrame:
        """The eight log features of every pair seen in the applied deliveries."""
        sums = ["total_logs", "one_clicks", "shopping_carts", "purchase_times", "favourite_times"]
        counts = self._finished("counts", ", ".join(f"{c} long" for c in sums))
        if counts is None:
            raise ValueError(f"no delivery has been applied to {self.root}")
        out = counts.groupBy("user_id", "merchant_id").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
        names = {"items": "unique_item_ids", "cats": "categories", "days": "browse_days"}
        for dim, (col, kind) in _DISTINCT_DIMS.items():
            n = self._finished(dim, f"{col} {kind}").groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias(names[dim]))
            out = out.join(n, ["user_id", "merchant_id"], "left")
        return out.select("user_id", "merchant_id", "total_logs", "unique_item_ids", "categories", "browse_days",
                          "one_clicks", "shopping_carts", "purchase_times", "favourite_times")


def pair_features_incremental(state: PairFeatureState, train: DataFrame, info: DataFrame) -> DataFrame:
    """Pair features of the labelled pairs from the state's applied deliveries."""
    kept = restrict_to_keys(state.log_features(), drop_null_rows(train), ["user_id", "merchant_id"])
    return assemble_pair_features(train, info, kept)


def refresh_pair_features(state: PairFeatureState, train: DataFrame, info: DataFrame, table: str) -> DataFrame:
    """Write the current features as the next version of the snapshot table ``table`` and read it back."""
    write_snapshot(pair_features_incremental(state, train, info), table)
    return read_snapshot(state.spark, table)


def pair_features_incremental_at(spark: SparkSession, base: str) -> DataFrame:
    """Apply the stored log, then all delivered log lines (twice, to no effect), and refresh the feature table."""
    root = scratch_path(spark, "pair-state")
    state = PairFeatureState(spark, f"{root}/state")
    state.apply("base", tables.user_log(spark, base))
    raw = tables.raw_lines(spark, base)
    delivered = text.typed_log_rows(text.classify_lines(raw.where(F.col("file_name").startswith(text.LOG_PREFIX))))
    state.apply("delivered-lines", delivered)
    state.apply("delivered-lines", delivered)
    return refresh_pair_features(state, tables.train_pairs(spark, base), tables.user_info(spark, base), f"{root}/features")


def _combined_log_sql() -> str:
    cols = ", ".join(LOG_COLUMNS)
    return f"(SELECT {cols} FROM user_log UNION ALL SELECT {cols} FROM ({text.LOAD_USER_LOG_TEXT_SQL}))"


WRITE_LOG_BY_DAY_SQL = """
SELECT time_stamp, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM user_log GROUP BY time_stamp
"""

INGEST_LOG_DELIVERY_SQL = f"""
SELECT time_stamp, action_type, CAST(count(*) AS BIGINT) AS n FROM {_combined_log_sql()} AS l
GROUP BY time_stamp, action_type
"""


def _upsert_profiles_sql() -> str:
    from salelens.plans.quality import DEDUPE_USER_INFO_SQL

    return f"""
WITH base AS ({DEDUPE_USER_INFO_SQL}),
upd AS (
  SELECT user_id, age_range, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) AS rn FROM ({text.LOAD_USER_INFO_TEXT_SQL}))
  WHERE rn = 1
)
SELECT user_id, age_range, gender, 'update' AS source FROM upd
UNION ALL
SELECT user_id, age_range, gender, 'base' AS source FROM base WHERE user_id NOT IN (SELECT user_id FROM upd)
"""


UPSERT_USER_PROFILES_SQL = _upsert_profiles_sql()


def _incremental_features_sql() -> str:
    from salelens.plans.features import PAIR_FEATURES_SQL

    return PAIR_FEATURES_SQL.replace("FROM user_log WHERE", f"FROM {_combined_log_sql()} AS c WHERE")


PAIR_FEATURES_INCREMENTAL_SQL = _incremental_features_sql()
