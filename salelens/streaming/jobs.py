"""Running reports kept current while log rows or delivered lines stream in.

Every job reads a folder of Parquet files as a file stream (new files are new
rows, in any order and any number per batch) and keeps its state in Spark's
checkpointed state store: a restarted query resumes from its checkpoint and
neither drops nor repeats rows.  The store keeps its state on the executors'
disks with a bounded cache in memory, so state may outgrow memory.
Aggregations run in update mode, so each
micro-batch emits only the groups it changed, and a ``foreachBatch`` sink
merges them by key into the published table.

No job uses a watermark: late rows are never dropped and always count for
their own day, at the cost of state that grows with the number of groups.
Distinct counts keep exact sets of the values seen in that state, so per-batch
work grows with the batch, not with the history.

``run_until_caught_up`` processes everything that is in the source folder and
stops (``availableNow``); calling a job again with the same checkpoint folder
picks up only files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from salelens import schemas
from salelens.operators.aggregates import action_count_exprs, with_share_of_total
from salelens.operators.filters import drop_null_rows, filter_engagement, filter_not_young, filter_valid_profile
from salelens.operators.joins import broadcast_if_small
from salelens.operators.ranking import top_k, top_k_per_group
from salelens.plans.reports import demographic_rows
from salelens.schemas import PURCHASE, SALE_DAY
from salelens.session import path_exists
from salelens.sources import text
from salelens.sources.sinks import merge_by_key
from salelens.streaming.sinks import KeyedChangelog, VersionedTable, stage_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, keeps its checkpoint and writes its tables."""

    source: str
    checkpoint: str
    output: str

    def table(self, spark: SparkSession, name: str, schema: str | StructType | None = None) -> VersionedTable:
        return VersionedTable(spark, f"{self.output.rstrip('/')}/{name}", schema)

    def staged(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return stage_batch(batch, f"{self.output.rstrip('/')}/_batches", batch_id)


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream of Parquet files with the log schema."""
    reader = spark.readStream.schema(schemas.USER_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def raw_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered text lines (``raw_lines`` shape) as a stream of Parquet files."""
    reader = spark.readStream.schema(schemas.RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# All state stores of an executor share one memory limit (500 MB by default); what does not fit stays on disk.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; the caller's own come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input, then stop; raise if the query failed."""
    with _settings(spark, STATE_ON_DISK):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _updates(aggregated: DataFrame, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    return aggregated.writeStream.outputMode("update").foreachBatch(handle)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def stream_daily_action_counts(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per (day, action), updating past days when late rows arrive."""
    counts = paths.table(spark, "counts", "time_stamp string, action_type int, n_rows long")
    agg = log_stream(spark, paths.source, max_files_per_trigger).groupBy("time_stamp", "action_type").agg(
        F.count(F.lit(1)).alias("n_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.upsert(paths.staged(batch, batch_id), ["time_stamp", "action_type"], batch_id)

    run_until_caught_up(spark, _updates(agg, handle), paths.checkpoint)
    return counts.current()


def _ranking_job(spark: SparkSession, paths: StreamPaths, rows: DataFrame, key: str, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Keep the k values of ``key`` with most rows, of each ``within`` group if given, republished after each batch.

    Counts only grow, so the new best k are among the old best k and the keys
    that the batch changed; a batch touches nothing else.
    """
    count = [StructField(name, LongType()) for name in ("rank", "n")]
    ranking = paths.table(spark, "ranking", StructType([*[rows.schema[c] for c in within], count[0], rows.schema[key], count[1]]))
    agg = rows.groupBy(*within, key).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = ranking.before(batch_id)
        candidates = batch if before is None else before.drop("rank").unionByName(batch)
        newest = candidates.groupBy(*within, key).agg(F.max("n").alias("n"))
        ranked = top_k_per_group(newest, within, k, "n", [key]) if within else top_k(newest, k, "n", [key])
        ranking.write(ranked.select(*within, "rank", key, "n"), batch_id)

    run_until_caught_up(spark, _updates(agg, handle), paths.checkpoint)
    return ranking.current()


def stream_top_items(spark: SparkSession, paths: StreamPaths, day: str = SALE_DAY, k: int = 100,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale-day top-k engagement items, republished after each batch."""
    rows = filter_engagement(log_stream(spark, paths.source, max_files_per_trigger), day)
    return _ranking_job(spark, paths, rows, "item_id", k)


def stream_top_items_by_action(spark: SparkSession, paths: StreamPaths, day: str = SALE_DAY, k: int = 100,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """For each of cart, purchase and favourite, the top-k sale-day items, republished after each batch."""
    rows = filter_engagement(log_stream(spark, paths.source, max_files_per_trigger), day)
    return _ranking_job(spark, paths, rows, "item_id", k, ["action_type"])


def stream_merchant_daily_rank(spark: SparkSession, paths: StreamPaths, k: int = 10,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """For every day, the k merchants with the most purchase rows; late rows update their own day."""
    rows = log_stream(spark, paths.source, max_files_per_trigger).where(F.col("action_type") == PURCHASE)
    return _ranking_job(spark, paths, rows.withColumnRenamed("seller_id", "merchant_id"), "merchant_id", k, ["time_stamp"])


def stream_top_merchants_young(spark: SparkSession, paths: StreamPaths, info: DataFrame, day: str = SALE_DAY,
                               k: int = 100, max_files_per_trigger: int | None = None) -> DataFrame:
    """Young users' top-k sale-day merchants; profiles are a fixed table joined to each batch."""
    excluded = broadcast_if_small(filter_not_young(info), ["user_id"])
    rows = filter_engagement(log_stream(spark, paths.source, max_files_per_trigger), day).join(
        excluded, "user_id", "left_anti")
    return _ranking_job(spark, paths, rows.withColumnRenamed("seller_id", "merchant_id"), "merchant_id", k)


def stream_sale_day_merchant_buyers(spark: SparkSession, paths: StreamPaths, day: str = SALE_DAY,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct sale-day buyers and purchase rows per merchant.

    A deduplication keeps the checkpointed set of (merchant, buyer) pairs
    seen and passes on only first sightings; together with the purchase rows
    they feed one running aggregation per merchant, so a batch touches only
    the merchants it changed.
    """
    merchants = paths.table(spark, "merchants", "merchant_id long, n_buyers long, n_purchases long")
    purchases = log_stream(spark, paths.source, max_files_per_trigger).where(
        (F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE)).select(
        F.col("seller_id").alias("merchant_id"), "user_id")
    rows = purchases.select("merchant_id", F.lit(0).alias("new_buyer"), F.lit(1).alias("row"))
    first_seen = purchases.dropDuplicates(["merchant_id", "user_id"]).select(
        "merchant_id", F.lit(1).alias("new_buyer"), F.lit(0).alias("row"))
    agg = rows.unionByName(first_seen).groupBy("merchant_id").agg(
        F.sum("new_buyer").cast("long").alias("n_buyers"), F.sum("row").cast("long").alias("n_purchases"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merchants.upsert(paths.staged(batch, batch_id), ["merchant_id"], batch_id)

    run_until_caught_up(spark, _updates(agg, handle), paths.checkpoint)
    return merchants.current()


def stream_buyer_demographics(spark: SparkSession, paths: StreamPaths, info: DataFrame, day: str = SALE_DAY,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Gender and age-band shares of sale-day buyers, from a checkpointed set of buyers seen.

    The deduplication state is the set of buyers seen; each batch passes on
    only its new buyers, whose valid profile rows are counted per bucket and
    added to the running counts (a table of one row per code), so a batch
    costs O(new buyers).
    """
    counts = paths.table(spark, "bucket_counts")
    report = paths.table(spark, "demographics", "dimension string, bucket int, n long, ratio double")
    new_buyers = (
        log_stream(spark, paths.source, max_files_per_trigger)
        .where((F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE))
        .select("user_id").dropDuplicates(["user_id"])
    )
    valid = filter_valid_profile(info).select("user_id", "gender", "age_range")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = paths.staged(batch, batch_id)
        added = demographic_rows(valid.join(fresh, "user_id", "left_semi")).groupBy("dimension", "bucket").agg(
            F.count(F.lit(1)).alias("n"))
        before = counts.before(batch_id)
        merged = added if before is None else before.unionByName(added)
        current = counts.write(merged.groupBy("dimension", "bucket").agg(F.sum("n").cast("long").alias("n")), batch_id)
        report.write(with_share_of_total(current, within=["dimension"]).select("dimension", "bucket", "n", "ratio"),
                     batch_id)

    run_until_caught_up(spark, new_buyers.writeStream.outputMode("append").foreachBatch(handle), paths.checkpoint)
    return report.current()


def stream_new_buyer_pairs(spark: SparkSession, paths: StreamPaths, day: str = SALE_DAY,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs that bought on ``day`` with no earlier purchase; a late earlier purchase withdraws the pair.

    The purchase counts of every pair live in the state store.  A batch gets
    the counts of the pairs it changed and publishes the whole pair set anew
    (table ``new_buyer_pairs``): it costs one pass over the set, which holds
    only new buyers, and none over the log's past.
    """
    published = paths.table(spark, "new_buyer_pairs", "user_id long, merchant_id long, sale_purchases long")
    purchases = log_stream(spark, paths.source, max_files_per_trigger).where(F.col("action_type") == PURCHASE)
    agg = purchases.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.count_if(F.col("time_stamp") == day).alias("sale_purchases"),
        F.count_if(F.col("time_stamp") < day).alias("earlier_purchases"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = published.before(batch_id)
        known = None if before is None else before.withColumn("earlier_purchases", F.lit(0).cast("long"))
        merged = merge_by_key(known, paths.staged(batch, batch_id), ["user_id", "merchant_id"])
        published.write(merged.where("sale_purchases > 0 AND earlier_purchases = 0").drop("earlier_purchases"), batch_id)

    run_until_caught_up(spark, _updates(agg, handle), paths.checkpoint)
    return published.current()


def stream_pair_activity(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                         compact_every: int = 10) -> DataFrame:
    """The eight per-pair log features of every pair, exact across batches.

    One running aggregation keeps, for each pair, its counts and the sets of
    its items, categories and days.  A batch's rows are collapsed per pair in
    every task before they meet the state, so a batch reads and writes the
    state of each changed pair once, and a pair with many rows stays small.
    Each batch upserts only the pairs it changed into a keyed changelog; every
    ``compact_every`` batches the changelog writes a base version so that
    reading it stays bounded.
    """
    pairs = KeyedChangelog(spark, f"{paths.output.rstrip('/')}/pairs", ["user_id", "merchant_id"])
    kept = drop_null_rows(log_stream(spark, paths.source, max_files_per_trigger))
    agg = kept.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("total_logs"),
        *[F.size(F.collect_set(c)).cast("long").alias(name)
          for c, name in (("item_id", "unique_item_ids"), ("cat_id", "categories"), ("time_stamp", "browse_days"))],
        *action_count_exprs())

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs.write(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            pairs.compact(batch_id)

    run_until_caught_up(spark, _updates(agg, handle), paths.checkpoint)
    current = pairs.current()
    return spark.createDataFrame([], agg.schema) if current is None else current


def stream_log_ingest(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse delivered log lines into a typed table and a quarantine, exactly once.

    Each batch writes its typed rows and its quarantined lines as partition
    ``batch=<id>`` of two tables; a replayed batch overwrites its own partitions.
    Returns (typed rows, quarantined lines).
    """
    typed_path = f"{paths.output.rstrip('/')}/user_log"
    quarantine_path = f"{paths.output.rstrip('/')}/quarantine"
    lines = raw_line_stream(spark, paths.source, max_files_per_trigger).where(
        F.col("file_name").startswith(text.LOG_PREFIX))

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = text.classify_lines(paths.staged(batch, batch_id))
        for df, path in ((text.typed_log_rows(classified), typed_path), (text.quarantined(classified), quarantine_path)):
            (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    run_until_caught_up(spark, lines.writeStream.foreachBatch(handle), paths.checkpoint)
    parsed = text.classify_lines(spark.createDataFrame([], schemas.RAW_LINES))

    def written(empty: DataFrame, path: str) -> DataFrame:
        return spark.read.schema(empty.schema).parquet(path).drop("batch") if path_exists(spark, path) else empty

    return written(text.typed_log_rows(parsed), typed_path), written(text.quarantined(parsed), quarantine_path)
