"""Streaming jobs end equal to their batch counterparts, across restarts and late rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from salelens.plans import features, reports
from salelens.sources import tables, text
from salelens.streaming import jobs
from tests.conftest import assert_same_rows


def _paths() -> jobs.StreamPaths:
    root = tempfile.mkdtemp(prefix="salelens-stream-")
    return jobs.StreamPaths(os.path.join(root, "in"), os.path.join(root, "ckpt"), os.path.join(root, "out"))


def _deliver(df, folder: str, files: int) -> None:
    df.repartition(files).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def log(spark, sf0001):
    return tables.user_log(spark, sf0001)


@pytest.fixture(scope="module")
def halves(log):
    first = log.where(F.xxhash64(*log.columns) % 2 == 0)
    second = log.where(F.xxhash64(*log.columns) % 2 != 0)
    return first, second


def _two_deliveries(run, halves, paths):
    first, second = halves
    _deliver(first, paths.source, 3)
    run()
    _deliver(second, paths.source, 3)
    return run()


def test_top_items_and_young_merchants(spark, log, halves, sf0001):
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_top_items(spark, paths, max_files_per_trigger=2), halves, paths)
    assert_same_rows(got, [tuple(r) for r in reports.top_items(log).collect()])
    info = tables.user_info(spark, sf0001)
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_top_merchants_young(spark, paths, info, max_files_per_trigger=2),
                          halves, paths)
    assert_same_rows(got, [tuple(r) for r in reports.top_merchants_young(log, info).collect()])


def test_buyers_and_demographics(spark, log, halves, sf0001):
    info = tables.user_info(spark, sf0001)
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_buyer_demographics(spark, paths, info, max_files_per_trigger=2),
                          halves, paths)
    assert_same_rows(got, [tuple(r) for r in reports.buyer_demographics(log, info).collect()])
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_sale_day_merchant_buyers(spark, paths, max_files_per_trigger=2),
                          halves, paths)
    exact = (log.where("time_stamp = '1111' AND action_type = 2")
             .groupBy(F.col("seller_id").alias("merchant_id"))
             .agg(F.count_distinct("user_id").alias("n_buyers"), F.count(F.lit(1)).alias("n_purchases")))
    assert_same_rows(got, [tuple(r) for r in exact.collect()])


def test_pair_activity(spark, log, halves):
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_pair_activity(spark, paths, max_files_per_trigger=2), halves, paths)
    expected = features.pair_log_features(log.dropna())
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_streams_without_any_delivery_are_empty(spark, sf0001):
    info = tables.user_info(spark, sf0001)
    for job, more in ((jobs.stream_daily_action_counts, ()), (jobs.stream_top_items, ()), (jobs.stream_merchant_daily_rank, ()), (jobs.stream_top_merchants_young, (info,)),
                      (jobs.stream_sale_day_merchant_buyers, ()), (jobs.stream_buyer_demographics, (info,)), (jobs.stream_new_buyer_pairs, ()), (jobs.stream_pair_activity, ())):
        paths = _paths()
        os.makedirs(paths.source, exist_ok=True)
        found = job(spark, paths, *more)
        assert found.count() == 0
        _deliver(tables.user_log(spark, sf0001), paths.source, 1)
        assert job(spark, paths, *more).schema.simpleString() == found.schema.simpleString()
    paths = _paths()
    os.makedirs(paths.source, exist_ok=True)
    assert [df.count() for df in jobs.stream_log_ingest(spark, paths)] == [0, 0]


def test_log_ingest_exactly_once(spark, sf0001):
    raw = tables.raw_lines(spark, sf0001)
    paths = _paths()
    first = raw.where(F.col("line_id") % 2 == 0)
    second = raw.where(F.col("line_id") % 2 == 1)
    _deliver(first, paths.source, 2)
    jobs.stream_log_ingest(spark, paths, 1)
    jobs.stream_log_ingest(spark, paths, 1)
    _deliver(second, paths.source, 2)
    typed, quarantine = jobs.stream_log_ingest(spark, paths, 1)
    assert_same_rows(typed, [tuple(r) for r in text.load_user_log_text(raw).collect()])
    log_lines = raw.where(F.col("file_name").startswith("user_log"))
    assert_same_rows(quarantine.select("line_id", "file_name", "reason"),
                     [tuple(r) for r in text.quarantine_raw_lines(log_lines).collect()])


def test_pair_activity_with_compaction(spark, log, halves):
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_pair_activity(spark, paths, max_files_per_trigger=1, compact_every=2),
                          halves, paths)
    assert_same_rows(got, [tuple(r) for r in features.pair_log_features(log.dropna()).collect()])
    assert os.path.isdir(os.path.join(paths.output, "pairs_base"))


def test_changelog_keeps_the_newest_row_per_key(spark):
    from salelens.streaming.sinks import KeyedChangelog

    table = KeyedChangelog(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"])
    table.write(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    table.write(spark.createDataFrame([(2, 21)], "k int, v int"), 1)
    table.compact(1)
    table.write(spark.createDataFrame([(1, 12), (3, 30)], "k int, v int"), 2)
    assert {tuple(r) for r in table.current().collect()} == {(1, 12), (2, 21), (3, 30)}
    assert {tuple(r) for r in table.current(upto=1).collect()} == {(1, 10), (2, 21)}


def test_top_items_by_action_across_restart(spark, log, halves):
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_top_items_by_action(spark, paths, max_files_per_trigger=2), halves, paths)
    assert_same_rows(got, [tuple(r) for r in reports.top_items_by_action(log).collect()])


def test_a_batch_written_but_not_committed_is_redone_once(spark, log, halves):
    paths = _paths()
    first, second = halves
    for part in (first, second):
        _deliver(part, paths.source, 2)
        jobs.stream_top_items(spark, paths, k=20)
        commits = os.path.join(paths.checkpoint, "commits")
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        for name in (str(last), f".{last}.crc"):
            os.remove(os.path.join(commits, name))
    got = jobs.stream_top_items(spark, paths, k=20)
    assert_same_rows(got, [tuple(r) for r in reports.top_items(log, k=20).collect()])


def test_merchant_daily_rank_with_late_rows(spark, log, halves):
    paths = _paths()
    got = _two_deliveries(lambda: jobs.stream_merchant_daily_rank(spark, paths, max_files_per_trigger=2), halves, paths)
    assert_same_rows(got, [tuple(r) for r in reports.merchant_daily_rank(log).collect()])


def test_pair_state_is_kept_once_and_on_disk(spark, log):
    paths, key = _paths(), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    _deliver(log, paths.source, 1)
    jobs.stream_pair_activity(spark, paths)
    assert spark.conf.get(key) == before
    assert os.listdir(os.path.join(paths.checkpoint, "state")) == ["0"]  # one stateful step
    files = {name for _, _, names in os.walk(os.path.join(paths.checkpoint, "state")) for name in names}
    assert any(name.endswith((".zip", ".changelog")) for name in files) and not any(name.endswith(".delta") for name in files)
