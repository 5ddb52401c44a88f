"""Day-partitioned log, exactly-once ingest, profile upsert and incremental pair features."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import pytest

from salelens import schemas
from salelens.plans import features, storage
from salelens.sources import tables, text
from tests.conftest import assert_same_rows, duck_rows


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="salelens-test-"), name)


def test_log_by_day_round_trip_and_day_rewrite(spark, sf001):
    log = tables.user_log(spark, sf001)
    path = _fresh("log")
    storage.write_log_by_day(log, path)
    back = storage.read_log_by_day(spark, path)
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    assert_same_rows(storage.day_summary(back), duck_rows(sf001, storage.WRITE_LOG_BY_DAY_SQL))
    # Rewrite one day with only its purchase rows; the other days stay as they were.
    day = log.where("time_stamp = '0601' AND action_type = 2")
    storage.write_log_by_day(day, path)
    again = storage.read_log_by_day(spark, path)
    assert again.where("time_stamp = '0601'").count() == day.count()
    assert again.where("time_stamp <> '0601'").exceptAll(log.where("time_stamp <> '0601'")).count() == 0
    assert again.where("time_stamp <> '0601'").count() == log.where("time_stamp <> '0601'").count()
    plan = again.where("time_stamp = '1111'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time_stamp" in plan


def test_ingest_is_exactly_once(spark, odd):
    raw = tables.raw_lines(spark, odd)
    root = _fresh("ingest")
    first = storage.ingest_log_delivery(spark, raw, root + "/log", root + "/q")
    second = storage.ingest_log_delivery(spark, raw, root + "/log", root + "/q")
    assert first and second == []
    final = storage.read_log_table(spark, tables.user_log(spark, odd), root + "/log")
    got = final.groupBy("time_stamp", "action_type").agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(got, duck_rows(odd, storage.INGEST_LOG_DELIVERY_SQL))
    quarantined = spark.read.parquet(root + "/q").count()
    assert quarantined == text.quarantine_raw_lines(raw.where(F.col("file_name").startswith("user_log"))).count()


def test_ingest_at_matches_sql(spark, sf001):
    assert_same_rows(storage.ingest_log_delivery_at(spark, sf001), duck_rows(sf001, storage.INGEST_LOG_DELIVERY_SQL))


def test_profile_upsert(spark, odd):
    got = storage.upsert_user_profiles_at(spark, odd)
    assert_same_rows(got, duck_rows(odd, storage.UPSERT_USER_PROFILES_SQL))
    assert got.count() == got.select("user_id").distinct().count()


def test_profile_upsert_rerun_is_no_op(spark):
    table = _fresh("profiles")
    info = spark.createDataFrame([(1, 3, 0), (2, 4, 1)], schemas.USER_INFO)
    raw = spark.createDataFrame([(10, "user_info_001.csv", "2,,1"), (11, "user_info_001.csv", "3,5,0"),
                                 (12, "user_info_001.csv", "2,6,0")], schemas.RAW_LINES)
    once = {tuple(r) for r in storage.upsert_user_profiles(spark, table, raw, info).collect()}
    twice = {tuple(r) for r in storage.upsert_user_profiles(spark, table, raw).collect()}
    assert once == twice == {(1, 3, 0, "base"), (2, 6, 0, "update"), (3, 5, 0, "update")}


def test_incremental_features_equal_full_recompute(spark, odd):
    got = storage.pair_features_incremental_at(spark, odd)
    assert_same_rows(got, duck_rows(odd, storage.PAIR_FEATURES_INCREMENTAL_SQL))


def test_incremental_distinct_counts_across_deliveries(spark):
    state = storage.PairFeatureState(spark, _fresh("state"))
    first = spark.createDataFrame([(1, 10, 1, 100, 5, "0601", 0), (1, 11, 1, 100, 5, "0601", 2)], schemas.USER_LOG)
    second = spark.createDataFrame([(1, 10, 1, 100, 5, "0602", 0), (1, 12, 2, 100, 5, "0601", 3)], schemas.USER_LOG)
    assert state.apply("a", first) and state.apply("b", second) and not state.apply("b", second)
    train = spark.createDataFrame([(1, 100, 1)], schemas.TRAIN_PAIRS)
    info = spark.createDataFrame([(1, 2, 0)], schemas.USER_INFO)
    row = storage.pair_features_incremental(state, train, info).collect()[0]
    both = first.unionByName(second)
    full = features.pair_features(train, both, info).collect()[0]
    assert tuple(row) == tuple(full)
    assert (row.total_logs, row.unique_item_ids, row.categories, row.browse_days) == (4, 3, 2, 2)


def test_merge_by_key_treats_null_keys_as_keys(spark):
    from salelens.sources.sinks import merge_by_key

    cur = spark.createDataFrame([("0601", None, 1), ("0601", 2, 5)], "d string, a int, n long")
    upd = spark.createDataFrame([("0601", None, 3)], "d string, a int, n long")
    assert {tuple(r) for r in merge_by_key(cur, upd, ["d", "a"]).collect()} == {("0601", None, 3), ("0601", 2, 5)}


def test_ingest_rerun_after_a_stop_between_tables(spark, sf0001):
    raw = tables.raw_lines(spark, sf0001)
    root = _fresh("ingest-stop")
    log_table, quarantine = root + "/log", root + "/q"
    # A run that stopped after writing the log rows but before the quarantine and the ledger.
    classified = text.classify_lines(raw.where(F.col("file_name").startswith("user_log")))
    partial = text.typed_log_rows(classified, extra=("file_name",)).withColumnRenamed("file_name", "delivery")
    partial.write.partitionBy("delivery").parquet(log_table)
    assert storage.read_log_table(spark, tables.user_log(spark, sf0001), log_table).count() == \
        tables.user_log(spark, sf0001).count()
    written = storage.ingest_log_delivery(spark, raw, log_table, quarantine)
    assert written
    final = storage.read_log_table(spark, tables.user_log(spark, sf0001), log_table)
    assert final.count() == tables.user_log(spark, sf0001).count() + text.load_user_log_text(raw).count()
    assert spark.read.parquet(quarantine).count() == text.quarantined(classified).count()


def test_pairs_labelled_later_keep_their_history_and_stopped_attempts_leave_no_trace(spark, monkeypatch):
    """Made-up rows; the second delivery first stops before it is marked as applied."""
    state = storage.PairFeatureState(spark, _fresh("state-stop"))
    first = spark.createDataFrame([(1, 10, 1, 100, 5, "0601", 0), (2, 11, 1, 100, 5, "0601", 2)], schemas.USER_LOG)
    second = spark.createDataFrame([(2, 12, 2, 100, 5, "0602", 3)], schemas.USER_LOG)
    assert state.apply("a", first)
    write = storage._overwrite_partitions

    def stops_at_the_marker(df, path, column):
        if path.endswith("applied"):
            raise RuntimeError("stopped")
        write(df, path, column)

    monkeypatch.setattr(storage, "_overwrite_partitions", stops_at_the_marker)
    with pytest.raises(RuntimeError):
        state.apply("b", second)
    monkeypatch.setattr(storage, "_overwrite_partitions", write)
    assert state.apply("b", second)
    info = spark.createDataFrame([(1, 2, 0), (2, 3, 1)], schemas.USER_INFO)
    train = spark.createDataFrame([(1, 100, 1), (2, 100, 0)], schemas.TRAIN_PAIRS)
    got = storage.refresh_pair_features(state, train, info, _fresh("features"))
    full = features.pair_features(train, first.unionByName(second), info)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))


def test_delivery_with_only_malformed_lines(spark):
    raw = spark.createDataFrame([(1, "user_log_001.csv", "broken"), (2, "user_log_001.csv", "1,2")], schemas.RAW_LINES)
    root = _fresh("only-bad")
    base = spark.createDataFrame([(1, 10, 1, 100, 5, "0601", 0)], schemas.USER_LOG)
    assert storage.ingest_log_delivery(spark, raw, f"{root}/log", f"{root}/quarantine") == ["user_log_001.csv"]
    assert storage.read_log_table(spark, base, f"{root}/log").count() == 1


def test_key_filter_gives_the_same_rows_beyond_the_broadcast_bound(spark):
    from salelens.operators.joins import restrict_to_keys

    big = spark.createDataFrame([(i % 5, i) for i in range(50)], "user_id long, n int")
    keys = spark.createDataFrame([(1,), (1,), (3,)], "user_id long")
    few, many = (restrict_to_keys(big, keys, ["user_id"], bound) for bound in (10, 1))
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 20
