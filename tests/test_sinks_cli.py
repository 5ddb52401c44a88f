"""Report files, CSV readers and the command-line entry points, as round trips."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

from pyspark.sql import Observation

from salelens import cli, schemas
from salelens.plans import reports
from salelens.sources import files, tables
from salelens.sources.sinks import read_snapshot, stage_table, upsert_snapshot, write_ranked_report
from tests.conftest import duck_rows
from tests.test_reports import GOLDEN_INFO, GOLDEN_LOG


def _csv(path: str, header: str, rows) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")
    return path


def _read_parts(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        opener = gzip.open if part.endswith(".gz") else open
        with opener(part, "rt", encoding="utf-8") as f:
            lines.extend(line.rstrip("\n") for line in f)
    return lines


def test_gzip_ranked_report_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(), "top")
    ranked = reports.top_items_at(spark, sf001)
    write_ranked_report(ranked, out)
    lines = _read_parts(out)
    expected = [f"{r[0]}:{r[1]},{r[2]}" for r in sorted(duck_rows(sf001, reports.TOP_ITEMS_SQL))]
    assert lines == expected and glob.glob(os.path.join(out, "part-*.gz"))


def test_cli_reports_from_csv(spark):
    root = tempfile.mkdtemp(prefix="salelens-cli-")
    log = _csv(os.path.join(root, "user_log.csv"), schemas.USER_LOG_HEADER, GOLDEN_LOG)
    info = _csv(os.path.join(root, "user_info.csv"), schemas.USER_INFO_HEADER, GOLDEN_INFO)
    cli.main(["top-items", log, os.path.join(root, "items")])
    assert _read_parts(os.path.join(root, "items", "v=1")) == ["1:10,3", "2:20,3", "3:30,3", "4:11,2", "5:12,1", "6:40,1"]
    cli.main(["top-merchants-young", log, info, os.path.join(root, "merchants")])
    assert _read_parts(os.path.join(root, "merchants", "v=1")) == [
        "商家id:100,次数:6", "商家id:300,次数:3", "商家id:200,次数:1"]
    cli.main(["buyer-demographics", log, info, os.path.join(root, "demo")])
    assert _read_parts(os.path.join(root, "demo", "v=1")) == [
        "性别:0,比例:0.6", "性别:1,比例:0.4", "年龄段:2,比例:0.4", "年龄段:3,比例:0.2", "年龄段:5,比例:0.2",
        "年龄段:8,比例:0.2"]
    cli.main(["top-items", log, os.path.join(root, "items")])
    assert os.path.isdir(os.path.join(root, "items", "v=2"))


def test_csv_reader_sets_bad_lines_aside(spark):
    root = tempfile.mkdtemp()
    # Made-up delivery lines: one good, one with a non-numeric id, one short.
    path = _csv(os.path.join(root, "user_info.csv"), schemas.USER_INFO_HEADER, [(1, 2, 0), ("x7", 1, 1), (3, 4, None)])
    with open(path, "a", encoding="utf-8") as f:
        f.write("9\n")
    df = files.read_delimited(spark, path, schemas.USER_INFO, keep_corrupt=True)
    good = {tuple(r) for r in files.good_rows(df).collect()}
    bad = [r[files.CORRUPT] for r in files.bad_rows(df).collect()]
    assert good == {(1, 2, 0), (3, 4, None)}
    assert sorted(bad) == ["9", "x7,1,1"]


def test_csv_rows_do_not_depend_on_the_query(spark, capfd):
    root = tempfile.mkdtemp()
    # Made-up log lines: the brand of the second is no number, the third is short.
    rows = [(1, 10, 3, 4, 5, "1111", 2), (2, 20, 3, 4, "x", "1111", 2), (3, 30), (4, 40, 3, 4, None, "1111", 1)]
    path = _csv(os.path.join(root, "user_log.csv"), schemas.USER_LOG_HEADER, rows)
    counts = Observation()
    log = files.read_table_file(spark, path, "user_log", counts=counts)
    assert log.count() == 2 and (counts.get["lines"], counts.get["bad_lines"], counts.get["filled_brand_id"]) == (4, 2, 1)
    for columns in (["item_id"], ["brand_id", "item_id"], log.columns):
        assert sorted(r.item_id for r in log.select(*columns).collect()) == [10, 40]
    assert log.where("item_id > 10").count() == 1
    assert files.bad_rows(files.read_delimited(spark, path, schemas.USER_LOG, keep_corrupt=True)).select(files.CORRUPT).count() == 2
    cli.main(["top-items", path, os.path.join(root, "out")])
    assert "left out 2 malformed of 4 lines" in capfd.readouterr().err


def test_stage_and_snapshot_tables(spark, sf001):
    root = tempfile.mkdtemp()
    staged = stage_table(tables.user_info(spark, sf001), os.path.join(root, "info"))
    assert staged.count() == tables.user_info(spark, sf001).count()
    table = os.path.join(root, "pred")
    a = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.1)], "user_id long, merchant_id long, prob double")
    b = spark.createDataFrame([(1, 3, 0.9), (2, 2, 0.2)], "user_id long, merchant_id long, prob double")
    upsert_snapshot(spark, table, a, ["user_id", "merchant_id"])
    upsert_snapshot(spark, table, b, ["user_id", "merchant_id"])
    got = {tuple(r) for r in read_snapshot(spark, table).collect()}
    assert got == {(1, 2, 0.5), (1, 3, 0.9), (2, 2, 0.2)}


def test_cli_pair_features_ingest_and_model(spark, sf001, data_root):
    import csv

    root = tempfile.mkdtemp(prefix="salelens-cli-")

    def t(name: str) -> str:
        return os.path.join(sf001, f"{name}.parquet")

    cli.main(["pair-features", t("train_pairs"), t("user_log"), t("user_info"), os.path.join(root, "pf")])
    part = glob.glob(os.path.join(root, "pf", "v=1", "part-*.csv"))
    assert len(part) == 1
    with open(part[0], encoding="utf-8") as f:
        header = next(csv.reader(f))
    assert header[:3] == ["user_id", "merchant_id", "label"] and len(header) == 13
    cli.main(["ingest-log", t("raw_lines"), os.path.join(root, "log"), os.path.join(root, "q")])
    assert glob.glob(os.path.join(root, "log", "delivery=*"))
    cli.main(["repeat-buyer-model", t("train_pairs"), t("user_log"), t("user_info"), os.path.join(root, "model")])
    best = spark.read.option("header", True).csv(os.path.join(root, "model", "v=1", "best")).collect()
    assert len(best) == 1 and int(best[0].num_voters) in range(3, 16, 2)
    assert spark.read.parquet(os.path.join(root, "model", "v=1", "sweep")).count() == 7


def test_cli_text_commands(spark):
    from salelens import schemas as S

    root = tempfile.mkdtemp(prefix="salelens-cli-")
    folder = os.path.join(root, "delivery")
    os.makedirs(folder)
    # Made-up delivery file: a header, two good lines, a short line and a junk line.
    with open(os.path.join(folder, "user_log_001.csv"), "w", encoding="utf-8") as f:
        f.write(S.USER_LOG_HEADER + "\n1,10,1,100,5,1111,2\n2,10,1,100,,1111,3\n3,11\nzz,,,\n")
    cli.main(["top-items-from-text", folder, os.path.join(root, "ranked")])
    assert _read_parts(os.path.join(root, "ranked", "v=1", "ranking")) == ["1:10,2"]
    skipped = {r.reason: int(r.n) for r in spark.read.option("header", True)
               .csv(os.path.join(root, "ranked", "v=1", "skipped_lines")).collect()}
    assert skipped == {"too_few_fields": 2, "other_day": 1}
    cli.main(["parse-lines", folder, os.path.join(root, "parsed")])
    rows = spark.read.parquet(os.path.join(root, "parsed", "v=1", "rows", "user_log")).collect()
    bad = spark.read.parquet(os.path.join(root, "parsed", "v=1", "quarantine")).collect()
    assert sorted(r.user_id for r in rows) == [1, 2] and sorted(r.reason for r in bad) == ["field_count", "field_count"]


def test_next_version_skips_a_write_that_did_not_finish(spark, tmp_path):
    from salelens.sources.sinks import next_version, read_snapshot, write_snapshot

    table = str(tmp_path / "table")
    (tmp_path / "table" / "v=1").mkdir(parents=True)
    assert next_version(spark, table) == 2
    assert write_snapshot(spark.range(3), table) == 2 and read_snapshot(spark, table).count() == 3
