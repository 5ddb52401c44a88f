"""Text-line parsing, quarantine and the from-text reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salelens import schemas
from salelens.plans import text_reports
from salelens.sources import tables, text
from tests.conftest import assert_same_rows, duck_rows

SQL_CASES = [
    (text.load_user_log_text_at, text.LOAD_USER_LOG_TEXT_SQL),
    (text.load_user_info_text_at, text.LOAD_USER_INFO_TEXT_SQL),
    (text.quarantine_raw_lines_at, text.QUARANTINE_RAW_LINES_SQL),
    (text_reports.top_items_from_text_at, text_reports.TOP_ITEMS_FROM_TEXT_SQL),
    (text_reports.top_merchants_young_from_text_at, text_reports.TOP_MERCHANTS_YOUNG_FROM_TEXT_SQL),
    (text_reports.buyer_demographics_from_text_at, text_reports.BUYER_DEMOGRAPHICS_FROM_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


# Hand-made delivery lines covering each rule; the content is made up for the test.
LINES = [
    (1, "user_log_000.csv", schemas.USER_LOG_HEADER),
    (2, "user_log_000.csv", "1,2,3,4,5,1111,2"),
    (3, "user_log_000.csv", "1,2,3,4,,0229,0\r"),
    (4, "user_log_000.csv", "1,2,3,4,5,0230,0"),
    (5, "user_log_000.csv", "1,2,3,-4,5,1111,0"),
    (6, "user_log_000.csv", "1,2,3,4,5,1111,4"),
    (7, "user_log_000.csv", ""),
    (8, "user_log_000.csv", "1,2,3,4,5,1111,2,9"),
    (9, "user_log_000.csv", "99999999999999999999,2,3,4,5,1111,2"),
    (10, "user_log_000.csv", "1,2,3,4,5,1111,2\r\r"),
    (11, "user_info_000.csv", schemas.USER_INFO_HEADER),
    (12, "user_info_000.csv", "7,3,"),
    (13, "user_info_000.csv", "7,,"),
    (14, "user_info_000.csv", "7,9,1"),
    (15, "user_info_000.csv", "7,3"),
    (16, "notes.txt", "hello"),
    (17, "user_log_000.csv", "1,2,3,4,5,1311,2"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, schemas.RAW_LINES)


def test_partition_of_lines(raw):
    classified = text.classify_lines(raw)
    valid = {r.line_id for r in text.typed_log_rows(classified).collect()} | \
        {r.line_id for r in text.typed_info_rows(classified).collect()}
    headers = {r.line_id for r in classified.where("is_header").collect()}
    bad = {r.line_id: r.reason for r in text.quarantined(classified).collect()}
    assert valid == {2, 3, 12, 13}
    assert headers == {1, 11}
    assert bad == {4: "bad_day", 5: "bad_id", 6: "bad_action", 7: "field_count", 8: "field_count",
                   9: "bad_id", 10: "bad_action", 14: "bad_code", 15: "field_count", 16: "unknown_file",
                   17: "bad_day"}
    assert valid.isdisjoint(headers) and valid.isdisjoint(bad) and headers.isdisjoint(bad)
    assert len(valid) + len(headers) + len(bad) == len(LINES)


def test_typed_values(raw):
    rows = {r.line_id: r for r in text.load_user_log_text(raw).collect()}
    assert rows[3].brand_id is None and rows[3].time_stamp == "0229" and rows[3].action_type == 0
    info = {r.line_id: (r.user_id, r.age_range, r.gender) for r in text.load_user_info_text(raw).collect()}
    assert info == {12: (7, 3, None), 13: (7, None, None)}


def test_java_split_rules(spark):
    df = spark.createDataFrame([("7,3,",), ("5,,1",), ("7,3,\r",), (",,,",)], "line string")
    from salelens.functions.columns import split_fields_dropping_trailing_empty

    sizes = [r[0] for r in df.select(F.size(split_fields_dropping_trailing_empty(F.col("line")))).collect()]
    assert sizes == [2, 3, 3, 1]


def test_valid_lines_round_trip_to_table(spark, sf001):
    raw = tables.raw_lines(spark, sf001)
    typed = text.load_user_log_text(raw)
    assert typed.where(F.col("user_id").isNull() | F.col("time_stamp").isNull()).count() == 0
    total = raw.count()
    classified = text.classify_lines(raw)
    parts = (text.typed_log_rows(classified).count() + text.typed_info_rows(classified).count()
             + classified.where("is_header").count() + text.quarantined(classified).count())
    assert parts == total


def test_a_carriage_return_stays_in_its_line(spark, tmp_path):
    """Made-up lines; the action of the first ends in a stray carriage return, so the row does not count."""
    from salelens.plans.text_reports import read_log_text_files, top_items_from_text

    (tmp_path / "user_log_001.csv").write_bytes(b"1,10,1,100,5,1111,2\r\n1,11,1,100,5,1111,2\n")
    lines = read_log_text_files(spark, str(tmp_path))
    assert lines.count() == 2
    assert [r.item_id for r in top_items_from_text(lines).collect()] in ([11], ["11"])
