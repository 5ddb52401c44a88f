"""Each building block, run alone over the tables, against its DuckDB SQL."""

from __future__ import annotations

import glob
import os

import pytest

from salelens.plans import blocks
from salelens.sources import tables
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (blocks.project_columns_at, blocks.PROJECT_COLUMNS_SQL),
    (blocks.filter_engagement_at, blocks.FILTER_ENGAGEMENT_SQL),
    (blocks.filter_action_at, blocks.FILTER_ACTION_SQL),
    (blocks.filter_field_count_at, blocks.FILTER_FIELD_COUNT_SQL),
    (blocks.filter_not_young_at, blocks.FILTER_NOT_YOUNG_SQL),
    (blocks.filter_valid_profile_at, blocks.FILTER_VALID_PROFILE_SQL),
    (blocks.drop_null_rows_at, blocks.DROP_NULL_ROWS_SQL),
    (blocks.fill_zero_at, blocks.FILL_ZERO_SQL),
    (blocks.join_semi_at, blocks.JOIN_SEMI_SQL),
    (blocks.join_anti_at, blocks.JOIN_ANTI_SQL),
    (blocks.join_left_profile_at, blocks.JOIN_LEFT_PROFILE_SQL),
    (blocks.join_left_pair_at, blocks.JOIN_LEFT_PAIR_SQL),
    (blocks.count_by_key_at, blocks.COUNT_BY_KEY_SQL),
    (blocks.distinct_keys_at, blocks.DISTINCT_KEYS_SQL),
    (blocks.count_all_at, blocks.COUNT_ALL_SQL),
    (blocks.value_counts_at, blocks.VALUE_COUNTS_SQL),
    (blocks.share_of_total_at, blocks.SHARE_OF_TOTAL_SQL),
    (blocks.count_distinct_by_key_at, blocks.COUNT_DISTINCT_BY_KEY_SQL),
    (blocks.count_by_action_at, blocks.COUNT_BY_ACTION_SQL),
    (blocks.rank_rows_at, blocks.RANK_ROWS_SQL),
    (blocks.sort_by_count_at, blocks.SORT_BY_COUNT_SQL),
    (blocks.split_field_at, blocks.SPLIT_FIELD_SQL),
    (blocks.regex_full_match_at, blocks.REGEX_FULL_MATCH_SQL),
    (blocks.format_line_at, blocks.FORMAT_LINE_SQL),
    (blocks.sink_ranked_report_at, blocks.SINK_RANKED_REPORT_SQL),
    (blocks.sink_csv_single_at, blocks.SINK_CSV_SINGLE_SQL),
    (blocks.stage_table_at, blocks.STAGE_TABLE_SQL),
    (blocks.assemble_features_at, blocks.ASSEMBLE_FEATURES_SQL),
    (blocks.binarize_label_at, blocks.BINARIZE_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


def test_sorted_counts_come_in_order(spark, sf001):
    rows = [tuple(r) for r in blocks.sort_by_count_at(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_rank_all_is_dense_over_many_partitions(spark, sf001):
    from salelens.operators.ranking import rank_all

    counts = blocks.count_by_key_at(spark, sf001)
    ranks = [r.rank for r in rank_all(counts, "n", ["item_id"], partitions=7).collect()]
    assert sorted(ranks) == list(range(1, counts.count() + 1))


def test_demographic_lines_round_trip(spark, sf001):
    lines = [r.line for r in blocks.sink_text_at(spark, sf001).collect()]
    from salelens.plans import reports

    demo = reports.buyer_demographics_at(spark, sf001).collect()
    assert len(lines) == len(demo)
    assert lines[0].startswith("性别:") and lines[-1].startswith("年龄段:")


def test_single_csv_file(spark, sf001, tmp_path):
    from salelens.plans import features
    from salelens.sources.sinks import write_single_csv

    out = str(tmp_path / "pf")
    write_single_csv(features.pair_features_at(spark, sf001), out)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1


def test_log_schema_round_trip(spark, sf001):
    assert tables.user_log(spark, sf001).columns[0] == "user_id"


def test_scans_read_only_needed_columns(spark, sf001):
    from salelens.plans import reports

    plan = reports.top_items_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<item_id:bigint,time_stamp:string,action_type:int>" in plan
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111), In(action_type, [1,2,3])]" in plan
