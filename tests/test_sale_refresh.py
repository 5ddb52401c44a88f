"""The report refresh: its result, reruns, and runs that stop after any step."""

from __future__ import annotations

import pytest

from salelens.plans import refresh
from salelens.session import scratch_path
from salelens.sources import tables
from tests.conftest import assert_same_rows, duck_rows


def new_store(spark, base):
    return refresh.SaleReportStore(spark, scratch_path(spark, "refresh-test"), tables.user_log(spark, base), tables.user_info(spark, base))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reports_match_the_updated_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(refresh.refresh_sale_reports_at(spark, base), duck_rows(base, refresh.REFRESH_SALE_REPORTS_SQL))


def test_a_stop_after_any_step_changes_nothing(spark, sf0001, monkeypatch):
    raw = tables.raw_lines(spark, sf0001)
    names = sorted(r.file_name for r in raw.select("file_name").distinct().collect())
    first, store, write = raw.where(raw.file_name.isin(names[::2])), new_store(spark, sf0001), refresh.SaleReportStore._write
    before = rows(store.apply(first))
    seen = rows(store.log().groupBy("time_stamp").count()), store.profiles().count(), store.quarantine().count()
    for steps in range(5):
        left = [steps]

        def stops(self, df, table):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            return write(self, df, table)

        monkeypatch.setattr(refresh.SaleReportStore, "_write", stops)
        with pytest.raises(RuntimeError):
            store.apply(raw)
        assert rows(store.reports()) == before
        assert (rows(store.log().groupBy("time_stamp").count()), store.profiles().count(), store.quarantine().count()) == seen
    monkeypatch.setattr(refresh.SaleReportStore, "_write", write)
    after = rows(store.apply(raw))
    assert after == rows(refresh.refresh_sale_reports_at(spark, sf0001))
    assert rows(store.apply(raw)) == after and rows(store.apply(first)) == after
    assert store.log().count() == tables.user_log(spark, sf0001).count() + refresh.text.load_user_log_text(raw).count()


def test_a_delivery_without_valid_lines_leaves_the_reports(spark, sf0001):
    store = new_store(spark, sf0001)
    junk = spark.createDataFrame([(1, "user_log_1.csv", "made up, not a log line"), (2, "user_info_1.csv", "")], "line_id long, file_name string, line string")
    log, info = tables.user_log(spark, sf0001), refresh.dedupe_user_info(tables.user_info(spark, sf0001))
    assert rows(store.apply(junk)) == rows(refresh.sale_reports(log, info))
    assert store.quarantine().count() == 2
