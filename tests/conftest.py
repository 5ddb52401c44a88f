"""Shared fixtures: one local Spark session, the test data folder and a DuckDB runner."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from salelens.session import build_session

TABLE_NAMES = ["user_log", "user_info", "train_pairs", "test_pairs", "raw_lines"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="salelens-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_rows(base: str, sql: str) -> list[tuple]:
    """Run DuckDB ``sql`` over the tables of folder ``base`` registered as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def normalise(rows, digits: int = 9) -> list[tuple]:
    """Rows as sortable tuples with floats rounded and lists flattened to tuples."""
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, float):
                vals.append(("f", None if math.isnan(v) else round(v, digits)))
            elif isinstance(v, (list, tuple)):
                vals.append(("l", tuple(round(x, digits) if isinstance(x, float) else x for x in v)))
            elif v is None:
                vals.append(("n", None))
            else:
                vals.append(("v", v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected_rows, digits: int = 9):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp = normalise(expected_rows, digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
