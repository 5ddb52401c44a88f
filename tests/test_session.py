"""The shared scratch folder comes from the session's checkpoint setting."""

from __future__ import annotations

import pytest

from salelens.operators import joins
from salelens.session import ScratchTables, checkpoint_root, path_exists, remove_scratch, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_broadcast_only_under_the_bound(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,)], "user_id long")
    small = joins.broadcast_if_small(keys, ["user_id"], max_broadcast_rows=3)
    large = joins.broadcast_if_small(keys, ["user_id"], max_broadcast_rows=2)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()
    assert sorted(r.user_id for r in small.collect()) == sorted(r.user_id for r in large.collect()) == [1, 2]


def test_only_own_scratch_folders_are_removed(spark, tmp_path):
    tables = ScratchTables(spark, "test")
    assert tables.write(spark.range(3), "rows").count() == 3
    path = tables.paths["rows"]
    tables.drop("rows")
    assert not path_exists(spark, path)
    with pytest.raises(ValueError):
        remove_scratch(spark, str(tmp_path))
    assert tmp_path.exists()
