"""Writers for reports and tables.

Report lines are written as UTF-8 text, one part file, in rank order.  Tables
that later steps read back go to Parquet.  Tables that are updated in place
(profiles, predictions) are kept as numbered snapshots: a new version is
written next to the old one and readers pick the newest complete version, so
a failed write never damages the table and a rerun can simply write again.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.session import is_local_path, local_path


def write_lines(lines: DataFrame, path: str, order_cols: list[str], line_col: str = "line",
                compression: str | None = None) -> None:
    """Write one text line per row, sorted by ``order_cols``, as one UTF-8 part file.

    Use it for small report tables (a ranking, a share table): all lines go
    through one task.
    """
    writer = lines.repartition(1).sortWithinPartitions(*order_cols).select(line_col).write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def rank_line(key_col: str = "item_id") -> Column:
    """``{rank}:{key},{n}``."""
    return F.concat(F.col("rank").cast("string"), F.lit(":"), F.col(key_col).cast("string"), F.lit(","),
                    F.col("n").cast("string"))


def merchant_line() -> Column:
    """``商家id:{merchant_id},次数:{n}`` ("merchant id", "count")."""
    return F.concat(F.lit("商家id:"), F.col("merchant_id").cast("string"), F.lit(",次数:"), F.col("n").cast("string"))


def write_ranked_report(ranked: DataFrame, path: str, key_col: str = "item_id", compression: str | None = "gzip") -> None:
    """Write ``rank:key,n`` lines in rank order, gzip-compressed unless ``compression`` says otherwise."""
    write_lines(ranked.select("rank", rank_line(key_col).alias("line")), path, ["rank"], compression=compression)


def write_merchant_report(ranked: DataFrame, path: str, compression: str | None = None) -> None:
    """Write the young-user merchant ranking as ``商家id:{merchant_id},次数:{n}`` lines in rank order."""
    write_lines(ranked.select("rank", merchant_line().alias("line")), path, ["rank"], compression=compression)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV parts with headers, one for each task; fails if ``path`` exists."""
    df.write.option("header", True).option("encoding", "UTF-8").csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one UTF-8 CSV part file with a header; fails if ``path`` exists.

    One file means one writing task: use it where a single file is the point
    (an export or a submission), not for tables that later jobs read.
    """
    df.repartition(1).write.option("header", True).option("encoding", "UTF-8").csv(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Save an intermediate table as Parquet and read it back, cutting the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------
# Snapshot tables
# --------------------------------------------------------------------------

_VERSION = re.compile(r"^v=(\d+)$")


def _list_versions(spark: SparkSession, table: str, complete: bool = True) -> list[int]:
    if is_local_path(table):
        root = local_path(table)
        if not os.path.isdir(root):
            return []
        names = [n for n in os.listdir(root) if not complete or os.path.exists(os.path.join(root, n, "_SUCCESS"))]
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(table)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(hpath)
                 if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return sorted(int(m.group(1)) for m in (_VERSION.match(n) for n in names) if m)


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = _list_versions(spark, table)
    return versions[-1] if versions else None


def next_version(spark: SparkSession, table: str) -> int:
    """The version after the newest folder of ``table``, even one whose write did not finish."""
    return max(_list_versions(spark, table, complete=False), default=0) + 1


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a snapshot table, or None if it has none."""
    v = latest_version(spark, table)
    return None if v is None else spark.read.parquet(f"{table.rstrip('/')}/v={v}")


def write_snapshot(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of ``table``; returns the version number."""
    v = next_version(df.sparkSession, table)
    df.write.parquet(f"{table.rstrip('/')}/v={v}")
    return v


def merge_by_key(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus all ``updates`` (one row per key).

    Keys compare null-safely: a null key value is a key like any other.
    """
    if current is None:
        return updates
    cur, upd = current.alias("_cur"), updates.select(*keys).alias("_upd")
    cond = [F.col(f"_cur.{k}").eqNullSafe(F.col(f"_upd.{k}")) for k in keys]
    return cur.join(upd, cond, "left_anti").select(*current.columns).unionByName(updates)


def upsert_snapshot(spark: SparkSession, table: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into a snapshot table keyed by ``keys`` and return the new version."""
    merged = merge_by_key(read_snapshot(spark, table), updates, keys)
    v = write_snapshot(merged, table)
    return spark.read.parquet(f"{table.rstrip('/')}/v={v}")
