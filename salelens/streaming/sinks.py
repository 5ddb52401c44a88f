"""Replay-safe tables for ``foreachBatch`` sinks.

A ``VersionedTable`` keeps one complete version per micro-batch, stored as
``v=<batch id>``.  Batch b builds its version from the newest complete
version below b, so when a stopped query restarts and Spark replays batch b,
the replay rebuilds the same version from the same input and overwrites it:
no row is lost or counted twice.  Readers always see the newest complete
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salelens.sources.sinks import _list_versions, merge_by_key


class VersionedTable:
    """The versions under ``path``; with ``schema``, a table without any version yet reads as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        return _list_versions(self.spark, self.path)

    def _location(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._location(version))

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest complete version older than ``batch_id``."""
        older = [v for v in self.versions() if v < batch_id]
        return self.read(older[-1]) if older else None

    def current(self) -> DataFrame | None:
        vs = self.versions()
        if vs:
            return self.read(vs[-1])
        return None if self.schema is None else self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self._location(batch_id))
        return self.read(batch_id)

    def upsert(self, updates: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        """Write ``before(batch_id)`` with ``updates`` merged in by ``keys`` as version ``batch_id``."""
        return self.write(merge_by_key(self.before(batch_id), updates, keys), batch_id)


def stage_batch(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a micro-batch once to ``folder/v=<batch_id>`` and read it back.

    The micro-batch handed to ``foreachBatch`` recomputes its streaming plan on
    every use; staging it makes every later step read the same rows once
    computed, and a replayed batch simply overwrites its own folder.
    """
    path = f"{folder.rstrip('/')}/v={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)


class KeyedChangelog:
    """A keyed table kept as one folder of changed rows per micro-batch.

    Batch b writes only the rows of the keys it changed, to ``batch=<b>``, so
    a batch costs O(changed keys) however large the table; a replayed batch
    overwrites its own folder.  A key's current row is its row in the newest
    batch folder holding it.  ``compact(b)`` writes the current rows as base
    version b (next to the change folders); readers then combine the newest
    base with the change folders after it only.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = VersionedTable(spark, f"{self.path}_base")
        self.keys = keys

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def current(self, upto: int | None = None) -> DataFrame | None:
        """The current row of every key, from changes up to batch ``upto`` (all when None)."""
        from salelens.session import path_exists

        bases = [v for v in self.base.versions() if upto is None or v <= upto]
        base_version = bases[-1] if bases else None
        if not path_exists(self.spark, self.path):
            return None if base_version is None else self.base.read(base_version)
        rows = self.spark.read.parquet(self.path)
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        if base_version is not None:
            rows = rows.where(F.col("batch") > base_version).unionByName(
                self.base.read(base_version).withColumn("batch", F.lit(base_version)))
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, batch_id: int) -> None:
        """Write the current rows up to ``batch_id`` as base version ``batch_id``."""
        current = self.current(upto=batch_id)
        if current is not None:
            self.base.write(current, batch_id)
