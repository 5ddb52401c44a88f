"""Session settings and the shared scratch folder.

``build_session`` is a convenience for scripts and tests; jobs never create a
session themselves, they take the caller's.  ``scratch_path`` hands out fresh
folders under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
so intermediate tables and streaming checkpoints survive the loss of an
executor.  Only when that setting is unset in a local session (a laptop or a
test run) does it pick a local folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job benefits from: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "salelens") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder (``spark.checkpoint.dir``).

    Where it is unset, a local session gets a temporary folder of its own; a
    cluster session stops with an error, because its executors could not share
    such a folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="salelens-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Scratch folders handed out by this process: the only ones it may remove.
_OWN_SCRATCH: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    path = f"{checkpoint_root(spark)}/salelens-work/{name}-{uuid.uuid4().hex[:12]}"
    _OWN_SCRATCH.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a finished scratch folder; any path that ``scratch_path`` did not hand out is refused."""
    if path not in _OWN_SCRATCH:
        raise ValueError(f"not a scratch folder of this process: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _OWN_SCRATCH.discard(path)


class ScratchTables:
    """The intermediate tables of one job, written as Parquet under the shared checkpoint folder.

    Writing a table and reading it back cuts the lineage, computes the plan
    once and survives the loss of an executor.  ``drop`` removes tables that
    no later step reads, so a job's disk use stays near that of its largest
    step.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job = spark, job
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.paths[name] = scratch_path(self.spark, f"{self.job}-{name}")
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def drop(self, *names: str) -> None:
        for name in names:
            remove_scratch(self.spark, self.paths.pop(name))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or Hadoop)."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once:
    an unpersisted ``checkpoint()`` runs it once for its eager count and
    again to write the checkpoint files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
