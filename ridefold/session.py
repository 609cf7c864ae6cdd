"""Session settings the pipeline relies on, and the shared work folder.

Dates and hours in every report are UTC calendar values, so the session time
zone is pinned to UTC. Scratch and table folders live under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage, visible to every
executor), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_PER_PART = 8 * 2**20


def build_session(master: str | None = None, app_name: str = "ridefold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make dates, hours and timestamp parsing UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_small_splits(spark: SparkSession) -> None:
    """Let a task read at most 32 MB, unless the session sets another size.

    Trip rows take about ten times as much memory as in Parquet, and a task that looks for
    the newest version of each trip holds all that it read.
    """
    if spark.conf.get(SPLIT_SIZE, None) is None:
        spark.conf.set(SPLIT_SIZE, "32m")


def divide_shuffles(spark: SparkSession, path: str) -> None:
    """Divide shuffles into a part for every 8 MB of the table at ``path``, or more if the session does.

    Spark joins small parts at run time, but doesn't divide the large ones of an aggregate:
    with a fixed number of parts, the memory of a task would grow with the table.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(folder))
    parts = -(-size // BYTES_PER_PART)
    if parts > int(spark.conf.get(SHUFFLE_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_PARTS, str(parts))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also made the
    context's checkpoint folder so ``DataFrame.checkpoint`` can use it.

    Where it isn't set, a folder in Spark's warehouse serves, which all executors
    share as well.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ridefold-{name}-{uuid.uuid4().hex[:12]}"
