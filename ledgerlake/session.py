"""Session construction and shared working folders.

Jobs that write stores, manifests or generations need a folder every executor
can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; jobs read it from the session and never invent a
machine-local path there. Only a local-mode session without that setting
gets a private scratch folder (tests, single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Catalyst broadcasts a join side only when its measured size is below this.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Shuffles start wide and adaptive execution merges them to this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, ANSI arithmetic and AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """A starting shuffle width for ``input_bytes`` of input: adaptive execution
    merges small partitions afterwards, so starting wide only costs scheduling,
    while starting narrow makes partitions spill. 100 TB gives about 800,000."""
    return max(minimum, -(-int(input_bytes) // target_bytes))


def apply_session_defaults(spark: SparkSession) -> None:
    """Set the SQL options jobs rely on (UTC, ANSI) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster")
    scratch = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = root.rstrip("/") + f"/ledgerlake-work/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def with_known_size(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the shared folder and read again, so that the planner knows its size.

    For lookups distilled from large tables: a join with one is a broadcast if
    the measured size allows that, and a shuffle otherwise.
    """
    path = work_dir(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_job(func):
    """Mark a ``(spark, tables_dir, ...)`` job: UTC time, ANSI arithmetic and a checkpoint folder.

    Jobs rely on UTC timestamps and on arithmetic that fails rather than wraps
    on overflow, whatever session they are handed.
    """
    import functools

    @functools.wraps(func)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        apply_session_defaults(spark)
        ensure_checkpoint_dir(spark)
        return func(spark, tables_dir, *args, **kwargs)

    return run
