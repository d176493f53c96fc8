"""Session settings and the shared work folder.

Jobs never pick a machine-local scratch folder on their own: anything they
stage (checkpoints, stream progress, merge state) goes below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session that
leaves that setting empty gets a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the KPI plans rely on.  UTC pins the wall-clock reading of the raw
# rental times; AQE re-plans joins and coalesces shuffles at run time and
# splits skewed join partitions (one renter and one branch are hot).  Tasks get
# small shares of files and shuffles, since an aggregation by vehicle keeps nearly
# all of its rows in memory, many times larger there than compressed.
PLAN_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(app_name: str = "hirelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(PLAN_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def apply_plan_settings(spark: SparkSession) -> None:
    """Apply the settings the plans rely on to an existing session.

    Raw times are UTC wall time, so the session zone is pinned to UTC (which
    also makes displayed timestamps UTC).  Adaptive execution with skew-join
    splitting stays on: the row-level fact joins meet the hot renter, whose
    join partition AQE splits into pieces instead of leaving it to one task.
    """
    for key, value in PLAN_CONF.items():
        spark.conf.set(key, value)


# Stored bytes of the main table for each share of a shuffle.  Its rows take several times
# that room in a shuffle, and again many times more in the memory of a task.
SHUFFLE_SHARE_BYTES = 4 << 20


def spread_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Plan shuffles over a table of this size in small shares, however few partitions are set.

    Adaptive execution merges shares that turn out small, but splits only skewed ones.
    """
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored_bytes // SHUFFLE_SHARE_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shares))


# Bytes of rows that Spark hands to a Python process at a time; both sides hold them in memory.
TEXT_BATCH_BYTES = 4 << 20


def limit_text_batches(spark: SparkSession) -> None:
    """Bound the memory of tasks that work on texts in Python, whatever the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


def today_utc() -> str:
    """The default run date: today's date in UTC, as yyyy-MM-dd."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d")


def check_run_date(run_date: str | None) -> str:
    """Return a validated yyyy-MM-dd run date, defaulting to today in UTC."""
    if run_date is None:
        return today_utc()
    _dt.datetime.strptime(run_date, "%Y-%m-%d")
    return run_date


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged data, from ``spark.checkpoint.dir``.

    When the setting is empty on a local-mode session, a new temporary
    folder is created and recorded in the setting, so later calls in the same
    session agree.  On a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="hirelens-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the work root for one run of one job."""
    path = f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return it read back.

    Later steps start from the stored rows, so nothing before them runs again,
    also when executors are lost.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
