"""Spark session settings and the shared folder for written tables.

Jobs write side tables (snapshots, logs, quarantines, stream sinks and checkpoints)
under the folder the cluster names in ``spark.checkpoint.dir``; every run takes a
fresh sub-folder, so a snapshot never overwrites a table it is still reading.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Names the folder for tables that last from run to run (see ``lasting_folder``).
TABLES_SETTING = "spark.barwise.tables"

# Settings every barwise job relies on: UTC rendering, AQE re-planning and skew
# splitting, and Arrow for the grouped pandas kernel.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "barwise") -> SparkSession:
    """A session with the recommended settings; for local runs, tests and benchmarks."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only
    a local-mode session without either gets a fresh local folder, registered as
    its checkpoint directory; a cluster session must name a shared folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="barwise-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/barwise/{job}/run-{uuid.uuid4().hex[:12]}"


def _table_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(TABLES_SETTING, None)
    return root.rstrip("/") if root else None


def snapshot_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables one run of ``job`` writes.

    With ``spark.barwise.tables`` set, it lies under ``snapshots/JOB`` there and is named by the
    run's UTC time: the last one in order holds the current tables, and no run removes another's.
    """
    root = _table_root(spark)
    if root is None:
        return run_folder(spark, job)
    now = dt.datetime.now(dt.timezone.utc)
    return f"{root}/snapshots/{job}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def lasting_folder(spark: SparkSession, run: str) -> str:
    """Where tables that runs append to are kept: ``spark.barwise.tables`` if set, else this run's own folder."""
    return _table_root(spark) or run
