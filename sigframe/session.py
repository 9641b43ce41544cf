"""Session helpers: a tuned session for local use and the shared output folder.

Jobs that must cut lineage or store a table write below the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; only a local session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
LOCAL_DIR_KEY = "sigframe.local.sharedDir"


def build_session(
    master: str | None = None,
    app_name: str = "sigframe",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with adaptive execution on.

    ``master`` defaults to the one the launcher set (``spark-submit
    --master ...``), else ``local[*]``. ``shuffle_partitions`` is set only
    when given: on a cluster the initial shuffle width should follow the
    data (AQE then coalesces small partitions), not a local default.

    AQE coalesces shuffle partitions, turns sort-merge joins into broadcast
    joins when a side measures small at run time, and splits skewed partitions.
    ``conf`` adds settings that only take effect before the session starts,
    such as ``spark.checkpoint.dir``.
    """
    if master is None:
        # Keep the master a launcher such as spark-submit has set; a plain
        # Python process without one runs locally.
        master = SparkConf().get("spark.master", None) or "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints this application writes are removed by Spark once
        # their data is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a fresh temporary folder (as in tests); a cluster session
    raises, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    base = (
        spark.conf.get(CHECKPOINT_KEY, None)
        or sc.getConf().get(CHECKPOINT_KEY, None)
        or spark.conf.get(LOCAL_DIR_KEY, None)
    )
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
        # The checkpoint setting is static once the session runs, so the
        # private folder of a local session is kept under a key of our own.
        base = tempfile.mkdtemp(prefix="sigframe-")
        spark.conf.set(LOCAL_DIR_KEY, base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder, unique to one run of ``job``."""
    return f"{shared_dir(spark)}/sigframe-runs/{job}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
