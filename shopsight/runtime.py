"""Session setup and the places where jobs keep their outputs.

Jobs that write (reports, snapshots, incremental state, streaming checkpoints)
put their files under an output root taken from the session:

1. the setting ``shopsight.output.dir`` if present, else
2. a ``shopsight`` folder inside the cluster's shared checkpoint directory
   (``spark.checkpoint.dir``), else
3. only when neither is set -- local runs and tests -- a fresh local folder,
   which is then also registered as the checkpoint directory.

Each run of a job writes into a new folder of its own, so a job never deletes or
overwrites files it did not create in the same run.  Results that a later run
replaces or extends have a fixed folder per job and data folder, which holds one
version per run.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "shopsight.output.dir"


def build_session(app_name: str = "shopsight", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured for the jobs: UTC clock, adaptive execution, no web UI.

    Adaptive execution re-plans at every shuffle: it coalesces small partitions,
    splits skewed join partitions and sizes shuffle partitions towards 256 MB, so
    ``spark.sql.shuffle.partitions`` can be set high (the cluster's core count times
    a few) without producing tiny tasks on small inputs.  Scan splits are 256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_scratch(master: str) -> str:
    """A fresh folder of this machine, which only a local session can share with its tasks."""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="shopsight-checkpoint-")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set to a fresh local one if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return configured or _local_scratch(spark.conf.get("spark.master", ""))
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    local = _local_scratch(sc.master)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shopsight"


def run_id() -> str:
    """A sortable, unique name for one run: UTC time, then a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{run_id()}"


def stored_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The fixed folder of what ``job`` keeps between its runs over ``data_dir``."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/stored-{source}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a stored table under a data folder (``<dir>/<table>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
