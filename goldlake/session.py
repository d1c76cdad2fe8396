"""Session helpers: the shared output folder and a local session for tests and tools."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "goldlake.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share for written tables and stream checkpoints.

    Taken from ``goldlake.output.dir`` if set, else from the session's checkpoint
    folder (``spark.checkpoint.dir``).  A local-mode session with neither set
    gets a fresh temporary folder as its checkpoint folder; a cluster session
    must name one, as a machine-local folder is not visible to executors.
    """
    conf_dir = spark.conf.get(OUTPUT_CONF, None)
    sc = spark.sparkContext
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{conf_dir.rstrip('/')}/checkpoints")
        return conf_dir.rstrip("/")
    ck = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ck:
        return ck.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="goldlake-")
        sc.setCheckpointDir(path)
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir or goldlake.output.dir to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/goldlake/{job}/{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "goldlake") -> SparkSession:
    """A local session configured as the library expects (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
