"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-key limits of a few thousand rows still plan as WindowGroupLimit.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, sinks and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, so that tests can run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the working root for one run of one job."""
    return f"{work_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write an intermediate once to the shared checkpoint folder and cut its lineage.

    Used where one derived table feeds several branches of a plan, so it is
    computed once and survives lost executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
