"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tickerflow",
    extra: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session for local runs; on a cluster use the cluster's own builder.

    In local mode every task runs inside the driver JVM, so its heap is the
    one memory setting that matters (Spark's default is 1 GiB).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    if master.startswith("local"):
        # Tasks run inside the driver here, so keep its bookkeeping of
        # finished jobs, stages and tasks small for long-lived sessions.
        builder = (
            builder.config("spark.driver.memory", driver_memory)
            .config("spark.ui.retainedJobs", "100")
            .config("spark.ui.retainedStages", "100")
            .config("spark.ui.retainedTasks", "10000")
            .config("spark.sql.ui.retainedExecutions", "50")
        )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written results.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tickerflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/tickerflow/{name}-{uuid.uuid4().hex}"
