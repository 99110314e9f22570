"""Session helpers: a tuned local session for development and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lapwise",
                  warehouse: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass the cluster's master and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB; adaptive execution then
    coalesces small partitions and splits skewed ones at run time.
    ``warehouse`` sets the folder for stored tables when given. In local mode
    the executors live in the driver's JVM, so ``driver_memory`` sizes them
    too; it takes effect only when this call starts the JVM.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    This is ``spark.checkpoint.dir``. Only a local session may leave it unset and
    use its warehouse folder: on a cluster that could be a folder of each machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at :func:`shared_dir` if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/lapwise-checkpoints"
    sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lapwise/{name}-{uuid.uuid4().hex[:12]}"
