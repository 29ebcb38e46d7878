"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "urnestat", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that join strategies, skewed partitions and partition counts are
    re-planned from runtime statistics; the session time zone is pinned to UTC because
    feed timestamps are wall-clock times.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (stream checkpoints, upsert tables written
    by the bundled queries) put it under this folder, which every executor can reach. Only a
    session that runs in a single process gets a temporary folder when none is named.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and context.master.startswith("local") and "cluster" not in context.master:
        # One process reads and writes everything, so a folder of this machine will do.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="urnestat-"))
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for "
                           "checkpoints and intermediate tables")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/urnestat/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/urnestat/rdd")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used before iterative work (statistics fitted in several passes, model fits) so that
    the cleaning lineage runs once and a lost executor recomputes from the checkpoint
    rather than from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
