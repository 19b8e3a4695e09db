"""Session helpers: a Spark session for command-line runs and the shared scratch folder."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(app_name: str = "landfall", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off, which deletes checkpoints no longer in use."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    Jobs that must cut lineage or land intermediate tables write under it, so
    every executor sees the files and they survive the loss of an executor.
    When no checkpoint folder is configured, a `_scratch` folder under the SQL
    warehouse directory (where managed tables live, so also shared) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
        log.warning("spark.checkpoint.dir is not set; writing scratch data under %s", root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/landfall-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the shared scratch root when no folder is set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
