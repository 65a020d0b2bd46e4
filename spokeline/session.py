"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session clock, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # No web UI unless a deployment asks for one.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "spokeline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Jobs keep snapshots, intermediate tables and stream progress under it. Where it is not
    set, they go below the warehouse folder, which a cluster's machines share too.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/spokeline/{purpose}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """A folder under the shared checkpoint root fixed for (purpose, source).

    Long-running jobs such as streams keep their checkpoint and state here, so a later
    run over the same source resumes instead of starting again.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/spokeline/{purpose}-{digest}"
