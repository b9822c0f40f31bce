"""Spark session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for a batch session: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions; UTC keeps any zoned display stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "spokes", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``; a session without it cannot persist
    intermediate tables, so this raises rather than fall back to a local folder.
    """
    value = None
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return f"{shared_dir(spark)}/spokes/{purpose}/run-{uuid.uuid4().hex[:12]}"
