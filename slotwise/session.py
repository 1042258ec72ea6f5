"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# All slot arithmetic and every rendered hour label is UTC.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hour labels and month keys are rendered with the session zone, so every
    job calls this before it builds its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    This is the cluster's ``spark.checkpoint.dir``. In local mode, where all
    tasks share the machine's disk, the session's warehouse folder is used
    when it is unset; a cluster must set it. Either way the folder is
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_slotwise"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
