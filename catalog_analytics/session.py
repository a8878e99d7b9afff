"""Where jobs put the tables and checkpoints they write.

Jobs never pick a machine-local folder: they write under the shared folder the
cluster names in ``spark.checkpoint.dir``, read from the session, and only when
it is unset under the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    When a local session names none, the folder falls back to one under its
    warehouse folder, and Spark's checkpoint folder is set to it so
    ``checkpoint()`` works.  On a cluster that could be one machine's own disk,
    so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_catalog_analytics_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder, for a job's state or tables."""
    return "/".join((shared_dir(spark), "catalog_analytics") + tuple(parts))


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that no earlier run has used, under ``job_dir(spark, *parts)``."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder; return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
