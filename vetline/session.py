"""Where jobs put what they write: a folder under the cluster's shared checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_store_root(spark: SparkSession, tag: str) -> str:
    """A new, unique folder for one job's tables under the shared folder."""
    return f"{shared_dir(spark)}/vetline/{tag}-{uuid.uuid4().hex[:12]}"
