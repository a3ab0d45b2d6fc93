"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetline.session import fresh_store_root


def written(df: DataFrame, tag: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the written table.

    Everything derived from the result restarts from these files. Spark deletes the new folder
    when the application ends.
    """
    spark: SparkSession = df.sparkSession
    root = fresh_store_root(spark, tag)
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    df.write.parquet(root)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(root)
