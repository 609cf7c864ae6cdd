"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridefold.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The copy cuts the lineage and outlives lost executors. It stays in that
    shared folder, since the returned frame reads it lazily.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
