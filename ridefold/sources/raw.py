"""Read the raw feed tables (rider and driver snapshots, trip change log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridefold.session import divide_shuffles, read_small_splits

RAW_TABLES = ("riders", "drivers", "trip_versions")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table stored as Parquet at ``<data_dir>/<name>.parquet``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    read_small_splits(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    rows = spark.read.parquet(path)
    divide_shuffles(spark, path)
    return rows


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "riders")


def read_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "drivers")


def read_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "trip_versions")
