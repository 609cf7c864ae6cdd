"""Runs that stop between two writes, reruns and withdrawn files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ridefold import jobs
from ridefold.plans import incremental, layers, silver
from ridefold.sources.raw import read_trip_versions


def test_rerun_loads_no_file_twice(spark, sf0001):
    tables, feed = jobs.new_tables(spark, "rerun"), read_trip_versions(spark, sf0001)
    days = list(incremental.files_by_day(feed))[:2]
    first = incremental.run_batches(tables, feed, days)
    rows = tables.read("bronze", "trips_raw").count()
    assert rows == sum(loaded for _, loaded, *_ in first) > 0
    again = incremental.run_batches(tables, feed, days)
    assert tables.read("bronze", "trips_raw").count() == rows
    assert [r[1:4] for r in again] == [(0, 0, 0)] * 2
    assert tables.read("silver", "batch_log").count() == 4


def test_withdrawn_files_leave_no_trace(spark, sf0001):
    tables, feed = jobs.new_tables(spark, "withdrawn"), read_trip_versions(spark, sf0001).where("File_Name < 'trips_day_2'")
    feed = feed.withColumn("Load_Date", F.current_date())
    layers.refresh_dimensions(tables, spark.read.parquet(f"{sf0001}/riders.parquet"),
                              spark.read.parquet(f"{sf0001}/drivers.parquet"))
    incremental.append_trip_files(tables, feed)
    layers.gold_refresh(tables, incremental.apply_new_files(tables))
    day = F.col("File_Name").startswith("trips_day_14_")
    names = [r[0] for r in feed.where(day).select("File_Name").distinct().collect()]
    corrected = feed.where(day & (F.col("Fare_Amount") > 200))
    changes = layers.replace_trip_files(tables, names, corrected)
    assert changes.rows.count() > 0
    want = silver.trips_clean(silver.trips_standardized(feed.where(~day).unionByName(corrected)))
    assert Counter(map(tuple, tables.read("silver", "trips_clean").collect())) == Counter(map(tuple, want.collect()))
    assert tables.read("gold", "trips_enriched").count() == want.count()
    assert layers.replace_trip_files(tables, names, corrected).rows.count() == 0
