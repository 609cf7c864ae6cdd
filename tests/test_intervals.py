"""Overlap counts against all pairs, and results at the edges of their definition."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ridefold.functions import batch_day, parse_iso_timestamp
from ridefold.operators import count_overlaps
from ridefold.plans import analytics, gold


def test_overlaps_equal_all_pairs(spark):
    rng, zero = random.Random(5), dt.datetime(2026, 6, 1)
    rows = []
    for i in range(600):  # two thirds belong to one driver; many start or end at the same moment
        start = zero + dt.timedelta(minutes=10 * rng.randrange(500))
        rows.append((i, 1 if i % 3 else rng.randrange(2, 20), start, start + dt.timedelta(minutes=10 * rng.randrange(1, 30))))
    rows.append((600, 1, zero - dt.timedelta(days=3), zero + dt.timedelta(days=9)))
    found = count_overlaps(spark.createDataFrame(rows, "id long, who long, a timestamp, b timestamp"), "who", "a", "b", "n")
    want = {i: sum(w == v and j != i and a < d and c < b for j, v, c, d in rows) for i, w, a, b in rows}
    assert {r.id: r.n for r in found.collect()} == want
    assert found.columns == ["id", "who", "a", "b", "n"]
    assert count_overlaps(found.drop("n").limit(0), "who", "a", "b", "n").count() == 0


def test_a_trailing_line_break_is_no_part_of_a_time_or_file_name(spark):
    frame = spark.createDataFrame([("2026-06-01 08:00:00\n", "trips_day_1_000.csv\n"), ("2026-06-01 08:00", "trips_day_1_000.csv")],
                                  "t string, f string")
    rows = frame.select(parse_iso_timestamp("t").isNotNull(), batch_day("f")).collect()
    assert [tuple(r) for r in rows] == [(False, None), (True, 1)]


def test_means_are_rounded_once(spark):
    """A mean just below half a cent or half a hundredth of a minute goes down."""
    schema = {c: "string" for c in gold.ENRICHED_COLUMNS} | {
        "Trip_ID": "long", "Fare_Amount": "double", "Trip_Start_Time": "timestamp", "Trip_End_Time": "timestamp"}
    wide = lambda rows, **columns: spark.range(rows).select(*(
        F.expr(columns.get(c, "null")).cast(t).alias(c) for c, t in schema.items()))
    fares = wide(10_001, Trip_ID="id", Trip_Status="'COMPLETED'", Fare_Amount="if(id < 5000, 0.01, 0.0)")
    assert analytics.daily_kpi_summary(fares).first().Avg_Completed_Fare == 0.0
    start = "timestamp'2026-06-01 08:00:00'"
    rides = wide(1_000_007, Trip_ID="id", Trip_Status="'COMPLETED'", Trip_Start_Time=start,
                 Trip_End_Time=f"{start} + make_dt_interval(0, 0, 0, if(id = 0, 0.300001, 0.3))")
    assert analytics.trip_duration_stats(rides).first().Avg_Minutes == 0.01
    shorter = rides.withColumn("Trip_End_Time", F.expr("if(Trip_ID = 0, Trip_Start_Time, Trip_End_Time)"))
    assert analytics.trip_duration_stats(shorter).first().Avg_Minutes == 0.0
