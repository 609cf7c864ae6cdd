"""Approximate queries and the fare model checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridefold import jobs
from ridefold.plans import approx


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return jobs.trips_enriched(spark, sf001).cache()


def test_distinct_estimates_within_ten_percent(wide):
    got = approx.approx_distinct_riders_daily(wide).collect()
    exact = {r["Trip_Date"]: r["n"] for r in wide.where("Trip_ID IS NOT NULL AND Rider_ID IS NOT NULL AND Trip_Date IS NOT NULL")
             .groupBy("Trip_Date").agg(F.countDistinct("Rider_ID").alias("n")).collect()}
    assert {r["Trip_Date"] for r in got} == set(exact)
    for r in got:
        assert abs(r["Approx_Riders"] - exact[r["Trip_Date"]]) <= 0.1 * exact[r["Trip_Date"]]


def test_percentiles_are_close_in_rank(wide):
    fares = {}
    for r in wide.where("Trip_Status = 'COMPLETED'").select("Pickup_City", "Fare_Amount").collect():
        fares.setdefault(r["Pickup_City"], []).append(r["Fare_Amount"])
    for r in approx.approx_fare_percentiles_by_city(wide).collect():
        values = sorted(fares[r["Pickup_City"]])
        n = len(values)
        assert r["Trips"] == n
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_heavy_riders_law(wide):
    rows = wide.where("Trip_ID IS NOT NULL AND Rider_ID IS NOT NULL")
    n = rows.count()
    exact = {r["Rider_ID"]: r["count"] for r in rows.groupBy("Rider_ID").count().collect()}
    got = {r["Rider_ID"]: r["Approx_Trips"] for r in approx.approx_heavy_riders(wide).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.005 * n
