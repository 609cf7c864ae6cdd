"""Approximate analytics: sketches that stay cheap over the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.operators.heavy_hitters import misra_gries
from ridefold.schemas import COMPLETED

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside a
# 10% error budget even for small groups.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _has(*cols: str):
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def approx_distinct_riders_daily(wide: DataFrame) -> DataFrame:
    """Rows and HyperLogLog estimate of distinct riders per trip date."""
    return (wide.where(_has("Trip_ID", "Rider_ID", "Trip_Date"))
            .groupBy("Trip_Date").agg(
                F.count(F.lit(1)).alias("Exact_Rows"),
                F.approx_count_distinct("Rider_ID", DISTINCT_RSD).cast("double").alias("Approx_Riders")))


def approx_distinct_drivers_by_city(wide: DataFrame) -> DataFrame:
    """Trips and HyperLogLog estimate of distinct drivers per pickup city."""
    return (wide.where(_has("Trip_ID", "Driver_ID"))
            .groupBy("Pickup_City").agg(
                F.count(F.lit(1)).alias("Trips"),
                F.approx_count_distinct("Driver_ID", DISTINCT_RSD).cast("double").alias("Approx_Drivers")))


def approx_fare_percentiles_by_city(wide: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed fares per city
    (values that occur in the group, rank error under n / 10,000)."""
    q = F.percentile_approx("Fare_Amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (wide.where(F.col("Trip_Status") == COMPLETED)
            .groupBy("Pickup_City").agg(F.count(F.lit(1)).alias("Trips"), q.alias("_q"))
            .select("Pickup_City", "Trips", F.col("_q")[0].alias("P50"),
                    F.col("_q")[1].alias("P90"), F.col("_q")[2].alias("P99")))


def approx_heavy_riders(wide: DataFrame, min_share: float = 0.01, k: int = 1000) -> DataFrame:
    """Riders holding a large share of current trips, from one Misra-Gries pass.

    Every rider with at least ``min_share`` of the rows is reported; with
    ``k = 1000`` counters the estimate is within 0.05% of all rows, and no rider
    under ``min_share - 2 / (k + 1)`` of the rows can appear.
    """
    rows = wide.where(_has("Trip_ID", "Rider_ID")).select("Rider_ID")
    summary, n = misra_gries(rows, "Rider_ID", k)
    slack = n / (k + 1)
    return (summary.where(F.col("Estimate") >= min_share * n - slack)
            .select("Rider_ID", (F.col("Estimate") + F.lit(slack / 2)).cast("double").alias("Approx_Trips")))
