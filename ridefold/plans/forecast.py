"""Forecast of trips per pickup city, date and hour.

The forecast for an hour of a city is a weighted mean of its trips at the same hour of
all earlier days, each first cleared of its weekday's usual level. Recent days count
more, and so do those of the same weekday. How much more is chosen by
forecasting the last week of the training days from the days before it.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days after which a day counts half, and what other weekdays count beside the same one.
MODELS = list(product((7, 21, 90), (0.1, 0.3, 1.0)))
CELL = ["Pickup_City", "Trip_Date", "Hour_Of_Day"]


def _day_weights(totals: dict[dt.date, int], targets: list[dt.date]) -> list[tuple]:
    """For each earlier day and target date, what a trip of that day adds to the forecast, by model."""
    first, last = min(totals), max(totals)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    mean = sum(totals.values()) / len(days)
    level = {}
    for weekday in range(7):
        same = [totals.get(d, 0) for d in days if d.weekday() == weekday]
        level[weekday] = sum(same) / len(same) / mean if sum(same) else 1.0
    rows = []
    for target in targets:
        weights = [[0.5 ** ((target - d).days / half_life) * (1.0 if d.weekday() == target.weekday() else other)
                    for half_life, other in MODELS] for d in days]
        sums = [sum(w) for w in zip(*weights)]
        rows += [(d, target, *(level[target.weekday()] / level[d.weekday()] * x / s for x, s in zip(w, sums)))
                 for d, w in zip(days, weights)]
    return rows


def _forecasts(demand: DataFrame, targets: list[dt.date]) -> DataFrame:
    """Each model's forecast, ``m0`` and so on, for the hours of ``targets``, from the days in ``demand``."""
    totals = {r["Trip_Date"]: r["n"] for r in demand.groupBy("Trip_Date").agg(F.sum("Trips").alias("n")).collect()}  # days
    names = [f"m{i}" for i in range(len(MODELS))]
    weights = demand.sparkSession.createDataFrame(
        _day_weights(totals, targets) if totals else [],
        "Trip_Date date, target date, " + ", ".join(f"{m} double" for m in names))
    return (demand.join(weights, "Trip_Date").groupBy("Pickup_City", F.col("target").alias("Trip_Date"), "Hour_Of_Day")
            .agg(*(F.sum(F.col("Trips") * F.col(m)).alias(m) for m in names)))


def forecast_demand(demand: DataFrame, last_day: dt.date, days: int = 7) -> DataFrame:
    """Actual and forecast trips of the ``days`` after ``last_day``, for every hour and every
    city with trips up to then. Later rows of ``demand`` (``hourly_city_demand``) serve only as actual trips."""
    after = lambda day: [day + dt.timedelta(days=i + 1) for i in range(days)]
    demand = demand.where(F.col("Pickup_City").isNotNull()).select(*CELL, "Trips").checkpoint()
    known = demand.where(F.col("Trip_Date") <= F.lit(last_day))
    trial_end = last_day - dt.timedelta(days=days)
    trial = _forecasts(known.where(F.col("Trip_Date") <= F.lit(trial_end)), after(trial_end)).join(
        known.where(F.col("Trip_Date") > F.lit(trial_end)), CELL, "full")
    miss = [F.coalesce(f"m{i}", F.lit(0.0)) - F.coalesce("Trips", F.lit(0)) for i in range(len(MODELS))]
    errors = trial.agg(*(F.coalesce(F.sum(x * x), F.lit(0.0)) for x in miss)).first()
    best = min(range(len(MODELS)), key=lambda i: errors[i])
    grid = (known.select("Pickup_City").distinct()
            .withColumn("Trip_Date", F.explode(F.array(*map(F.lit, after(last_day)))))
            .withColumn("Hour_Of_Day", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return (grid.join(_forecasts(known, after(last_day)), CELL, "left").join(demand, CELL, "left")
            .select(*CELL, F.coalesce("Trips", F.lit(0)).alias("Trips"),
                    F.coalesce(f"m{best}", F.lit(0.0)).alias("Predicted_Trips")))
