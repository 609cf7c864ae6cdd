"""Bands, payment switches and the demand forecast on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridefold import jobs
from ridefold.operators import band_of
from ridefold.plans import behaviour
from ridefold.plans.analytics_sql import ANALYTICS_SQL
from ridefold.plans.forecast import forecast_demand
from tests.helpers import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["rider_value_segments", "payment_switch_after_cancellation", "driver_cancellation_outliers",
                                  "driver_shifts", "fare_entry_errors", "rider_profile_history"])
def test_odd_rows_match_reference_sql(spark, odd_dir, duck_odd, name):
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, odd_dir)), duck_rows(duck_odd, ANALYTICS_SQL[name]))


@pytest.mark.parametrize("rows, bands", [(0, 4), (1, 4), (3, 4), (8, 4), (1000, 4), (1001, 7)])
def test_bands_equal_counting_smaller_values(spark, rows, bands):
    rng = random.Random(rows)
    values = [0 if rng.random() < 0.4 else rng.randrange(rows) for _ in range(rows)]
    frame = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    found = frame.select("v", band_of(frame, "v", bands)).collect()
    assert sorted(map(tuple, found)) == sorted((v, 1 + bands * sum(w < v for w in values) // rows) for v in values)


def test_payment_switches_equal_a_walk_over_each_rider(spark):
    rng, zero = random.Random(3), dt.datetime(2026, 6, 1)
    rows = [(i if i % 50 else None, 1 if i % 3 else rng.choice([None, 2, 3]), zero + dt.timedelta(hours=rng.randrange(400)),
             rng.choice(["CANCELLED", "COMPLETED"]), rng.choice(["Card", "Cash", None])) for i in range(1500)]
    frame = spark.createDataFrame(rows, "Trip_ID long, Rider_ID long, Trip_Start_Time timestamp, Trip_Status string, Payment_Method string")
    want: dict[str, list[int]] = {}
    for rider in (1, 2, 3):
        own = sorted((r for r in rows if r[0] and r[1] == rider), key=lambda r: (r[2], r[0]))
        for a, b in zip(own, own[1:]):
            if a[3] == "CANCELLED" and a[4] and b[4]:
                count = want.setdefault(a[4], [0, 0])
                count[0] += 1
                count[1] += a[4] != b[4]
    found = behaviour.payment_switch_after_cancellation(frame).collect()
    assert {r.Payment_Method: [r.Followed_Cancellations, r.Switched] for r in found} == want


def _errors(forecast, demand):
    """Squared error of the forecast, and of repeating the week before."""
    before = demand.select("Pickup_City", F.date_add("Trip_Date", 7).alias("Trip_Date"), "Hour_Of_Day", F.col("Trips").alias("before"))
    return forecast.join(before, ["Pickup_City", "Trip_Date", "Hour_Of_Day"], "left").selectExpr(
        "avg(pow(Trips - Predicted_Trips, 2))", "avg(pow(Trips - coalesce(before, 0), 2))").first()


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    forecast, demand = jobs.city_demand_forecast(spark, sf001).cache(), jobs.hourly_city_demand(spark, sf001).cache()
    model, naive = _errors(forecast, demand)
    assert model < 0.8 * naive
    cities = demand.where("Pickup_City is not null and Trip_Date <= '2026-06-21'").select("Pickup_City").distinct().count()
    assert forecast.count() == forecast.select("Pickup_City", "Trip_Date", "Hour_Of_Day").distinct().count() == cities * 168
    assert forecast.where("Predicted_Trips is null or Predicted_Trips < 0").isEmpty()
    actual = demand.where("Pickup_City is not null and Trip_Date between '2026-06-22' and '2026-06-28'")
    assert forecast.agg(F.sum("Trips")).first()[0] == actual.join(forecast.select("Pickup_City").distinct(), "Pickup_City", "left_semi").agg(F.sum("Trips")).first()[0]


def test_forecast_uses_no_later_day_and_takes_short_histories(spark):
    last, schema = dt.date(2026, 6, 21), "Pickup_City string, Trip_Date date, Hour_Of_Day int, Trips long"
    known = [("A", last - dt.timedelta(days=i), 8, 10) for i in range(3)]
    later = [("A", last + dt.timedelta(days=1), 8, 500), ("B", last + dt.timedelta(days=1), 8, 500)]
    found = {(r.Trip_Date, r.Hour_Of_Day): r for r in forecast_demand(spark.createDataFrame(known + later, schema), last).collect()}
    assert len(found) == 168 and found[later[0][1], 8].Trips == 500
    assert all(r.Predicted_Trips == pytest.approx(10 if hour == 8 else 0) for (_, hour), r in found.items())
    assert forecast_demand(spark.createDataFrame(later, schema), last).isEmpty()


def test_shifts_equal_a_walk_over_each_driver(spark):
    rng, zero, hour = random.Random(8), dt.datetime(2026, 6, 1), dt.timedelta(hours=1)
    rows = []
    for i in range(400):  # most trips belong to one driver; some last for days, some touch or start together
        start = zero + rng.randrange(4000) * hour
        rows.append((i, 1 if i % 4 else 2, start, start + rng.choice([1, 2, 5, 8, 60]) * hour, "COMPLETED"))
    want = set()
    for driver in (1, 2):
        shifts: list[list] = []
        for _, _, start, end, _ in sorted((r for r in rows if r[1] == driver), key=lambda r: (r[2], r[0])):
            if not shifts or start - shifts[-1][1] >= 8 * hour:
                shifts.append([start, end, 0, set()])
            last = shifts[-1]
            last[1], last[2] = max(last[1], end), last[2] + 1
            last[3] |= {start + k * hour for k in range((end - start) // hour)}
        want |= {(driver, a, b, n, 60.0 * len(hours)) for a, b, n, hours in shifts}
    frame = spark.createDataFrame(rows, "Trip_ID long, Driver_ID long, Trip_Start_Time timestamp, Trip_End_Time timestamp, Trip_Status string")
    assert {tuple(r) for r in behaviour.driver_shifts(frame).collect()} == want


def test_current_profiles_are_the_clean_riders(spark, sf001):
    profile = ["Rider_ID", "Rider_Name", "City", "Rating", "Is_Active", "Signup_Date"]
    current = jobs.rider_profile_history(spark, sf001).where("Is_Current").select(*profile)
    assert_same_rows(spark_rows(current), spark_rows(jobs.riders_clean(spark, sf001).where("Rider_ID is not null").select(*profile)))
