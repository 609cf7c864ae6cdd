"""Hand-sized feed with every awkward case, checked row by row.

All names, ids and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ridefold.plans import gold, reports, silver

TRIP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [
    "Trip_ID", "Rider_ID", "Driver_ID", "Pickup_City", "Drop_City", "Trip_Start_Time", "Trip_End_Time"]]
    + [T.StructField("Distance_KM", T.DoubleType()), T.StructField("Fare_Amount", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in ["Trip_Status", "Payment_Method", "Last_Updated", "File_Name"]])

D1, D2, D3 = "trips_day_1_000.csv", "trips_day_2_000.csv", "trips_day_3_000.csv"
TRIPS = [
    # day 1: aliases, an unmapped spelling (DELHI), missing measures
    ("T1", "U1", "D1", "delhi", "HYD", "2024-01-01 08:00:00", "2024-01-01 08:30:00", 10.0, 100.0, " completed ", "UPI", "2024-01-01 08:30:00", D1),
    ("T2", "U1", "D2", "BLR", "BLR", "2024-01-01 08:15:00", None, 5.0, 50.0, "ongoing", "cash", "2024-01-01 08:15:00", D1),
    ("T3", "U2", "D1", "DELHI", "mumbai", "2024-01-01 18:00:00", None, None, None, "Cancelled", "card", "2024-01-01 18:05:00", D1),
    # day 2: a late correction (T2); a bad start time and an unknown rider (T5)
    ("T2", "U1", "D2", "BLR", "BLR", "2024-01-01 08:15:00", "2024-01-01 09:00:00", 6.0, 60.0, "COMPLETED", "Cash", "2024-01-02 10:00:00", D2),
    ("T4", "U2", "D2", "kolkata", "chennai", "2024-01-02 09:00:00", "2024-01-02 09:40:00", 20.0, 200.0, "Completed", " upi", "2024-01-02 09:40:00", D2),
    ("T5", "U9", "D1", "delhi", "delhi", "not-a-time", None, 4.0, 40.0, "completed", "cash", "2024-01-02 12:00:00", D2),
    # day 3: a stale replay (T1); a cancelled fare and unknown driver (T6)
    ("T1", "U1", "D1", "delhi", "HYD", "2024-01-01 08:00:00", None, 10.0, 999.0, "ongoing", "UPI", "2024-01-01 08:00:00", D3),
    ("T6", "U1", "D9", "HYD", "BLR", "2024-01-04 18:30:00", None, 8.0, 80.0, "cancelled", "UPI", "2024-01-04 19:00:00", D3),
    ("T7", "U2", "D1", "mumbai", "mumbai", "2024-01-04 09:10:00", "2024-01-04 09:30:00", 3.0, 50.0, "completed", "CARD", "2024-01-04 09:30:00", D3),
]
RIDERS = [
    ("U1", "Asha", "Delhi", 4.5, "true", dt.date(2023, 1, 10), dt.datetime(2024, 1, 1)),
    ("U1", "Asha", "Delhi", 4.5, "true", dt.date(2023, 1, 10), dt.datetime(2024, 1, 1)),
    ("U2", "Ben", "BLR", None, "false", dt.date(2023, 2, 20), dt.datetime(2024, 1, 1)),
]
DRIVERS = [
    ("D1", "Chen", "Mumbai", 4.8, "1", dt.date(2022, 5, 1), dt.datetime(2024, 1, 1)),
    ("D2", "Dev", "Chennai", None, "0", dt.date(2022, 6, 1), dt.datetime(2024, 1, 1)),
]


@pytest.fixture(scope="module")
def wide(spark):
    trips = spark.createDataFrame(TRIPS, TRIP_SCHEMA)
    riders = spark.createDataFrame(RIDERS, "Rider_ID string, Rider_Name string, City string, Rating double, "
                                           "Is_Active string, Signup_Date date, Last_Updated timestamp")
    drivers = spark.createDataFrame(DRIVERS, "Driver_ID string, Driver_Name string, City string, "
                                             "Driver_Rating double, Is_Available string, Joining_Date date, "
                                             "Last_Updated timestamp")
    current = silver.trips_clean(silver.trips_standardized(trips))
    return gold.trips_enriched(current, silver.riders_clean(riders), silver.drivers_clean(drivers)).cache()


def rows(df, n=None):
    return [tuple(r)[:n] if n else tuple(r) for r in df.collect()]


D = dt.date


def test_current_trips(wide):
    got = sorted(rows(wide.select("Trip_ID", "Pickup_City", "Fare_Amount", "Trip_Status", "Payment_Method")))
    assert got == [("T1", "Delhi", 100.0, "COMPLETED", "Upi"), ("T2", "Bangalore", 60.0, "COMPLETED", "Cash"),
                   ("T3", "DELHI", 0.0, "CANCELLED", "Card"), ("T4", "Kolkata", 200.0, "COMPLETED", "Upi"),
                   ("T5", "Delhi", 40.0, "COMPLETED", "Cash"), ("T6", "Hyderabad", 80.0, "CANCELLED", "Upi"),
                   ("T7", "Mumbai", 50.0, "COMPLETED", "Card")]


def test_daily_revenue_and_change(wide):
    daily = reports.daily_revenue(wide)
    assert rows(daily) == [(None, 40.0), (D(2024, 1, 1), 160.0), (D(2024, 1, 2), 200.0), (D(2024, 1, 4), 50.0)]
    assert rows(reports.dod_revenue(daily)) == [
        (None, 40.0, None, None, None), (D(2024, 1, 1), 160.0, 40.0, 120.0, 300.0),
        (D(2024, 1, 2), 200.0, 160.0, 40.0, 25.0), (D(2024, 1, 4), 50.0, 200.0, -150.0, -75.0)]


def test_growth_and_cancellations(wide):
    assert rows(reports.trip_growth(wide)) == [
        (None, 1, None, None), (D(2024, 1, 1), 3, 1, 200.0), (D(2024, 1, 2), 1, 3, -66.67), (D(2024, 1, 4), 2, 1, 100.0)]
    assert rows(reports.cancellation_rate(wide)) == [
        (None, 1, 0, 0.0), (D(2024, 1, 1), 3, 1, 33.33), (D(2024, 1, 2), 1, 0, 0.0), (D(2024, 1, 4), 2, 1, 50.0)]


def test_driver_performance_and_insights(wide):
    assert rows(reports.driver_performance(wide)) == [("D2", "Dev", 2, 260.0), ("D1", "Chen", 4, 190.0),
                                                      ("D9", None, 1, 80.0)]
    assert rows(reports.trip_insights(wide)) == [(7.29, 75.71)]


def test_late_data(wide):
    assert rows(reports.late_data(wide)) == [
        ("T2", D(2024, 1, 1), dt.datetime(2024, 1, 2, 10, 0), "COMPLETED", 60.0, 1)]


def test_payment_reports(wide):
    assert sorted(rows(reports.payment_distribution(wide))) == [
        ("Card", 2, 50.0, 28.57), ("Cash", 2, 100.0, 28.57), ("Upi", 3, 380.0, 42.86)]
    assert rows(reports.rider_payment_preference(wide)) == [("U1", "Asha", "Upi", 2), ("U2", "Ben", "Card", 2),
                                                            ("U9", None, "Cash", 1)]
    assert rows(reports.repeat_payment_behavior(wide)) == [
        ("U1", "Asha", "Upi", 2, 1), ("U1", "Asha", "Cash", 1, 2), ("U2", "Ben", "Card", 2, 1),
        ("U2", "Ben", "Upi", 1, 2), ("U9", None, "Cash", 1, 1)]
    assert rows(reports.cancellation_by_payment(wide)) == [("Card", 2, 1, 50.0), ("Upi", 3, 1, 33.33),
                                                           ("Cash", 2, 0, 0.0)]
    assert rows(reports.avg_fare_by_payment(wide)) == [("Upi", 126.67), ("Cash", 50.0), ("Card", 25.0)]
    peak = rows(reports.peak_hour_payment(wide))
    hours = [(h is not None, h or 0) for h, _, _ in peak]
    assert hours == sorted(hours)  # hour ascending, NULL first; ties within an hour in any order
    assert sorted(peak, key=str) == sorted([(None, "Cash", 1), (8, "Cash", 1), (8, "Upi", 1), (9, "Card", 1),
                                            (9, "Upi", 1), (18, "Card", 1), (18, "Upi", 1)], key=str)


def test_empty_input_gives_one_null_insight_row(spark, wide):
    empty = wide.limit(0)
    assert rows(reports.trip_insights(empty)) == [(None, None)]
    assert reports.daily_revenue(empty).count() == 0
