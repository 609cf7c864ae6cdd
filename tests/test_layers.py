"""Persisted layers: CSV deliveries through bronze, silver and gold, reruns,
restarts and batch-at-a-time processing.

The CSV rows below are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridefold import jobs
from ridefold.plans import incremental, layers, reports
from ridefold.sources.raw import read_drivers, read_riders, read_trip_versions

RUN = dt.date(2026, 7, 10)
TRIP_HEADER = ["Trip_ID", "Rider_ID", "Driver_ID", "Pickup_City", "Drop_City", "Trip_Start_Time",
               "Trip_End_Time", "Distance_KM", "Fare_Amount", "Trip_Status", "Payment_Method", "Last_Updated"]
DAY1 = [[1, 10, 20, "delhi", "HYD", "2026-06-01 08:00:00", "2026-06-01 08:30:00", 10.0, 100.0, " completed ", "UPI", "2026-06-01 08:30:00"],
        [2, 10, 21, "BLR", "BLR", "2026-06-01 08:15:00", "", 5.0, 50.0, "ongoing", "cash", "2026-06-01 08:15:00"],
        [3, 11, "", "Kochi, MG Road", "Kochi", "2026-06-01 18:00:00", "", "", "", "Cancelled", "card", "2026-06-01 18:05:00"]]
DAY2 = [[2, 10, 21, "BLR", "BLR", "2026-06-01 08:15:00", "2026-06-01 09:00:00", 6.0, 60.0, "COMPLETED", "Cash", "2026-06-02 10:00:00"],
        ["", 11, 20, "delhi", "delhi", "not-a-time", "", 4.0, 40.0, "completed", "cash", "2026-06-02 12:00:00"]]
DAY3 = [[1, 10, 20, "delhi", "HYD", "2026-06-01 08:00:00", "", 10.0, 999.0, "ongoing", "UPI", "2026-06-01 08:00:00"],
        [4, 12, 20, "mumbai", "mumbai", "2026-06-03 09:10:00", "2026-06-03 09:30:00", 3.0, 50.0, "completed", "CARD", "2026-06-03 09:30:00"]]


def _write(folder, name, header, rows):
    with open(os.path.join(folder, name), "w", newline="") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


@pytest.fixture()
def deliveries():
    folder = tempfile.mkdtemp(prefix="run-")
    _write(folder, "riders_full.csv", ["Rider_ID", "Rider_Name", "City", "Rating", "Is_Active", "Signup_Date", "Last_Updated"],
           [[10, "Asha", "Delhi", 4.5, " Yes", "2023-01-10", "2024-01-01 00:00:00"],
            [10, "Asha", "Delhi", 4.1, "yes", "2023-01-10", "2023-12-01 00:00:00"],
            [11, "Ben", "BLR", "", "maybe", "2023-02-20", "2024-01-01 00:00:00"]])
    _write(folder, "drivers_full.csv", ["Driver_ID", "Driver_Name", "City", "Driver_Rating", "Is_Available", "Joining_Date", "Last_Updated"],
           [[20, "Chen", "Mumbai", 4.8, "1", "2022-05-01", "2024-01-01 00:00:00"],
            [21, "Dev", "Chennai", "", "0", "2022-06-01", "2024-01-01 00:00:00"]])
    _write(folder, "trips_day_1_000.csv", TRIP_HEADER, DAY1)
    _write(folder, "trips_day_2_000.csv", TRIP_HEADER, DAY2)
    return folder


def _manifest(df):
    return {(r["Layer"], r["Table_Name"]): r["Row_Count"] for r in df.collect()}


def test_full_refresh_is_idempotent_and_loads_new_files_once(spark, deliveries):
    tables = jobs.new_tables(spark, "refresh")
    first = _manifest(layers.full_refresh(tables, deliveries, RUN))
    assert first[("bronze", "trips_raw")] == 5
    assert first[("silver", "riders_clean")] == 2
    assert first[("silver", "trips_clean")] == 4  # trips 1, 2, 3 and the NULL-id trip
    assert first[("gold", "trips_enriched")] == 4
    assert len(first) == 25
    assert _manifest(layers.full_refresh(tables, deliveries, RUN)) == first
    _write(deliveries, "trips_day_3_000.csv", TRIP_HEADER, DAY3)
    third = _manifest(layers.full_refresh(tables, deliveries, RUN))
    assert third[("bronze", "trips_raw")] == 7
    assert third[("silver", "trips_clean")] == 5
    # Read as any other user of the catalog would.
    trips = {r["Trip_ID"]: r for r in spark.table(tables.name("silver", "trips_clean")).collect()}
    assert trips[1]["Fare_Amount"] == 100.0  # the stale replay of trip 1 lost
    assert trips[2]["Fare_Amount"] == 60.0 and trips[2]["Trip_Status"] == "COMPLETED"
    assert trips[3]["Pickup_City"] == "Kochi, MG Road" and trips[3]["Fare_Amount"] == 0.0
    assert tables.partitions("bronze", "trips_raw") == {f"trips_day_{d}_000.csv" for d in (1, 2, 3)}


def test_restart_resumes_after_last_written_report(spark, deliveries):
    tables = jobs.new_tables(spark, "restart")

    class Stop(Exception):
        pass

    def stop_after_report5(layer, table):
        if table == "report5_trip_insights":
            raise Stop

    with pytest.raises(Stop):
        layers.full_refresh(tables, deliveries, RUN, after_write=stop_after_report5)
    written = []
    resumed = _manifest(layers.full_refresh(tables, deliveries, RUN, after_write=lambda *t: written.append(t)))
    assert all(layer == "gold" and table not in ("trips_enriched", "report5_trip_insights") for layer, table in written)
    assert resumed == _manifest(layers.full_refresh(jobs.new_tables(spark, "clean"), deliveries, RUN))


def test_reordered_header_is_rejected(spark, deliveries):
    _write(deliveries, "trips_day_9_000.csv", list(reversed(TRIP_HEADER)), [list(reversed(DAY3[1]))])
    with pytest.raises(Exception):
        layers.full_refresh(jobs.new_tables(spark, "header"), deliveries, RUN)


def test_batches_in_reverse_order_end_in_the_one_pass_state(spark, sf0001):
    reverse = Counter(map(tuple, jobs.out_of_order_batches(spark, sf0001).collect()))
    assert reverse == Counter(map(tuple, jobs.trips_clean(spark, sf0001).collect()))


def test_date_partitions_hold_current_trips_per_date(spark, sf0001):
    parts = {r["Trip_Date"]: r["Trip_Count"] for r in jobs.trips_clean_by_date_partitions(spark, sf0001).collect()}
    want = {r["d"]: r["count"] for r in jobs.trips_clean(spark, sf0001)
            .selectExpr("to_date(Trip_Start_Time) AS d").groupBy("d").count().collect()}
    assert parts == want


def test_gold_follows_every_batch(spark, sf0001):
    tables, feed = jobs.new_tables(spark, "batches"), read_trip_versions(spark, sf0001)
    layers.refresh_dimensions(tables, read_riders(spark, sf0001), read_drivers(spark, sf0001))
    files = incremental.files_by_day(feed)
    days = list(files)[:3]
    log = incremental.run_batches(tables, feed, days, gold_refresh=layers.gold_refresh)
    assert [r[0] for r in log] == days
    assert sum(r[2] for r in log) == log[-1][4]
    wide = jobs.trips_enriched(spark, sf0001, feed.where(F.col("File_Name").isin([n for d in days for n in files[d]])))
    assert log[-1][4] == wide.count()
    for name, report in {"trips_enriched": wide, **reports.all_reports(wide)}.items():
        assert Counter(map(tuple, tables.read("gold", name).collect())) == Counter(map(tuple, report.collect())), name


def test_exported_reports_read_back_exactly(spark, sf0001):
    wide = jobs.trips_enriched(spark, sf0001).checkpoint(eager=True)
    frames = reports.all_reports(wide)
    export_dir = tempfile.mkdtemp(prefix="run-")
    manifest = {r["Report_Name"]: r["Row_Count"] for r in layers.export_reports(spark, frames, export_dir).collect()}
    assert set(manifest) == set(frames)
    for name, df in frames.items():
        back = spark.read.schema(df.schema).option("header", "true").csv(f"{export_dir}/{name}")
        want = Counter(map(tuple, df.collect()))
        assert Counter(map(tuple, back.collect())) == want, name
        assert manifest[name] == sum(want.values())


def test_first_trips_are_stored_without_a_copy(spark, sf0001, monkeypatch):
    trips = incremental.CurrentTrips(jobs.new_tables(spark, "first"))
    versions = jobs.trips_standardized(spark, sf0001)
    with monkeypatch.context() as patched:
        patched.setattr(type(versions), "checkpoint", None)
        changes = trips.apply(versions)
    want = Counter(map(tuple, jobs.trips_clean(spark, sf0001).collect()))
    assert Counter(map(tuple, trips.current().collect())) == want
    assert (changes.inserted, changes.updated) == (sum(want.values()), 0)
    assert changes.rows.where("old is null and new is not null").count() == changes.inserted
    again = trips.apply(versions)
    assert (again.inserted, again.updated, again.dates) == (0, 0, [])
