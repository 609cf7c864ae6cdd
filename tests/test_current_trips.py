"""Updates of the stored trips: rows without an id, dates that empty, and what is shuffled."""

from __future__ import annotations

import pytest

from ridefold import jobs
from ridefold.plans import incremental, silver
from ridefold.schemas import TRIP_VERSIONS


@pytest.fixture()
def trips(spark):
    return incremental.CurrentTrips(jobs.new_tables(spark, "current"))


def versions(spark, *rows):
    """Trip versions made up for the test: id, day of the trip, day of the update, fare."""
    made = [{"Trip_ID": i, "Trip_Start_Time": f"2026-06-{start:02} 08:00:00", "Fare_Amount": fare,
             "Last_Updated": f"2026-06-{updated:02} 09:00:00", "File_Name": f"trips_day_{updated}_a.csv"} for i, start, updated, fare in rows]
    return silver.trips_standardized(spark.createDataFrame(
        [tuple(r.get(f.name) for f in TRIP_VERSIONS) for r in made], TRIP_VERSIONS))


def stored(trips):
    return {(r.Trip_ID, r.Trip_Date.day, r.Fare_Amount) for r in trips.read().collect()}


def test_trips_move_between_dates_with_and_without_an_id(spark, trips):
    trips.apply(versions(spark, (1, 1, 1, 5.0), (None, 1, 1, 6.0), (2, 3, 1, 7.0)))
    changes = trips.apply(versions(spark, (1, 2, 4, 5.5), (None, 2, 4, 6.5), (3, 2, 4, 8.0), (2, 3, 1, 1.0)))
    assert stored(trips) == {(1, 2, 5.5), (None, 2, 6.5), (3, 2, 8.0), (2, 3, 7.0)}
    assert (changes.inserted, changes.updated) == (1, 2)
    assert sorted(d.day for d in changes.dates) == [1, 2]
    assert trips.tables.partitions("silver", "trips_by_date") == {"2026-06-02", "2026-06-03"}
    older = trips.apply(versions(spark, (None, 5, 2, 1.0), (1, 5, 2, 1.0)))
    assert (older.inserted, older.updated, older.dates) == (0, 0, [])


def test_rebuilt_trips_without_versions_go(spark, trips):
    trips.apply(versions(spark, (1, 1, 2, 5.0), (None, 1, 2, 6.0), (2, 3, 2, 7.0)))
    keys = spark.createDataFrame([(1,), (None,), (9,)], "Trip_ID long")
    changes = trips.rebuild(keys, versions(spark, (1, 3, 1, 4.0), (2, 3, 9, 9.0)))
    assert stored(trips) == {(1, 3, 4.0), (2, 3, 7.0)}
    assert changes.rows.where("new is null").count() == 1
    assert trips.tables.partitions("silver", "trips_by_date") == {"2026-06-03"}


def test_stored_trips_are_joined_without_a_shuffle(spark, trips):
    trips.apply(versions(spark, *((i, 1 + i % 5, 1, 5.0) for i in range(50))))
    new = versions(spark, (1, 1, 2, 6.0)).repartition(incremental.BUCKETS, "Trip_ID")
    plan = trips.read().join(new.select("Trip_ID").hint("shuffle_hash"), "Trip_ID", "left_semi")
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
