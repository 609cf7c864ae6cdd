"""Reports kept from stored totals against reports built from all trips."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridefold import jobs
from ridefold.plans import incremental, kept_reports, layers, reports, silver
from ridefold.sources.raw import read_drivers, read_riders, read_trip_versions


def rows_of(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def built_anew(spark, data_dir, feed) -> dict[str, Counter]:
    wide = jobs.trips_enriched(spark, data_dir, feed).checkpoint()
    return {name: rows_of(report) for name, report in reports.all_reports(wide).items()}


@pytest.fixture()
def tables(spark, odd_dir):
    tables = jobs.new_tables(spark, "kept")
    layers.refresh_dimensions(tables, read_riders(spark, odd_dir), read_drivers(spark, odd_dir))
    return tables


def test_every_batch_leaves_the_reports_of_a_full_build(spark, odd_dir, tables):
    feed, before = read_trip_versions(spark, odd_dir), {}
    files = incremental.files_by_day(feed)
    days = list(files)[:3]
    for i, day in enumerate(days):
        log = {r.Report_Name: r for r in kept_reports.run_batches_with_reports(tables, feed, [day]).collect()}
        names = [n for d in days[:i + 1] for n in files[d]]
        for name, want in built_anew(spark, odd_dir, feed.where(F.col("File_Name").isin(names))).items():
            stored = tables.read("gold", name)
            assert rows_of(stored) == want, (day, name)
            key = kept_reports.REPORT_KEYS[name]
            old, new = ({tuple(r[stored.columns.index(k)] for k in key): r for r in rows} for rows in (before.get(name, ()), want))
            changed = sum(new[k] != old[k] for k in new.keys() & old.keys())
            assert tuple(log[name]) == (day, name, len(new.keys() - old.keys()), changed, len(old.keys() - new.keys()), len(new))
            before[name] = want
    assert tables.read("gold", "report_changes").count() == 18 * len(days)
    assert all(c == kept_reports.RowChanges(rows=c.rows) for c in kept_reports.KeptReports(tables).refresh().values())


def test_changes_that_were_missed_are_made_up_for(spark, odd_dir, tables):
    feed = read_trip_versions(spark, odd_dir)
    files, kept = incremental.files_by_day(feed), kept_reports.KeptReports(tables)
    days = list(files)[:3]
    part = lambda i: silver.trips_standardized(feed.where(F.col("File_Name").isin(files[days[i]])))
    kept.refresh(kept.trips.apply(part(0)))
    kept.trips.apply(part(1))  # stopped before the reports
    kept.refresh(kept.trips.apply(part(2)))
    names = [n for d in days for n in files[d]]
    for name, want in built_anew(spark, odd_dir, feed.where(F.col("File_Name").isin(names))).items():
        assert rows_of(tables.read("gold", name)) == want, name


def test_reports_follow_trips_that_vanish(spark, odd_dir, tables):
    feed = silver.trips_standardized(read_trip_versions(spark, odd_dir))
    kept = kept_reports.KeptReports(tables)
    rows = feed.where("Trip_Status = 'COMPLETED' and Trip_ID is not null").limit(5)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    kept.refresh(kept.trips.apply(rows))
    gone = kept.refresh(kept.trips.rebuild(rows.select("Trip_ID").distinct(), rows.limit(0)))
    assert all(c.rows == 0 for name, c in gone.items() if name != "report5_trip_insights")
    assert tables.read("gold", "report1_daily_revenue").count() == 0
    assert [tuple(r) for r in tables.read("gold", "report5_trip_insights").collect()] == [(None, None)]
