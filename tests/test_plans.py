"""Physical-plan checks: filters reach the scan, columns are pruned, and the
core jobs run without Python evaluation."""

from __future__ import annotations

import re
import tempfile

from ridefold import jobs
from ridefold.plans import feed, reports
from ridefold.sources.erased import remember_erased, without_erased_riders
from ridefold.sources.raw import read_trip_versions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns_with_pushed_status_filter(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-") + "/wide"
    jobs.trips_enriched(spark, sf0001).write.parquet(path)
    plan = _plan(reports.daily_revenue(spark.read.parquet(path)))
    assert "PushedFilters: [IsNotNull(Trip_Status), EqualTo(Trip_Status,COMPLETED)]" in plan
    assert "ReadSchema: struct<Fare_Amount:double,Trip_Status:string,Trip_Date:date>" in plan


def test_core_jobs_have_no_python_evaluation(spark, sf0001):
    for job in (jobs.trips_clean, jobs.trips_enriched, jobs.repeat_payment_behavior_report,
                jobs.daily_kpi_summary, jobs.fare_corrections):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_current_trips_aggregate_is_combined_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.trips_clean(spark, sf0001))
    assert "partial_max" in plan


def test_version_history_is_shuffled_once(spark, sf0001):
    assert _plan(jobs.version_history_stats(spark, sf0001)).count("Exchange hashpartitioning") == 1


def test_tasks_read_small_parts_of_the_feed(spark, sf0001):
    session = spark.newSession()
    jobs.feed_quality_by_file(session, sf0001)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    chosen = spark.newSession()
    chosen.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    jobs.trips_clean(chosen, sf0001)
    assert chosen.conf.get("spark.sql.files.maxPartitionBytes") == "8m"


def test_shuffles_are_divided_by_the_size_of_the_feed(spark, sf0001, monkeypatch):
    monkeypatch.setattr("ridefold.session.BYTES_PER_PART", 1000)  # so that this small feed counts as a large one
    session = spark.newSession()
    # Parts that Spark would otherwise join, as they are small.
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    copies = feed.feed_quality_by_file(read_trip_versions(session, sf0001))
    parts = int(session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    assert parts > 50 and f", {parts})" in _plan(copies)
    assert jobs.trips_clean(session, sf0001).rdd.getNumPartitions() > 8
    for job in (jobs.trips_as_of_batch, jobs.approx_fare_percentiles_by_city, jobs.late_data_report):
        assert re.search(rf"hashpartitioning\(Trip_ID#\d+L?, {parts}\)", _plan(job(session, sf0001))), job.__name__


def test_whole_digests_of_riders_are_not_shuffled(spark, sf0001):
    tables = jobs.new_tables(spark, "digests")
    remember_erased(tables, spark.createDataFrame([(1,)], "Rider_ID long"))
    plan = _plan(without_erased_riders(tables, read_trip_versions(spark, sf0001)))
    assert "256) AS Rider_Digest" not in plan
