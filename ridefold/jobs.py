"""Runnable jobs: each takes a session and the folder holding the raw tables
(``riders``, ``drivers``, ``trip_versions`` as Parquet) and returns a DataFrame.

These are the entry points a scheduler calls. Pure jobs build their inputs
lazily from the raw tables, so Catalyst sees one plan from scan to result and
prunes columns and pushes filters all the way down to the Parquet readers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefold.functions import batch_day
from ridefold.plans import (
    analytics,
    approx,
    behaviour,
    feed,
    forecast,
    gold,
    incremental,
    kept_reports,
    layers,
    model,
    payouts,
    reports,
    silver,
)
from ridefold.session import checkpoint_root, new_run_dir, pin_utc
from ridefold.sources.raw import read_drivers, read_riders, read_trip_versions
from ridefold.sources.tables import LayerTables


def new_tables(spark: SparkSession, name: str) -> LayerTables:
    """A set of layers of its own for one run, under the shared work folder."""
    pin_utc(spark)
    return LayerTables(spark, f"{name}_{uuid.uuid4().hex[:8]}_", new_run_dir(spark, name))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return silver.trips_standardized(read_trip_versions(spark, data_dir))


# --- silver -------------------------------------------------------------

def riders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, cleaned row per rider."""
    pin_utc(spark)
    return silver.riders_clean(read_riders(spark, data_dir))


def rider_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each rider's profile, stored as ``silver.rider_profile_history``."""
    tables = new_tables(spark, "history")
    tables.replace(silver.rider_profile_history(read_riders(spark, data_dir)), "silver", "rider_profile_history")
    return tables.read("silver", "rider_profile_history")


def drivers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, cleaned row per driver."""
    pin_utc(spark)
    return silver.drivers_clean(read_drivers(spark, data_dir))


def rider_dedup_any_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per rider key, any of its versions."""
    pin_utc(spark)
    return silver.rider_dedup_any_row(read_riders(spark, data_dir))


def trips_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip version, cleaned."""
    return _standardized(spark, data_dir)


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every trip: newest standardized version per Trip_ID."""
    return silver.trips_clean(_standardized(spark, data_dir))


def trips_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with one spelling per city, status and payment method, stored as ``silver.trips_conformed``."""
    tables = new_tables(spark, "conformed")
    tables.replace(silver.trips_conformed(trips_clean(spark, data_dir)), "silver", "trips_conformed")
    return tables.read("silver", "trips_conformed")


# --- gold ---------------------------------------------------------------

def trips_enriched(spark: SparkSession, data_dir: str, trip_versions: DataFrame | None = None) -> DataFrame:
    """Wide table: current trips with rider and driver attributes and Trip_Date.

    ``trip_versions`` replaces the stored change log, for example by a part of it.
    """
    trips = trips_clean(spark, data_dir) if trip_versions is None else silver.trips_clean(
        silver.trips_standardized(trip_versions))
    return gold.trips_enriched(trips,
                               riders_clean(spark, data_dir),
                               drivers_clean(spark, data_dir))


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(trips_enriched(spark, data_dir))
    job.__name__ = fn.__name__ + "_report"
    job.__doc__ = fn.__doc__
    return job


daily_revenue_report = _report(reports.daily_revenue)
status_distribution_report = _report(reports.status_distribution)
driver_performance_report = _report(reports.driver_performance)
city_demand_report = _report(reports.city_demand)
trip_insights_report = _report(reports.trip_insights)
trip_growth_report = _report(reports.trip_growth)
cancellation_rate_report = _report(reports.cancellation_rate)
late_data_report = _report(reports.late_data)
payment_distribution_report = _report(reports.payment_distribution)
daily_payment_trend_report = _report(reports.daily_payment_trend)
rider_payment_preference_report = _report(reports.rider_payment_preference)
driver_earnings_by_payment_report = _report(reports.driver_earnings_by_payment)
city_payment_preference_report = _report(reports.city_payment_preference)
cancellation_by_payment_report = _report(reports.cancellation_by_payment)
avg_fare_by_payment_report = _report(reports.avg_fare_by_payment)
repeat_payment_behavior_report = _report(reports.repeat_payment_behavior)
peak_hour_payment_report = _report(reports.peak_hour_payment)


def dod_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per day with the change from the previous reported day."""
    return reports.dod_revenue(reports.daily_revenue(trips_enriched(spark, data_dir)))


# --- analytics over the wide table -------------------------------------

def _wide_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(trips_enriched(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


payment_revenue_share = _wide_job(analytics.payment_revenue_share)
city_top_payment_method = _wide_job(analytics.city_top_payment_method)
rider_payment_loyalty = _wide_job(analytics.rider_payment_loyalty)
peak_hour_by_payment = _wide_job(analytics.peak_hour_by_payment)
city_pair_flows = _wide_job(analytics.city_pair_flows)
trip_duration_stats = _wide_job(analytics.trip_duration_stats)
driver_trip_overlaps = _wide_job(analytics.driver_trip_overlaps)
driver_daily_activity = _wide_job(analytics.driver_daily_activity)
rider_activity_summary = _wide_job(analytics.rider_activity_summary)
hourly_city_demand = _wide_job(analytics.hourly_city_demand)
weekly_revenue = _wide_job(analytics.weekly_revenue)
rolling_7day_revenue = _wide_job(analytics.rolling_7day_revenue)
cancellation_by_city_hour = _wide_job(analytics.cancellation_by_city_hour)
fare_per_km_by_city = _wide_job(analytics.fare_per_km_by_city)
top_drivers_by_city = _wide_job(analytics.top_drivers_by_city)
daily_kpi_summary = _wide_job(analytics.daily_kpi_summary)
weekly_rider_retention = _wide_job(analytics.weekly_rider_retention)
driver_utilization_by_hour = _wide_job(analytics.driver_utilization_by_hour)
cancellation_by_driver_rating = _wide_job(analytics.cancellation_by_driver_rating)
approx_distinct_riders_daily = _wide_job(approx.approx_distinct_riders_daily)
approx_distinct_drivers_by_city = _wide_job(approx.approx_distinct_drivers_by_city)
approx_fare_percentiles_by_city = _wide_job(approx.approx_fare_percentiles_by_city)
approx_heavy_riders = _wide_job(approx.approx_heavy_riders)


driver_cancellation_outliers = _wide_job(behaviour.driver_cancellation_outliers)


def rider_value_segments(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 7, 10)) -> DataFrame:
    """Riders banded by completed spend and trips over the four weeks up to ``run_date``."""
    return behaviour.rider_value_segments(riders_clean(spark, data_dir), trips_clean(spark, data_dir), run_date)


def payment_switch_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the trip after a cancelled one is paid by another method."""
    return behaviour.payment_switch_after_cancellation(trips_clean(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working shifts of every driver, divided by rests of eight hours."""
    return behaviour.driver_shifts(trips_clean(spark, data_dir))


def fare_entry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips whose fare is far from that of equally long trips."""
    return behaviour.fare_entry_errors(trips_clean(spark, data_dir))


def city_demand_forecast(spark: SparkSession, data_dir: str, last_day: dt.date = dt.date(2026, 6, 21)) -> DataFrame:
    """Trips per city and hour of the week after ``last_day``, forecast from the days up to it."""
    checkpoint_root(spark)
    return forecast.forecast_demand(hourly_city_demand(spark, data_dir), last_day)


# --- change-log and dimension audits -----------------------------------

def version_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: versions delivered, files, batch-day span, fare changes."""
    return feed.version_history_stats(read_trip_versions(spark, data_dir))


def trip_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-to-status moves between consecutive versions of each trip."""
    return feed.trip_status_transitions(_standardized(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch that changed a trip date's completed revenue, and by how much."""
    return feed.revenue_restatements(_standardized(spark, data_dir))


def stale_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that arrived after a newer version had been delivered."""
    return feed.stale_replays(_standardized(spark, data_dir))


def fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose current fare differs from the first delivered fare."""
    return feed.fare_corrections(_standardized(spark, data_dir))


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile per delivered daily file, stored as ``bronze.trip_file_quality``."""
    tables = new_tables(spark, "quality")
    tables.replace(feed.feed_quality_by_file(read_trip_versions(spark, data_dir)), "bronze", "trip_file_quality")
    return tables.read("bronze", "trip_file_quality")


def trip_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip versions that fail validation with the reason, stored as ``bronze.trips_quarantine``."""
    tables = new_tables(spark, "validation")
    tables.replace(feed.trip_feed_validation(read_trip_versions(spark, data_dir)), "bronze", "trips_quarantine")
    return tables.read("bronze", "trips_quarantine")


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and trips per (trip date, arrival batch day)."""
    return feed.late_arrival_matrix(_standardized(spark, data_dir))


def city_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings, their standardized form and frequency."""
    return feed.city_alias_audit(read_trip_versions(spark, data_dir))


AS_OF_DAY = 14


def trips_as_of_batch(spark: SparkSession, data_dir: str, day: int = AS_OF_DAY) -> DataFrame:
    """Current state of every trip as it stood after batch day ``day``."""
    return feed.trips_as_of_batch(_standardized(spark, data_dir), day)


def trip_changes_in_batch(spark: SparkSession, data_dir: str, day: int = AS_OF_DAY + 1) -> DataFrame:
    """Inserts and updates that batch day ``day`` made to current state."""
    return feed.trip_changes_in_batch(_standardized(spark, data_dir), day)


def trips_upsert_unconditional(spark: SparkSession, data_dir: str, split_day: int = AS_OF_DAY) -> DataFrame:
    """Merge batches after ``split_day`` into the state at ``split_day`` with
    update-all semantics (the incoming latest version always wins); the result is
    stored as a silver trips table."""
    std = _standardized(spark, data_dir)
    day = batch_day("File_Name")
    target = silver.trips_latest(std.where(day <= split_day))
    tables = new_tables(spark, "merge")
    tables.replace(silver.trips_merge_unconditional(target, std.where(day > split_day)), "silver", "trips_clean")
    return tables.read("silver", "trips_clean")


def dimension_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider and driver keys delivered more than once in the raw snapshots."""
    pin_utc(spark)
    return (feed.dimension_duplicates(read_riders(spark, data_dir), "rider", "Rider_ID")
            .unionByName(feed.dimension_duplicates(read_drivers(spark, data_dir), "driver", "Driver_ID")))


def unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of current trips missing from the clean dimensions."""
    return feed.unknown_dimension_keys(trips_clean(spark, data_dir), riders_clean(spark, data_dir),
                                       drivers_clean(spark, data_dir))


def riders_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean riders with no current trip."""
    return feed.riders_without_trips(riders_clean(spark, data_dir), trips_clean(spark, data_dir))


def idle_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean drivers with no completed current trip."""
    return feed.idle_drivers(drivers_clean(spark, data_dir), trips_clean(spark, data_dir))


# --- persisted layers ----------------------------------------------------

def _load_bronze(spark: SparkSession, data_dir: str, name: str) -> LayerTables:
    """New layers whose bronze tables hold the raw tables as they are."""
    tables = new_tables(spark, name)
    tables.replace(read_riders(spark, data_dir), "bronze", "riders_raw")
    tables.replace(read_drivers(spark, data_dir), "bronze", "drivers_raw")
    return tables


def _load_trips(tables: LayerTables, trip_versions: DataFrame) -> None:
    incremental.append_trip_files(tables, trip_versions.withColumn("Load_Date", F.current_date()))


def silver_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver job with the raw tables as bronze: rebuild both clean dimensions and
    upsert every trip version into current trips; returns the three silver table sizes."""
    tables = _load_bronze(spark, data_dir, "silver")
    _load_trips(tables, read_trip_versions(spark, data_dir))
    layers.silver_refresh(tables)
    return layers.table_sizes(tables, "silver").drop("Layer")


def gold_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold job over freshly built silver tables: the wide table once, then
    all eighteen reports from it; returns the nineteen gold table sizes."""
    tables = _load_bronze(spark, data_dir, "gold")
    _load_trips(tables, read_trip_versions(spark, data_dir))
    layers.gold_refresh(tables, layers.silver_refresh(tables))
    return layers.table_sizes(tables, "gold").drop("Layer")


def export_saved_reports(spark: SparkSession, data_dir: str, last_day: int = AS_OF_DAY) -> DataFrame:
    """Export the reports as saved after batch day ``last_day``, though silver has
    since taken all later batches; returns the manifest."""
    tables, feed_rows = _load_bronze(spark, data_dir, "saved"), read_trip_versions(spark, data_dir)
    _load_trips(tables, feed_rows.where(batch_day("File_Name") <= last_day))
    layers.gold_refresh(tables, layers.silver_refresh(tables))
    _load_trips(tables, feed_rows.where(batch_day("File_Name") > last_day))
    layers.silver_refresh(tables)
    return layers.export_reports(spark, layers.saved_reports(tables), new_run_dir(spark, "export"))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eighteen reports as headed CSV folders under a fresh export
    folder; returns the manifest of report names and row counts.

    The wide table is checkpointed first (written to the shared checkpoint
    folder, lineage cut) so the eighteen reports do not each recompute it.
    """
    export_dir = new_run_dir(spark, "export")
    wide = trips_enriched(spark, data_dir).checkpoint(eager=True)
    return layers.export_reports(spark, reports.all_reports(wide), export_dir)


# --- batch-at-a-time ----------------------------------------------------

def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the trip feed one daily batch at a time (add to bronze, clean only
    the batch, guarded upsert into silver, refresh the wide table's touched dates
    and all reports); returns the batch log."""
    tables = _load_bronze(spark, data_dir, "incremental")
    layers.refresh_dimensions(tables, read_riders(spark, data_dir), read_drivers(spark, data_dir))
    return incremental.batch_log(spark, incremental.run_batches(tables, read_trip_versions(spark, data_dir),
                                                                gold_refresh=layers.gold_refresh))


def reports_kept_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily batches one by one and update all eighteen reports after each from
    stored totals; returns what every batch changed in every report."""
    tables = new_tables(spark, "kept")
    layers.refresh_dimensions(tables, read_riders(spark, data_dir), read_drivers(spark, data_dir))
    return kept_reports.run_batches_with_reports(tables, read_trip_versions(spark, data_dir))


def driver_weekly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay drivers after every seventh batch day, and settle later changes with the next payout."""
    return payouts.run_weekly_payouts(new_tables(spark, "payouts"), read_trip_versions(spark, data_dir))


def out_of_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily batches newest first; the end state equals current trips."""
    tables, feed_rows = new_tables(spark, "reverse"), read_trip_versions(spark, data_dir)
    incremental.run_batches(tables, feed_rows, days=list(incremental.files_by_day(feed_rows))[::-1])
    return tables.read("silver", "trips_clean")


def trips_clean_by_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips kept partitioned by trip date, each batch rewriting only
    the dates it touches; returns the stored partitions and their row counts."""
    tables = new_tables(spark, "partitions")
    incremental.run_batches(tables, read_trip_versions(spark, data_dir))
    return incremental.CurrentTrips(tables).read().groupBy("Trip_Date").agg(F.count(F.lit(1)).alias("Trip_Count"))


def daily_reports_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily cancellation report current by recomputing only the
    trip dates each batch touches; returns the stored report."""
    tables = new_tables(spark, "daily")
    incremental.run_batches(tables, read_trip_versions(spark, data_dir), daily_report=True)
    return incremental.read_daily_report(tables)


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model on trips up to the cut-off date, save it with its
    cut-off under a fresh folder, and estimate the fares of later trips."""
    model_dir = new_run_dir(spark, "fare-model")
    wide = trips_enriched(spark, data_dir).checkpoint(eager=True)
    fitted = model.train(wide)
    model.save(fitted, model_dir, model.TRAIN_CUTOFF)
    return model.predict(fitted, wide)
