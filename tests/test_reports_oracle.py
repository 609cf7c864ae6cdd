"""Every silver/gold stage and report against its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ridefold import jobs
from ridefold.plans import reference_sql as ref
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = {
    "riders_clean": (jobs.riders_clean, ref.RIDERS_CLEAN_SQL),
    "drivers_clean": (jobs.drivers_clean, ref.DRIVERS_CLEAN_SQL),
    "trips_standardized": (jobs.trips_standardized, ref.TRIPS_STANDARDIZED_SQL),
    "trips_clean": (jobs.trips_clean, ref.TRIPS_CLEAN_SQL),
    "trips_enriched": (jobs.trips_enriched, ref.TRIPS_ENRICHED_SQL),
    "report1_daily_revenue": (jobs.daily_revenue_report, ref.DAILY_REVENUE_SQL),
    "report2_status_distribution": (jobs.status_distribution_report, ref.STATUS_DISTRIBUTION_SQL),
    "report3_driver_performance": (jobs.driver_performance_report, ref.DRIVER_PERFORMANCE_SQL),
    "report4_city_demand": (jobs.city_demand_report, ref.CITY_DEMAND_SQL),
    "report5_trip_insights": (jobs.trip_insights_report, ref.TRIP_INSIGHTS_SQL),
    "report6_dod_revenue": (jobs.dod_revenue_report, ref.DOD_REVENUE_SQL),
    "report7_trip_growth": (jobs.trip_growth_report, ref.TRIP_GROWTH_SQL),
    "report8_cancellation_rate": (jobs.cancellation_rate_report, ref.CANCELLATION_RATE_SQL),
    "report9_late_data": (jobs.late_data_report, ref.LATE_DATA_SQL),
    "report10_payment_distribution": (jobs.payment_distribution_report, ref.PAYMENT_DISTRIBUTION_SQL),
    "report11_daily_payment_trend": (jobs.daily_payment_trend_report, ref.DAILY_PAYMENT_TREND_SQL),
    "report12_rider_payment_preference": (jobs.rider_payment_preference_report, ref.RIDER_PAYMENT_PREFERENCE_SQL),
    "report13_driver_earnings_by_payment": (jobs.driver_earnings_by_payment_report, ref.DRIVER_EARNINGS_BY_PAYMENT_SQL),
    "report14_city_payment_preference": (jobs.city_payment_preference_report, ref.CITY_PAYMENT_PREFERENCE_SQL),
    "report15_cancellation_by_payment": (jobs.cancellation_by_payment_report, ref.CANCELLATION_BY_PAYMENT_SQL),
    "report16_avg_fare_by_payment": (jobs.avg_fare_by_payment_report, ref.AVG_FARE_BY_PAYMENT_SQL),
    "report17_repeat_payment_behavior": (jobs.repeat_payment_behavior_report, ref.REPEAT_PAYMENT_BEHAVIOR_SQL),
    "report18_peak_hour_payment": (jobs.peak_hour_payment_report, ref.PEAK_HOUR_PAYMENT_SQL),
}

# Sort keys whose order is fully determined (no ties), checked positionally.
ORDERED = {
    "report1_daily_revenue": 1,
    "report6_dod_revenue": 1,
    "report7_trip_growth": 1,
    "report8_cancellation_rate": 1,
    "report11_daily_payment_trend": 2,
    "report12_rider_payment_preference": 1,
    "report13_driver_earnings_by_payment": 3,
    "report17_repeat_payment_behavior": 3,
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, sf001, duck001, name):
    job, sql = CASES[name]
    actual = spark_rows(job(spark, sf001))
    expected = duck_rows(duck001, sql)
    assert_same_rows(actual, expected, ORDERED.get(name))


@pytest.mark.parametrize("name", ["trips_clean", "trips_enriched", "report17_repeat_payment_behavior",
                                  "report10_payment_distribution", "riders_clean"])
def test_odd_rows_match_reference_sql(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_odd, sql))
