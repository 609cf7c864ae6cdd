"""The eighteen gold reports, each a function of the wide trip table.

Conventions shared by all reports:

* ``n`` counts rows with a non-NULL Trip_ID, so the single NULL-key trip adds
  nothing to counts but does add its fare to sums and means;
* money is summed exactly as decimals and rounded half up to 2 places;
* percentages are computed in decimals and are NULL when the denominator is 0;
* a status test is exact text equality after silver normalisation
  (``CANCELED`` or a tab-prefixed status does not count as ``CANCELLED``).

Each function returns a sorted DataFrame; sorting is a distributed range
shuffle over the (small) aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridefold.functions import exact_mean, exact_sum, hour_of_day, pct, round2
from ridefold.operators import first_ranked, period_over_period, rank_within, with_share_of_total
from ridefold.schemas import CANCELLED, COMPLETED


# The columns each report is sorted by; "-" means descending. Others come in any order.
REPORT_ORDER = {
    "report1_daily_revenue": ["Trip_Date"],
    "report3_driver_performance": ["-Total_Earnings"],
    "report4_city_demand": ["-Trip_Count"],
    "report6_dod_revenue": ["Trip_Date"],
    "report7_trip_growth": ["Trip_Date"],
    "report8_cancellation_rate": ["Trip_Date"],
    "report9_late_data": ["-Days_Late"],
    "report10_payment_distribution": ["-Trip_Count"],
    "report11_daily_payment_trend": ["Trip_Date", "Payment_Method"],
    "report12_rider_payment_preference": ["Rider_ID"],
    "report13_driver_earnings_by_payment": ["Driver_ID", "Payment_Method"],
    "report14_city_payment_preference": ["Pickup_City", "-Trip_Count"],
    "report15_cancellation_by_payment": ["-Cancellation_Rate_Pct"],
    "report16_avg_fare_by_payment": ["-Avg_Fare"],
    "report17_repeat_payment_behavior": ["Rider_ID", "Payment_Rank"],
    "report18_peak_hour_payment": ["Hour_Of_Day", "-Trip_Count"],
}


def report_order(name: str) -> list[Column]:
    """Sort keys of a report table, NULL first when ascending and last when descending."""
    return [F.col(c[1:]).desc() if c[0] == "-" else F.col(c).asc() for c in REPORT_ORDER.get(name, [])]


def _trips():
    return F.count("Trip_ID")


def _is(status: str):
    return F.col("Trip_Status") == F.lit(status)


def _count_status(status: str):
    # count_if treats a NULL predicate (NULL status) as false.
    return F.count_if(_is(status))


def daily_revenue(wide: DataFrame) -> DataFrame:
    """Completed-trip revenue per Trip_Date (NULL date is its own row)."""
    return (wide.where(_is(COMPLETED))
            .groupBy("Trip_Date")
            .agg(round2(exact_sum("Fare_Amount")).alias("Total_Revenue"))
            .orderBy(*report_order("report1_daily_revenue")))


def status_distribution(wide: DataFrame) -> DataFrame:
    """Trips per exact normalised status text, NULL included."""
    return wide.groupBy("Trip_Status").agg(_trips().alias("Trip_Count"))


def driver_performance(wide: DataFrame) -> DataFrame:
    """Trips and earnings (all statuses) per driver."""
    return (wide.groupBy("Driver_ID", "Driver_Name")
            .agg(_trips().alias("Total_Trips"),
                 round2(exact_sum("Fare_Amount")).alias("Total_Earnings"))
            .orderBy(*report_order("report3_driver_performance")))


def city_demand(wide: DataFrame) -> DataFrame:
    """Trips per standardized pickup city text."""
    return (wide.groupBy("Pickup_City").agg(_trips().alias("Trip_Count"))
            .orderBy(*report_order("report4_city_demand")))


def trip_insights(wide: DataFrame) -> DataFrame:
    """One row: mean distance and mean fare over every row (NULLs on no input)."""
    return wide.agg(round2(exact_mean("Distance_KM")).alias("Avg_Distance_KM"),
                    round2(exact_mean("Fare_Amount")).alias("Avg_Fare"))


def dod_revenue(daily: DataFrame) -> DataFrame:
    """Day-over-previous-reported-day revenue change, from ``daily_revenue``."""
    rev = daily.select("Trip_Date", F.col("Total_Revenue").alias("Revenue"))
    rev = period_over_period(rev, "Trip_Date", "Revenue", "Prev_Revenue")
    diff = round2(F.col("Revenue").cast("decimal(20,2)") - F.col("Prev_Revenue").cast("decimal(20,2)"))
    return (rev.withColumn("Revenue_Diff", diff)
            .withColumn("Revenue_Change_Pct", pct("Revenue_Diff", "Prev_Revenue", scale=2))
            .orderBy(*report_order("report6_dod_revenue")))


def trip_growth(wide: DataFrame) -> DataFrame:
    """Trips per day with growth against the previous reported day."""
    return growth_by_day(wide.groupBy("Trip_Date").agg(_trips().alias("Trip_Count")))


def growth_by_day(daily: DataFrame) -> DataFrame:
    """Growth of ``Trip_Count`` against the previous reported day."""
    daily = period_over_period(daily, "Trip_Date", "Trip_Count", "Prev_Count")
    return (daily.withColumn("Growth_Pct", pct(F.col("Trip_Count") - F.col("Prev_Count"), "Prev_Count"))
            .orderBy(*report_order("report7_trip_growth")))


def cancellation_rate(wide: DataFrame) -> DataFrame:
    """Daily share of trips whose status is exactly CANCELLED."""
    return (wide.groupBy("Trip_Date")
            .agg(_trips().alias("Total_Trips"), _count_status(CANCELLED).alias("Cancelled_Trips"))
            .withColumn("Cancellation_Rate_Pct", pct("Cancelled_Trips", "Total_Trips"))
            .orderBy(*report_order("report8_cancellation_rate")))


def late_data(wide: DataFrame) -> DataFrame:
    """Trips whose surviving version was updated on a later UTC date than the
    trip started, with the number of days late."""
    updated = F.to_date("Last_Updated")
    return (wide.where(updated > F.col("Trip_Date"))
            .select("Trip_ID", "Trip_Date", "Last_Updated", "Trip_Status", "Fare_Amount",
                    F.datediff(updated, F.col("Trip_Date")).alias("Days_Late"))
            .orderBy(*report_order("report9_late_data")))


def payment_distribution(wide: DataFrame) -> DataFrame:
    """Trips, revenue and share of all rows per payment method."""
    agg = (wide.groupBy("Payment_Method")
           .agg(_trips().alias("Trip_Count"),
                round2(exact_sum("Fare_Amount")).alias("Total_Revenue"),
                F.count(F.lit(1)).alias("_rows")))
    return (with_share_of_total(agg, "Trip_Count", "_rows", "Pct_Share", pct)
            .orderBy(*report_order("report10_payment_distribution")))


def daily_payment_trend(wide: DataFrame) -> DataFrame:
    """Trips and revenue per day and payment method."""
    return (wide.groupBy("Trip_Date", "Payment_Method")
            .agg(_trips().alias("Trip_Count"), round2(exact_sum("Fare_Amount")).alias("Daily_Revenue"))
            .orderBy(*report_order("report11_daily_payment_trend")))


def _rider_method_counts(wide: DataFrame, count_name: str) -> DataFrame:
    # Aggregating first shrinks even the busiest rider to one row per method,
    # so the per-rider window below never sees a large partition.
    return (wide.groupBy("Rider_ID", "Rider_Name", "Payment_Method")
            .agg(_trips().alias(count_name)))


def method_rank_order(count_name: str):
    return [F.col(count_name).desc(), F.col("Payment_Method").asc_nulls_last()]


def repeat_payment_behavior(wide: DataFrame) -> DataFrame:
    """Every method each rider used, ranked 1..n by use (ties: method ascending,
    NULL last)."""
    counts = _rider_method_counts(wide, "Usage_Count")
    return (rank_within(counts, ["Rider_ID"], method_rank_order("Usage_Count"), "Payment_Rank")
            .orderBy(*report_order("report17_repeat_payment_behavior")))


def rider_payment_preference(wide: DataFrame) -> DataFrame:
    """Each rider's most used payment method (rank 1 of the repeat-behaviour ranking)."""
    counts = _rider_method_counts(wide, "Trip_Count")
    return (first_ranked(counts, ["Rider_ID"], method_rank_order("Trip_Count"))
            .orderBy(*report_order("report12_rider_payment_preference")))


def driver_earnings_by_payment(wide: DataFrame) -> DataFrame:
    """Fare total per driver and payment method."""
    return (wide.groupBy("Driver_ID", "Driver_Name", "Payment_Method")
            .agg(round2(exact_sum("Fare_Amount")).alias("Total_Earnings"))
            .orderBy(*report_order("report13_driver_earnings_by_payment")))


def city_payment_preference(wide: DataFrame) -> DataFrame:
    """Trips per pickup city and payment method."""
    return (wide.groupBy("Pickup_City", "Payment_Method").agg(_trips().alias("Trip_Count"))
            .orderBy(*report_order("report14_city_payment_preference")))


def cancellation_by_payment(wide: DataFrame) -> DataFrame:
    """Cancellation rate per payment method."""
    return (wide.groupBy("Payment_Method")
            .agg(_trips().alias("Total_Trips"), _count_status(CANCELLED).alias("Cancelled_Trips"))
            .withColumn("Cancellation_Rate_Pct", pct("Cancelled_Trips", "Total_Trips"))
            .orderBy(*report_order("report15_cancellation_by_payment")))


def avg_fare_by_payment(wide: DataFrame) -> DataFrame:
    """Mean fare per payment method over every row."""
    return (wide.groupBy("Payment_Method")
            .agg(round2(exact_mean("Fare_Amount")).alias("Avg_Fare"))
            .orderBy(*report_order("report16_avg_fare_by_payment")))


def peak_hour_payment(wide: DataFrame) -> DataFrame:
    """Trips per UTC hour of day and payment method."""
    return (wide.withColumn("Hour_Of_Day", hour_of_day("Trip_Start_Time"))
            .groupBy("Hour_Of_Day", "Payment_Method").agg(_trips().alias("Trip_Count"))
            .orderBy(*report_order("report18_peak_hour_payment")))


# Every report by the name of its gold table.
REPORTS = {
    "report1_daily_revenue": daily_revenue,
    "report2_status_distribution": status_distribution,
    "report3_driver_performance": driver_performance,
    "report4_city_demand": city_demand,
    "report5_trip_insights": trip_insights,
    "report6_dod_revenue": lambda wide: dod_revenue(daily_revenue(wide)),
    "report7_trip_growth": trip_growth,
    "report8_cancellation_rate": cancellation_rate,
    "report9_late_data": late_data,
    "report10_payment_distribution": payment_distribution,
    "report11_daily_payment_trend": daily_payment_trend,
    "report12_rider_payment_preference": rider_payment_preference,
    "report13_driver_earnings_by_payment": driver_earnings_by_payment,
    "report14_city_payment_preference": city_payment_preference,
    "report15_cancellation_by_payment": cancellation_by_payment,
    "report16_avg_fare_by_payment": avg_fare_by_payment,
    "report17_repeat_payment_behavior": repeat_payment_behavior,
    "report18_peak_hour_payment": peak_hour_payment,
}


def all_reports(wide: DataFrame) -> dict[str, DataFrame]:
    """The eighteen reports keyed by their gold table names."""
    return {name: report(wide) for name, report in REPORTS.items()}
