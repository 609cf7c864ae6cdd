"""Analytics over the wide trip table beyond the eighteen standard reports.

Each function takes the wide table (``plans.gold.trips_enriched``) and returns
an aggregate. Status tests are exact text equality after normalisation; money
is summed exactly and rounded half up (``ridefold.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefold.functions import (
    exact_mean,
    exact_sum,
    hour_of_day,
    money,
    pct,
    ratio2,
    round2,
    week_start,
)
from ridefold.operators import count_overlaps, first_ranked
from ridefold.schemas import CANCELLED, COMPLETED


def _is(status: str):
    return F.col("Trip_Status") == F.lit(status)


def _has_trip():
    return F.col("Trip_ID").isNotNull()


def _completed_fare_sum():
    # Exact sum of fares of completed rows; 0 when the group has none.
    return F.coalesce(F.sum(F.when(_is(COMPLETED), money("Fare_Amount"))), F.lit(0).cast("decimal(28,6)"))


def payment_revenue_share(wide: DataFrame) -> DataFrame:
    """Each payment method's revenue and its share of all fare revenue."""
    agg = wide.groupBy("Payment_Method").agg(exact_sum("Fare_Amount").alias("_sum"))
    total = F.sum("_sum").over(Window.partitionBy())
    return agg.select(
        "Payment_Method",
        round2("_sum").alias("Total_Revenue"),
        pct(F.col("_sum"), total, scale=6).alias("Revenue_Share_Pct"),
    )


def city_top_payment_method(wide: DataFrame) -> DataFrame:
    """Most used payment method per pickup city and its share of the city's trips."""
    counts = wide.groupBy("Pickup_City", "Payment_Method").agg(F.count("Trip_ID").alias("Trip_Count"))
    counts = counts.withColumn("City_Trips", F.sum("Trip_Count").over(Window.partitionBy("Pickup_City")))
    top = first_ranked(counts, ["Pickup_City"],
                       [F.col("Trip_Count").desc(), F.col("Payment_Method").asc_nulls_last()])
    return top.select("Pickup_City", "Payment_Method", "Trip_Count", "City_Trips",
                      pct("Trip_Count", "City_Trips").alias("Share_Pct"))


def rider_payment_loyalty(wide: DataFrame) -> DataFrame:
    """Whether each rider sticks to one payment method or switches, with the
    top method's share of the rider's trips."""
    counts = (wide.where(_has_trip())
              .groupBy("Rider_ID", "Payment_Method").agg(F.count(F.lit(1)).alias("n")))
    per_rider = Window.partitionBy("Rider_ID")
    counts = counts.withColumns({
        "Trips": F.sum("n").over(per_rider),
        "Methods_Used": F.count("Payment_Method").over(per_rider),
    })
    top = first_ranked(counts, ["Rider_ID"], [F.col("n").desc(), F.col("Payment_Method").asc_nulls_last()])
    return top.select(
        "Rider_ID", "Trips", "Methods_Used",
        F.col("Payment_Method").alias("Top_Method"),
        pct("n", "Trips").alias("Top_Share_Pct"),
        F.when(F.col("Methods_Used") == 0, "none").when(F.col("Methods_Used") == 1, "sticks")
        .otherwise("switches").alias("Behaviour"),
    )


def peak_hour_by_payment(wide: DataFrame) -> DataFrame:
    """Busiest UTC hour of day per payment method (ties: earliest hour)."""
    counts = (wide.withColumn("Hour_Of_Day", hour_of_day("Trip_Start_Time"))
              .where(F.col("Hour_Of_Day").isNotNull())
              .groupBy("Payment_Method", "Hour_Of_Day").agg(F.count("Trip_ID").alias("Trip_Count")))
    counts = counts.withColumn("Method_Trips", F.sum("Trip_Count").over(Window.partitionBy("Payment_Method")))
    top = first_ranked(counts, ["Payment_Method"], [F.col("Trip_Count").desc(), F.col("Hour_Of_Day").asc()])
    return top.select("Payment_Method", F.col("Hour_Of_Day").alias("Peak_Hour"),
                      F.col("Trip_Count").alias("Peak_Trips"), "Method_Trips")


def city_pair_flows(wide: DataFrame) -> DataFrame:
    """Volume, completed revenue and mean distance per (pickup, drop) city pair."""
    done = _is(COMPLETED) & _has_trip()
    return wide.groupBy("Pickup_City", "Drop_City").agg(
        F.count("Trip_ID").alias("Trips"),
        F.count_if(done).alias("Completed_Trips"),
        round2(F.coalesce(F.sum(F.when(done, money("Fare_Amount"))), F.lit(0))).alias("Completed_Revenue"),
        round2(exact_mean("Distance_KM")).alias("Avg_Distance_KM"),
    )


def trip_duration_stats(wide: DataFrame) -> DataFrame:
    """Ride durations (minutes) of completed trips per pickup city, and how
    many recorded end times precede their start."""
    micros = F.unix_micros("Trip_End_Time") - F.unix_micros("Trip_Start_Time")
    timed = (wide.where(_is(COMPLETED) & F.col("Trip_Start_Time").isNotNull()
                        & F.col("Trip_End_Time").isNotNull())
             .withColumn("_us", micros))
    ok = F.col("_us") >= 0
    us = F.when(ok, F.col("_us").cast("decimal(20,0)"))
    minute = F.lit(60_000_000)
    return timed.groupBy("Pickup_City").agg(
        F.count_if(ok).alias("Timed_Trips"),
        ratio2(F.sum(us), F.count(us) * minute).alias("Avg_Minutes"),
        ratio2(F.max(us), minute).alias("Max_Minutes"),
        F.count_if(F.col("_us") < 0).alias("Negative_Durations"),
    )


def driver_trip_overlaps(wide: DataFrame) -> DataFrame:
    """Completed trips that overlap others of the same driver in time, and how many."""
    trips = wide.where(_is(COMPLETED) & _has_trip() & F.col("Driver_ID").isNotNull()
                       & (F.col("Trip_End_Time") > F.col("Trip_Start_Time")))
    trips = trips.select("Trip_ID", "Driver_ID", "Trip_Start_Time", "Trip_End_Time")
    return count_overlaps(trips, "Driver_ID", "Trip_Start_Time", "Trip_End_Time", "Overlapping_Trips").where(
        "Overlapping_Trips > 0")


def driver_daily_activity(wide: DataFrame) -> DataFrame:
    """Per driver and trip date: trips, completions, cancellations, earnings."""
    return (wide.where(_has_trip() & F.col("Driver_ID").isNotNull())
            .groupBy("Driver_ID", "Trip_Date", "Driver_Name").agg(
                F.count(F.lit(1)).alias("Trips"),
                F.count_if(_is(COMPLETED)).alias("Completed_Trips"),
                F.count_if(_is(CANCELLED)).alias("Cancelled_Trips"),
                round2(_completed_fare_sum()).alias("Earnings"))
            .select("Driver_ID", "Trip_Date", "Driver_Name", "Trips", "Completed_Trips",
                    "Cancelled_Trips", "Earnings"))


def rider_activity_summary(wide: DataFrame) -> DataFrame:
    """Lifetime summary per rider over current trips."""
    return (wide.where(_has_trip() & F.col("Rider_ID").isNotNull())
            .groupBy("Rider_ID", "Rider_Name").agg(
                F.count(F.lit(1)).alias("Trips"),
                F.count_if(_is(COMPLETED)).alias("Completed_Trips"),
                F.count_if(_is(CANCELLED)).alias("Cancelled_Trips"),
                round2(_completed_fare_sum()).alias("Completed_Spend"),
                F.min("Trip_Date").alias("First_Trip_Date"),
                F.max("Trip_Date").alias("Last_Trip_Date"),
                F.count_distinct("Pickup_City").alias("Pickup_Cities")))


def hourly_city_demand(wide: DataFrame) -> DataFrame:
    """Trips requested and completed per trip date, UTC hour and pickup city."""
    return (wide.where(_has_trip() & F.col("Trip_Start_Time").isNotNull())
            .withColumn("Hour_Of_Day", hour_of_day("Trip_Start_Time"))
            .groupBy("Trip_Date", "Hour_Of_Day", "Pickup_City").agg(
                F.count(F.lit(1)).alias("Trips"),
                F.count_if(_is(COMPLETED)).alias("Completed_Trips")))


def weekly_revenue(wide: DataFrame) -> DataFrame:
    """Completed revenue, volume, mean fare and distinct riders per Monday week."""
    return (wide.where(_is(COMPLETED) & _has_trip() & F.col("Trip_Date").isNotNull())
            .withColumn("Week_Start", week_start("Trip_Date"))
            .groupBy("Week_Start").agg(
                F.count(F.lit(1)).alias("Completed_Trips"),
                round2(exact_sum("Fare_Amount")).alias("Revenue"),
                round2(exact_mean("Fare_Amount")).alias("Avg_Fare"),
                F.count_distinct("Rider_ID").alias("Distinct_Riders")))


def rolling_7day_revenue(wide: DataFrame) -> DataFrame:
    """Completed revenue per calendar day and over the trailing seven days,
    with days without completed trips filled in as zero.

    The calendar spine is generated from the data's first and last date, and
    the trailing sum is a range window over day numbers; both run on one row
    per calendar day, so their size is bounded by the calendar.
    """
    daily = (wide.where(_is(COMPLETED) & F.col("Trip_Date").isNotNull())
             .groupBy("Trip_Date").agg(exact_sum("Fare_Amount").alias("_rev")))
    spine = (daily.agg(F.min("Trip_Date").alias("lo"), F.max("Trip_Date").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi")).alias("Trip_Date")))
    days = spine.join(daily, "Trip_Date", "left").withColumn(
        "_rev", F.coalesce("_rev", F.lit(0).cast("decimal(28,6)")))
    w = Window.orderBy(F.unix_date("Trip_Date")).rangeBetween(-6, 0)
    return (days.select("Trip_Date", round2("_rev").alias("Revenue"),
                        round2(F.sum("_rev").over(w)).alias("Revenue_7d"))
            .orderBy("Trip_Date"))


def cancellation_by_city_hour(wide: DataFrame) -> DataFrame:
    """Cancellation rate per pickup city and UTC hour of day."""
    return (wide.where(_has_trip() & F.col("Trip_Start_Time").isNotNull())
            .withColumn("Hour_Of_Day", hour_of_day("Trip_Start_Time"))
            .groupBy("Pickup_City", "Hour_Of_Day").agg(
                F.count(F.lit(1)).alias("Total_Trips"),
                F.count_if(_is(CANCELLED)).alias("Cancelled_Trips"))
            .withColumn("Cancellation_Rate_Pct", pct("Cancelled_Trips", "Total_Trips")))


def fare_per_km_by_city(wide: DataFrame) -> DataFrame:
    """Completed fare per kilometre per pickup city (trips with distance > 0)."""
    return (wide.where(_is(COMPLETED) & (F.col("Distance_KM") > 0))
            .groupBy("Pickup_City").agg(
                F.count(F.lit(1)).alias("Trips"),
                exact_sum("Distance_KM").alias("_km"),
                exact_sum("Fare_Amount").alias("_fare"))
            .select("Pickup_City", "Trips", round2("_km").alias("Total_KM"),
                    ratio2("_fare", "_km", scale=6).alias("Fare_Per_KM")))


def top_drivers_by_city(wide: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-earning drivers per pickup city by completed fares.

    ``row_number() <= top`` is planned with a group limit on both sides of the
    shuffle, so a large city forwards at most ``top`` drivers per map task.
    """
    per = (wide.where(_is(COMPLETED) & _has_trip() & F.col("Driver_ID").isNotNull())
           .groupBy("Pickup_City", "Driver_ID", "Driver_Name").agg(
               F.count(F.lit(1)).alias("Completed_Trips"),
               exact_sum("Fare_Amount").alias("_earn")))
    w = Window.partitionBy("Pickup_City").orderBy(F.col("_earn").desc(), F.col("Driver_ID").asc())
    return (per.withColumn("Driver_Rank", F.row_number().over(w))
            .where(F.col("Driver_Rank") <= top)
            .select("Pickup_City", "Driver_Rank", "Driver_ID", "Driver_Name", "Completed_Trips",
                    round2("_earn").alias("Earnings")))


def daily_kpi_summary(wide: DataFrame) -> DataFrame:
    """One dashboard row per trip date."""
    done = _is(COMPLETED)
    fare = F.when(done, money("Fare_Amount"))
    return (wide.where(_has_trip())
            .groupBy("Trip_Date").agg(
                F.count(F.lit(1)).alias("Trips"),
                F.count_if(done).alias("Completed_Trips"),
                F.count_if(_is(CANCELLED)).alias("Cancelled_Trips"),
                round2(_completed_fare_sum()).alias("Revenue"),
                ratio2(F.sum(fare), F.count(fare), scale=6).alias("Avg_Completed_Fare"),
                F.count_distinct("Rider_ID").alias("Active_Riders"),
                F.count_distinct("Driver_ID").alias("Active_Drivers")))


def weekly_rider_retention(wide: DataFrame) -> DataFrame:
    """Weekly cohorts by first completed trip and their activity in later weeks.

    Riders are first reduced to distinct (rider, week) pairs, so the per-rider
    window sees at most one row per active week, however many trips a
    corporate account takes.
    """
    active = (wide.where(_is(COMPLETED) & _has_trip() & F.col("Rider_ID").isNotNull()
                         & F.col("Trip_Date").isNotNull())
              .select("Rider_ID", week_start("Trip_Date").alias("Activity_Week"))
              .distinct()
              .withColumn("Cohort_Week", F.min("Activity_Week").over(Window.partitionBy("Rider_ID"))))
    cohort_size = (active.where(F.col("Activity_Week") == F.col("Cohort_Week"))
                   .groupBy("Cohort_Week").agg(F.count(F.lit(1)).alias("Cohort_Size")))
    return (active.groupBy("Cohort_Week", "Activity_Week").agg(F.count(F.lit(1)).alias("Active_Riders"))
            .join(cohort_size, "Cohort_Week")
            .select("Cohort_Week", "Activity_Week",
                    (F.datediff("Activity_Week", "Cohort_Week") / 7).cast("int").alias("Weeks_Since"),
                    "Active_Riders", "Cohort_Size"))


def driver_utilization_by_hour(wide: DataFrame) -> DataFrame:
    """Active drivers and trips per driver for each trip date and UTC hour."""
    return (wide.where(_has_trip() & F.col("Driver_ID").isNotNull() & F.col("Trip_Start_Time").isNotNull())
            .withColumn("Hour_Of_Day", hour_of_day("Trip_Start_Time"))
            .groupBy("Trip_Date", "Hour_Of_Day").agg(
                F.count(F.lit(1)).alias("Trips"),
                F.count_distinct("Driver_ID").alias("Active_Drivers"))
            .withColumn("Trips_Per_Driver", ratio2("Trips", "Active_Drivers")))


def cancellation_by_driver_rating(wide: DataFrame) -> DataFrame:
    """Cancellation rate per whole-star driver rating band (NULL: no driver)."""
    return (wide.where(_has_trip())
            .withColumn("Rating_Band", F.floor("Driver_Rating").cast("int"))
            .groupBy("Rating_Band").agg(
                F.count(F.lit(1)).alias("Total_Trips"),
                F.count_if(_is(CANCELLED)).alias("Cancelled_Trips"))
            .withColumn("Cancellation_Rate_Pct", pct("Cancelled_Trips", "Total_Trips")))
