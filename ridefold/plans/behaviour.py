"""How riders and drivers behave over their trips: value segments, payment after a
cancellation, drivers who cancel unusually often, working shifts, and mistyped fares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridefold.functions import exact_sum, money, pct, ratio2, round2, standardize_city, trip_date
from ridefold.operators import band_of, with_running_max
from ridefold.schemas import CANCELLED, COMPLETED
from ridefold.session import checkpoint_root


def rider_value_segments(riders: DataFrame, trips: DataFrame, run_date: dt.date, days: int = 28, bands: int = 4) -> DataFrame:
    """Every rider's completed trips and spend in the ``days`` that end on ``run_date``, and the
    band of each among all riders, from 1 for the lowest. Equal values share a band."""
    checkpoint_root(riders.sparkSession)
    recent = trip_date("Trip_Start_Time").between(F.lit(run_date - dt.timedelta(days=days - 1)), F.lit(run_date))
    spend = (trips.where((F.col("Trip_Status") == COMPLETED) & F.col("Trip_ID").isNotNull() & recent)
             .groupBy("Rider_ID").agg(F.count(F.lit(1)).alias("n"), exact_sum("Fare_Amount").alias("sum")))
    per_rider = (riders.where(F.col("Rider_ID").isNotNull()).join(spend, "Rider_ID", "left")
                 .select("Rider_ID", "Rider_Name", F.coalesce("n", F.lit(0)).alias("Completed_Trips"),
                         F.coalesce("sum", F.lit(0).cast(spend.schema["sum"].dataType)).alias("spend")).checkpoint())
    return per_rider.select("Rider_ID", "Rider_Name", "Completed_Trips", round2("spend").alias("Completed_Spend"),
                            band_of(per_rider, "Completed_Trips", bands).alias("Frequency_Band"),
                            band_of(per_rider, "spend", bands).alias("Spend_Band"))


def payment_switch_after_cancellation(trips: DataFrame) -> DataFrame:
    """Per payment method of a cancelled trip, how often the rider's very next trip used another one.

    Trips are put in order within one day of a rider. A day's last trip is followed by
    the first one of the rider's next day with trips, so that even a corporate account
    with a large share of all trips takes many tasks.
    """
    at = F.struct("Trip_Start_Time", "Trip_ID")
    # A struct, so that a next trip without a method differs from no next trip.
    method = F.struct("Payment_Method")
    trips = (trips.where(F.col("Trip_ID").isNotNull() & F.col("Rider_ID").isNotNull() & F.col("Trip_Start_Time").isNotNull())
             .withColumn("day", trip_date("Trip_Start_Time")))
    same_day = trips.select("Rider_ID", "day", "Trip_Status", "Payment_Method",
                            F.lead(method).over(Window.partitionBy("Rider_ID", "day").orderBy(at)).alias("next"))
    first = trips.groupBy("Rider_ID", "day").agg(F.min_by(method, at).alias("first"))
    later = first.select("Rider_ID", "day", F.lead("first").over(Window.partitionBy("Rider_ID").orderBy("day")).alias("later"))
    pairs = (same_day.where((F.col("Trip_Status") == CANCELLED) & F.col("Payment_Method").isNotNull())
             .join(later, ["Rider_ID", "day"])
             .select("Payment_Method", F.coalesce("next", "later")["Payment_Method"].alias("next"))
             .where(F.col("next").isNotNull()))
    return (pairs.groupBy("Payment_Method").agg(F.count(F.lit(1)).alias("Followed_Cancellations"),
                                                F.count_if(F.col("next") != F.col("Payment_Method")).alias("Switched"))
            .withColumn("Switch_Rate_Pct", pct("Switched", "Followed_Cancellations")))


def driver_cancellation_outliers(wide: DataFrame) -> DataFrame:
    """Drivers whose cancellation rate is at least one and a half times that of all drivers of their home city."""
    per_driver = (wide.where(F.col("Trip_ID").isNotNull() & F.col("Driver_City").isNotNull())
                  .groupBy("Driver_ID", "Driver_Name", standardize_city("Driver_City").alias("City"))
                  .agg(F.count(F.lit(1)).alias("Trips"), F.count_if(F.col("Trip_Status") == CANCELLED).alias("Cancelled_Trips")))
    per_city = per_driver.groupBy("City").agg(F.sum("Trips").alias("all"), F.sum("Cancelled_Trips").alias("cancelled"))
    whole = lambda c: F.col(c).cast("decimal(18,0)")  # products of two counts are exact
    far_above = 2 * (whole("Cancelled_Trips") * whole("all")) >= 3 * (whole("cancelled") * whole("Trips"))
    return (per_driver.where("Cancelled_Trips > 0").join(per_city, "City").where(far_above)
            .select("Driver_ID", "Driver_Name", "City", "Trips", "Cancelled_Trips",
                    pct("Cancelled_Trips", "Trips").alias("Cancellation_Rate_Pct"),
                    pct("cancelled", "all").alias("City_Rate_Pct")))


def driver_shifts(trips: DataFrame, rest_hours: int = 8) -> DataFrame:
    """Working shifts of every driver: stretches of completed trips between rests of at least
    ``rest_hours`` without any trip. Time shared by overlapping trips is driven once."""
    start, end, before = F.col("Trip_Start_Time"), F.col("Trip_End_Time"), F.col("busy_until")
    trips = (trips.where((F.col("Trip_Status") == COMPLETED) & F.col("Trip_ID").isNotNull()
                         & F.col("Driver_ID").isNotNull() & (end > start))
             .select("Driver_ID", "Trip_ID", "Trip_Start_Time", "Trip_End_Time"))
    running = lambda rows, value, name, itself: with_running_max(
        rows, "Driver_ID", "Trip_Start_Time", ["Trip_ID"], value, name, itself)
    trips = running(trips, end, "busy_until", False)
    rested = before.isNull() | (start >= before + F.make_dt_interval(hours=F.lit(rest_hours)))
    trips = running(trips, F.when(rested, start), "Shift_Start", True)
    added = F.greatest(F.unix_micros(end) - F.unix_micros(F.greatest(start, before)), F.lit(0))
    return (trips.groupBy("Driver_ID", "Shift_Start")
            .agg(F.max("Trip_End_Time").alias("Shift_End"), F.count(F.lit(1)).alias("Trips"),
                 ratio2(F.sum(added.cast("decimal(20,0)")), F.lit(60_000_000)).alias("Driving_Minutes")))


def fare_entry_errors(trips: DataFrame, times: int = 5) -> DataFrame:
    """Completed trips whose fare is over ``times`` the median fare of trips of as many whole
    kilometres, or under that part of it. Fares and distances that are no finite number take no part.

    Equal fares are counted before they meet, so a median takes memory for a distance's
    different fares, not for its trips.
    """
    fare = money("Fare_Amount")
    trips = (trips.where((F.col("Trip_Status") == COMPLETED) & F.col("Trip_ID").isNotNull()
                         & (money("Distance_KM") > 0) & (fare != 0))
             .withColumn("km", F.floor("Distance_KM")))
    typical = (trips.groupBy("km", "Fare_Amount").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("km").agg(F.percentile("Fare_Amount", 0.5, F.col("n")).cast("decimal(28,7)").alias("typical")))
    return (trips.join(typical, "km").where((fare > times * F.col("typical")) | (times * fare < F.col("typical")))
            .select("Trip_ID", trip_date("Trip_Start_Time").alias("Trip_Date"), "Driver_ID", "Distance_KM", "Fare_Amount",
                    round2("typical").alias("Typical_Fare")))
