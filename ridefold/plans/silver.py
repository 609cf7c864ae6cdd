"""Silver stage: clean dimensions, standardized trip versions, current trips.

All functions are pure ``DataFrame -> DataFrame`` transformations; persisting
them is the job of ``ridefold.plans.layers``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridefold.functions import (
    batch_day,
    conform,
    normalize_payment,
    normalize_status,
    parse_flag,
    parse_iso_timestamp,
    standardize_city,
)
from ridefold.operators import latest_per_key, upsert_guarded, upsert_unconditional
from ridefold.schemas import CITY_SPELLINGS, PAYMENT_SPELLINGS, STATUS_SPELLINGS


def _clean_dimension(raw: DataFrame, keys: list[str], rating: str, flag: str) -> DataFrame:
    # Newest Last_Updated wins (NULL lowest); equal times fall to the row that
    # is greatest in the remaining raw columns, so the pick is deterministic.
    current = latest_per_key(raw, keys, [F.col("Last_Updated")])
    return current.withColumns({
        rating: F.coalesce(F.col(rating), F.lit(0.0)),
        flag: parse_flag(flag),
    })


RIDER_COLUMNS = ["Rider_ID", "Rider_Name", "City", "Rating", "Is_Active", "Signup_Date", "Last_Updated"]


def riders_clean(riders_raw: DataFrame) -> DataFrame:
    """One current row per Rider_ID, Rating NULL -> 0.0, Is_Active parsed."""
    return _clean_dimension(riders_raw.select(*RIDER_COLUMNS), ["Rider_ID"], "Rating", "Is_Active")


def rider_profile_history(riders_raw: DataFrame) -> DataFrame:
    """Every version of a rider's profile with the time it was valid, cleaned like ``riders_clean``.

    A delivery that changes nothing in the profile is no new version. Of several rows with
    the same time, the one that ``riders_clean`` would take counts.
    """
    profile = RIDER_COLUMNS[1:-1]
    versions = _clean_dimension(riders_raw.select(*RIDER_COLUMNS).where(F.col("Rider_ID").isNotNull()),
                                ["Rider_ID", "Last_Updated"], "Rating", "Is_Active")
    in_time = Window.partitionBy("Rider_ID").orderBy(F.col("Last_Updated").asc_nulls_first())
    return (versions.withColumn("before", F.lag(F.struct(*profile)).over(in_time))
            .where(~F.col("before").eqNullSafe(F.struct(*profile)))
            .select("Rider_ID", *profile, F.col("Last_Updated").alias("Valid_From"),
                    F.lead("Last_Updated").over(in_time).alias("Valid_To"),
                    F.lead(F.lit(False), 1, True).over(in_time).alias("Is_Current")))


def drivers_clean(drivers_raw: DataFrame) -> DataFrame:
    """One current row per Driver_ID, Driver_Rating NULL -> 0.0, Is_Available parsed."""
    cols = ["Driver_ID", "Driver_Name", "City", "Driver_Rating", "Is_Available",
            "Joining_Date", "Last_Updated"]
    return _clean_dimension(drivers_raw.select(*cols), ["Driver_ID"], "Driver_Rating", "Is_Available")


def rider_dedup_any_row(riders_raw: DataFrame) -> DataFrame:
    """One raw row per Rider_ID with no preference among versions (no cleaning).

    ``dropDuplicates`` keeps whichever row of a key Spark meets first; the row
    is always one of the key's input rows, column for column.
    """
    return riders_raw.dropDuplicates(["Rider_ID"])


TRIP_OUTPUT_COLUMNS = [
    "Trip_ID", "Rider_ID", "Driver_ID", "Pickup_City", "Drop_City", "Trip_Start_Time",
    "Trip_End_Time", "Distance_KM", "Fare_Amount", "Trip_Status", "Payment_Method",
    "Last_Updated", "File_Name",
]


def trips_standardized(trip_versions: DataFrame) -> DataFrame:
    """Clean every trip version in one projection; drops and reorders nothing.

    Times are parsed strictly (bad text -> NULL, the row stays), city aliases
    mapped, missing distance and fare filled with 0.0 (NaN and negatives kept),
    status and payment text normalised.
    """
    return trip_versions.select(
        F.col("Trip_ID"),
        F.col("Rider_ID"),
        F.col("Driver_ID"),
        standardize_city("Pickup_City").alias("Pickup_City"),
        standardize_city("Drop_City").alias("Drop_City"),
        parse_iso_timestamp("Trip_Start_Time").alias("Trip_Start_Time"),
        parse_iso_timestamp("Trip_End_Time").alias("Trip_End_Time"),
        F.coalesce(F.col("Distance_KM"), F.lit(0.0)).alias("Distance_KM"),
        F.coalesce(F.col("Fare_Amount"), F.lit(0.0)).alias("Fare_Amount"),
        normalize_status("Trip_Status").alias("Trip_Status"),
        normalize_payment("Payment_Method").alias("Payment_Method"),
        parse_iso_timestamp("Last_Updated").alias("Last_Updated"),
        F.col("File_Name"),
    )


def trip_version_order() -> list[Column]:
    """How trip versions are ranked: Last_Updated (NULL lowest), then the
    arrival day of the delivering file; remaining columns break exact ties."""
    return [F.col("Last_Updated"), batch_day("File_Name")]


def trips_latest(standardized: DataFrame) -> DataFrame:
    """Newest standardized version of each Trip_ID (all NULL ids are one trip)."""
    return latest_per_key(standardized, ["Trip_ID"], trip_version_order())


def trips_clean(standardized: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current state after upserting ``standardized`` versions into ``current``.

    Version-guarded: a stored row is replaced only by a newer version, so the
    result is the same whatever order the batches arrive in.
    """
    if current is None:
        return trips_latest(standardized)
    return upsert_guarded(current, standardized, ["Trip_ID"], trip_version_order())


def trips_conformed(trips: DataFrame) -> DataFrame:
    """Clean trips with one spelling for each known city, status and payment method.

    Of a street address, only the part after the last comma is compared with the cities.
    """
    city = lambda c: conform(c, CITY_SPELLINGS, F.substring_index(c, ",", -1))
    return trips.withColumns({
        "Pickup_City": city("Pickup_City"),
        "Drop_City": city("Drop_City"),
        "Trip_Status": conform("Trip_Status", STATUS_SPELLINGS),
        "Payment_Method": conform("Payment_Method", PAYMENT_SPELLINGS),
    })


def trips_merge_unconditional(current: DataFrame, standardized: DataFrame) -> DataFrame:
    """Update-all/insert-all merge: the batch's latest version per trip replaces
    the stored row even when the stored row is newer (stale replays win)."""
    return upsert_unconditional(current, standardized, ["Trip_ID"], trip_version_order())
