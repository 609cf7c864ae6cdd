"""Gold stage: the wide trip table every report reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.functions import trip_date
from ridefold.operators import left_join_dimension

RIDER_RENAMES = {
    "City": "Rider_City",
    "Rating": "Rider_Rating",
    "Is_Active": "Rider_Is_Active",
    "Signup_Date": "Rider_Signup_Date",
    "Last_Updated": "Rider_Last_Updated",
}
DRIVER_RENAMES = {
    "City": "Driver_City",
    "Is_Available": "Driver_Is_Available",
    "Joining_Date": "Driver_Joining_Date",
    "Last_Updated": "Driver_Last_Updated",
}
LINEAGE_COLUMNS = ("Load_Date", "File_Name")

ENRICHED_COLUMNS = [
    "Trip_ID", "Rider_ID", "Driver_ID", "Pickup_City", "Drop_City", "Trip_Start_Time",
    "Trip_End_Time", "Distance_KM", "Fare_Amount", "Trip_Status", "Payment_Method",
    "Last_Updated", "File_Name",
    "Rider_Name", "Rider_City", "Rider_Rating", "Rider_Is_Active", "Rider_Signup_Date",
    "Rider_Last_Updated",
    "Driver_Name", "Driver_City", "Driver_Rating", "Driver_Is_Available",
    "Driver_Joining_Date", "Driver_Last_Updated",
    "Trip_Date",
]


def prepare_dimension(dim: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Drop lineage columns and rename attributes that would clash with the
    trip's own columns after the join."""
    dim = dim.drop(*[c for c in LINEAGE_COLUMNS if c in dim.columns])
    return dim.withColumnsRenamed({k: v for k, v in renames.items() if k in dim.columns})


def trips_enriched(trips: DataFrame, riders: DataFrame, drivers: DataFrame,
                   hot_riders: Sequence[object] | None = None,
                   hot_drivers: Sequence[object] | None = None) -> DataFrame:
    """Each current trip with its rider and driver attributes and Trip_Date.

    Left joins keep every trip (unknown or NULL keys give NULL attributes);
    dimension keys are unique, so the row count never changes. ``hot_riders``
    and ``hot_drivers`` name keys that hold a large share of the trips; they and
    NULL keys are then spread over many tasks (see ``left_join_dimension``).
    """
    r = prepare_dimension(riders, RIDER_RENAMES)
    d = prepare_dimension(drivers, DRIVER_RENAMES)
    wide = left_join_dimension(trips, r, "Rider_ID", hot_riders)
    wide = left_join_dimension(wide, d, "Driver_ID", hot_drivers)
    return wide.withColumn("Trip_Date", trip_date("Trip_Start_Time")).select(*ENRICHED_COLUMNS)
