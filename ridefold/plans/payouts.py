"""Weekly payouts to drivers, from a ledger of what each trip has been paid.

A payout compares what is owed for every completed trip now with what the ledger
says was paid for it, and books the difference. Late trips, corrected fares and
cancelled trips of weeks already paid are so settled with the next payout, and a
stored payout never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefold.functions import money, round2
from ridefold.plans.incremental import CurrentTrips, append_trip_files, apply_new_files, files_by_day
from ridefold.schemas import COMPLETED
from ridefold.sources.tables import LayerTables

LEDGER, PAYOUTS = "driver_fare_ledger", "driver_payouts"
# A fare is NULL where nothing is or was owed to the driver for the trip.
LEDGER_ROWS = T.StructType([T.StructField("Driver_ID", T.LongType()), T.StructField("Trip_ID", T.LongType()),
                            T.StructField("Paid_Fare", T.DoubleType()), T.StructField("Owed_Fare", T.DoubleType()),
                            T.StructField("Payout_Day", T.IntegerType())])


def unsettled_fares(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Driver and trip with the fare paid and the fare owed, where they differ."""
    keys = ["Driver_ID", "Trip_ID"]
    owed = (trips.where((F.col("Trip_Status") == COMPLETED) & F.col("Trip_ID").isNotNull() & F.col("Driver_ID").isNotNull())
            .select(*keys, F.col("Fare_Amount").alias("Owed_Fare")))
    paid = ledger.groupBy(*keys).agg(F.max_by("Owed_Fare", "Payout_Day").alias("Paid_Fare"))
    return (owed.join(paid, keys, "full").where(~F.col("Paid_Fare").eqNullSafe(F.col("Owed_Fare")))
            .select(*keys, "Paid_Fare", "Owed_Fare"))


def payouts(ledger: DataFrame) -> DataFrame:
    """What each driver gets on each payout day: fares of trips not paid before, and corrections."""
    amount = lambda c: F.coalesce(money(c), F.lit(0))
    is_new = F.col("Paid_Fare").isNull()
    change = amount("Owed_Fare") - amount("Paid_Fare")
    total = lambda rows: round2(F.coalesce(F.sum(F.when(rows, change)), F.lit(0)))
    return ledger.groupBy("Driver_ID", "Payout_Day").agg(
        total(is_new).alias("New_Fares"), total(~is_new).alias("Corrections"), total(F.lit(True)).alias("Payout"))


def pay_drivers(tables: LayerTables, trips: DataFrame, payout_day: int) -> None:
    """Settle ``trips``, the current ones, on ``payout_day``.

    The fares go to ``gold.driver_fare_ledger`` and the sums to ``gold.driver_payouts``.
    A day that has been paid, or that lies before one, is not paid again.
    """
    tables.create("gold", LEDGER, LEDGER_ROWS, partition_by="Payout_Day")
    ledger = tables.read("gold", LEDGER)
    if all(int(day) < payout_day for day in tables.partitions("gold", LEDGER)):
        due = unsettled_fares(trips, ledger).withColumn("Payout_Day", F.lit(payout_day))
        tables.replace_partitions(due, "gold", LEDGER)
    sums = payouts(tables.read("gold", LEDGER).where(F.col("Payout_Day") == payout_day))
    tables.create("gold", PAYOUTS, sums.schema, partition_by="Payout_Day")
    tables.replace_partitions(sums, "gold", PAYOUTS)


def run_weekly_payouts(tables: LayerTables, trip_versions: DataFrame, every: int = 7) -> DataFrame:
    """Load the daily files up to each payout day, then pay; returns all payouts."""
    files = files_by_day(trip_versions)
    trips = CurrentTrips(tables)
    for payout_day in range(every, max(files, default=0) + every, every):
        names = [n for day, found in files.items() if day <= payout_day for n in found]
        fresh = sorted(set(names) - tables.partitions("bronze", "trips_raw"))
        if fresh:
            rows = trip_versions.where(F.col("File_Name").isin(fresh))
            append_trip_files(tables, rows.withColumn("Load_Date", F.current_date()))
            apply_new_files(tables)
        pay_drivers(tables, trips.current(), payout_day)
    return driver_payouts(tables)


def driver_payouts(tables: LayerTables) -> DataFrame:
    """All stored payouts."""
    tables.create("gold", LEDGER, LEDGER_ROWS, partition_by="Payout_Day")
    tables.create("gold", PAYOUTS, payouts(tables.read("gold", LEDGER)).schema, partition_by="Payout_Day")
    return tables.read("gold", PAYOUTS).select("Driver_ID", "Payout_Day", "New_Fares", "Corrections", "Payout")
