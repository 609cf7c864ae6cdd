"""Audits of the raw trip change log and the dimension snapshots.

These read the version history itself (every delivered row), not only the
current state, to show how data arrives: copies, late corrections, stale
replays, unparseable values and duplicate dimension keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridefold.functions import batch_day, money, parse_iso_timestamp, round2, standardize_city, trip_date
from ridefold.operators import first_ranked
from ridefold.plans.silver import TRIP_OUTPUT_COLUMNS, trip_version_order, trips_latest
from ridefold.schemas import COMPLETED, KNOWN_STATUSES


def _with_batch_day(df: DataFrame) -> DataFrame:
    return df.withColumn("Batch_Day", batch_day("File_Name"))


def _version_struct(df: DataFrame) -> Column:
    """A struct ordered like trip versions: Last_Updated, batch day, then the
    remaining columns in table order (NULL lowest throughout)."""
    order = trip_version_order()
    rest = [c for c in TRIP_OUTPUT_COLUMNS if c != "Trip_ID"]
    return F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                    F.struct(*[F.col(c) for c in rest]).alias("row"))


def _distinct_with_count(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity (exact copies collapsed)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def version_history_stats(trip_versions: DataFrame) -> DataFrame:
    """Per trip: rows delivered, distinct versions, files, first and last
    batch day, and whether the (NULL -> 0.0) fare ever changed."""
    # Dealt by trip once, the rows lie right for every step below.
    distinct = _distinct_with_count(trip_versions.select(*TRIP_OUTPUT_COLUMNS).repartition("Trip_ID"))
    fare = F.coalesce(F.col("Fare_Amount"), F.lit(0.0))
    day = batch_day("File_Name")
    return distinct.groupBy("Trip_ID").agg(
        F.sum("_copies").alias("Version_Rows"),
        F.count(F.lit(1)).alias("Distinct_Versions"),
        F.count_distinct("File_Name").alias("File_Count"),
        F.min(day).alias("First_Batch_Day"),
        F.max(day).alias("Last_Batch_Day"),
        (F.min(fare) != F.max(fare)).alias("Fare_Changed"),
    )


def trip_status_transitions(standardized: DataFrame) -> DataFrame:
    """How often trips move from one status to another between consecutive
    versions (oldest first, exact copies once, NULL a status of its own)."""
    rows = standardized.where(F.col("Trip_ID").isNotNull()).distinct()
    order = trip_version_order() + [F.col(c) for c in TRIP_OUTPUT_COLUMNS if c != "Trip_ID"]
    w = Window.partitionBy("Trip_ID").orderBy(*[o.asc_nulls_first() for o in order])
    steps = rows.select(F.lag("Trip_Status").over(w).alias("From_Status"),
                        F.col("Trip_Status").alias("To_Status"),
                        (F.row_number().over(w) > 1).alias("_has_prev"))
    return (steps.where(F.col("_has_prev") & ~F.col("From_Status").eqNullSafe(F.col("To_Status")))
            .groupBy("From_Status", "To_Status").agg(F.count(F.lit(1)).alias("Transitions")))


def revenue_restatements(standardized: DataFrame) -> DataFrame:
    """How each daily batch changed each trip date's completed revenue.

    All batches are replayed in one pass: a trip's newest version so far is a running
    maximum over its batch days, and wherever that moves, the old version's fare
    leaves its date and the new one's enters. A trip has at most one row a day by then,
    even the one that gathers all rows without a Trip_ID.
    """
    day = _with_batch_day(standardized)
    newest = (day.groupBy("Trip_ID", "Batch_Day").agg(F.max(_version_struct(standardized)).alias("v"))
              .select("Trip_ID", "Batch_Day", F.struct(
                  F.col("v.o0").alias("updated"), F.col("Batch_Day").alias("day"),
                  trip_date("v.row.Trip_Start_Time").alias("date"),
                  F.when(F.col("v.row.Trip_Status") == COMPLETED, money("v.row.Fare_Amount")).alias("fare")).alias("v")))
    days = Window.partitionBy("Trip_ID").orderBy("Batch_Day")
    states = newest.select("Batch_Day", F.max("v").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
                           F.max("v").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    moves = (states.where(~F.col("now").eqNullSafe(F.col("before")))
             .select("Batch_Day", F.explode(F.array(
                 F.struct(F.col("now.date").alias("Trip_Date"), F.col("now.fare").alias("change")),
                 F.struct(F.col("before.date").alias("Trip_Date"), (-F.col("before.fare")).alias("change")))).alias("m"))
             .select("m.Trip_Date", "Batch_Day", "m.change").where("change <> 0"))
    daily = moves.groupBy("Trip_Date", "Batch_Day").agg(F.sum("change").alias("change")).where("change <> 0")
    # One row per date and batch day here.
    revenue = F.sum("change").over(Window.partitionBy("Trip_Date").orderBy("Batch_Day"))
    return daily.select("Trip_Date", "Batch_Day", round2(revenue).alias("Revenue"), round2("change").alias("Revenue_Change"))


def stale_replays(standardized: DataFrame) -> DataFrame:
    """Versions delivered after a strictly newer version of the same trip had
    already arrived in a strictly earlier batch day."""
    rows = (_with_batch_day(standardized)
            .where(F.col("Trip_ID").isNotNull() & F.col("Last_Updated").isNotNull())
            .select("Trip_ID", "File_Name", "Batch_Day", "Last_Updated").distinct())
    earlier = (Window.partitionBy("Trip_ID").orderBy("Batch_Day")
               .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("Newer_Last_Updated", F.max("Last_Updated").over(earlier))
    return (rows.where(F.col("Newer_Last_Updated") > F.col("Last_Updated"))
            .select("Trip_ID", "File_Name", "Batch_Day", "Last_Updated", "Newer_Last_Updated"))


def fare_corrections(standardized: DataFrame) -> DataFrame:
    """Trips whose current fare differs from the first delivered fare.

    First and current versions come from one aggregation: the least and the
    greatest version struct per trip.
    """
    v = _version_struct(standardized)
    per = (standardized.where(F.col("Trip_ID").isNotNull())
           .groupBy("Trip_ID").agg(F.min(v).alias("first"), F.max(v).alias("cur")))
    first_fare, cur_fare = F.col("first.row.Fare_Amount"), F.col("cur.row.Fare_Amount")
    return (per.where(first_fare != cur_fare)
            .select("Trip_ID", first_fare.alias("First_Fare"), cur_fare.alias("Current_Fare"),
                    round2(cur_fare.try_cast("decimal(18,6)") - first_fare.try_cast("decimal(18,6)")).alias("Fare_Change"),
                    F.col("first.row.File_Name").alias("First_File"),
                    F.col("cur.row.File_Name").alias("Current_File")))


def feed_quality_by_file(trip_versions: DataFrame) -> DataFrame:
    """Data-quality profile of each delivered file."""
    distinct = _distinct_with_count(trip_versions.select(*TRIP_OUTPUT_COLUMNS))
    n = F.col("_copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    status = F.upper(F.trim("Trip_Status"))
    return distinct.groupBy("File_Name").agg(
        F.sum(n).alias("Rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("Exact_Copies"),
        weighted(F.col("Trip_ID").isNull()).alias("Null_Trip_ID"),
        weighted(F.col("Trip_Start_Time").isNotNull()
                 & parse_iso_timestamp("Trip_Start_Time").isNull()).alias("Bad_Start_Time"),
        weighted(parse_iso_timestamp("Last_Updated").isNull()).alias("Bad_Last_Updated"),
        weighted(F.col("Fare_Amount").isNull()).alias("Null_Fare"),
        weighted(~F.coalesce(status.isin(*KNOWN_STATUSES), F.lit(False))).alias("Unknown_Status"),
    )


def trip_feed_validation(trip_versions: DataFrame) -> DataFrame:
    """Rows that cannot be placed reliably, each with its first failing reason:
    missing_trip_id, bad_last_updated or bad_start_time."""
    reason = (F.when(F.col("Trip_ID").isNull(), "missing_trip_id")
              .when(parse_iso_timestamp("Last_Updated").isNull(), "bad_last_updated")
              .when(parse_iso_timestamp("Trip_Start_Time").isNull(), "bad_start_time"))
    return (trip_versions.select(*TRIP_OUTPUT_COLUMNS, reason.alias("Reason"))
            .where(F.col("Reason").isNotNull()))


def late_arrival_matrix(standardized: DataFrame) -> DataFrame:
    """Versions and distinct trips per (trip date, arrival batch day)."""
    return (standardized.select(trip_date("Trip_Start_Time").alias("Trip_Date"),
                                batch_day("File_Name").alias("Batch_Day"), "Trip_ID")
            .groupBy("Trip_Date", "Batch_Day").agg(
                F.count(F.lit(1)).alias("Version_Rows"),
                F.count_distinct("Trip_ID").alias("Distinct_Trips")))


def city_alias_audit(trip_versions: DataFrame) -> DataFrame:
    """Every raw city spelling (pickup and drop pooled), its standardized form
    and how often it occurs."""
    raw = trip_versions.select(F.explode(F.array("Pickup_City", "Drop_City")).alias("Raw_City"))
    counts = raw.groupBy("Raw_City").agg(F.count(F.lit(1)).alias("Occurrences"))
    std = standardize_city("Raw_City")
    return counts.select("Raw_City", std.alias("Standardized"),
                         F.coalesce(std != F.col("Raw_City"), F.lit(False)).alias("Mapped"),
                         "Occurrences")


def trips_as_of_batch(standardized: DataFrame, day: int) -> DataFrame:
    """Current state of every trip as it stood after batch day ``day``."""
    return trips_latest(standardized.where(batch_day("File_Name") <= day))


def trip_changes_in_batch(standardized: DataFrame, day: int) -> DataFrame:
    """Change feed of batch ``day``: trips it inserted or updated in current
    state, with old and new values.

    Only keys delivered in that batch can change, so the batch's keys select the
    stored rows to compare (a null-safe semi join) instead of diffing two full
    snapshots.
    """
    before = trips_as_of_batch(standardized, day - 1)
    batch = trips_latest(standardized.where(batch_day("File_Name") == day))
    keys = batch.select("Trip_ID")
    old = before.join(keys, before["Trip_ID"].eqNullSafe(keys["Trip_ID"]), "left_semi")
    new = trips_latest(old.unionByName(batch), )
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    joined = new.join(o, new["Trip_ID"].eqNullSafe(o["o_Trip_ID"]), "left")
    same = None
    for c in TRIP_OUTPUT_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"o_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("o_File_Name").isNull(), "insert")
              .when(~same, "update"))
    return (joined.withColumn("Change_Type", change).where(F.col("Change_Type").isNotNull())
            .select("Trip_ID", "Change_Type",
                    F.col("o_Last_Updated").alias("Old_Last_Updated"), F.col("Last_Updated").alias("New_Last_Updated"),
                    F.col("o_Trip_Status").alias("Old_Trip_Status"), F.col("Trip_Status").alias("New_Trip_Status"),
                    F.col("o_Fare_Amount").alias("Old_Fare_Amount"), F.col("Fare_Amount").alias("New_Fare_Amount"),
                    F.col("o_Payment_Method").alias("Old_Payment_Method"),
                    F.col("Payment_Method").alias("New_Payment_Method")))


def dimension_duplicates(raw: DataFrame, entity: str, key: str) -> DataFrame:
    """Keys delivered more than once in a raw snapshot, and whether two or more
    distinct rows share the key's greatest Last_Updated (NULL lowest; an
    all-NULL key counts as shared).

    Built from aggregates only (distinct rows, then per (key, Last_Updated),
    then per key), so a key with very many rows is combined map-side instead
    of being gathered into one window partition.
    """
    distinct = _distinct_with_count(raw)
    per_time = distinct.groupBy(key, "Last_Updated").agg(
        F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_distinct"))
    newest_first = F.struct(F.col("Last_Updated").isNotNull(), F.col("Last_Updated"))
    return (per_time.groupBy(key).agg(
                F.sum("_raw").alias("Raw_Rows"),
                F.sum("_distinct").alias("Distinct_Rows"),
                (F.max_by("_distinct", newest_first) >= 2).alias("Latest_Tied"))
            .where(F.col("Raw_Rows") > 1)
            .select(F.lit(entity).alias("Entity"), F.col(key).alias("Entity_ID"),
                    F.col("Raw_Rows").cast("bigint").alias("Raw_Rows"),
                    F.col("Distinct_Rows").cast("bigint").alias("Distinct_Rows"), "Latest_Tied"))


def unknown_dimension_keys(trips: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rider and driver keys of current trips that the clean dimensions lack,
    with their trip counts (a NULL key is reported as one row).

    Trips are counted per key before the anti join, so a busy key costs one
    row in the join, not one row per trip.
    """
    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        counts = trips.groupBy(key).agg(F.count(F.lit(1)).alias("Trip_Count"))
        return (counts.join(dim.select(key), key, "left_anti")
                .select(F.lit(kind).alias("Key_Type"), F.col(key).alias("Key_ID"), "Trip_Count"))
    return missing("rider", "Rider_ID", riders).unionByName(missing("driver", "Driver_ID", drivers))


def riders_without_trips(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Clean riders with no current trip at all."""
    used = trips.select("Rider_ID").distinct()
    return (riders.join(used, riders["Rider_ID"].eqNullSafe(used["Rider_ID"]), "left_anti")
            .select("Rider_ID", "Rider_Name", "Is_Active", "Signup_Date"))


def idle_drivers(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Clean drivers without a completed current trip, with trips assigned."""
    per = trips.groupBy("Driver_ID").agg(
        F.count(F.lit(1)).alias("Trips_Assigned"),
        F.count_if(F.col("Trip_Status") == "COMPLETED").alias("_done"))
    joined = drivers.join(per, drivers["Driver_ID"].eqNullSafe(per["Driver_ID"]), "left")
    return (joined.where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
            .select(drivers["Driver_ID"], "Driver_Name", "Is_Available",
                    F.coalesce(F.col("Trips_Assigned"), F.lit(0)).cast("bigint").alias("Trips_Assigned")))


# Candidate types, in the order a column is tried against them.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "boolean", "string")
_INT = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def csv_schema_drift(text_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per-file type inference of CSV columns, flagging files whose inferred
    type differs from the type most files give the column.

    ``text_rows`` holds every column as text plus ``File_Name``. A type fits a
    column of a file when every non-empty value parses as it; the inferred
    type is the first fitting one in ``INFERRED_TYPES`` (``string`` when the
    column is empty). All of it is one aggregation over (file, column) pairs.
    """
    long = text_rows.select(
        "File_Name",
        F.explode(F.array(*[F.struct(F.lit(c).alias("Column_Name"), F.col(c).alias("v")) for c in columns]))
        .alias("cell")).select("File_Name", "cell.Column_Name", "cell.v")
    v = F.col("v")
    present = v.isNotNull() & (v != "")

    def fits(cond):
        # Every non-empty value satisfies cond (vacuously true when empty).
        return F.coalesce(F.bool_and(F.when(present, cond)), F.lit(True))

    whole = v.rlike(_INT)
    agg = long.groupBy("File_Name", "Column_Name").agg(
        F.count_if(present).alias("_n"),
        fits(whole & v.try_cast("int").isNotNull()).alias("int"),
        fits(whole & v.try_cast("bigint").isNotNull()).alias("bigint"),
        fits(v.rlike(_DECIMAL) & v.try_cast("double").isNotNull()).alias("double"),
        fits(v.rlike(_TIMESTAMP) & v.try_cast("timestamp").isNotNull()).alias("timestamp"),
        fits(F.lower(v).isin("true", "false")).alias("boolean"),
    )
    inferred = F.when(F.col("_n") == 0, "string")
    for t in INFERRED_TYPES[:-1]:
        inferred = inferred.when(F.col(t), t)
    typed = agg.select("File_Name", "Column_Name", inferred.otherwise("string").alias("Inferred_Type"))
    rank = F.array_position(F.array(*[F.lit(t) for t in INFERRED_TYPES]), F.col("Inferred_Type"))
    votes = (typed.groupBy("Column_Name", "Inferred_Type").agg(F.count(F.lit(1)).alias("_files"))
             .withColumn("_rank", rank))
    majority = first_ranked(votes, ["Column_Name"], [F.col("_files").desc(), F.col("_rank").asc()])
    return (typed.join(majority.select("Column_Name", F.col("Inferred_Type").alias("_major")), "Column_Name")
            .select("File_Name", "Column_Name", "Inferred_Type",
                    (F.col("Inferred_Type") != F.col("_major")).alias("Differs_From_Majority")))
