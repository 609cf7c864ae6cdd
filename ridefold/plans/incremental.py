"""Batch-at-a-time processing of the trip change log.

Current trips are stored by trip date in ``silver.trips_by_date``; the view
``silver.trips_clean`` shows them without that column. Applying a daily batch
touches only the trips that it delivers:

1. reduce the batch to its newest version per trip;
2. find those trips' stored rows, first by key and date alone;
3. keep, per trip, the greater of stored and incoming version (the version
   guard), and from that the rows that actually change;
4. rewrite only the dates those rows leave or enter; a date left empty is
   dropped from the table.

Within a date, trips are divided by a hash of their id into files that joins read as
they are. Only the batch's rows are shuffled, never the stored ones.

The cost of a batch therefore grows with the batch and the dates it touches, not
with the whole history, and the end state is the same in whatever order batches
arrive.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefold.functions import batch_day, trip_date
from ridefold.plans import reports, silver
from ridefold.schemas import TRIP_VERSIONS, TRIPS_CLEAN
from ridefold.session import checkpoint_root
from ridefold.sources.erased import without_erased_riders
from ridefold.sources.tables import LayerTables

TRIP_COLUMNS = TRIPS_CLEAN.fieldNames()
STORED_TRIPS = T.StructType(TRIPS_CLEAN.fields + [T.StructField("Trip_Date", T.DateType())])
TRIPS_RAW = T.StructType(TRIP_VERSIONS.fields + [T.StructField("Load_Date", T.DateType())])
FIRST_ARRIVAL = dt.date(2026, 6, 1)
# Each date's trips are divided by Trip_ID into as many files, which joins read without a shuffle.
BUCKETS = 12
ROWS_PER_TASK = 2_000_000


def date_in(dates: list) -> Column:
    """Predicate on Trip_Date for a list of dates that may include NULL; on
    the partition column it prunes whole partitions."""
    cond = F.col("Trip_Date").isin([d for d in dates if d is not None])
    return cond | F.col("Trip_Date").isNull() if None in dates else cond


def _with_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    # The keys are far fewer than the rows, which needn't be sorted to look them up.
    keys = keys.select(F.col("Trip_ID").alias("_key")).hint("shuffle_hash")
    return rows.join(keys, F.col("Trip_ID").eqNullSafe(F.col("_key")), how)


def _ranked() -> Column:
    """A trip version as a struct whose order is that of the versions."""
    order = [o.alias(f"o{i}") for i, o in enumerate(silver.trip_version_order())]
    return F.struct(*order, F.struct(*TRIP_COLUMNS[1:]).alias("row"))


def _row(version: str) -> Column:
    """The row to store for a ranked version, beside its ``Trip_ID``."""
    return F.when(F.col(version).isNotNull(), F.struct(
        "Trip_ID", *(F.col(f"{version}.row.{c}").alias(c) for c in TRIP_COLUMNS[1:]),
        trip_date(f"{version}.row.Trip_Start_Time").alias("Trip_Date")))


@dataclass(frozen=True)
class TripChanges:
    """What one update did to the stored trips.

    ``rows`` has a row per changed trip: structs ``new`` and ``old``, NULL for
    removed and inserted trips. ``before`` is the table version before the update.
    """
    rows: DataFrame
    dates: list
    inserted: int
    updated: int
    before: str


class CurrentTrips:
    """The current state of every trip, stored by trip date and divided by ``Trip_ID``."""

    layer, table = "silver", "trips_by_date"

    def __init__(self, tables: LayerTables):
        self.tables = tables
        tables.create(self.layer, self.table, STORED_TRIPS, partition_by="Trip_Date", buckets=("Trip_ID", BUCKETS))
        if not tables.exists("silver", "trips_clean"):
            tables.spark.sql(f"CREATE VIEW {tables.name('silver', 'trips_clean')} AS SELECT {', '.join(TRIP_COLUMNS)} "
                             f"FROM {tables.name(self.layer, self.table)}")

    def read(self) -> DataFrame:
        return self.tables.read(self.layer, self.table)

    def current(self) -> DataFrame:
        return self.tables.read("silver", "trips_clean")

    def _newest(self, versions: DataFrame, version: Column, rows: int) -> DataFrame:
        """``Trip_ID`` with its greatest ``version``, dealt like the stored trips. Many rows are
        dealt to a multiple of the buckets, so that a task still writes to one of them."""
        tasks = BUCKETS * max(1, -(-rows // (BUCKETS * ROWS_PER_TASK)))
        return versions.repartition(tasks, "Trip_ID").groupBy("Trip_ID").agg(F.max(version).alias("version"))

    def apply(self, standardized: DataFrame) -> TripChanges:
        """Upsert trip versions; a stored trip is replaced only by a newer one."""
        checkpoint_root(self.tables.spark)
        newest = self._newest(standardized, _ranked(), standardized.count())
        if not self.tables.partitions(self.layer, self.table):
            return self._fill(newest)
        return self._rewrite(newest, guarded=True)

    def rebuild(self, keys: DataFrame, standardized: DataFrame) -> TripChanges:
        """Rebuild the trips in ``keys`` from all their versions, ``standardized``;
        those without any version go."""
        checkpoint_root(self.tables.spark)
        found = _with_keys(standardized, keys).withColumn("_found", F.lit(True))
        found = found.unionByName(keys.select("Trip_ID"), allowMissingColumns=True)
        return self._rewrite(self._newest(found, F.when(F.col("_found"), _ranked()), keys.count()), guarded=False)

    def _fill(self, newest: DataFrame) -> TripChanges:
        """Store the first trips: with none to compare them with, they are written as they come.
        The changes are read from the table, so they last until its next update."""
        before = self.tables.version(self.layer, self.table)
        self.tables.replace_partitions(newest.select(_row("version").alias("row")).select("row.*"), self.layer, self.table)
        row = F.struct(*STORED_TRIPS.fieldNames())
        dates = [d and dt.date.fromisoformat(d) for d in self.tables.partitions(self.layer, self.table)]
        return TripChanges(self.read().select(row.alias("new"), F.lit(None).cast(STORED_TRIPS).alias("old")),
                           dates, self.read().count(), 0, before)

    def _homes(self, ids: DataFrame) -> list:
        """The dates that these trips are stored under, found by a scan of two columns. The date of
        the trip without an id is always among them, as joins don't find it."""
        stored = self.read().select("Trip_ID", "Trip_Date")
        found = stored.join(ids.hint("shuffle_hash"), "Trip_ID", "left_semi").union(stored.where("Trip_ID is null"))
        return [r["Trip_Date"] for r in found.select("Trip_Date").distinct().collect()]  # as many as there are dates

    def _rewrite(self, newest: DataFrame, guarded: bool) -> TripChanges:
        """Put each trip's ``newest`` version in the place of its stored row, if ``guarded`` only
        where it is the greater of both. Without a version the trip goes.

        Stored rows stay where they are: the joins below shuffle only the incoming ones.
        """
        before = self.tables.version(self.layer, self.table)
        old = self.read().where(date_in(self._homes(newest.select("Trip_ID")))).select("Trip_ID", _ranked().alias("stored"))
        unkeyed = old.where("Trip_ID is null").select(F.col("stored").alias("unkeyed"))  # one row at most
        pairs = (old.join(newest.hint("shuffle_hash"), "Trip_ID", "right")
                 .join(F.broadcast(unkeyed), F.col("Trip_ID").isNull(), "left")
                 .select("Trip_ID", "version", F.coalesce("stored", "unkeyed").alias("stored")))
        if guarded:
            pairs = pairs.withColumn("version", F.greatest("version", "stored"))
        changed = (pairs.where(~F.col("version.row").eqNullSafe(F.col("stored.row")))
                   .select("Trip_ID", _row("version").alias("new"), _row("stored").alias("old")))
        with self.tables.fixed_plans(changed.sparkSession):  # keeps how the rows are dealt, for the join below
            changed = changed.checkpoint()
        # At most two rows per pair of dates.
        moves = (changed.groupBy(F.col("new").isNotNull().alias("is_new"), F.col("old").isNotNull().alias("is_old"),
                                 F.col("new.Trip_Date").alias("to"), F.col("old.Trip_Date").alias("from"),
                                 F.col("Trip_ID").isNull().alias("unkeyed")).count().collect())
        entered = {r["to"] for r in moves if r["is_new"]}
        left = {r["from"] for r in moves if r["is_old"]} - entered
        dates = [*entered, *left]
        if dates:
            stored = self.read().where(date_in(dates))
            sizes = stored.where(date_in(list(left))).groupBy("Trip_Date").count().collect() if left else []
            emptied = {r["Trip_Date"] for r in sizes
                       if r["count"] == sum(m["count"] for m in moves if m["is_old"] and m["from"] == r["Trip_Date"])}
            if any(r["unkeyed"] for r in moves):
                stored = stored.where("Trip_ID is not null")
            rows = (stored.select("Trip_ID", F.struct(*STORED_TRIPS.fieldNames()).alias("kept"))
                    .join(changed.select("Trip_ID", "new", F.lit(True).alias("is_changed")).hint("shuffle_hash"), "Trip_ID", "full")
                    .select(F.when(F.col("is_changed"), F.col("new")).otherwise(F.col("kept")).alias("row")))
            self.tables.replace_partitions(rows.where("row is not null").select("row.*"), self.layer, self.table, emptied=emptied)
        count = lambda was: sum(r["count"] for r in moves if r["is_new"] and r["is_old"] == was)
        return TripChanges(changed.select("new", "old"), dates, count(False), count(True), before)


# --- bronze trips -----------------------------------------------------------

def append_trip_files(tables: LayerTables, rows: DataFrame) -> None:
    """Add whole daily files to ``bronze.trips_raw``, which is stored by file name:
    a file that comes again replaces itself. Erased riders stay erased."""
    tables.create("bronze", "trips_raw", TRIPS_RAW, partition_by="File_Name")
    tables.replace_partitions(without_erased_riders(tables, rows), "bronze", "trips_raw")


def read_trips_raw(tables: LayerTables) -> DataFrame:
    """The bronze trips, columns in delivery order."""
    return tables.read("bronze", "trips_raw").select(*TRIPS_RAW.fieldNames())


def apply_new_files(tables: LayerTables) -> TripChanges | None:
    """Upsert the bronze files that silver hasn't taken yet; None if there are none.

    ``silver.applied_files`` lists the files taken. A run that stops before it is
    written takes its files again, which changes nothing.
    """
    trips = CurrentTrips(tables)
    tables.create("silver", "applied_files", T.StructType([T.StructField("File_Name", T.StringType())]))
    done = {r["File_Name"] for r in tables.read("silver", "applied_files").collect()}  # one row per daily file
    names = sorted(tables.partitions("bronze", "trips_raw") - done)
    if not names:
        return None
    changes = trips.apply(silver.trips_standardized(read_trips_raw(tables).where(F.col("File_Name").isin(names))))
    tables.spark.createDataFrame([(n,) for n in names], "File_Name string").coalesce(1).write.insertInto(
        tables.name("silver", "applied_files"))
    return changes


# --- date-keyed reports -----------------------------------------------------

def refresh_by_date(tables: LayerTables, table: str, report, dates: list | None) -> None:
    """Recompute the rows of a date-keyed gold report for ``dates`` (None: all dates).

    ``report`` makes it from stored trips. Dates that it has no row for lose theirs.
    """
    trips = CurrentTrips(tables)
    if dates is None:
        stored = tables.partitions("gold", table) | tables.partitions(trips.layer, trips.table)
        dates = [d and dt.date.fromisoformat(d) for d in stored]
    rows = report(trips.read().where(date_in(dates)))
    tables.create("gold", table, rows.schema, partition_by="Trip_Date")
    found = rows.collect()  # one row per date
    tables.replace_partitions(tables.spark.createDataFrame(found, rows.schema), "gold", table,
                              emptied=set(dates) - {r["Trip_Date"] for r in found})


DAILY_CANCELLATIONS = "daily_cancellation_rate"


def read_daily_report(tables: LayerTables) -> DataFrame:
    """The cancellation report that ``run_batches`` keeps by date."""
    return (tables.read("gold", DAILY_CANCELLATIONS)
            .select("Trip_Date", "Total_Trips", "Cancelled_Trips", "Cancellation_Rate_Pct")
            .orderBy(F.col("Trip_Date").asc_nulls_first()))


# --- daily batches ------------------------------------------------------------

BATCH_LOG = ("Batch_Day int, Rows_Loaded bigint, Trips_Inserted bigint, Trips_Updated bigint, Trips_Current bigint")


def files_by_day(trip_versions: DataFrame) -> dict[int, list[str]]:
    """The names of the delivered files of each batch day (bounded by the number of files)."""
    files: dict[int, list[str]] = {}
    for r in trip_versions.select("File_Name", batch_day("File_Name").alias("d")).distinct().collect():
        files.setdefault(r["d"], []).append(r["File_Name"])
    if None in files:
        raise ValueError(f"file names without a batch day: {sorted(map(str, files[None]))[:5]}")
    return dict(sorted(files.items()))


def run_batches(tables: LayerTables, trip_versions: DataFrame, days: list[int] | None = None,
                gold_refresh=None, daily_report: bool = False,
                first_arrival: dt.date = FIRST_ARRIVAL) -> list[tuple]:
    """Apply the given batch days (default: all, ascending) in the given order.

    Each batch is added to bronze (Load_Date = its arrival date, counted from
    ``first_arrival`` for day 1) and upserted into silver; then
    ``gold_refresh(tables, changes)`` and the daily cancellation report follow.
    Files that bronze already has are not loaded again. Returns a row of
    ``BATCH_LOG`` for each batch, also appended to ``silver.batch_log``.
    """
    trips = CurrentTrips(tables)
    files = files_by_day(trip_versions)
    results, current = [], trips.read().count()
    for day in days if days is not None else files:
        fresh = sorted(set(files[day]) - tables.partitions("bronze", "trips_raw"))
        loaded = 0
        if fresh:
            # A filter on whole names reaches the Parquet scan.
            batch = trip_versions.where(F.col("File_Name").isin(fresh))
            append_trip_files(tables, batch.withColumn("Load_Date", F.lit(first_arrival + dt.timedelta(days=day - 1))))
            loaded = read_trips_raw(tables).where(F.col("File_Name").isin(fresh)).count()
        changes = apply_new_files(tables)
        if daily_report and changes and changes.dates:
            refresh_by_date(tables, DAILY_CANCELLATIONS, reports.cancellation_rate, changes.dates)
        if gold_refresh is not None:
            gold_refresh(tables, changes)
        inserted, updated = (changes.inserted, changes.updated) if changes else (0, 0)
        current += inserted  # a batch removes no trip
        results.append((day, loaded, inserted, updated, current))
    log = batch_log(tables.spark, results)
    tables.create("silver", "batch_log", log.schema)
    log.coalesce(1).write.insertInto(tables.name("silver", "batch_log"))
    return results


def batch_log(spark: SparkSession, results: list[tuple]) -> DataFrame:
    return spark.createDataFrame(results, BATCH_LOG)
