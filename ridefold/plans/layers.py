"""The bronze, silver and gold jobs and the full refresh run.

Each job keeps its layer as Spark tables (``LayerTables``) and returns a small
manifest of table names and row counts. All jobs are safe to rerun:

* bronze replaces the two snapshots if their files changed, and adds only daily
  files that it does not hold yet;
* silver upserts only bronze files that it has not taken yet, with a version
  guard, so replays and reruns change nothing;
* gold rewrites only the trip dates that changed in the wide table, and builds each
  report again only when that table changed. A run that stopped half way resumes
  after its last finished table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefold.plans import gold, reports, silver
from ridefold.plans.incremental import (
    CurrentTrips,
    TripChanges,
    append_trip_files,
    apply_new_files,
    date_in,
    read_trips_raw,
)
from ridefold.schemas import DRIVERS_FILE, DRIVERS_RAW, REPORT_NAMES, RIDERS_FILE, RIDERS_RAW, TRIP_FILE
from ridefold.session import checkpoint_root
from ridefold.sources.csv_files import (
    discover_trip_files,
    list_files,
    read_trip_files,
    readable,
    unreadable,
    with_lineage,
)
from ridefold.sources.erased import without_erased_profiles, without_erased_records, without_erased_riders
from ridefold.sources.tables import LayerTables

BRONZE_TABLES = ("riders_raw", "drivers_raw", "trips_raw")
SILVER_TABLES = ("riders_clean", "drivers_clean", "trips_clean")
GOLD_TABLES = ("trips_enriched", *REPORT_NAMES)
LAYER_TABLES = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}

UNREADABLE = "unreadable_records"

# Called with layer and table after each finished write.
WriteHook = Callable[[str, str], None]


def _ignore(layer: str, table: str) -> None:
    pass


def table_sizes(tables: LayerTables, *layers: str) -> DataFrame:
    """Layer, name and row count of every table in ``layers``, counted in one job."""
    counts = [tables.read(layer, t).agg(F.count(F.lit(1)).alias("Row_Count"))
              .select(F.lit(layer).alias("Layer"), F.lit(t).alias("Table_Name"), "Row_Count")
              for layer in layers for t in LAYER_TABLES[layer]]
    return reduce(DataFrame.unionAll, counts)


def table_catalog(tables: LayerTables) -> DataFrame:
    """Data dictionary: a row per layer table and column, with its type and how many values it holds."""
    def describe(layer: str, table: str) -> DataFrame:
        rows = tables.read(layer, table)
        columns = [F.struct(F.lit(f.name).alias("Column_Name"), F.lit(f.dataType.simpleString()).alias("Column_Type"),
                            F.count(F.col(f.name)).alias("Filled_Rows")) for f in rows.schema.fields]
        return (rows.agg(F.array(*columns).alias("columns"))
                .select(F.lit(layer).alias("Layer"), F.lit(table).alias("Table_Name"), F.inline("columns")))
    return reduce(DataFrame.unionAll, [describe(layer, t) for layer, names in LAYER_TABLES.items() for t in names])


# --- bronze ---------------------------------------------------------------

def keep_unreadable(tables: LayerTables, names: list[str], paths: list[str], schema: T.StructType) -> None:
    """Put the records of these files that don't fit ``schema`` aside in
    ``bronze.unreadable_records``, in the place of those that the files had before."""
    checkpoint_root(tables.spark)
    rows = without_erased_records(tables, unreadable(tables.spark, paths, schema), schema)
    found = {r["File_Name"] for r in rows.select("File_Name").distinct().collect()}  # at most one row per file
    tables.create("bronze", UNREADABLE, rows.schema, partition_by="File_Name")
    gone = (set(names) - found) & tables.partitions("bronze", UNREADABLE)
    if found or gone:
        tables.replace_partitions(rows, "bronze", UNREADABLE, emptied=gone)


def ingest_snapshot(tables: LayerTables, input_dir: str, file_name: str, table: str, schema: T.StructType,
                    run_date: dt.date, after_write: WriteHook = _ignore) -> DataFrame:
    """Load one snapshot CSV into a bronze table, replacing it, with lineage.

    Unreadable records are kept aside (``keep_unreadable``). Erased riders stay out.

    If the same file (same size and modification time) was already loaded for
    the same run date, the table holds exactly its rows and is left untouched.
    """
    listed = list_files(tables.spark, input_dir.rstrip("/"), file_name)
    if not listed:
        raise FileNotFoundError(f"{input_dir}/{file_name}")
    _, path, length, mtime = listed[0]
    signature = f"{file_name} {length} {mtime} {run_date}"
    if tables.built_from("bronze", table) != signature:
        keep_unreadable(tables, [file_name], [path], schema)
        rows = with_lineage(readable(tables.spark, path, schema), run_date, file_name)
        if "Rider_ID" in rows.columns:
            rows = without_erased_profiles(tables, rows)
        tables.replace(rows, "bronze", table, signature)
        after_write("bronze", table)
    return tables.read("bronze", table)


def ingest_trip_files(tables: LayerTables, input_dir: str, run_date: dt.date,
                      after_write: WriteHook = _ignore) -> DataFrame:
    """Add every daily trip file that bronze does not hold yet.

    The table is stored by file name, so a second run finds nothing new. Unreadable
    records are kept aside first, so a run that stops in between does both again.
    """
    loaded = tables.partitions("bronze", "trips_raw")
    new = {name: path for _, name, path in discover_trip_files(tables.spark, input_dir.rstrip("/")) if name not in loaded}
    if new:
        keep_unreadable(tables, list(new), list(new.values()), TRIP_FILE)
        append_trip_files(tables, read_trip_files(tables.spark, list(new.values()), run_date))
        after_write("bronze", "trips_raw")
    return read_trips_raw(tables)


def bronze_load(tables: LayerTables, input_dir: str, run_date: dt.date, after_write: WriteHook = _ignore) -> DataFrame:
    """Replace both snapshots and add unseen daily trip files; returns the three table sizes."""
    ingest_snapshot(tables, input_dir, RIDERS_FILE, "riders_raw", RIDERS_RAW, run_date, after_write)
    ingest_snapshot(tables, input_dir, DRIVERS_FILE, "drivers_raw", DRIVERS_RAW, run_date, after_write)
    ingest_trip_files(tables, input_dir, run_date, after_write)
    return table_sizes(tables, "bronze").drop("Layer")


# --- silver ---------------------------------------------------------------

def refresh_dimensions(tables: LayerTables, riders_raw: DataFrame, drivers_raw: DataFrame, source: tuple[str, str] = ("", ""),
                       after_write: WriteHook = _ignore) -> None:
    """Rebuild the clean riders and drivers, unless they come from the same ``source`` already."""
    for table, clean, raw, version in (("riders_clean", silver.riders_clean, riders_raw, source[0]),
                                       ("drivers_clean", silver.drivers_clean, drivers_raw, source[1])):
        if not version or tables.built_from("silver", table) != version:
            tables.replace(clean(raw), "silver", table, version)
            after_write("silver", table)


def silver_refresh(tables: LayerTables, after_write: WriteHook = _ignore) -> TripChanges | None:
    """Bring silver in line with bronze; returns what changed in the trips."""
    refresh_dimensions(tables, tables.read("bronze", "riders_raw"), tables.read("bronze", "drivers_raw"),
                       (tables.version("bronze", "riders_raw"), tables.version("bronze", "drivers_raw")), after_write)
    changes = apply_new_files(tables)
    if changes:
        after_write("silver", "trips_clean")
    return changes


# --- gold -----------------------------------------------------------------

def refresh_wide_table(tables: LayerTables, changes: TripChanges | None = None, after_write: WriteHook = _ignore) -> None:
    """Bring the wide table in line with silver.

    With the ``changes`` of the last trip update, only their dates are joined
    again, if nothing else changed since the table was written.
    """
    trips = CurrentTrips(tables)
    dimensions = " ".join(tables.version("silver", t) for t in ("riders_clean", "drivers_clean"))
    source = f"{tables.version(trips.layer, trips.table)} {dimensions}"
    built_from = tables.built_from("gold", "trips_enriched")
    widen = lambda rows: gold.trips_enriched(rows, tables.read("silver", "riders_clean"),
                                             tables.read("silver", "drivers_clean"), hot_riders=(), hot_drivers=())
    if built_from != source:
        if changes and changes.before and built_from == f"{changes.before} {dimensions}":
            stored = tables.partitions(trips.layer, trips.table)
            gone = [d for d in changes.dates if (d and str(d)) not in stored]
            tables.replace_partitions(widen(trips.read().where(date_in(changes.dates)).drop("Trip_Date")),
                                      "gold", "trips_enriched", source, emptied=gone)
        else:
            tables.replace(widen(trips.current()), "gold", "trips_enriched", source, partition_by="Trip_Date")
        after_write("gold", "trips_enriched")


def gold_refresh(tables: LayerTables, changes: TripChanges | None = None, after_write: WriteHook = _ignore,
                 parallelism: int = 8) -> None:
    """Bring the wide table and all reports in line with silver.

    Reports are small aggregates of the wide table, so several are written at once:
    one report's job alone leaves most of the cluster idle. ``kept_reports`` spares
    reading the whole wide table where batches come one by one.
    """
    refresh_wide_table(tables, changes, after_write)
    version = tables.version("gold", "trips_enriched")

    wide = tables.read("gold", "trips_enriched")

    def build(name: str) -> None:  # planned in its thread as well, which takes as long as a small report's job
        if tables.built_from("gold", name) != version:
            tables.replace(reports.REPORTS[name](wide), "gold", name, version)
            after_write("gold", name)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for done in [pool.submit(build, name) for name in reports.REPORTS]:
            done.result()  # re-raise the first failure


# --- export ---------------------------------------------------------------

# The CSV writer trims values by default; a tab-prefixed status or a padded
# city must survive the export unchanged.
EXPORT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def saved_reports(tables: LayerTables) -> dict[str, DataFrame]:
    """The report tables as last saved, in report order."""
    out = {}
    for name in REPORT_NAMES:
        order = reports.report_order(name)
        out[name] = tables.read("gold", name).orderBy(*order) if order else tables.read("gold", name)
    return out


def export_reports(spark: SparkSession, report_frames: dict[str, DataFrame], export_dir: str,
                   parallelism: int = 8) -> DataFrame:
    """Write each report as headed CSV into ``<export_dir>/<report name>/``.

    Every report is written from its sorted plan: the range-partitioned part
    files come out in report order, so reading a folder back in file-name
    order gives the rows in order. Returns the manifest of names and counts.
    """
    def write(name: str, report: DataFrame) -> tuple[str, int]:
        written = Observation()  # counts the rows while they are written
        (report.observe(written, F.count(F.lit(1)).alias("rows"))
         .write.options(**EXPORT_CSV).csv(f"{export_dir.rstrip('/')}/{name}"))
        return name, written.get["rows"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(write, report_frames.keys(), report_frames.values()))
    return spark.createDataFrame(rows, "Report_Name string, Row_Count bigint")


# --- the whole run --------------------------------------------------------

def full_refresh(tables: LayerTables, input_dir: str, run_date: dt.date, export_dir: str | None = None,
                 after_write: WriteHook = _ignore) -> DataFrame:
    """Files -> bronze -> silver -> gold -> export; returns 25 table sizes.

    Rerunning over the same folder changes no table; a run that stopped part
    way resumes after its last finished step.
    """
    tables.spark.conf.set("spark.sql.session.timeZone", "UTC")
    bronze_load(tables, input_dir, run_date, after_write)
    gold_refresh(tables, silver_refresh(tables, after_write), after_write)
    if export_dir:
        export_reports(tables.spark, saved_reports(tables), export_dir)
    return table_sizes(tables, *LAYER_TABLES)


# --- withdrawn files --------------------------------------------------------

def replace_trip_files(tables: LayerTables, names: list[str], rows: DataFrame) -> TripChanges:
    """Put corrected daily files in the place of those with the same ``names``, in every layer.

    ``rows`` are the new files' trips with lineage. Trips that the old or new files
    mention are rebuilt from all versions left: a trip whose current row was
    withdrawn falls back to its newest version left, or goes. Bronze, which tells
    what was withdrawn, is written after silver, so a stopped run can be repeated.
    """
    named = F.col("File_Name").isin(names)
    bronze = read_trips_raw(tables)
    rows = without_erased_riders(tables, rows).checkpoint()
    keys = bronze.where(named).select("Trip_ID").union(rows.select("Trip_ID")).distinct().checkpoint()
    versions = bronze.where(~named).unionByName(rows)
    changes = CurrentTrips(tables).rebuild(keys, silver.trips_standardized(versions))
    kept = {r["File_Name"] for r in rows.select("File_Name").distinct().collect()}  # daily files
    tables.replace_partitions(rows, "bronze", "trips_raw", emptied=set(names) - kept)
    gold_refresh(tables, changes)
    return changes
