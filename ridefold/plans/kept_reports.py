"""The eighteen reports kept current from stored totals, batch by batch.

``gold.trip_totals`` holds, for each date, status, driver, pickup city, rider and hour,
and each payment method in it, what the reports need to know of its trips: counts and
exact sums. All of these can be taken back, so a changed trip is subtracted as it
was and added as it is. A batch reads its own changes and the groups that they touch;
the other trips are not read again, however many there are.

The totals of riders and drivers, and the reports on them, are stored in parts by a
hash of the id, late trips by date. A batch rewrites only parts with changed groups.
Each report is a view without that column. Its table lies beside it as ``<report>_parts``.

Every table records the version of its source. If a run stopped between two writes,
or the riders' and drivers' names changed, the next refresh builds what doesn't fit anew.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridefold.functions import hour_of_day, money, pct, ratio2, round2
from ridefold.operators import first_ranked, rank_within, with_share_of_total
from ridefold.plans import reports
from ridefold.plans.incremental import CurrentTrips, TripChanges, run_batches
from ridefold.schemas import CANCELLED, COMPLETED, REPORT_NAMES
from ridefold.sources.tables import LayerTables

TOTALS = "trip_totals"
PARTS = 16
#: What trips are grouped by, each together with the payment method.
GROUPS = {"date": "Trip_Date", "status": "Trip_Status", "driver": "Driver_ID", "city": "Pickup_City",
          "rider": "Rider_ID", "hour": "Hour_Of_Day"}
MEASURES = ("Trip_Rows", "Trips", "Cancelled", "Completed", "Completed_Fares", "Completed_Fare", "Fares", "Fare",
            "Distances", "Distance")


def _part(group: str) -> Column:
    """The part that a group's totals are stored in: its kind, and for riders and drivers a hash of the id."""
    if group in ("driver", "rider"):
        return F.concat(F.lit(f"{group}-"), F.pmod(F.xxhash64(GROUPS[group]), F.lit(PARTS)).cast("string"))
    return F.lit(group)


def trip_totals(trips: DataFrame, sign: Column | None = None) -> DataFrame:
    """The totals of current trips; ``sign`` is -1 for rows to take back."""
    sign = F.lit(1) if sign is None else sign
    fare, distance = money("Fare_Amount"), money("Distance_KM")
    completed = F.col("Trip_Status").eqNullSafe(COMPLETED)
    flag = lambda condition: F.when(condition, sign).otherwise(0).cast("long")
    measures = [F.lit(1) * sign.cast("long"), flag(F.col("Trip_ID").isNotNull()), flag(F.col("Trip_Status").eqNullSafe(CANCELLED)),
                flag(completed), flag(completed & fare.isNotNull()), F.when(completed, fare * sign),
                flag(fare.isNotNull()), fare * sign, flag(distance.isNotNull()), distance * sign]
    rows = trips.withColumn("Hour_Of_Day", hour_of_day("Trip_Start_Time"))
    kind = {f.name: f.dataType for f in rows.schema.fields}
    groups = F.array(*(F.struct(*(F.when(F.lit(own == group), F.col(c)).otherwise(F.lit(None).cast(kind[c])).alias(c)
                                  for own, c in GROUPS.items()), _part(group).alias("Part")) for group in GROUPS))
    rows = rows.select("Payment_Method", F.explode(groups).alias("group"),
                       *(F.coalesce(m, F.lit(0)).alias(name) for name, m in zip(MEASURES, measures, strict=True)))
    return _summed(rows.select("Payment_Method", "group.*", *MEASURES))


def _summed(rows: DataFrame) -> DataFrame:
    total = lambda m: F.sum(m).cast("long" if m not in ("Completed_Fare", "Fare", "Distance") else "decimal(38,6)").alias(m)
    return rows.groupBy(*GROUPS.values(), "Payment_Method", "Part").agg(*map(total, MEASURES)).select(
        *GROUPS.values(), "Payment_Method", *MEASURES, "Part")


# --- reports from totals ------------------------------------------------------

def _by(totals: DataFrame, *keys: str) -> DataFrame:
    """Totals of the groups that have trips. Sums without a value are NULL."""
    rows = totals.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("Trip_Rows > 0")
    known = lambda amount: F.when(F.col(f"{amount}s") > 0, F.col(amount))
    return rows.withColumns({m: known(m) for m in ("Completed_Fare", "Fare", "Distance")})


def _daily_revenue(t: DataFrame) -> DataFrame:
    return _by(t, "Trip_Date").where("Completed > 0").select("Trip_Date", round2("Completed_Fare").alias("Total_Revenue"))


def _trip_insights(t: DataFrame) -> DataFrame:
    means = [ratio2(F.sum(m), F.sum(f"{m}s"), scale=6).alias(name)
             for m, name in (("Distance", "Avg_Distance_KM"), ("Fare", "Avg_Fare"))]
    return t.agg(*means)


def _cancellations(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda t: _by(t, key).select(key, F.col("Trips").alias("Total_Trips"), F.col("Cancelled").alias("Cancelled_Trips"),
                                        pct("Cancelled", "Trips").alias("Cancellation_Rate_Pct"))


def _payment_distribution(t: DataFrame) -> DataFrame:
    rows = _by(t, "Payment_Method").select("Payment_Method", F.col("Trips").alias("Trip_Count"),
                                           round2("Fare").alias("Total_Revenue"), "Trip_Rows")
    return with_share_of_total(rows, "Trip_Count", "Trip_Rows", "Pct_Share", pct)


def _counts(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda t: _by(t, *keys).select(*keys, F.col("Trips").alias("Trip_Count"))


def _fares(*keys: str, trips: str | None = None, fare: str) -> Callable[[DataFrame], DataFrame]:
    return lambda t: _by(t, *keys).select(*keys, *([F.col("Trips").alias(trips)] if trips else []), round2("Fare").alias(fare))


@dataclass(frozen=True)
class KeptReport:
    """How a report comes from the totals of one kind of group: ``key`` is what its rows
    are known by, ``named`` the id whose name it shows."""
    group: str
    key: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    named: str | None = None


_DAY, _METHOD = ("Trip_Date",), ("Payment_Method",)
KEPT_REPORTS = {
    "report1_daily_revenue": KeptReport("date", _DAY, _daily_revenue),
    "report2_status_distribution": KeptReport("status", ("Trip_Status",), _counts("Trip_Status")),
    "report3_driver_performance": KeptReport(
        "driver", ("Driver_ID",), _fares("Driver_ID", trips="Total_Trips", fare="Total_Earnings"), "Driver"),
    "report4_city_demand": KeptReport("city", ("Pickup_City",), _counts("Pickup_City")),
    "report5_trip_insights": KeptReport("hour", (), _trip_insights),
    "report6_dod_revenue": KeptReport("date", _DAY, lambda t: reports.dod_revenue(_daily_revenue(t))),
    "report7_trip_growth": KeptReport("date", _DAY, lambda t: reports.growth_by_day(_counts("Trip_Date")(t))),
    "report8_cancellation_rate": KeptReport("date", _DAY, _cancellations("Trip_Date")),
    "report10_payment_distribution": KeptReport("hour", _METHOD, _payment_distribution),
    "report11_daily_payment_trend": KeptReport(
        "date", _DAY + _METHOD, _fares("Trip_Date", "Payment_Method", trips="Trip_Count", fare="Daily_Revenue")),
    "report12_rider_payment_preference": KeptReport("rider", ("Rider_ID",), lambda t: first_ranked(
        _counts("Rider_ID", "Payment_Method")(t), ["Rider_ID"], reports.method_rank_order("Trip_Count")), "Rider"),
    "report13_driver_earnings_by_payment": KeptReport(
        "driver", ("Driver_ID", "Payment_Method"), _fares("Driver_ID", "Payment_Method", fare="Total_Earnings"), "Driver"),
    "report14_city_payment_preference": KeptReport(
        "city", ("Pickup_City", "Payment_Method"), _counts("Pickup_City", "Payment_Method")),
    "report15_cancellation_by_payment": KeptReport("hour", _METHOD, _cancellations("Payment_Method")),
    "report16_avg_fare_by_payment": KeptReport("hour", _METHOD, lambda t: _by(t, "Payment_Method").select(
        "Payment_Method", ratio2("Fare", "Fares", scale=6).alias("Avg_Fare"))),
    "report17_repeat_payment_behavior": KeptReport("rider", ("Rider_ID", "Payment_Method"), lambda t: rank_within(
        _counts("Rider_ID", "Payment_Method")(t).withColumnRenamed("Trip_Count", "Usage_Count"), ["Rider_ID"],
        reports.method_rank_order("Usage_Count"), "Payment_Rank"), "Rider"),
    "report18_peak_hour_payment": KeptReport("hour", ("Hour_Of_Day", "Payment_Method"), _counts("Hour_Of_Day", "Payment_Method")),
}
LATE = "report9_late_data"
REPORT_KEYS = {**{name: r.key for name, r in KEPT_REPORTS.items()}, LATE: ("Trip_ID",)}


# --- stored tables --------------------------------------------------------------

@dataclass(frozen=True)
class RowChanges:
    """How many rows a refresh added to a report, changed and removed, and how many it has."""
    added: int = 0
    changed: int = 0
    removed: int = 0
    rows: int = 0


class KeptReports:
    """The totals and the eighteen reports in ``gold``."""

    def __init__(self, tables: LayerTables, parallelism: int = 18):
        self.tables, self.trips, self.parallelism = tables, CurrentTrips(tables), parallelism
        # Reports with a row for each day, hour or the like are a few hundred rows from a few
        # thousand; one task for each step, planned once, is all they take.
        small = tables.spark.newSession()
        for name, value in {"spark.sql.session.timeZone": "UTC", "spark.sql.adaptive.enabled": "false",
                            "spark.sql.shuffle.partitions": "1"}.items():
            small.conf.set(name, value)
        self.small = LayerTables(small, tables.prefix)

    def _tables_of(self, name: str) -> LayerTables:
        """The tables as seen by the session that suits the report's size."""
        return self.small if name != LATE and KEPT_REPORTS[name].group in ("date", "status", "hour") else self.tables

    def refresh(self, changes: TripChanges | None = None) -> dict[str, RowChanges]:
        """Bring the totals and all reports in line with silver.

        ``changes`` are those of the last trip update, if there was one. Without them, or
        if they don't continue from what is stored, the reports are built from all trips.
        """
        names = " ".join(self.tables.version("silver", t) for t in ("riders_clean", "drivers_clean"))
        before = self.tables.version("gold", TOTALS)
        touched = self._refresh_totals(changes)
        source = f"{self.tables.version('gold', TOTALS)} {names}"
        self.small.spark.catalog.refreshTable(self.small.name("gold", TOTALS))  # the other session wrote it

        def update(name: str) -> RowChanges:
            stored = self.tables.built_from("gold", f"{name}_parts")
            if stored == source:
                return RowChanges(rows=self._tables_of(name).read("gold", name).count())
            partial = touched is not None and stored == f"{before} {names}"
            if name == LATE:
                return self._update_late_trips(changes if partial else None, source)
            report = KEPT_REPORTS[name]
            parts = sorted(p for p in touched if p.split("-")[0] == report.group) if partial else None
            return self._store(name, self._built(name, parts), parts, source)

        # Partitions are replaced from several threads, which share the session's setting for it.
        with self.tables.replacing_partitions(), self.small.replacing_partitions(), ThreadPoolExecutor(self.parallelism) as pool:
            return dict(zip(REPORT_NAMES, pool.map(update, REPORT_NAMES), strict=True))

    def _refresh_totals(self, changes: TripChanges | None) -> set[str] | None:
        """Returns the parts that changed, or None if all were built anew."""
        source, tables = self.tables.version(self.trips.layer, self.trips.table), self.tables
        built_from = tables.built_from("gold", TOTALS)
        if built_from == source:
            return set()
        if not changes or not built_from or built_from != changes.before:
            tables.replace(trip_totals(self.trips.read()), "gold", TOTALS, source, partition_by="Part")
            return None
        sides = [changes.rows.where(f"{side} is not null").select(f"{side}.*", F.lit(sign).alias("sign"))
                 for side, sign in (("new", 1), ("old", -1))]
        delta = trip_totals(sides[0].unionByName(sides[1]), F.col("sign")).checkpoint()
        touched = {r["Part"] for r in delta.select("Part").distinct().collect()}
        # Groups that lost their last trip stay with zeros, so no part is ever left empty.
        stored = tables.read("gold", TOTALS).where(F.col("Part").isin(touched))
        tables.replace_partitions(_summed(stored.unionByName(delta)), "gold", TOTALS, source)
        return touched

    def _built(self, name: str, parts: list[str] | None) -> DataFrame:
        """The report's rows in these parts (None: in all)."""
        report, part = KEPT_REPORTS[name], F.col("Part")
        totals = self._tables_of(name).read("gold", TOTALS).where(part.startswith(report.group) if parts is None else part.isin(parts))
        rows = report.build(totals)
        if report.named:
            key, shown = f"{report.named}_ID", f"{report.named}_Name"
            people = self.tables.read("silver", f"{report.named.lower()}s_clean").select(key, shown)
            rows = rows.join(people, key, "left").select(key, shown, *(c for c in rows.columns if c != key))
        return rows.withColumn("Part", _part(report.group))

    def _update_late_trips(self, changes: TripChanges | None, source: str) -> RowChanges:
        late = lambda trips: reports.late_data(trips).withColumn("Part", F.col("Trip_Date").cast("string"))
        if changes is None:
            return self._store(LATE, late(self.trips.read()), None, source)
        dates = [str(d) for d in changes.dates if d]
        ids = changes.rows.select(F.coalesce("new.Trip_ID", "old.Trip_ID").alias("_id"))
        kept = (self.tables.read("gold", f"{LATE}_parts").where(F.col("Part").isin(dates))
                .join(ids, F.col("Trip_ID").eqNullSafe(F.col("_id")), "left_anti"))
        rows = kept.unionByName(late(changes.rows.where("new is not null").select("new.*")))
        return self._store(LATE, rows, dates, source)

    def _store(self, name: str, rows: DataFrame, parts: list[str] | None, source: str) -> RowChanges:
        """Put ``rows`` in the place of those that the report has in ``parts`` (None: in all)."""
        tables, table = self._tables_of(name), f"{name}_parts"
        if not tables.exists("gold", name):
            tables.create("gold", table, rows.schema, partition_by="Part")
            tables.spark.sql(f"CREATE VIEW {tables.name('gold', name)} AS SELECT {', '.join(c for c in rows.columns if c != 'Part')} "
                             f"FROM {tables.name('gold', table)}")
        stored = tables.read("gold", table)
        stored = stored if parts is None else stored.where(F.col("Part").isin(parts))
        moves = self._compared(REPORT_KEYS[name], stored, rows)
        count = lambda *kinds: sum(r["count"] for r in moves if r["kind"] in kinds)
        if count("added", "changed", "removed"):
            left = {r["from"] for r in moves} - {r["to"] for r in moves} - {None}
            tables.replace_partitions(rows, "gold", table, source, emptied=left)
            self.tables.spark.catalog.refreshTable(tables.name("gold", table))
        else:
            tables.mark_built("gold", table, source)
        whole = parts is None or parts == [KEPT_REPORTS[name].group if name != LATE else None]
        total = count("added", "changed", "same") if whole else tables.read("gold", name).count()
        return RowChanges(count("added"), count("changed"), count("removed"), total)

    @staticmethod
    def _compared(key: tuple[str, ...], old: DataFrame, new: DataFrame) -> list:
        """Numbers of rows by what happened to them and the parts they left and entered."""
        side = lambda rows, own, other: rows.select(
            F.struct(F.lit(0), *key).alias("key"), F.struct(*old.columns).alias(own), F.lit(None).cast(old.select(
                F.struct(*old.columns)).schema[0].dataType).alias(other))
        pairs = side(old, "old", "new").unionByName(side(new, "new", "old")).groupBy("key").agg(
            F.max("old").alias("old"), F.max("new").alias("new"))
        kind = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed"))
        return pairs.groupBy(kind.alias("kind"), F.col("old.Part").alias("from"), F.col("new.Part").alias("to")).count().collect()


CHANGE_LOG = ("Batch_Day int, Report_Name string, Rows_Added bigint, Rows_Changed bigint, Rows_Removed bigint, "
              "Row_Count bigint")


def run_batches_with_reports(tables: LayerTables, trip_versions: DataFrame, days: list[int] | None = None) -> DataFrame:
    """Apply daily batches as ``run_batches`` does, and keep all reports current after each.

    Returns what every batch changed in every report, also added to ``gold.report_changes``.
    """
    kept, made = KeptReports(tables), []
    applied = run_batches(tables, trip_versions, days, gold_refresh=lambda _, changes: made.append(kept.refresh(changes)))
    log = [(day, name, c.added, c.changed, c.removed, c.rows)
           for (day, *_), refreshed in zip(applied, made, strict=True) for name, c in refreshed.items()]
    rows = tables.spark.createDataFrame(log, CHANGE_LOG)
    tables.create("gold", "report_changes", rows.schema)
    rows.coalesce(1).write.insertInto(tables.name("gold", "report_changes"))
    return rows
