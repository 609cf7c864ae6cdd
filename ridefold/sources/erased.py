"""Riders who asked for erasure, and what every load does with their rows.

``bronze.erased_riders`` lists the SHA-256 digests of their ids, so that no table holds
the ids themselves. Ids are short numbers that can be guessed and tested against
the list, as loads do, so it needs the protection of personal data all the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefold.operators import left_join_dimension
from ridefold.sources.tables import LayerTables

ERASED = "erased_riders"
DIGEST = "Rider_Digest"


def _digest(rider_id: Column) -> Column:
    return F.sha2(rider_id.cast("string"), 256)


def remember_erased(tables: LayerTables, riders: DataFrame) -> None:
    """Add the ``Rider_ID`` values of ``riders`` to the list."""
    tables.create("bronze", ERASED, T.StructType([T.StructField(DIGEST, T.StringType())]))
    new = riders.select(_digest(F.col("Rider_ID")).alias(DIGEST)).where(F.col(DIGEST).isNotNull()).distinct()
    new.join(tables.read("bronze", ERASED), DIGEST, "left_anti").write.insertInto(tables.name("bronze", ERASED))


def _replacing_erased(tables: LayerTables, rows: DataFrame, rider_id: Column, column: str, value: Column | None) -> DataFrame:
    """``rows`` with ``value`` in ``column`` where ``rider_id`` is on the list; without ``value``, these rows go."""
    if not tables.exists("bronze", ERASED):
        return rows
    # Rows meet the list by a short number from the digest, as whole digests would fill most of the
    # shuffle. The digests that share one are then compared whole.
    short = lambda digest: F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    listed = (rows.sparkSession.table(tables.name("bronze", ERASED)).groupBy(short(F.col(DIGEST)).alias("_short"))
              .agg(F.collect_set(DIGEST).alias("_digests")))
    # Rows without a rider are spread over all tasks.
    marked = left_join_dimension(rows.withColumn("_short", short(_digest(rider_id))), listed, "_short", hot_keys=())
    erased = F.col("_digests").isNotNull() & F.array_contains("_digests", _digest(rider_id))
    if value is None:
        return marked.where(~erased).select(*rows.columns)
    return marked.select(*(F.when(erased, value).otherwise(F.col(c)).alias(c) if c == column else c for c in rows.columns))


def without_erased_profiles(tables: LayerTables, riders: DataFrame) -> DataFrame:
    """``riders`` without the rows of erased riders."""
    return _replacing_erased(tables, riders, F.col("Rider_ID"), "Rider_ID", None)


def without_erased_riders(tables: LayerTables, trips: DataFrame) -> DataFrame:
    """All ``trips``, those of erased riders with NULL as their ``Rider_ID``."""
    return _replacing_erased(tables, trips, F.col("Rider_ID"), "Rider_ID", F.lit(None))


def without_erased_records(tables: LayerTables, records: DataFrame, schema: T.StructType) -> DataFrame:
    """CSV ``Record`` texts of a file with this ``schema``: profiles of erased riders go, and their
    trips lose the id. Only commas in quotes before the id would hide it."""
    if "Rider_ID" not in schema.fieldNames():
        return records
    at = schema.fieldNames().index("Rider_ID")
    before = f"^((?:[^,]*,){{{at}}})"
    rider_id = F.regexp_extract("Record", before + r'[\s"]*(\d+)', 2).try_cast(schema["Rider_ID"].dataType)
    is_trip = "Trip_ID" in schema.fieldNames()
    return _replacing_erased(tables, records, rider_id, "Record",
                             F.regexp_replace("Record", before + "[^,]*", "$1") if is_trip else None)
