"""The bronze, silver and gold layers as Spark tables.

Every table is an ordinary Parquet table in the schema of its layer, so anyone on
the same catalog reads it with ``spark.table("gold.report1_daily_revenue")``.

Two table properties let a run resume after a stop. ``version`` changes with
every write and is empty while one is under way; ``built_from`` names the input
versions. A table whose inputs still have the versions it was built from is up
to date; one that a crash left half written has no version and is built again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
DYNAMIC = "spark.sql.sources.partitionOverwriteMode"
# A task that writes to this many partitions at most has a file open in each. For more, it sorts its rows.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "64")
# Smaller than Spark's default of 96 bits, and read by every Parquet reader.
TIMESTAMPS = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
ADAPTIVE = "spark.sql.adaptive.enabled"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LayerTables:
    """The tables of the three layers.

    ``prefix`` goes before the schema names, to keep several sets of layers in one
    catalog. New schemas lie under ``location``, by default in Spark's warehouse.
    """

    def __init__(self, spark: SparkSession, prefix: str = "", location: str | None = None):
        self.spark, self.prefix = spark, prefix
        spark.conf.set(*OPEN_FILES)
        spark.conf.set(*TIMESTAMPS)
        for layer in LAYERS:
            at = f" LOCATION '{location}/{layer}'" if location else ""
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer}{at}")

    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def create(self, layer: str, table: str, schema: T.StructType, partition_by: str | None = None,
               buckets: tuple[str, int] | None = None) -> None:
        """Create the table, empty, if it doesn't exist. ``buckets`` names a column and the
        number of files that its values divide each partition into."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        split = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        split += f" CLUSTERED BY (`{buckets[0]}`) INTO {buckets[1]} BUCKETS" if buckets else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({columns}) USING parquet "
                       f"OPTIONS (compression 'zstd'){split}")

    # -- what a table was built from -------------------------------------------
    def _properties(self, layer: str, table: str) -> dict[str, str]:
        if not self.exists(layer, table):
            return {}
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()}

    def version(self, layer: str, table: str) -> str:
        """Changes with every write; empty for a missing or half-written table."""
        return self._properties(layer, table).get("version", "")

    def built_from(self, layer: str, table: str) -> str:
        """The inputs of the last completed write."""
        found = self._properties(layer, table)
        return found.get("built_from", "") if found.get("version") else ""

    def mark_built(self, layer: str, table: str, built_from: str, version: str | None = None) -> None:
        """Record that the table fits its inputs, for a write that proved unnecessary."""
        source = built_from.replace("\\", "\\\\").replace("'", "\\'")
        version = uuid.uuid4().hex if version is None else version
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET TBLPROPERTIES "
                       f"('version' = '{version}', 'built_from' = '{source}')")

    @contextmanager
    def _writing(self, layer: str, table: str, built_from: str) -> Iterator[None]:
        self.mark_built(layer, table, built_from, version="")
        yield
        self.mark_built(layer, table, built_from)

    @contextmanager
    def fixed_plans(self, session: SparkSession) -> Iterator[None]:
        """Queries in the session run as planned at first, so that a checkpoint knows how its rows are dealt."""
        before = session.conf.get(ADAPTIVE)
        session.conf.set(ADAPTIVE, "false")
        try:
            yield
        finally:
            session.conf.set(ADAPTIVE, before)

    @contextmanager
    def replacing_partitions(self, session: SparkSession | None = None) -> Iterator[None]:
        """Overwrites in the session replace only the partitions they write to. Several
        threads that call ``replace_partitions`` at once need this around them all."""
        conf = (session or self.spark).conf
        before = conf.get(DYNAMIC)
        conf.set(DYNAMIC, "dynamic")
        try:
            yield
        finally:
            conf.set(DYNAMIC, before)

    # -- writes ------------------------------------------------------------------
    def replace(self, rows: DataFrame, layer: str, table: str, built_from: str = "",
                partition_by: str | None = None) -> None:
        """Replace all rows of the table; ``rows`` must not read it."""
        self.create(layer, table, rows.schema, partition_by)
        with self._writing(layer, table, built_from):
            rows.select(*self.read(layer, table).columns).write.mode("overwrite").insertInto(self.name(layer, table))

    def replace_partitions(self, rows: DataFrame, layer: str, table: str, built_from: str = "",
                           emptied: Iterable[object] = ()) -> None:
        """Replace the partitions that ``rows`` has rows of, and drop the ``emptied`` ones.

        ``rows`` may read the table: Spark swaps the partitions once all are written.
        """
        name, columns = self.name(layer, table), self.read(layer, table).columns
        with self._writing(layer, table, built_from):
            with self.replacing_partitions(rows.sparkSession):
                rows.select(*columns).write.mode("overwrite").insertInto(name)
            for value in emptied:
                literal = "null" if value is None else f"'{value}'"
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{columns[-1]}` = {literal})")

    def partitions(self, layer: str, table: str) -> set[str | None]:
        """Values of the partition column, from the catalog alone."""
        if not self.exists(layer, table):
            return set()
        values = (unquote(r["partition"].split("=", 1)[1])
                  for r in self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)}").collect())
        return {None if v == NULL_PARTITION else v for v in values}
