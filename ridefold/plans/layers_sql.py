"""Reference SQL (DuckDB) for the persisted-layer jobs: their manifests are
row counts of the silver and gold results stated in ``reference_sql``."""

from __future__ import annotations

from ridefold.plans.reference_sql import (
    DRIVERS_CLEAN_SQL,
    REPORTS_SQL,
    RIDERS_CLEAN_SQL,
    TRIPS_CLEAN_SQL,
    TRIPS_ENRICHED_SQL,
)


def _counts(named: dict[str, str], name_col: str = "Table_Name", layer: str | None = None) -> str:
    lay = f"'{layer}' AS Layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {lay}'{n}' AS {name_col}, count(*) AS Row_Count FROM ({sql})" for n, sql in named.items())


SILVER_TABLE_SQL = {"riders_clean": RIDERS_CLEAN_SQL, "drivers_clean": DRIVERS_CLEAN_SQL,
                    "trips_clean": TRIPS_CLEAN_SQL}
GOLD_TABLE_SQL = {"trips_enriched": TRIPS_ENRICHED_SQL, **REPORTS_SQL}

SILVER_LAYER_SIZES_SQL = _counts(SILVER_TABLE_SQL)
GOLD_LAYER_SIZES_SQL = _counts(GOLD_TABLE_SQL)
REPORT_EXPORT_MANIFEST_SQL = _counts(REPORTS_SQL, name_col="Report_Name")
ALL_LAYER_SIZES_SQL = "\nUNION ALL\n".join([
    "SELECT 'bronze' AS Layer, 'riders_raw' AS Table_Name, count(*) AS Row_Count FROM riders",
    "SELECT 'bronze', 'drivers_raw', count(*) FROM drivers",
    "SELECT 'bronze', 'trips_raw', count(*) FROM trip_versions",
    _counts(SILVER_TABLE_SQL, layer="silver"),
    _counts(GOLD_TABLE_SQL, layer="gold"),
])
BRONZE_LAYER_SIZES_SQL = """
SELECT 'riders_raw' AS Table_Name, count(*) AS Row_Count FROM riders
UNION ALL SELECT 'drivers_raw', count(*) FROM drivers
UNION ALL SELECT 'trips_raw', count(*) FROM trip_versions"""

TRIPS_BY_DATE_SQL = f"""
SELECT CAST(Trip_Start_Time AS DATE) AS Trip_Date, count(*) AS Trip_Count FROM ({TRIPS_CLEAN_SQL})
GROUP BY ALL ORDER BY Trip_Date NULLS FIRST"""
