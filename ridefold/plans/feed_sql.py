"""Reference SQL (DuckDB) for the change-log and dimension audits in ``feed.py``."""

from __future__ import annotations

from ridefold.plans.reference_sql import (
    BATCH_DAY,
    DRIVERS_CLEAN_SQL,
    RIDERS_CLEAN_SQL,
    STANDARDIZED_SQL,
    TRIPS_CLEAN_SQL,
    TRIP_TIE_COLUMNS,
    VERSION_ORDER,
    latest_trips_sql,
    money,
    round2,
)
from ridefold.schemas import CITY_SPELLINGS, PAYMENT_SPELLINGS, STATUS_SPELLINGS

_ALL = ["Trip_ID"] + TRIP_TIE_COLUMNS
_ALL_LIST = ", ".join(_ALL)
_ISO = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"


def _parsed(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_ISO}') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END)"


_STD = f"WITH std AS ({STANDARDIZED_SQL})"
_ASC = ("Last_Updated ASC NULLS FIRST, " + BATCH_DAY + " ASC NULLS FIRST, "
        + ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_TIE_COLUMNS))

VERSION_HISTORY_STATS_SQL = f"""
SELECT Trip_ID, sum(c) AS Version_Rows, count(*) AS Distinct_Versions, count(DISTINCT File_Name) AS File_Count,
  min({BATCH_DAY}) AS First_Batch_Day, max({BATCH_DAY}) AS Last_Batch_Day,
  count(DISTINCT COALESCE(Fare_Amount, 0.0)) > 1 AS Fare_Changed
FROM (SELECT {_ALL_LIST}, count(*) AS c FROM trip_versions GROUP BY ALL)
GROUP BY Trip_ID"""

TRIP_STATUS_TRANSITIONS_SQL = f"""{_STD}
SELECT From_Status, To_Status, count(*) AS Transitions
FROM (SELECT lag(Trip_Status) OVER w AS From_Status, Trip_Status AS To_Status, row_number() OVER w AS rn
      FROM (SELECT DISTINCT * FROM std WHERE Trip_ID IS NOT NULL)
      WINDOW w AS (PARTITION BY Trip_ID ORDER BY {_ASC}))
WHERE rn > 1 AND From_Status IS DISTINCT FROM To_Status
GROUP BY From_Status, To_Status"""

STALE_REPLAYS_SQL = f"""{_STD}, r AS (
  SELECT DISTINCT Trip_ID, File_Name, {BATCH_DAY} AS Batch_Day, Last_Updated FROM std
  WHERE Trip_ID IS NOT NULL AND Last_Updated IS NOT NULL)
SELECT a.Trip_ID, a.File_Name, a.Batch_Day, a.Last_Updated, max(b.Last_Updated) AS Newer_Last_Updated
FROM r a JOIN r b ON a.Trip_ID = b.Trip_ID AND b.Batch_Day < a.Batch_Day
GROUP BY a.Trip_ID, a.File_Name, a.Batch_Day, a.Last_Updated
HAVING max(b.Last_Updated) > a.Last_Updated"""

FARE_CORRECTIONS_SQL = f"""{_STD}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Trip_ID ORDER BY {_ASC}) AS up,
            row_number() OVER (PARTITION BY Trip_ID ORDER BY {_ASC.replace('ASC NULLS FIRST', 'DESC NULLS LAST')}) AS down
  FROM std WHERE Trip_ID IS NOT NULL)
SELECT f.Trip_ID, f.Fare_Amount AS First_Fare, c.Fare_Amount AS Current_Fare,
  {round2("CAST(c.Fare_Amount AS DECIMAL(18,6)) - CAST(f.Fare_Amount AS DECIMAL(18,6))")} AS Fare_Change,
  f.File_Name AS First_File, c.File_Name AS Current_File
FROM ranked f JOIN ranked c ON f.Trip_ID = c.Trip_ID AND f.up = 1 AND c.down = 1
WHERE f.Fare_Amount <> c.Fare_Amount"""

FEED_QUALITY_BY_FILE_SQL = f"""
SELECT File_Name, count(*) AS Rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL_LIST} FROM trip_versions t2
                                                WHERE t2.File_Name = t.File_Name)) AS Exact_Copies,
  count(*) FILTER (WHERE Trip_ID IS NULL) AS Null_Trip_ID,
  count(*) FILTER (WHERE Trip_Start_Time IS NOT NULL AND {_parsed('Trip_Start_Time')} IS NULL) AS Bad_Start_Time,
  count(*) FILTER (WHERE {_parsed('Last_Updated')} IS NULL) AS Bad_Last_Updated,
  count(*) FILTER (WHERE Fare_Amount IS NULL) AS Null_Fare,
  count(*) FILTER (WHERE upper(trim(Trip_Status, ' ')) IS NULL
                   OR upper(trim(Trip_Status, ' ')) NOT IN ('COMPLETED', 'CANCELLED', 'ONGOING', 'REQUESTED')) AS Unknown_Status
FROM trip_versions t GROUP BY File_Name"""

TRIP_FEED_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT {_ALL_LIST},
    CASE WHEN Trip_ID IS NULL THEN 'missing_trip_id'
         WHEN {_parsed('Last_Updated')} IS NULL THEN 'bad_last_updated'
         WHEN {_parsed('Trip_Start_Time')} IS NULL THEN 'bad_start_time' END AS Reason
  FROM trip_versions) WHERE Reason IS NOT NULL"""

LATE_ARRIVAL_MATRIX_SQL = f"""{_STD}
SELECT CAST(Trip_Start_Time AS DATE) AS Trip_Date, {BATCH_DAY} AS Batch_Day, count(*) AS Version_Rows,
  count(DISTINCT Trip_ID) AS Distinct_Trips
FROM std GROUP BY ALL"""

CITY_ALIAS_AUDIT_SQL = """
SELECT Raw_City, COALESCE(CASE Raw_City WHEN 'kolkata' THEN 'Kolkata' WHEN 'HYD' THEN 'Hyderabad'
    WHEN 'BLR' THEN 'Bangalore' WHEN 'delhi' THEN 'Delhi' WHEN 'mumbai' THEN 'Mumbai'
    WHEN 'chennai' THEN 'Chennai' END, Raw_City) AS Standardized,
  Raw_City IN ('kolkata', 'HYD', 'BLR', 'delhi', 'mumbai', 'chennai') AND Raw_City IS NOT NULL AS Mapped,
  count(*) AS Occurrences
FROM (SELECT Pickup_City AS Raw_City FROM trip_versions UNION ALL SELECT Drop_City FROM trip_versions)
GROUP BY Raw_City"""

TRIPS_AS_OF_BATCH_SQL = f"{_STD} {latest_trips_sql(f'(SELECT * FROM std WHERE {BATCH_DAY} <= 14)')}"

TRIPS_UPSERT_UNCONDITIONAL_SQL = f"""{_STD},
tgt AS ({latest_trips_sql(f'(SELECT * FROM std WHERE {BATCH_DAY} <= 14)')}),
src AS ({latest_trips_sql(f'(SELECT * FROM std WHERE {BATCH_DAY} > 14)')})
SELECT * FROM tgt WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.Trip_ID IS NOT DISTINCT FROM tgt.Trip_ID)
UNION ALL SELECT * FROM src"""

TRIP_CHANGES_IN_BATCH_SQL = f"""{_STD},
b AS ({latest_trips_sql(f'(SELECT * FROM std WHERE {BATCH_DAY} <= 14)')}),
a AS ({latest_trips_sql(f'(SELECT * FROM std WHERE {BATCH_DAY} <= 15)')})
SELECT a.Trip_ID, CASE WHEN b.File_Name IS NULL THEN 'insert' ELSE 'update' END AS Change_Type,
  b.Last_Updated AS Old_Last_Updated, a.Last_Updated AS New_Last_Updated,
  b.Trip_Status AS Old_Trip_Status, a.Trip_Status AS New_Trip_Status,
  b.Fare_Amount AS Old_Fare_Amount, a.Fare_Amount AS New_Fare_Amount,
  b.Payment_Method AS Old_Payment_Method, a.Payment_Method AS New_Payment_Method
FROM a LEFT JOIN b ON a.Trip_ID IS NOT DISTINCT FROM b.Trip_ID
WHERE b.File_Name IS NULL OR ({' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _ALL)})"""


def _dupes(table: str, entity: str, key: str) -> str:
    return f"""
SELECT '{entity}' AS Entity, {key} AS Entity_ID, sum(c) AS Raw_Rows, count(*) AS Distinct_Rows,
  count(*) FILTER (WHERE at_latest) >= 2 AS Latest_Tied
FROM (SELECT *, Last_Updated IS NOT DISTINCT FROM max(Last_Updated) OVER (PARTITION BY {key}) AS at_latest
      FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL))
GROUP BY {key} HAVING sum(c) > 1"""


DIMENSION_DUPLICATES_SQL = _dupes("riders", "rider", "Rider_ID") + " UNION ALL " + _dupes("drivers", "driver", "Driver_ID")

_CLEAN = f"{_STD}, tc AS ({latest_trips_sql('std')}), rc AS ({RIDERS_CLEAN_SQL}), dc AS ({DRIVERS_CLEAN_SQL})"

UNKNOWN_DIMENSION_KEYS_SQL = f"""{_CLEAN}
SELECT 'rider' AS Key_Type, Rider_ID AS Key_ID, count(*) AS Trip_Count FROM tc
WHERE Rider_ID IS NULL OR Rider_ID NOT IN (SELECT Rider_ID FROM rc WHERE Rider_ID IS NOT NULL) GROUP BY Rider_ID
UNION ALL
SELECT 'driver', Driver_ID, count(*) FROM tc
WHERE Driver_ID IS NULL OR Driver_ID NOT IN (SELECT Driver_ID FROM dc WHERE Driver_ID IS NOT NULL) GROUP BY Driver_ID"""

RIDERS_WITHOUT_TRIPS_SQL = f"""{_CLEAN}
SELECT Rider_ID, Rider_Name, Is_Active, Signup_Date FROM rc
WHERE NOT EXISTS (SELECT 1 FROM tc WHERE tc.Rider_ID IS NOT DISTINCT FROM rc.Rider_ID)"""

IDLE_DRIVERS_SQL = f"""{_CLEAN}
SELECT Driver_ID, Driver_Name, Is_Available,
  (SELECT count(*) FROM tc WHERE tc.Driver_ID IS NOT DISTINCT FROM dc.Driver_ID) AS Trips_Assigned
FROM dc WHERE NOT EXISTS (SELECT 1 FROM tc WHERE tc.Driver_ID IS NOT DISTINCT FROM dc.Driver_ID
                          AND tc.Trip_Status = 'COMPLETED')"""

# The current trips after every batch day, each from all versions up to it.
REVENUE_RESTATEMENTS_SQL = f"""WITH std AS ({STANDARDIZED_SQL}),
v AS (SELECT *, {BATCH_DAY} AS d FROM std),
days AS (SELECT DISTINCT d AS Batch_Day FROM v),
tc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Batch_Day, Trip_ID ORDER BY {VERSION_ORDER}) AS rn
                      FROM days JOIN v ON d <= Batch_Day) WHERE rn = 1),
r AS (SELECT CAST(Trip_Start_Time AS DATE) AS Trip_Date, Batch_Day,
             coalesce(sum({money('Fare_Amount')}) FILTER (WHERE Trip_Status = 'COMPLETED'), 0) AS s FROM tc GROUP BY ALL),
grid AS (SELECT t.Trip_Date, days.Batch_Day, coalesce(s, 0) AS s FROM (SELECT DISTINCT Trip_Date FROM r) t CROSS JOIN days
         LEFT JOIN r ON r.Trip_Date IS NOT DISTINCT FROM t.Trip_Date AND r.Batch_Day = days.Batch_Day),
steps AS (SELECT *, s - coalesce(lag(s) OVER (PARTITION BY Trip_Date ORDER BY Batch_Day), 0) AS change FROM grid)
SELECT Trip_Date, Batch_Day, {round2('s')} AS Revenue, {round2('change')} AS Revenue_Change FROM steps WHERE change <> 0"""

# Every payout day's trips are worked out anew from all batches up to it.
DRIVER_WEEKLY_PAYOUTS_SQL = f"""WITH std AS ({STANDARDIZED_SQL}),
v AS (SELECT *, {BATCH_DAY} AS d FROM std WHERE Trip_ID IS NOT NULL),
days AS (SELECT CAST(unnest(range(7, (SELECT max({BATCH_DAY}) FROM std) + 7, 7)) AS INTEGER) AS p),
tc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p, Trip_ID ORDER BY {VERSION_ORDER}) AS rn
                      FROM days JOIN v ON d <= p) WHERE rn = 1),
owed AS (SELECT p, Driver_ID, Trip_ID, Fare_Amount AS f FROM tc WHERE Trip_Status = 'COMPLETED' AND Driver_ID IS NOT NULL),
steps AS (SELECT Driver_ID, p, now.f AS f, before.f AS b
          FROM owed now FULL JOIN (SELECT * REPLACE (p + 7 AS p) FROM owed) before USING (p, Driver_ID, Trip_ID)
          WHERE p IN (SELECT p FROM days) AND now.f IS DISTINCT FROM before.f),
sums AS (SELECT Driver_ID, p, coalesce(sum(coalesce({money('f')}, 0)) FILTER (WHERE b IS NULL), 0) AS n,
                coalesce(sum(coalesce({money('f')}, 0) - coalesce({money('b')}, 0)) FILTER (WHERE b IS NOT NULL), 0) AS c
         FROM steps GROUP BY ALL)
SELECT Driver_ID, p AS Payout_Day, {round2('n')} AS New_Fares, {round2('c')} AS Corrections, {round2('n + c')} AS Payout FROM sums"""


def _conformed(c: str, spellings: dict, compared: str) -> str:
    letters = lambda text: f"regexp_replace(strip_accents(lower({text})), '[^\\p{{L}}]', '', 'g')"
    whens = " ".join(f"WHEN {letters(compared)} IN ({', '.join(letters(repr(s)) for s in (name, *others))}) THEN '{name}'"
                     for name, others in spellings.items())
    return f"CASE {whens} ELSE {c} END AS {c}"


TRIPS_CONFORMED_SQL = f"""SELECT * REPLACE (
  {_conformed('Pickup_City', CITY_SPELLINGS, "string_split(Pickup_City, ',')[-1]")},
  {_conformed('Drop_City', CITY_SPELLINGS, "string_split(Drop_City, ',')[-1]")},
  {_conformed('Trip_Status', STATUS_SPELLINGS, 'Trip_Status')},
  {_conformed('Payment_Method', PAYMENT_SPELLINGS, 'Payment_Method')}) FROM ({TRIPS_CLEAN_SQL})"""

FEED_SQL = {
    "driver_weekly_payouts": DRIVER_WEEKLY_PAYOUTS_SQL,
    "trips_conformed": TRIPS_CONFORMED_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "version_history_stats": VERSION_HISTORY_STATS_SQL,
    "trip_status_transitions": TRIP_STATUS_TRANSITIONS_SQL,
    "stale_replays": STALE_REPLAYS_SQL,
    "fare_corrections": FARE_CORRECTIONS_SQL,
    "feed_quality_by_file": FEED_QUALITY_BY_FILE_SQL,
    "trip_feed_validation": TRIP_FEED_VALIDATION_SQL,
    "late_arrival_matrix": LATE_ARRIVAL_MATRIX_SQL,
    "city_alias_audit": CITY_ALIAS_AUDIT_SQL,
    "trips_as_of_batch": TRIPS_AS_OF_BATCH_SQL,
    "trips_upsert_unconditional": TRIPS_UPSERT_UNCONDITIONAL_SQL,
    "trip_changes_in_batch": TRIP_CHANGES_IN_BATCH_SQL,
    "dimension_duplicates": DIMENSION_DUPLICATES_SQL,
    "unknown_dimension_keys": UNKNOWN_DIMENSION_KEYS_SQL,
    "riders_without_trips": RIDERS_WITHOUT_TRIPS_SQL,
    "idle_drivers": IDLE_DRIVERS_SQL,
}
