"""Reference SQL for the silver and gold stages, written for DuckDB.

The same results the DataFrame jobs compute, stated independently in plain SQL
over the raw tables registered as views ``riders``, ``drivers`` and
``trip_versions``. Tests run both and compare. Every figure is computed
exactly: money as decimals, means and percentages with integer half-up
rounding, because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from ridefold.schemas import CITY_ALIASES, FALSE_WORDS, TRUE_WORDS

_ISO = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_ISO}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


def standard_city(c: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CITY_ALIASES.items())
    return f"COALESCE(CASE {c} {whens} END, {c})"


def _initcap(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def _flag(c: str) -> str:
    w = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    t = ", ".join(f"'{x}'" for x in TRUE_WORDS)
    f = ", ".join(f"'{x}'" for x in FALSE_WORDS)
    return f"CASE WHEN {w} IN ({t}) THEN true WHEN {w} IN ({f}) THEN false END"


def money(c: str) -> str:
    """Exact decimal of a double column."""
    return f"TRY_CAST({c} AS DECIMAL(18,6))"


def round2(c: str) -> str:
    """Half-up rounding of a decimal expression to 2 places, as double."""
    return f"CAST(round(CAST({c} AS DECIMAL(38,6)), 2) AS DOUBLE)"


def ratio_half_up(num: str, den: str, scale_factor: int = 1) -> str:
    """round(num / den * scale_factor, 2) half up, exact, for integer-valued
    ``num`` and ``den`` (HUGEINT arithmetic); NULL when den is NULL or 0."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    k = 100 * scale_factor
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END")


def pct(num: str, den: str) -> str:
    """round(num / den * 100, 2) half up for integer counts."""
    return ratio_half_up(num, den, 100)


def pct_money(num: str, den: str) -> str:
    """round(num / den * 100, 2) for decimal money with up to 6 places."""
    return ratio_half_up(f"({num}) * 1000000", f"({den}) * 1000000", 100)


def mean2(sum_expr: str, n_expr: str) -> str:
    """round(sum / n, 2) half up for an exact decimal sum with 6 places."""
    return ratio_half_up(f"({sum_expr}) * 1000000", f"({n_expr}) * 1000000")


TRIP_TIE_COLUMNS = ["Rider_ID", "Driver_ID", "Pickup_City", "Drop_City", "Trip_Start_Time",
                    "Trip_End_Time", "Distance_KM", "Fare_Amount", "Trip_Status",
                    "Payment_Method", "Last_Updated", "File_Name"]

STANDARDIZED_SQL = f"""
SELECT Trip_ID, Rider_ID, Driver_ID,
  {standard_city('Pickup_City')} AS Pickup_City,
  {standard_city('Drop_City')} AS Drop_City,
  {_ts('Trip_Start_Time')} AS Trip_Start_Time,
  {_ts('Trip_End_Time')} AS Trip_End_Time,
  COALESCE(Distance_KM, 0.0) AS Distance_KM,
  COALESCE(Fare_Amount, 0.0) AS Fare_Amount,
  upper(trim(Trip_Status, ' ')) AS Trip_Status,
  {_initcap("trim(Payment_Method, ' ')")} AS Payment_Method,
  {_ts('Last_Updated')} AS Last_Updated,
  File_Name
FROM trip_versions
"""

BATCH_DAY = r"TRY_CAST(regexp_extract(File_Name, '^trips_day_(\d+)_[^/]*\.csv$', 1) AS INTEGER)"

VERSION_ORDER = ("Last_Updated DESC NULLS LAST, " + BATCH_DAY + " DESC NULLS LAST, "
                  + ", ".join(f"{c} DESC NULLS LAST" for c in TRIP_TIE_COLUMNS))


def latest_trips_sql(source: str) -> str:
    """Newest version per Trip_ID of the standardized rows in ``source``."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Trip_ID ORDER BY {VERSION_ORDER}) AS rn
  FROM {source}) WHERE rn = 1
"""


def _dimension_sql(table: str, key: str, cols: list[str], rating: str, flag: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["Last_Updated"] + [c for c in cols if c != "Last_Updated"])
    sel = ", ".join(
        f"COALESCE({c}, 0.0) AS {c}" if c == rating else
        f"{_flag(c)} AS {c}" if c == flag else c
        for c in [key] + cols)
    return f"""
SELECT {sel} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM {table}) WHERE rn = 1
"""


RIDERS_CLEAN_SQL = _dimension_sql(
    "riders", "Rider_ID", ["Rider_Name", "City", "Rating", "Is_Active", "Signup_Date", "Last_Updated"],
    "Rating", "Is_Active")

DRIVERS_CLEAN_SQL = _dimension_sql(
    "drivers", "Driver_ID",
    ["Driver_Name", "City", "Driver_Rating", "Is_Available", "Joining_Date", "Last_Updated"],
    "Driver_Rating", "Is_Available")

TRIPS_CLEAN_SQL = f"WITH std AS ({STANDARDIZED_SQL}) {latest_trips_sql('std')}"

ENRICHED_SQL = f"""
SELECT t.Trip_ID, t.Rider_ID, t.Driver_ID, t.Pickup_City, t.Drop_City, t.Trip_Start_Time,
  t.Trip_End_Time, t.Distance_KM, t.Fare_Amount, t.Trip_Status, t.Payment_Method,
  t.Last_Updated, t.File_Name,
  r.Rider_Name, r.City AS Rider_City, r.Rating AS Rider_Rating, r.Is_Active AS Rider_Is_Active,
  r.Signup_Date AS Rider_Signup_Date, r.Last_Updated AS Rider_Last_Updated,
  d.Driver_Name, d.City AS Driver_City, d.Driver_Rating, d.Is_Available AS Driver_Is_Available,
  d.Joining_Date AS Driver_Joining_Date, d.Last_Updated AS Driver_Last_Updated,
  CAST(t.Trip_Start_Time AS DATE) AS Trip_Date
FROM tc t
LEFT JOIN rc r ON t.Rider_ID = r.Rider_ID
LEFT JOIN dc d ON t.Driver_ID = d.Driver_ID
"""

# Common prefix: standardized versions, current trips, clean dimensions, wide table.
WIDE_CTES = f"""WITH std AS ({STANDARDIZED_SQL}),
tc AS ({latest_trips_sql('std')}),
rc AS ({RIDERS_CLEAN_SQL}),
dc AS ({DRIVERS_CLEAN_SQL}),
wide AS ({ENRICHED_SQL})"""


def over_wide(select: str, extra_ctes: str = "") -> str:
    """A statement over the ``wide`` CTE (plus optional further CTEs)."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"{WIDE_CTES}{extra}\n{select}"


TRIPS_STANDARDIZED_SQL = STANDARDIZED_SQL
TRIPS_ENRICHED_SQL = over_wide("SELECT * FROM wide")

_FARE_SUM = f"sum({money('Fare_Amount')})"
_N = "count(Trip_ID)"
_CANCELLED = "count(*) FILTER (WHERE Trip_Status = 'CANCELLED')"

DAILY_REVENUE_SQL = over_wide(f"""
SELECT Trip_Date, {round2(_FARE_SUM)} AS Total_Revenue
FROM wide WHERE Trip_Status = 'COMPLETED' GROUP BY Trip_Date ORDER BY Trip_Date NULLS FIRST""")

STATUS_DISTRIBUTION_SQL = over_wide(f"""
SELECT Trip_Status, {_N} AS Trip_Count FROM wide GROUP BY Trip_Status""")

DRIVER_PERFORMANCE_SQL = over_wide(f"""
SELECT Driver_ID, Driver_Name, {_N} AS Total_Trips, {round2(_FARE_SUM)} AS Total_Earnings
FROM wide GROUP BY Driver_ID, Driver_Name ORDER BY Total_Earnings DESC""")

CITY_DEMAND_SQL = over_wide(f"""
SELECT Pickup_City, {_N} AS Trip_Count FROM wide GROUP BY Pickup_City ORDER BY Trip_Count DESC""")

TRIP_INSIGHTS_SQL = over_wide(f"""
SELECT {mean2(f"sum({money('Distance_KM')})", f"count({money('Distance_KM')})")} AS Avg_Distance_KM,
       {mean2(_FARE_SUM, f"count({money('Fare_Amount')})")} AS Avg_Fare
FROM wide""")

_DAILY_REV = (f"daily AS (SELECT Trip_Date, {round2(_FARE_SUM)} AS Revenue FROM wide "
              f"WHERE Trip_Status = 'COMPLETED' GROUP BY Trip_Date)")

DOD_REVENUE_SQL = over_wide(f"""
SELECT Trip_Date, Revenue, Prev_Revenue,
  CAST(round(CAST(Revenue AS DECIMAL(20,2)) - CAST(Prev_Revenue AS DECIMAL(20,2)), 2) AS DOUBLE) AS Revenue_Diff,
  {ratio_half_up("round((CAST(Revenue AS DECIMAL(20,2)) - CAST(Prev_Revenue AS DECIMAL(20,2))) * 100)",
                 "round(CAST(Prev_Revenue AS DECIMAL(20,2)) * 100)", 100)} AS Revenue_Change_Pct
FROM (SELECT Trip_Date, Revenue, lag(Revenue) OVER (ORDER BY Trip_Date NULLS FIRST) AS Prev_Revenue FROM daily)
ORDER BY Trip_Date NULLS FIRST""", _DAILY_REV)

TRIP_GROWTH_SQL = over_wide(f"""
SELECT Trip_Date, Trip_Count, Prev_Count, {pct('Trip_Count - Prev_Count', 'Prev_Count')} AS Growth_Pct
FROM (SELECT Trip_Date, Trip_Count, lag(Trip_Count) OVER (ORDER BY Trip_Date NULLS FIRST) AS Prev_Count
      FROM (SELECT Trip_Date, {_N} AS Trip_Count FROM wide GROUP BY Trip_Date))
ORDER BY Trip_Date NULLS FIRST""")

CANCELLATION_RATE_SQL = over_wide(f"""
SELECT Trip_Date, Total_Trips, Cancelled_Trips, {pct('Cancelled_Trips', 'Total_Trips')} AS Cancellation_Rate_Pct
FROM (SELECT Trip_Date, {_N} AS Total_Trips, {_CANCELLED} AS Cancelled_Trips FROM wide GROUP BY Trip_Date)
ORDER BY Trip_Date NULLS FIRST""")

LATE_DATA_SQL = over_wide("""
SELECT Trip_ID, Trip_Date, Last_Updated, Trip_Status, Fare_Amount,
  CAST(date_diff('day', Trip_Date, CAST(Last_Updated AS DATE)) AS INTEGER) AS Days_Late
FROM wide WHERE CAST(Last_Updated AS DATE) > Trip_Date ORDER BY Days_Late DESC""")

PAYMENT_DISTRIBUTION_SQL = over_wide(f"""
SELECT Payment_Method, Trip_Count, Total_Revenue, {pct('Trip_Count', 'N')} AS Pct_Share
FROM (SELECT Payment_Method, {_N} AS Trip_Count, {round2(_FARE_SUM)} AS Total_Revenue,
             sum(count(*)) OVER () AS N
      FROM wide GROUP BY Payment_Method)
ORDER BY Trip_Count DESC""")

DAILY_PAYMENT_TREND_SQL = over_wide(f"""
SELECT Trip_Date, Payment_Method, {_N} AS Trip_Count, {round2(_FARE_SUM)} AS Daily_Revenue
FROM wide GROUP BY Trip_Date, Payment_Method ORDER BY Trip_Date NULLS FIRST, Payment_Method NULLS FIRST""")

_RIDER_METHODS = f"""rm AS (
  SELECT Rider_ID, Rider_Name, Payment_Method, {_N} AS cnt,
         CAST(row_number() OVER (PARTITION BY Rider_ID ORDER BY {_N} DESC, Payment_Method ASC NULLS LAST) AS INTEGER) AS rnk
  FROM wide GROUP BY Rider_ID, Rider_Name, Payment_Method)"""

RIDER_PAYMENT_PREFERENCE_SQL = over_wide("""
SELECT Rider_ID, Rider_Name, Payment_Method, cnt AS Trip_Count FROM rm WHERE rnk = 1
ORDER BY Rider_ID NULLS FIRST""", _RIDER_METHODS)

REPEAT_PAYMENT_BEHAVIOR_SQL = over_wide("""
SELECT Rider_ID, Rider_Name, Payment_Method, cnt AS Usage_Count, rnk AS Payment_Rank FROM rm
ORDER BY Rider_ID NULLS FIRST, Payment_Rank""", _RIDER_METHODS)

DRIVER_EARNINGS_BY_PAYMENT_SQL = over_wide(f"""
SELECT Driver_ID, Driver_Name, Payment_Method, {round2(_FARE_SUM)} AS Total_Earnings
FROM wide GROUP BY Driver_ID, Driver_Name, Payment_Method
ORDER BY Driver_ID NULLS FIRST, Payment_Method NULLS FIRST""")

CITY_PAYMENT_PREFERENCE_SQL = over_wide(f"""
SELECT Pickup_City, Payment_Method, {_N} AS Trip_Count FROM wide GROUP BY Pickup_City, Payment_Method
ORDER BY Pickup_City NULLS FIRST, Trip_Count DESC""")

CANCELLATION_BY_PAYMENT_SQL = over_wide(f"""
SELECT Payment_Method, Total_Trips, Cancelled_Trips, {pct('Cancelled_Trips', 'Total_Trips')} AS Cancellation_Rate_Pct
FROM (SELECT Payment_Method, {_N} AS Total_Trips, {_CANCELLED} AS Cancelled_Trips FROM wide GROUP BY Payment_Method)
ORDER BY Cancellation_Rate_Pct DESC""")

AVG_FARE_BY_PAYMENT_SQL = over_wide(f"""
SELECT Payment_Method, {mean2(_FARE_SUM, f"count({money('Fare_Amount')})")} AS Avg_Fare
FROM wide GROUP BY Payment_Method ORDER BY Avg_Fare DESC""")

PEAK_HOUR_PAYMENT_SQL = over_wide(f"""
SELECT CAST(hour(Trip_Start_Time) AS INTEGER) AS Hour_Of_Day, Payment_Method, {_N} AS Trip_Count
FROM wide GROUP BY Hour_Of_Day, Payment_Method ORDER BY Hour_Of_Day NULLS FIRST, Trip_Count DESC""")

REPORTS_SQL = {
    "report1_daily_revenue": DAILY_REVENUE_SQL,
    "report2_status_distribution": STATUS_DISTRIBUTION_SQL,
    "report3_driver_performance": DRIVER_PERFORMANCE_SQL,
    "report4_city_demand": CITY_DEMAND_SQL,
    "report5_trip_insights": TRIP_INSIGHTS_SQL,
    "report6_dod_revenue": DOD_REVENUE_SQL,
    "report7_trip_growth": TRIP_GROWTH_SQL,
    "report8_cancellation_rate": CANCELLATION_RATE_SQL,
    "report9_late_data": LATE_DATA_SQL,
    "report10_payment_distribution": PAYMENT_DISTRIBUTION_SQL,
    "report11_daily_payment_trend": DAILY_PAYMENT_TREND_SQL,
    "report12_rider_payment_preference": RIDER_PAYMENT_PREFERENCE_SQL,
    "report13_driver_earnings_by_payment": DRIVER_EARNINGS_BY_PAYMENT_SQL,
    "report14_city_payment_preference": CITY_PAYMENT_PREFERENCE_SQL,
    "report15_cancellation_by_payment": CANCELLATION_BY_PAYMENT_SQL,
    "report16_avg_fare_by_payment": AVG_FARE_BY_PAYMENT_SQL,
    "report17_repeat_payment_behavior": REPEAT_PAYMENT_BEHAVIOR_SQL,
    "report18_peak_hour_payment": PEAK_HOUR_PAYMENT_SQL,
}
