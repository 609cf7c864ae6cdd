"""Reference SQL (DuckDB) for the wide-table analytics in ``analytics.py``.

Built on the same ``wide`` CTE chain as the report SQL; approximate queries
have no entry because their results are fixed only up to an error bound.
"""

from __future__ import annotations

from ridefold.plans.reference_sql import RIDERS_CLEAN_SQL, mean2, money, over_wide, pct, pct_money, ratio_half_up, round2, standard_city

_FARE = money("Fare_Amount")
_DONE = "Trip_Status = 'COMPLETED'"
_CANC = "Trip_Status = 'CANCELLED'"
_HOUR = "CAST(hour(Trip_Start_Time) AS INTEGER)"
_WEEK = "CAST(date_trunc('week', Trip_Date) AS DATE)"

PAYMENT_REVENUE_SHARE_SQL = over_wide(f"""
SELECT Payment_Method, {round2('s')} AS Total_Revenue, {pct_money('s', 'sum(s) OVER ()')} AS Revenue_Share_Pct
FROM (SELECT Payment_Method, sum({_FARE}) AS s FROM wide GROUP BY Payment_Method)""")

CITY_TOP_PAYMENT_METHOD_SQL = over_wide(f"""
SELECT Pickup_City, Payment_Method, Trip_Count, City_Trips, {pct('Trip_Count', 'City_Trips')} AS Share_Pct
FROM (SELECT *, sum(Trip_Count) OVER (PARTITION BY Pickup_City) AS City_Trips,
             row_number() OVER (PARTITION BY Pickup_City ORDER BY Trip_Count DESC, Payment_Method ASC NULLS LAST) AS rn
      FROM (SELECT Pickup_City, Payment_Method, count(Trip_ID) AS Trip_Count FROM wide
            GROUP BY Pickup_City, Payment_Method))
WHERE rn = 1""")

RIDER_PAYMENT_LOYALTY_SQL = over_wide(f"""
SELECT Rider_ID, Trips, Methods_Used, Payment_Method AS Top_Method, {pct('n', 'Trips')} AS Top_Share_Pct,
  CASE WHEN Methods_Used = 0 THEN 'none' WHEN Methods_Used = 1 THEN 'sticks' ELSE 'switches' END AS Behaviour
FROM (SELECT *, sum(n) OVER (PARTITION BY Rider_ID) AS Trips,
             count(Payment_Method) OVER (PARTITION BY Rider_ID) AS Methods_Used,
             row_number() OVER (PARTITION BY Rider_ID ORDER BY n DESC, Payment_Method ASC NULLS LAST) AS rn
      FROM (SELECT Rider_ID, Payment_Method, count(*) AS n FROM wide WHERE Trip_ID IS NOT NULL
            GROUP BY Rider_ID, Payment_Method))
WHERE rn = 1""")

PEAK_HOUR_BY_PAYMENT_SQL = over_wide(f"""
SELECT Payment_Method, h AS Peak_Hour, c AS Peak_Trips, Method_Trips
FROM (SELECT *, sum(c) OVER (PARTITION BY Payment_Method) AS Method_Trips,
             row_number() OVER (PARTITION BY Payment_Method ORDER BY c DESC, h ASC) AS rn
      FROM (SELECT Payment_Method, {_HOUR} AS h, count(Trip_ID) AS c FROM wide
            WHERE Trip_Start_Time IS NOT NULL GROUP BY Payment_Method, h))
WHERE rn = 1""")

CITY_PAIR_FLOWS_SQL = over_wide(f"""
SELECT Pickup_City, Drop_City, count(Trip_ID) AS Trips,
  count(*) FILTER (WHERE {_DONE} AND Trip_ID IS NOT NULL) AS Completed_Trips,
  {round2(f"COALESCE(sum({_FARE}) FILTER (WHERE {_DONE} AND Trip_ID IS NOT NULL), 0)")} AS Completed_Revenue,
  {mean2(f"sum({money('Distance_KM')})", f"count({money('Distance_KM')})")} AS Avg_Distance_KM
FROM wide GROUP BY Pickup_City, Drop_City""")

_US = "(epoch_us(Trip_End_Time) - epoch_us(Trip_Start_Time))"
TRIP_DURATION_STATS_SQL = over_wide(f"""
SELECT Pickup_City, count(*) FILTER (WHERE us >= 0) AS Timed_Trips,
  {ratio_half_up("sum(us) FILTER (WHERE us >= 0)", "count(*) FILTER (WHERE us >= 0) * 60000000")} AS Avg_Minutes,
  {ratio_half_up("max(us) FILTER (WHERE us >= 0)", "60000000")} AS Max_Minutes,
  count(*) FILTER (WHERE us < 0) AS Negative_Durations
FROM (SELECT Pickup_City, {_US} AS us FROM wide
      WHERE {_DONE} AND Trip_Start_Time IS NOT NULL AND Trip_End_Time IS NOT NULL)
GROUP BY Pickup_City""")

DRIVER_DAILY_ACTIVITY_SQL = over_wide(f"""
SELECT Driver_ID, Trip_Date, Driver_Name, count(*) AS Trips,
  count(*) FILTER (WHERE {_DONE}) AS Completed_Trips, count(*) FILTER (WHERE {_CANC}) AS Cancelled_Trips,
  {round2(f"COALESCE(sum({_FARE}) FILTER (WHERE {_DONE}), 0)")} AS Earnings
FROM wide WHERE Driver_ID IS NOT NULL AND Trip_ID IS NOT NULL GROUP BY Driver_ID, Trip_Date, Driver_Name""")

RIDER_ACTIVITY_SUMMARY_SQL = over_wide(f"""
SELECT Rider_ID, Rider_Name, count(*) AS Trips,
  count(*) FILTER (WHERE {_DONE}) AS Completed_Trips, count(*) FILTER (WHERE {_CANC}) AS Cancelled_Trips,
  {round2(f"COALESCE(sum({_FARE}) FILTER (WHERE {_DONE}), 0)")} AS Completed_Spend,
  min(Trip_Date) AS First_Trip_Date, max(Trip_Date) AS Last_Trip_Date,
  count(DISTINCT Pickup_City) AS Pickup_Cities
FROM wide WHERE Rider_ID IS NOT NULL AND Trip_ID IS NOT NULL GROUP BY Rider_ID, Rider_Name""")

HOURLY_CITY_DEMAND_SQL = over_wide(f"""
SELECT Trip_Date, {_HOUR} AS Hour_Of_Day, Pickup_City, count(*) AS Trips,
  count(*) FILTER (WHERE {_DONE}) AS Completed_Trips
FROM wide WHERE Trip_ID IS NOT NULL AND Trip_Start_Time IS NOT NULL
GROUP BY Trip_Date, Hour_Of_Day, Pickup_City""")

WEEKLY_REVENUE_SQL = over_wide(f"""
SELECT {_WEEK} AS Week_Start, count(*) AS Completed_Trips, {round2(f"sum({_FARE})")} AS Revenue,
  {mean2(f"sum({_FARE})", f"count({_FARE})")} AS Avg_Fare, count(DISTINCT Rider_ID) AS Distinct_Riders
FROM wide WHERE {_DONE} AND Trip_ID IS NOT NULL AND Trip_Date IS NOT NULL GROUP BY Week_Start""")

ROLLING_7DAY_REVENUE_SQL = over_wide(f"""
SELECT Trip_Date, {round2('rev')} AS Revenue,
  {round2("sum(rev) OVER (ORDER BY Trip_Date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)")} AS Revenue_7d
FROM (SELECT CAST(d AS DATE) AS Trip_Date, COALESCE(s, 0) AS rev
      FROM (SELECT unnest(generate_series(min(Trip_Date), max(Trip_Date), INTERVAL 1 DAY)) AS d FROM daily)
      LEFT JOIN daily ON CAST(d AS DATE) = daily.Trip_Date)
ORDER BY Trip_Date""", f"daily AS (SELECT Trip_Date, sum({_FARE}) AS s FROM wide WHERE {_DONE} AND Trip_Date IS NOT NULL GROUP BY Trip_Date)")

CANCELLATION_BY_CITY_HOUR_SQL = over_wide(f"""
SELECT Pickup_City, Hour_Of_Day, Total_Trips, Cancelled_Trips, {pct('Cancelled_Trips', 'Total_Trips')} AS Cancellation_Rate_Pct
FROM (SELECT Pickup_City, {_HOUR} AS Hour_Of_Day, count(*) AS Total_Trips,
             count(*) FILTER (WHERE {_CANC}) AS Cancelled_Trips
      FROM wide WHERE Trip_ID IS NOT NULL AND Trip_Start_Time IS NOT NULL GROUP BY Pickup_City, Hour_Of_Day)""")

FARE_PER_KM_BY_CITY_SQL = over_wide(f"""
SELECT Pickup_City, count(*) AS Trips, {round2(f"sum({money('Distance_KM')})")} AS Total_KM,
  {ratio_half_up(f"sum({_FARE}) * 1000000", f"sum({money('Distance_KM')}) * 1000000")} AS Fare_Per_KM
FROM wide WHERE {_DONE} AND Distance_KM > 0 GROUP BY Pickup_City""")

TOP_DRIVERS_BY_CITY_SQL = over_wide(f"""
SELECT Pickup_City, Driver_Rank, Driver_ID, Driver_Name, Completed_Trips, {round2('e')} AS Earnings
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY Pickup_City ORDER BY e DESC, Driver_ID ASC) AS INTEGER) AS Driver_Rank
      FROM (SELECT Pickup_City, Driver_ID, Driver_Name, count(*) AS Completed_Trips, sum({_FARE}) AS e
            FROM wide WHERE {_DONE} AND Trip_ID IS NOT NULL AND Driver_ID IS NOT NULL
            GROUP BY Pickup_City, Driver_ID, Driver_Name))
WHERE Driver_Rank <= 10""")

DAILY_KPI_SUMMARY_SQL = over_wide(f"""
SELECT Trip_Date, count(*) AS Trips, count(*) FILTER (WHERE {_DONE}) AS Completed_Trips,
  count(*) FILTER (WHERE {_CANC}) AS Cancelled_Trips,
  {round2(f"COALESCE(sum({_FARE}) FILTER (WHERE {_DONE}), 0)")} AS Revenue,
  {mean2(f"sum({_FARE}) FILTER (WHERE {_DONE})", f"count({_FARE}) FILTER (WHERE {_DONE})")} AS Avg_Completed_Fare,
  count(DISTINCT Rider_ID) AS Active_Riders, count(DISTINCT Driver_ID) AS Active_Drivers
FROM wide WHERE Trip_ID IS NOT NULL GROUP BY Trip_Date""")

WEEKLY_RIDER_RETENTION_SQL = over_wide("""
SELECT Cohort_Week, Activity_Week, CAST(date_diff('day', Cohort_Week, Activity_Week) // 7 AS INTEGER) AS Weeks_Since,
  count(*) AS Active_Riders, any_value(Cohort_Size) AS Cohort_Size
FROM (SELECT a.Rider_ID, a.Activity_Week, c.Cohort_Week, c.Cohort_Size FROM act a
      JOIN (SELECT Rider_ID, min(Activity_Week) AS Cohort_Week,
                   count(*) OVER (PARTITION BY min(Activity_Week)) AS Cohort_Size
            FROM act GROUP BY Rider_ID) c ON a.Rider_ID = c.Rider_ID)
GROUP BY Cohort_Week, Activity_Week""",
                                       f"act AS (SELECT DISTINCT Rider_ID, {_WEEK} AS Activity_Week FROM wide "
                                       f"WHERE {_DONE} AND Trip_ID IS NOT NULL AND Rider_ID IS NOT NULL AND Trip_Date IS NOT NULL)")

DRIVER_UTILIZATION_BY_HOUR_SQL = over_wide(f"""
SELECT Trip_Date, Hour_Of_Day, Trips, Active_Drivers, {ratio_half_up('Trips', 'Active_Drivers')} AS Trips_Per_Driver
FROM (SELECT Trip_Date, {_HOUR} AS Hour_Of_Day, count(*) AS Trips, count(DISTINCT Driver_ID) AS Active_Drivers
      FROM wide WHERE Trip_ID IS NOT NULL AND Driver_ID IS NOT NULL AND Trip_Start_Time IS NOT NULL
      GROUP BY Trip_Date, Hour_Of_Day)""")

CANCELLATION_BY_DRIVER_RATING_SQL = over_wide(f"""
SELECT Rating_Band, Total_Trips, Cancelled_Trips, {pct('Cancelled_Trips', 'Total_Trips')} AS Cancellation_Rate_Pct
FROM (SELECT CAST(floor(Driver_Rating) AS INTEGER) AS Rating_Band, count(*) AS Total_Trips,
             count(*) FILTER (WHERE {_CANC}) AS Cancelled_Trips
      FROM wide WHERE Trip_ID IS NOT NULL GROUP BY Rating_Band)""")

DRIVER_TRIP_OVERLAPS_SQL = over_wide("""
SELECT a.Trip_ID, a.Driver_ID, a.Trip_Start_Time, a.Trip_End_Time, count(*) AS Overlapping_Trips
FROM ok a JOIN ok b ON a.Driver_ID = b.Driver_ID AND a.Trip_ID <> b.Trip_ID
  AND a.Trip_Start_Time < b.Trip_End_Time AND b.Trip_Start_Time < a.Trip_End_Time
GROUP BY ALL""", f"""ok AS (SELECT * FROM wide WHERE {_DONE} AND Trip_ID IS NOT NULL AND Driver_ID IS NOT NULL
  AND Trip_End_Time > Trip_Start_Time)""")

RIDER_VALUE_SEGMENTS_SQL = over_wide(f"""
SELECT Rider_ID, Rider_Name, n AS Completed_Trips, {round2('s')} AS Completed_Spend,
  CAST(1 + 4 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER) AS Frequency_Band,
  CAST(1 + 4 * (rank() OVER (ORDER BY s) - 1) // count(*) OVER () AS INTEGER) AS Spend_Band
FROM (SELECT r.Rider_ID, r.Rider_Name, count(t.Trip_ID) AS n, COALESCE(sum({_FARE}), 0) AS s
      FROM rc r LEFT JOIN tc t ON r.Rider_ID = t.Rider_ID AND t.Trip_ID IS NOT NULL AND {_DONE}
        AND CAST(Trip_Start_Time AS DATE) BETWEEN DATE '2026-06-13' AND DATE '2026-07-10'
      WHERE r.Rider_ID IS NOT NULL GROUP BY r.Rider_ID, r.Rider_Name)""")

PAYMENT_SWITCH_AFTER_CANCELLATION_SQL = over_wide(f"""
SELECT Payment_Method, count(*) AS Followed_Cancellations, count(*) FILTER (WHERE following <> Payment_Method) AS Switched,
  {pct("count(*) FILTER (WHERE following <> Payment_Method)", "count(*)")} AS Switch_Rate_Pct
FROM (SELECT Payment_Method, Trip_Status,
             lead(Payment_Method) OVER (PARTITION BY Rider_ID ORDER BY Trip_Start_Time, Trip_ID) AS following
      FROM tc WHERE Trip_ID IS NOT NULL AND Rider_ID IS NOT NULL AND Trip_Start_Time IS NOT NULL)
WHERE {_CANC} AND Payment_Method IS NOT NULL AND following IS NOT NULL GROUP BY Payment_Method""")

DRIVER_CANCELLATION_OUTLIERS_SQL = over_wide(f"""
SELECT Driver_ID, Driver_Name, City, n AS Trips, c AS Cancelled_Trips, {pct('c', 'n')} AS Cancellation_Rate_Pct,
  {pct('city_c', 'city_n')} AS City_Rate_Pct
FROM (SELECT *, sum(n) OVER (PARTITION BY City) AS city_n, sum(c) OVER (PARTITION BY City) AS city_c
      FROM (SELECT Driver_ID, Driver_Name, {standard_city('Driver_City')} AS City, count(*) AS n,
                   count(*) FILTER (WHERE {_CANC}) AS c
            FROM wide WHERE Trip_ID IS NOT NULL AND Driver_City IS NOT NULL GROUP BY ALL))
WHERE c > 0 AND 2 * c * city_n >= 3 * city_c * n""")

DRIVER_SHIFTS_SQL = over_wide(f"""
SELECT Driver_ID, min(s) AS Shift_Start, max(e) AS Shift_End, count(*) AS Trips,
  {ratio_half_up("sum(greatest(epoch_us(e) - epoch_us(greatest(s, busy)), 0))", "60000000")} AS Driving_Minutes
FROM (SELECT *, count(*) FILTER (WHERE busy IS NULL OR s >= busy + INTERVAL 8 HOUR)
               OVER (PARTITION BY Driver_ID ORDER BY s, Trip_ID) AS shift
      FROM (SELECT Driver_ID, Trip_ID, Trip_Start_Time AS s, Trip_End_Time AS e, max(Trip_End_Time) OVER (
              PARTITION BY Driver_ID ORDER BY Trip_Start_Time, Trip_ID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy
            FROM tc WHERE {_DONE} AND Trip_ID IS NOT NULL AND Driver_ID IS NOT NULL AND Trip_End_Time > Trip_Start_Time))
GROUP BY Driver_ID, shift""")

FARE_ENTRY_ERRORS_SQL = over_wide(f"""
SELECT Trip_ID, CAST(Trip_Start_Time AS DATE) AS Trip_Date, Driver_ID, Distance_KM, Fare_Amount, {round2('m')} AS Typical_Fare
FROM (SELECT *, (quantile_disc(f, 0.5) OVER km - quantile_disc(-f, 0.5) OVER km) / 2 AS m
      FROM (SELECT *, {_FARE} AS f FROM tc WHERE {_DONE} AND Trip_ID IS NOT NULL AND isfinite(Distance_KM)
              AND Distance_KM > 0 AND isfinite(Fare_Amount) AND Fare_Amount <> 0)
      WINDOW km AS (PARTITION BY floor(Distance_KM)))
WHERE f > 5 * m OR 5 * f < m""")

RIDER_PROFILE_HISTORY_SQL = f"""
WITH versions AS ({RIDERS_CLEAN_SQL.replace("PARTITION BY Rider_ID", "PARTITION BY Rider_ID, Last_Updated")}),
compared AS (SELECT *, lag(p) OVER (PARTITION BY Rider_ID ORDER BY Last_Updated NULLS FIRST) AS before
             FROM (SELECT *, row(Rider_Name, City, Rating, Is_Active, Signup_Date) AS p FROM versions WHERE Rider_ID IS NOT NULL))
SELECT Rider_ID, Rider_Name, City, Rating, Is_Active, Signup_Date, Last_Updated AS Valid_From,
  lead(Last_Updated) OVER w AS Valid_To, row_number() OVER w = count(*) OVER (PARTITION BY Rider_ID) AS Is_Current
FROM compared WHERE before IS DISTINCT FROM p WINDOW w AS (PARTITION BY Rider_ID ORDER BY Last_Updated NULLS FIRST)"""

ANALYTICS_SQL = {
    "driver_shifts": DRIVER_SHIFTS_SQL,
    "fare_entry_errors": FARE_ENTRY_ERRORS_SQL,
    "rider_profile_history": RIDER_PROFILE_HISTORY_SQL,
    "rider_value_segments": RIDER_VALUE_SEGMENTS_SQL,
    "payment_switch_after_cancellation": PAYMENT_SWITCH_AFTER_CANCELLATION_SQL,
    "driver_cancellation_outliers": DRIVER_CANCELLATION_OUTLIERS_SQL,
    "driver_trip_overlaps": DRIVER_TRIP_OVERLAPS_SQL,
    "payment_revenue_share": PAYMENT_REVENUE_SHARE_SQL,
    "city_top_payment_method": CITY_TOP_PAYMENT_METHOD_SQL,
    "rider_payment_loyalty": RIDER_PAYMENT_LOYALTY_SQL,
    "peak_hour_by_payment": PEAK_HOUR_BY_PAYMENT_SQL,
    "city_pair_flows": CITY_PAIR_FLOWS_SQL,
    "trip_duration_stats": TRIP_DURATION_STATS_SQL,
    "driver_daily_activity": DRIVER_DAILY_ACTIVITY_SQL,
    "rider_activity_summary": RIDER_ACTIVITY_SUMMARY_SQL,
    "hourly_city_demand": HOURLY_CITY_DEMAND_SQL,
    "weekly_revenue": WEEKLY_REVENUE_SQL,
    "rolling_7day_revenue": ROLLING_7DAY_REVENUE_SQL,
    "cancellation_by_city_hour": CANCELLATION_BY_CITY_HOUR_SQL,
    "fare_per_km_by_city": FARE_PER_KM_BY_CITY_SQL,
    "top_drivers_by_city": TOP_DRIVERS_BY_CITY_SQL,
    "daily_kpi_summary": DAILY_KPI_SUMMARY_SQL,
    "weekly_rider_retention": WEEKLY_RIDER_RETENTION_SQL,
    "driver_utilization_by_hour": DRIVER_UTILIZATION_BY_HOUR_SQL,
    "cancellation_by_driver_rating": CANCELLATION_BY_DRIVER_RATING_SQL,
}
