"""Entity schemas, reference values and table names of the ride-hailing feed."""

from __future__ import annotations

from pyspark.sql import types as T

# Exact, case-sensitive city aliases the silver layer rewrites; any other
# spelling (DELHI, ' BLR', Bengaluru, ...) passes through unchanged.
CITY_ALIASES = {
    "kolkata": "Kolkata",
    "HYD": "Hyderabad",
    "BLR": "Bangalore",
    "delhi": "Delhi",
    "mumbai": "Mumbai",
    "chennai": "Chennai",
}

# One name for each city, status and payment method, with its other spellings. Case,
# accents and all characters but letters are ignored when text is compared with them.
CITY_SPELLINGS = {
    "Bangalore": ("Bengaluru", "BLR"),
    "Delhi": ("New Delhi",),
    "Mumbai": ("Bombay",),
    "Hyderabad": ("HYD",),
    "Chennai": (),
    "Kolkata": ("Calcutta",),
    "Pune": (),
    "Jaipur": (),
    "Kochi": ("Cochin",),
    "Lucknow": (),
}
STATUS_SPELLINGS = {"COMPLETED": ("Complete",), "CANCELLED": ("Canceled",), "ONGOING": (), "REQUESTED": ()}
PAYMENT_SPELLINGS = {
    "UPI": (),
    "Cash": (),
    "Card": ("Credit Card", "Debit Card"),
    "Wallet": ("E-Wallet",),
    "Net Banking": (),
}

# Trip statuses the reports single out, after normalisation.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
KNOWN_STATUSES = ("COMPLETED", "CANCELLED", "ONGOING", "REQUESTED")

# Text spellings of a boolean flag (compared trimmed and lower-cased).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Daily trip files are named trips_day_<arrival day>_<feed>.csv.
TRIP_FILE_PATTERN = r"^trips_day_(\d+)_[^/]*\.csv(?!\n)$"
TRIP_FILE_GLOB = "trips_day_*.csv"
RIDERS_FILE = "riders_full.csv"
DRIVERS_FILE = "drivers_full.csv"

RIDERS_RAW = T.StructType([
    T.StructField("Rider_ID", T.LongType()),
    T.StructField("Rider_Name", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Rating", T.DoubleType()),
    T.StructField("Is_Active", T.StringType()),
    T.StructField("Signup_Date", T.DateType()),
    T.StructField("Last_Updated", T.TimestampType()),
])

DRIVERS_RAW = T.StructType([
    T.StructField("Driver_ID", T.LongType()),
    T.StructField("Driver_Name", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Driver_Rating", T.DoubleType()),
    T.StructField("Is_Available", T.StringType()),
    T.StructField("Joining_Date", T.DateType()),
    T.StructField("Last_Updated", T.TimestampType()),
])

# One daily trip CSV as delivered (File_Name comes from the file itself).
TRIP_FILE = T.StructType([
    T.StructField("Trip_ID", T.LongType()),
    T.StructField("Rider_ID", T.LongType()),
    T.StructField("Driver_ID", T.LongType()),
    T.StructField("Pickup_City", T.StringType()),
    T.StructField("Drop_City", T.StringType()),
    T.StructField("Trip_Start_Time", T.StringType()),
    T.StructField("Trip_End_Time", T.StringType()),
    T.StructField("Distance_KM", T.DoubleType()),
    T.StructField("Fare_Amount", T.DoubleType()),
    T.StructField("Trip_Status", T.StringType()),
    T.StructField("Payment_Method", T.StringType()),
    T.StructField("Last_Updated", T.StringType()),
])

TRIP_VERSIONS = T.StructType(TRIP_FILE.fields + [T.StructField("File_Name", T.StringType())])

TRIP_COLUMNS = [f.name for f in TRIP_VERSIONS.fields]

TRIPS_CLEAN = T.StructType([
    T.StructField("Trip_ID", T.LongType()),
    T.StructField("Rider_ID", T.LongType()),
    T.StructField("Driver_ID", T.LongType()),
    T.StructField("Pickup_City", T.StringType()),
    T.StructField("Drop_City", T.StringType()),
    T.StructField("Trip_Start_Time", T.TimestampType()),
    T.StructField("Trip_End_Time", T.TimestampType()),
    T.StructField("Distance_KM", T.DoubleType()),
    T.StructField("Fare_Amount", T.DoubleType()),
    T.StructField("Trip_Status", T.StringType()),
    T.StructField("Payment_Method", T.StringType()),
    T.StructField("Last_Updated", T.TimestampType()),
    T.StructField("File_Name", T.StringType()),
])

REPORT_NAMES = [
    "report1_daily_revenue",
    "report2_status_distribution",
    "report3_driver_performance",
    "report4_city_demand",
    "report5_trip_insights",
    "report6_dod_revenue",
    "report7_trip_growth",
    "report8_cancellation_rate",
    "report9_late_data",
    "report10_payment_distribution",
    "report11_daily_payment_trend",
    "report12_rider_payment_preference",
    "report13_driver_earnings_by_payment",
    "report14_city_payment_preference",
    "report15_cancellation_by_payment",
    "report16_avg_fare_by_payment",
    "report17_repeat_payment_behavior",
    "report18_peak_hour_payment",
]
