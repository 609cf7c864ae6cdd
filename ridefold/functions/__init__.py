"""Column expressions built from pyspark.sql.functions only.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
nothing is a Python UDF.
"""

from ridefold.functions.numeric import (
    exact_mean,
    exact_sum,
    money,
    pct,
    ratio2,
    round2,
)
from ridefold.functions.text import (
    conform,
    normalize_payment,
    normalize_status,
    parse_flag,
    standardize_city,
)
from ridefold.functions.time import (
    batch_day,
    hour_of_day,
    parse_iso_timestamp,
    trip_date,
    week_start,
)

__all__ = [
    "batch_day",
    "conform",
    "exact_mean",
    "exact_sum",
    "hour_of_day",
    "money",
    "normalize_payment",
    "normalize_status",
    "parse_flag",
    "parse_iso_timestamp",
    "pct",
    "ratio2",
    "round2",
    "standardize_city",
    "trip_date",
    "week_start",
]
