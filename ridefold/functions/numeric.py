"""Exact money arithmetic and half-up rounding.

Summing doubles makes the result depend on partitioning: a half cent can round
either way depending on the order in which partial sums meet. Amounts are
therefore summed as decimals with six places (exact and associative), ratios are
rounded by whole-number division, and only the result is turned back into a
double. NaN and infinite amounts count as missing. A finite amount or total too
large for the decimal types (10^22 and 10^26) raises an error; none is left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double as an exact decimal; NaN and infinities become NULL."""
    value = _col(c).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of a double column (NULL when no values)."""
    return F.sum(money(c))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up to 2 places."""
    m = money(c)
    return ratio2(F.sum(m), F.count(m), scale=6)


def round2(c: Column | str) -> Column:
    """Round half up to 2 places (decimal rounding), returned as double."""
    c = _col(c)
    return F.round(c.cast("decimal(38,16)"), 2).cast("double")


def pct(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """``round(num / den * 100, 2)`` half up; see ``ratio2``."""
    return ratio2(num, den, scale, factor=100)


def ratio2(num: Column | str, den: Column | str, scale: int = 0, factor: int = 1) -> Column:
    """``round(num / den * factor, 2)`` half up, exactly; NULL when ``den`` is NULL or 0.

    ``scale`` is the number of decimal places the inputs carry (0 for counts, 2
    for rounded money, 6 for exact sums).
    """
    whole = lambda c: (_col(c).cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("decimal(38,0)")
    n, d = whole(num), F.abs(whole(den))
    hundredths = F.call_function("div", F.abs(n) * F.lit(200 * factor) + d, d * F.lit(2))
    sign = F.when((n < 0) != (_col(den) < 0), -1).otherwise(1)
    return F.when(d != 0, (sign * hundredths).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("double")
