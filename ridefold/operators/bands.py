"""Bands of equal size over any number of rows, without one task that sorts them all."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def band_of(rows: DataFrame, column: str, bands: int) -> Column:
    """The band, from 1 to ``bands``, that a row's value of ``column`` lies in.

    It is 1 plus the whole part of ``bands`` times the share of rows with a smaller value, so
    equal values share a band, however many there are. Values must not be NULL.

    Each band ends at one value, found by counting: Spark lays the distinct values into
    sorted partitions, the partitions' totals tell which of them hold a limit,
    and only these are counted through. ``rows`` are read once.
    """
    counted = (rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint())
    parts = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # one row per partition
    up_to = list(accumulate(r["n"] for r in parts))
    if not up_to:
        return F.lit(1)
    # A row is above limit k if at least k / bands of all rows are smaller: if its value exceeds that of this rank.
    ranks = [-(-k * up_to[-1] // bands) for k in range(1, bands)]
    homes = [bisect_left(up_to, rank) for rank in ranks]
    so_far = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    limits = [F.min(F.when((F.col("part") == parts[at]["part"]) & (F.col("so_far") >= rank - (up_to[at - 1] if at else 0)),
                           F.col("value"))) for at, rank in zip(homes, ranks)]
    found = (counted.where(F.col("part").isin([parts[at]["part"] for at in homes])).withColumn("so_far", so_far)
             .agg(*limits).first())
    return sum(((F.col(column) > F.lit(limit)).cast("int") for limit in found), F.lit(1))
