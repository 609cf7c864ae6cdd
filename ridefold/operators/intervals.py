"""Overlaps and running maxima of time intervals, in slices of time, so that an entity
with a large share of all rows takes many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_overlaps(intervals: DataFrame, entity: str, start: str, end: str, name: str) -> DataFrame:
    """Add ``name``: how many other intervals of the same ``entity`` each one overlaps.

    Rows must differ from each other, and every interval must end after it starts;
    those that only touch don't overlap. An interval overlaps all that start before it
    ends, except those that end before it starts. Both numbers are running counts over
    the sorted starts and ends, so the work grows with the number of intervals and not of
    overlaps. The counts run over one hour of an entity at a time and are continued
    from hourly totals: an entity with a large share of all rows takes many tasks.
    """
    begins = F.struct(F.col(start).alias("at"), F.lit(1).alias("is_start"))
    ends = F.struct(F.col(end).alias("at"), F.lit(0).alias("is_start"))  # at the same moment, ends come first
    events = (intervals.select(F.struct(*intervals.columns).alias("row"), F.col(entity).alias("entity"),
                               F.explode(F.array(begins, ends)).alias("event"))
              .select("row", "entity", "event", F.date_trunc("hour", "event.at").alias("hour")))
    started, ended = F.col("event.is_start"), 1 - F.col("event.is_start")
    hourly = events.groupBy("entity", "hour").agg(F.sum(started).alias("s"), F.sum(ended).alias("e"))
    earlier = Window.partitionBy("entity").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.select("entity", "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "se"))
    so_far = Window.partitionBy("entity", "hour").orderBy("event")
    counted = (events.withColumns({"s": F.sum(started).over(so_far), "e": F.sum(ended).over(so_far)})
               .join(hourly, ["entity", "hour"]))
    # What an interval's end sees started, less what its start sees ended, less itself.
    part = F.when(started == 0, F.col("s") + F.col("s_before")).otherwise(-F.col("e") - F.col("e_before"))
    return counted.groupBy("row").agg((F.sum(part) - 1).alias(name)).select("row.*", name)


def with_running_max(rows: DataFrame, entity: str, at: str, order: list[str], value: Column, name: str,
                     itself: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` of an entity's rows before each one, or up to it with ``itself``.

    Rows follow one another by the timestamp ``at``, then by ``order``. The maximum runs over one day
    of an entity at a time and takes that of all its earlier days from daily maxima.
    """
    rows = rows.withColumns({"_day": F.to_date(at), "_value": value})
    before = Window.partitionBy(entity).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = rows.groupBy(entity, "_day").agg(F.max("_value").alias("_max"))
    daily = daily.select(entity, "_day", F.max("_max").over(before).alias("_earlier"))
    so_far = (Window.partitionBy(entity, "_day").orderBy(at, *order)
              .rowsBetween(Window.unboundedPreceding, 0 if itself else -1))
    return (rows.withColumn("_same_day", F.max("_value").over(so_far)).join(daily, [entity, "_day"])
            .withColumn(name, F.greatest("_earlier", "_same_day"))
            .drop("_day", "_value", "_earlier", "_same_day"))
