"""Ranking, period-over-period and share-of-total operators on aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str) -> DataFrame:
    """Number rows 1..n within each partition by ``order`` (distinct numbers on
    ties; ``order`` should be total so the numbering is deterministic)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def first_ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each partition under ``order`` (top-1 per group).

    Spark plans ``row_number() = 1`` with a group limit on both sides of the
    shuffle, so each map task forwards one row per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def period_over_period(df: DataFrame, order: str, value: str, prev: str) -> DataFrame:
    """Add ``prev``: the previous row's ``value`` in ``order`` ascending (NULL
    first), NULL on the first row.

    The window has no partition, so Spark evaluates it in one task. Callers
    apply it only to already aggregated series (one row per calendar day),
    whose size is bounded by the calendar, not by the number of trips.
    """
    w = Window.orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(prev, F.lag(value).over(w))


def with_share_of_total(df: DataFrame, count_col: str, total_col: str, name: str,
                        pct_expr) -> DataFrame:
    """Add ``name`` = pct_expr(count, total over all rows) on an aggregate.

    ``total_col`` is a per-group partial count; summing it over an empty window
    gives the grand total in the same job, without a separate count action.
    """
    total = F.sum(total_col).over(Window.partitionBy())
    return df.withColumn(name, pct_expr(F.col(count_col), total)).drop(total_col)
