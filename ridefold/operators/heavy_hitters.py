"""Frequent keys in one pass: a mergeable Misra-Gries summary.

Each partition counts its keys and keeps only its ``k`` largest counters after
subtracting the (k+1)-th largest count (the Misra-Gries step); summaries of all
partitions are then merged with a small aggregation and reduced once more. Any
key holding more than ``N / (k + 1)`` of ``N`` rows survives, and every
surviving estimate undercounts the true count by at most ``N / (k + 1)``.

Nothing but ``k`` counters per partition crosses the shuffle, so the cost is one
scan of the key column whatever the number of distinct keys, and the result's
size is bounded by ``k`` (not by the data), which makes it safe to collect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def misra_gries(df: DataFrame, key: str, k: int = 1000) -> tuple[DataFrame, int]:
    """Summary rows ``(key, Estimate)`` and the error bound's row count ``N``.

    Returns the summary DataFrame (at most ``k`` rows) and ``N``, the number of
    non-NULL keys scanned.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([
        T.StructField("key", key_type),
        T.StructField("count", T.LongType()),
        T.StructField("rows", T.LongType()),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: pd.Series | None = None
        rows = 0
        for pdf in batches:
            col = pdf[key].dropna()
            rows += len(col)
            vc = col.value_counts()
            acc = vc if acc is None else acc.add(vc, fill_value=0)
            if len(acc) > 4 * k:
                acc = _reduce(acc, k)
        if acc is None:
            acc = pd.Series(dtype="int64")
        acc = _reduce(acc, k)
        if len(acc):
            yield pd.DataFrame({"key": acc.index, "count": acc.values.astype("int64"),
                                "rows": pd.Series(0, index=range(len(acc)), dtype="int64")})
        # One marker row carries the partition's row count.
        yield pd.DataFrame({"key": pd.Series([None], dtype="object"),
                            "count": pd.Series([0], dtype="int64"), "rows": pd.Series([rows], dtype="int64")})

    parts = df.select(key).mapInPandas(summarize, out_schema)
    merged = parts.groupBy("key").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    # The row with the total comes first, then the k + 1 largest counts.
    found = merged.orderBy(F.col("key").isNull().desc(), F.col("count").desc()).limit(k + 2).collect()
    total = sum(r["rows"] for r in found)
    top = [r for r in found if r["key"] is not None][:k + 1]
    cut = top[k]["count"] if len(top) > k else 0
    rows = [(r["key"], int(r["count"] - cut)) for r in top[:k] if r["count"] - cut > 0]
    schema = T.StructType([T.StructField(key, key_type), T.StructField("Estimate", T.LongType())])
    return df.sparkSession.createDataFrame(rows, schema), total


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01, k: int = 1000) -> list:
    """Keys that may hold at least ``min_share`` of the non-NULL rows.

    Every key at or above the share is returned (the summary cannot miss it);
    the list has at most ``k`` entries, so it is safe to broadcast.
    """
    summary, n = misra_gries(df, key, k)
    slack = n / (k + 1)
    return [r[key] for r in summary.where(F.col("Estimate") >= min_share * n - slack).collect()]
