"""Fact-to-dimension joins that keep every fact row and tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hot keys are spread over this many salt values (tasks) on each side.
SALT_BUCKETS = 64


def left_join_dimension(fact: DataFrame, dim: DataFrame, key: str,
                        hot_keys: Sequence[object] | None = None, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)`` for a dimension with unique keys.

    The fact row count never changes. Without ``hot_keys`` this is a plain join,
    which Spark leaves out of plans that read no column of ``dim``, and whose large
    partitions it splits at run time. With them (an empty list will do), rows that a
    hash-partitioned join would send to one task are spread from the start,
    inside a single equi-join on (key, salt, null flag):

    * NULL keys can never match. They are flagged so they meet no dimension
      row, and their join key is replaced by a hash of the row, so they spread
      evenly instead of piling into one task (cancelled trips often carry no
      driver).
    * ``hot_keys`` (for example a corporate account holding a tenth of all
      trips) get a salt from a hash of the fact row, and only those keys'
      dimension rows are replicated once per salt value. The extra dimension
      rows number ``len(hot_keys) * salt_buckets``: bounded by the caller's
      key list, not by the data.

    The salt is a deterministic hash, not a random number, so a task rerun
    after a lost executor routes every row exactly as before. Spark still
    chooses broadcast or sort-merge from the dimension's size.
    """
    if hot_keys is None:
        return fact.join(dim, key, "left").select(*fact.columns, *(c for c in dim.columns if c != key))
    hot = list(hot_keys)
    k = F.col(key)
    key_type = fact.schema[key].dataType
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets))
    is_hot = k.isin(hot) if hot else F.lit(False)
    left = fact.withColumns({
        "_jk": F.coalesce(k, row_hash.cast(key_type)),
        "_js": F.when(is_hot, row_hash).otherwise(F.lit(0)).cast("int"),
        "_jn": k.isNull(),
    })
    dim_hot = F.col("_jk").isin(hot) if hot else F.lit(False)
    salts = F.when(dim_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0))).cast("array<int>")
    right = (dim.withColumnRenamed(key, "_jk")
             .withColumn("_js", F.explode(salts))
             .withColumn("_jn", F.lit(False)))
    dim_cols = [c for c in dim.columns if c != key]
    return (left.join(right, ["_jk", "_js", "_jn"], "left")
            .select(*fact.columns, *dim_cols))
