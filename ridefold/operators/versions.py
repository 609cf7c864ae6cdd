"""Version selection and upserts over keyed change logs.

A row version is ranked by a tuple of ordering columns followed by every
remaining column in table order, so the choice is total and deterministic: no
tie is ever broken by arrival order or partitioning. Keeping the greatest
version is expressed as ``max(struct(...))`` per key, an ordinary aggregate:
Spark combines it map-side before the shuffle, so a key holding a large share of
the rows (for example every row with a NULL key) reaches the reducer as one
partial row per map task instead of as one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column | str] = ()) -> DataFrame:
    """One row per distinct key (NULL is one key): the greatest row under
    ``order`` (NULL lowest), ties broken by the other columns in table order
    (NULL lowest, text by code point). Exact copies collapse to one row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(
        *[o.alias(f"o{i}") for i, o in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in rest]).alias("row"),
    )
    return (df.groupBy(*keys)
            .agg(F.max(ranked).alias("_best"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_best.row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def upsert_guarded(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[Column | str] = ()) -> DataFrame:
    """Version-guarded upsert: a stored row is replaced only by a newer one.

    Equivalent to a merge whose update fires only when the incoming version is
    greater under ``order`` and the column tie-break. Because the result is the
    greatest version per key over stored and incoming rows, applying batches in
    any order or grouping ends in the same state, and re-applying a batch
    changes nothing. Keys match null-safely (grouping treats NULL as a key).
    """
    return latest_per_key(target.unionByName(batch), keys, order)


def upsert_unconditional(target: DataFrame, source: DataFrame, keys: Sequence[str],
                         order: Sequence[Column | str] = ()) -> DataFrame:
    """Merge with update-all / insert-all semantics and no deletes.

    The source is first reduced to its latest version per key; then every
    source row replaces the stored row for its key whatever their versions, so
    an older replay in the source wins. Keys match null-safely.
    """
    source = latest_per_key(source, keys, order)
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(source[k])
        cond = c if cond is None else cond & c
    kept = target.join(source, cond, "left_anti")
    return kept.unionByName(source)
