"""Exact search for the vectors with the highest inner products.

Vectors are dealt into tiers by length. A task compares one group of queries with
one tier, longest vectors first, and stops for a query once even a parallel
vector of the remaining length could not reach its best scores. Before a full
product is taken, the first components in the directions of largest spread (from
a singular value decomposition) are summed, and the Cauchy-Schwarz bound on the rest
discards most pairs. Scores are integers, so the result is exact.

Vectors that are null or hold null, NaN or infinite components take no part.
Shorter vectors count as padded with zeros. Every row is a candidate of its own:
rows that repeat a key, other than the query's, each count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridefold.llm.storage import stored


def _table(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix, padded with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    flat = column.combine_chunks()
    sizes = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy(zero_copy_only=False)
    out[np.arange(width)[None, :] < sizes[:, None]] = values
    return out


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, step: int = 1 << 15) -> np.ndarray:
    """The inner product of ``a[i]`` and ``b[j]`` for each pair, a few pairs at a time."""
    parts = [np.einsum("ij,ij->i", a[i[at:at + step]], b[j[at:at + step]]) for at in range(0, len(i), step)]
    return np.concatenate(parts) if parts else np.empty(0, a.dtype)


class _Best:
    """The best scores seen so far of each query, highest first, ties by key."""

    def __init__(self, queries: int, k: int):
        self.k, self.scores = k, np.full((queries, k), np.iinfo(np.int64).min)
        self.keys = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        touched = np.unique(query)
        old = np.repeat(touched, self.k)
        query = np.append(query, old)
        score = np.append(score, self.scores[touched].ravel())
        key = np.append(key, self.keys[touched].ravel())
        order = np.lexsort((key, np.invert(score), query))
        query, score, key = query[order], score[order], key[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.scores[query[top], place[top]] = score[top]
        self.keys[query[top], place[top]] = key[top]


def search_tier(query_keys: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray,
                rotation: np.ndarray, k: int, floor: np.ndarray, rows: int = 512) -> _Best:
    """The best ``k`` of ``vectors`` for each query, except those that score below ``floor``."""
    best = _Best(len(queries), k)
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order = np.argsort(-length, kind="stable")
    keys, vectors, length = keys[order], vectors[order], length[order]
    width = queries.shape[1]
    cuts = sorted({max(1, width // 4), max(1, width // 2)})
    q_rotated, q_length = queries @ rotation, np.linalg.norm(queries.astype(np.float64), axis=1)
    rest = lambda x, cut: np.sqrt(np.maximum(0.0, (x[:, cut:] ** 2).sum(axis=1)))
    q_rest = [rest(q_rotated, c) for c in cuts]
    for at in range(0, len(vectors), rows):
        # Bounds are floats; the slack keeps pairs that reach the limit exactly.
        slack = 1e-6 * (1 + q_length * length[at])
        limit = np.maximum(floor, best.scores[:, -1]) - slack
        live = np.flatnonzero(q_length * length[at] >= limit)
        if not len(live):
            break
        part = vectors[at:at + rows]
        rotated = part @ rotation
        sums = q_rotated[live, :cuts[0]] @ rotated[:, :cuts[0]].T
        i, j = np.nonzero(sums + np.outer(q_rest[0][live], rest(rotated, cuts[0])) >= limit[live, None])
        sums, i = sums[i, j], live[i]
        for before, cut, q_left in zip(cuts, cuts[1:], q_rest[1:]):
            sums = sums + _products(q_rotated[:, before:cut], i, rotated[:, before:cut], j)
            near = sums + q_left[i] * rest(rotated, cut)[j] >= limit[i]
            sums, i, j = sums[near], i[near], j[near]
        other = query_keys[i] != keys[at + j]
        i, j = i[other], j[other]
        best.add(i, _products(queries, i, part, j), keys[at + j])
    return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, fit_rows: int = 10_000,
                       lead_rows: int = 1024, tier_rows: int = 16_384, query_rows: int = 4096,
                       vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Components become ``floor(scale * x)``. The rotation is fitted on at most
    ``fit_rows`` vectors; it affects speed only. The ``lead_rows`` longest vectors give
    every query its first lower bound. A task holds at most about ``query_rows``
    queries and ``tier_rows`` vectors.
    """
    spark = vectors.sparkSession
    usable = F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    table = stored(
        vectors.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col(key).cast("long").alias("key"), whole.alias("v"), is_query.alias("is_query"))
        .withColumn("length", F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)), "vectors")
    facts = table.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width"),
                      F.count_if("is_query").alias("queries")).first()
    width = max(1, facts.width or 1)
    collect = lambda frame: _table(pa.chunked_array([frame.select("v").toArrow().column(0).combine_chunks()]), width)
    sample = collect(table.orderBy(F.xxhash64("key")).limit(fit_rows)).astype(np.float64)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    lead_table = table.orderBy(F.desc("length"), "key").limit(lead_rows).select("key", "v").toArrow()
    lead_keys, lead = lead_table.column(0).to_numpy(), _table(lead_table.column(1), width)

    tiers, groups = -(-facts.n // tier_rows) or 1, -(-facts.queries // query_rows) or 1
    steps = [i / tiers for i in range(1, tiers)]
    edges = table.agg(F.percentile_approx("length", steps, 20 * tiers)).first()[0] if steps else []
    edges = F.array(*map(F.lit, edges)).cast("array<double>")
    # Equal lengths may fill several tiers, and are spread over them.
    low, high = (F.size(F.filter(edges, f)) for f in (lambda e: e < F.col("length"), lambda e: e <= F.col("length")))
    tier = low + F.pmod(F.xxhash64("key"), high - low + 1).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = table.where("is_query").select(
        "key", "v", F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int").alias("g"), each(tiers).alias("t"))
    right = table.select("key", "v", each(groups).alias("g"), tier.alias("t"))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not a.num_rows or not b.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        query_keys, queries = a.column("key").to_numpy(), _table(a.column("v"), width)
        floor = np.full(len(queries), -np.inf)
        if len(lead) > k:
            for at in range(0, len(queries), 512):
                scores = (queries[at:at + 512].astype(np.float64) @ lead.T.astype(np.float64))
                scores[query_keys[at:at + 512, None] == lead_keys[None, :]] = -np.inf
                floor[at:at + 512] = np.partition(scores, -k, axis=1)[:, -k]
        best = search_tier(query_keys, queries, b.column("key").to_numpy(), _table(b.column("v"), width),
                           rotation, k, floor)
        found = best.scores > np.iinfo(np.int64).min
        at = np.nonzero(found)[0]
        return pa.table([query_keys[at], best.keys[found], best.scores[found]], names=names)

    found = left.groupBy("g", "t").cogroup(right.groupBy("g", "t")).applyInArrow(
        run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
