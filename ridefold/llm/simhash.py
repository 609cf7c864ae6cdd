"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it. Fingerprints that differ in few bits link their documents, and
linked documents form one group.

Two fingerprints that differ in at most three of 64 bits agree on two of five
bit blocks, so only fingerprints that share a pair of blocks are compared. Where
very many do, their other bits are cut into six parts, of which close ones share
three, and only those are compared. This is repeated until few bits are left, so
that a block has at most a few thousand fingerprints and nothing is left out.
Within a block, every fingerprint has a table of its distances to fixed
reference fingerprints. By the triangle inequality, a pair whose tables differ
by more than the limit anywhere is too far apart; the rest is verified.

Null and wordless texts have the fingerprint zero. Rows with a null key are
returned with the group of their fingerprint, but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.llm.components import connected_components
from ridefold.llm.storage import stored

BITS = 64
# A block in which so few bits differ has at most 4,096 fingerprints.
SMALLEST = 12


def fingerprint(text: bytes, words_per_shingle: int, seed: int = 42) -> int:
    """The SimHash of one UTF-8 text, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), seed)]
    else:
        line, digest = b" ".join(words), xxhash.xxh64_intdigest
        ends = list(accumulate(map(len, words), lambda at, n: at + n + 1))
        starts = [0] + [e + 1 for e in ends[:-words_per_shingle]]
        hashes = [digest(line[i:j], seed) for i, j in zip(starts, ends[words_per_shingle - 1:])]
    table = np.array(hashes, dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(table), 65_536):
        part = table[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(table), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", words_per_shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(bits: list[int], blocks: int, same: int) -> list[int]:
    """Masks of every choice of ``same`` out of ``blocks`` blocks of the given bits."""
    edges = [round(i * len(bits) / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << b for b in bits[lo:hi]) for lo, hi in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, same)]


def first_masks() -> list[int]:
    """Masks as signed longs; fingerprints up to three bits apart agree under one of them."""
    return [_signed(m) for m in _masks(list(range(BITS)), 5, 2)]


def finer_masks(mask: int) -> list[int]:
    """``mask`` with half of the other bits added, in all ways that keep such fingerprints together."""
    return [_signed(mask % (1 << BITS) | m) for m in _masks([b for b in range(BITS) if not mask >> b & 1], 6, 3)]


def _under_masks(masked: DataFrame) -> DataFrame:
    return masked.select("fingerprint", "node", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"))


def _divided(blocks: DataFrame) -> DataFrame:
    """Every block again as smaller blocks, by finer masks."""
    masks = [r["mask"] for r in blocks.select("mask").distinct().collect()]  # a few hundred at most
    finer = blocks.sparkSession.createDataFrame([(m, f) for m in masks for f in finer_masks(m)], "mask long, finer long")
    return _under_masks(blocks.join(F.broadcast(finer), "mask")
                        .select("fingerprint", "node", F.col("finer").alias("mask")).distinct())


def pivots(count: int) -> np.ndarray:
    """Reference fingerprints, spread over the space by hashing their numbers."""
    return np.array([xxhash.xxh64_intdigest(str(i).encode()) for i in range(count)], dtype=np.uint64)


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Joins the groups of linked positions. A group's label is its first position."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def close_pairs(prints: np.ndarray, runs: np.ndarray, max_distance: int, references: np.ndarray) -> np.ndarray:
    """For each fingerprint, the position of the first one it is linked to, directly or
    through others, within its run. ``runs`` numbers the runs in ascending order."""
    n = len(prints)
    table = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
    labels, base = np.arange(n), np.arange(n)
    for lag in range(1, n):
        left = base[:n - lag][runs[lag:] == runs[:n - lag]]
        if not len(left):
            break
        right = left + lag
        for j in range(0, len(references), 4):
            gap = np.abs(table[left, j:j + 4] - table[right, j:j + 4]).max(axis=1)
            left, right = left[gap <= max_distance], right[gap <= max_distance]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
        _merge(labels, left[near], right[near])
    return labels


def _links(blocks: DataFrame, max_distance: int, pivot_count: int) -> DataFrame:
    """Links (a, b) that connect all close fingerprints sharing a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = pivots(pivot_count)
        kept = [np.empty(0, np.int64)] * 4

        def linked(part: list[np.ndarray]) -> pa.RecordBatch:
            prints, nodes, mask, bits = part
            runs = np.cumsum(np.append(False, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])))
            shared = np.isin(runs, np.flatnonzero(np.bincount(runs, minlength=1) > 1))
            prints, nodes, runs = prints[shared], nodes[shared], runs[shared]
            first = close_pairs(prints.view(np.uint64), runs, max_distance, references)
            moved = first != np.arange(len(first))
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes[moved]), pa.array(nodes[first[moved]])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False).astype(np.int64)])
                    for k, c in zip(kept, batch.columns)]
            # The last block may go on in the next batch.
            done = np.flatnonzero((kept[2] != kept[2][-1]) | (kept[3] != kept[3][-1]))
            cut = done[-1] + 1 if len(done) else 0
            if cut:
                yield linked([k[:cut] for k in kept])
                kept = [k[cut:] for k in kept]
        if len(kept[0]):
            yield linked(kept)

    return (blocks.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .select("fingerprint", "node", "mask", "bits").mapInArrow(run, "a long, b long"))


def close_fingerprints(nodes: DataFrame, max_distance: int = 3, pivot_count: int = 16, large_block: int = 2000) -> DataFrame:
    """Links (a, b) between nodes that connect all whose fingerprints are close.

    ``nodes`` has a ``node`` for each distinct ``fingerprint``. Blocks with over ``large_block``
    of them are divided while more than ``SMALLEST`` bits may differ in them.
    """
    masks = F.array(*(F.lit(m).cast("long") for m in first_masks()))
    blocks = _under_masks(nodes.select("fingerprint", "node", F.explode(masks).alias("mask")))
    links = []
    while True:
        crowded = stored(blocks.groupBy("mask", "bits").count()
                         .where((F.col("count") > large_block) & (F.bit_count("mask") < BITS - SMALLEST))
                         .select("mask", "bits"), "crowded-blocks")
        links.append(stored(_links(blocks.join(crowded, ["mask", "bits"], "left_anti"), max_distance, pivot_count)
                            .distinct(), "close-fingerprints"))
        if crowded.isEmpty():
            return reduce(DataFrame.union, links)
        blocks = stored(_divided(blocks.join(crowded, ["mask", "bits"], "left_semi")), "divided-blocks")


def near_copies(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 3, pivot_count: int = 16,
                large_block: int = 2000, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` (a long), ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest key that can be reached over fingerprints at most ``max_distance`` (3 or
    fewer) bits apart."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must lie between 0 and 3")
    prints = stored(fingerprints(docs, words_per_shingle, text, key), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")), "nodes")
    links = close_fingerprints(nodes.where("node is not null"), max_distance, pivot_count, large_block)
    groups = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest ``doc_id`` of its group."""
    first = near_copies(docs, words_per_shingle, max_distance).where("doc_id = component_id").select("doc_id")
    return docs.join(first.distinct(), "doc_id", "left_semi").select(*docs.columns)
