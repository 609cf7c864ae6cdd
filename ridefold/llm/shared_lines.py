"""Removal of passages that an earlier document already has.

Every line begins a run, the shortest stretch of lines from there with enough
words, and ends another one, so that runs cover each shared passage up to its
first and last line. Documents that share a run hash overlap. However common a run is, each
document is compared only with the earliest one that has it (by key), so the
pairs grow with the text and not with the square of a passage's popularity, and
still every shared run has a pair. A pair is aligned by patience diff: lines that
both documents have exactly once anchor the alignment, and blocks grow from
them. Aligned blocks with enough words are deleted from the later document.
A passage that has moved, or that repeats its own lines, finds no anchor there. It is
aligned again, run by run, with the place where the earlier document has the same run.

Lines are compared without surrounding white space. Null texts have no lines.
Rows that repeat a key count as copies of one document and lose the same lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.llm.storage import stored


def shared_runs(hashes: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of the shortest runs with ``min_words`` words that begin or
    end at each line. Lines without words neither begin nor end one."""
    total, size = np.cumsum(words), len(words) + 1
    lines = np.flatnonzero(words)
    ends = np.searchsorted(total, (total - words)[lines] + min_words) + 1
    starts = np.searchsorted(total - words, total[lines] - min_words, "right") - 1
    spans = np.unique(np.concatenate([(lines * size + ends)[ends < size], (starts * size + lines + 1)[starts >= 0]]))
    starts, ends = np.divmod(spans, size)
    raw = hashes.tobytes()
    found = [xxhash.xxh64_intdigest(raw[8 * i:8 * j]) for i, j in zip(starts.tolist(), ends.tolist())]
    return np.array(found, dtype=np.uint64).view(np.int64), starts, ends


def _longest_ascent(values: list[int]) -> list[int]:
    """Positions of a longest strictly ascending subsequence."""
    tails, at, back = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tails, v)
        back.append(at[k - 1] if k else -1)
        tails[k:k + 1], at[k:k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions (i, j) with ``a[i] == b[j]``, ascending in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        seen_a, seen_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {a[k]: k for k in range(i, i_end) if seen_a[a[k]] == 1 and seen_b[a[k]] == 1}
        later = [k for k in range(j, j_end) if b[k] in place]
        anchors = [(place[b[later[k]]], later[k]) for k in _longest_ascent([place[b[k]] for k in later])]
        for x, y in anchors:
            # Each stretch begins at an anchor, which its first loop extends.
            if (i, j) != (x, y):
                todo.append((i, x, j, y))
            i, j = x, y
        if anchors:
            todo.append((i, i_end, j, j_end))
    return sorted(out)


def copied_lines(earlier: np.ndarray, later: np.ndarray, words: np.ndarray, runs: np.ndarray,
                 starts: np.ndarray, ends: np.ndarray, earlier_runs: np.ndarray, earlier_starts: np.ndarray,
                 min_words: int) -> np.ndarray:
    """Positions of the lines of ``later`` in blocks of ``min_words`` that ``earlier`` has too."""
    gone = np.zeros(len(later), dtype=bool)
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(earlier.tolist(), later.tolist()), (-9, -9)]:
        if (i - 1, j - 1) != last:
            if block and words[block].sum() >= min_words:
                gone[block] = True
            block = []
        block.append(j)
        last = i, j
    places = dict(zip(earlier_runs.tolist(), earlier_starts.tolist()))
    for k in np.flatnonzero(np.isin(runs, earlier_runs)):
        start, end = starts[k], ends[k]
        if not gone[start:end].all():
            place = places[int(runs[k])]
            again = patience_matches(earlier[place:place + end - start].tolist(), later[start:end].tolist())
            gone[[start + j for _, j in again]] = True
    return np.flatnonzero(gone)


def _line_table(docs: DataFrame, min_words: int, text: str, key: str) -> DataFrame:
    """``doc`` with the hash and words of each line, and the hash, first line and end of each run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for raw in batch.column(1):
                lines = (raw.as_py() or b"").split(b"\n")
                hashes = np.array([xxhash.xxh64_intdigest(x.strip()) for x in lines], dtype=np.uint64)
                words = np.array([len(x.split()) for x in lines], dtype=np.int64)
                for c, x in zip(columns, (hashes.view(np.int64), words, *shared_runs(hashes, words, min_words))):
                    c.append(x)
            offsets = lambda c: pa.array(np.append(0, np.cumsum([len(x) for x in c])), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets(c), pa.array(np.concatenate(c or [np.empty(0, np.int64)])))
                     for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists],
                                             names=["doc", "hashes", "words", "runs", "starts", "ends"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(
        run, f"doc {kind}, hashes array<long>, words array<long>, runs array<long>, starts array<long>, ends array<long>")


def copied_line_numbers(docs: DataFrame, min_words: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``copied``, the numbers (from 0) of the lines to delete, for every
    document that shares a block of at least ``min_words`` words with an earlier one."""
    lines = stored(_line_table(docs, min_words, text, key).where("doc is not null").dropDuplicates(["doc"]), "lines")
    runs = lines.select("doc", F.explode(F.array_distinct("runs")).alias("run"))
    first = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    pairs = runs.join(first, "run").where("doc > first").select("doc", "first").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[np.asarray(x.values) for x in batch.column(i)] for i in range(1, 9)]
            found = [copied_lines(*row, min_words) for row in zip(*cells)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             names=[key, "copied"])

    earlier = lines.select(F.col("doc").alias("first"), F.col("hashes").alias("before"), F.col("runs").alias("had"),
                           F.col("starts").alias("had_at"))
    aligned = (pairs.join(lines, "doc").join(earlier, "first")
               .select("doc", "before", "hashes", "words", "runs", "starts", "ends", "had", "had_at")
               .mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, copied array<long>"))
    return (aligned.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_list("copied"))).alias("copied"))
            .where(F.size("copied") > 0))


def without_copied_lines(docs: DataFrame, min_words: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that an earlier document has, and how many these were.

    The number is the last column, ``n_copied_lines``, with underscores behind it if ``docs`` has that name.
    """
    number = "n_copied_lines"
    while number.lower() in map(str.lower, docs.columns):
        number += "_"
    found = copied_line_numbers(docs, min_words, text, key).select(
        F.col(key).alias("_key"), F.col("copied").alias("_copied"))
    lines = F.split(F.col(text), "\n")
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), F.col("_copied"))
    kept = F.array_join(F.transform(left, lambda i: F.get("_lines", i.cast("int"))), "\n")
    joined = docs.join(found, F.col(key) == F.col("_key"), "left").withColumn(
        "_lines", F.when(F.col("_copied").isNotNull(), lines))
    return joined.select(
        *(F.when(F.col("_copied").isNull(), F.col(text)).otherwise(kept).alias(c) if c == text else F.col(f"`{c}`")
          for c in docs.columns),
        F.coalesce(F.size("_copied"), F.lit(0)).alias(number))
