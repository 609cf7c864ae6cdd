"""Words that a text repeats again and again: detection and removal.

A run is a stretch of words in which every word equals the one ``q`` before it, for
the least such period ``q``, and which neither neighbouring word carries on. Runs of
at least ``least_words`` words and ``least_periods`` periods are found.

For each period, words on a grid of twice its width are compared with those one period
on: every run holds such a place near its start, and all grids together have
about n log n places. How far a place agrees with the one a period on, forwards
and backwards, gives the run's ends (``CommonExtensions``); texts in which no grid
place agrees for even a few words never come to that.

Texts without words have no runs. Null texts count as empty. Repeated rows give
repeated results, null keys are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.llm.common_extensions import CommonExtensions
from ridefold.llm.word_hashes import grouped

GRID_PLACES = 1 << 21  # compared at a time
LOOK_AHEAD = 8
RUNS = "runs array<struct<start:long,length:long,period:long>>"


def _spread(starts: np.ndarray, counts: np.ndarray, step: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, ``step[i]`` apart, for every i."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts, counts) + (np.arange(counts.sum()) - np.repeat(before, counts)) * np.repeat(step, counts)


def _seeds(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid places and periods whose first words agree with those a period on."""
    periods = sizes // least_periods
    start, size = np.repeat(starts, periods), np.repeat(sizes, periods)
    period = _spread(np.ones_like(periods), periods, np.ones_like(periods))
    places = (size - 2 * period) // (2 * period) + 1  # the period from each of them on lies in the text twice
    total = np.cumsum(places)
    at = 0
    while at < len(places):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + GRID_PLACES, "right")))
        part = slice(at, stop)
        q = np.repeat(period[part], places[part])
        i = _spread(start[part], places[part], 2 * period[part])
        for ahead in range(LOOK_AHEAD):
            alike = (words[i + np.minimum(ahead, q - 1)] == words[i + np.minimum(ahead, q - 1) + q])
            i, q = i[alike], q[alike]
        yield i, q
        at = stop


def find_runs(texts: list[np.ndarray], least_words: int = 6, least_periods: int = 4) -> list[np.ndarray]:
    """For each text, given as word numbers, its runs as rows of start, length and period,
    sorted by start and period."""
    if least_periods < 3:
        raise ValueError("a run must hold its period three times for a grid place to find it")
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    found = [np.empty((0, 3), np.int64) for _ in texts]
    starts = np.cumsum(sizes) - sizes
    seeds = [(i, q) for i, q in _seeds(np.concatenate(texts), starts, sizes, least_periods) if len(i)]
    if not seeds:
        return found
    place, period = (np.concatenate(x) for x in zip(*seeds, strict=True))
    owner = np.searchsorted(starts, place, "right") - 1
    repetitive = np.unique(owner)
    # The texts with seeds behind each other, each followed by a number of its own.
    ends = max(int(t.max()) for t in texts if len(t)) + 1 + np.arange(len(repetitive) + 1)
    joined = np.concatenate([ends[-1:], *(x for k, t in enumerate(repetitive) for x in (texts[t], ends[k:k + 1]))])
    moved = np.zeros(len(texts), np.int64)
    moved[repetitive] = 1 + np.cumsum(sizes[repetitive] + 1) - sizes[repetitive] - 1
    i, q = place - starts[owner] + moved[owner], period
    last = len(joined) - 1
    after = CommonExtensions(joined)(i, i + q)
    before = CommonExtensions(joined[::-1])(last - i + 1, last - (i + q) + 1)
    length = before + after + q
    long = (length >= least_words) & (length >= least_periods * q)
    rows = np.column_stack([owner, i - before - moved[owner], length, q])[long]
    rows = rows[np.lexsort(rows.T[::-1])]
    # A multiple of the period finds the same stretch again; several places find the same run.
    new = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[:len(rows)]
    rows = rows[new]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    for part in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1):
        if len(part):
            found[part[0, 0]] = part[:, 1:]
    return found


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when every run is cut to its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] == 0


def periodic_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4, group_size: int = 4 << 20,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``runs`` (start and period in words, sorted by both) and ``collapsed``, the
    words joined by single spaces with every run cut to its first period, of each whole text.

    Texts are searched in groups of about ``group_size`` bytes, which bounds a task's memory.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in grouped((t.as_py() or b"" for t in batch.column(1)), group_size):
                number: dict[bytes, int] = defaultdict(count().__next__)
                words = [t.split() for t in group]
                found = find_runs([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words],
                                  least_words, least_periods)
                short = [b" ".join(w if not len(r) else [x for x, keep in zip(w, kept_words(len(w), r), strict=True) if keep])
                         for w, r in zip(words, found, strict=True)]
                rows = np.concatenate(found)
                runs = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum([len(r) for r in found])), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), runs, pa.array(short, pa.binary()).cast(pa.string())],
                    names=[key, "runs", "collapsed"])
                at += len(group)

    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {kind}, {RUNS}, collapsed string")
