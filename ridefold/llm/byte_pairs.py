"""Byte-level BPE by replaying the merges over a whole corpus at once.

The texts of a task are cut into distinct words. An inverted index from the
rank of a token pair to the places where the pair stands then applies one merge
after the other, in rank order, to all words together; only the pairs next to
a merged one are looked up anew. Documents are put together from their words.

Null texts count as empty and give no tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridefold.llm.word_hashes import grouped

#: Contractions, letters, digits and other signs, each with a leading space, then white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each (start, count), one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class MergeTable:
    """Which two adjacent tokens merge, and into which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.width = max(ranks.values()) + 1
        found = {ranks[a] * self.width + ranks[b]: rank
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if (a := token[:i]) in ranks and (b := token[i:]) in ranks}
        self.pairs = np.array(sorted(found), dtype=np.int64)
        self.merged = np.array([found[k] for k in self.pairs.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 where there is none."""
        wanted = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all (non-empty) words, one after the other, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(ends) else 0
        # Position n stands for the border of a word.
        token = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], -1)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        after[ends - 1], before[ends - sizes], after[n] = n, n, n
        pair = np.full(n + 1, -1)
        index: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def enter(places: np.ndarray) -> None:
            found = self.rank(token[places], token[after[places]])
            pair[places] = found
            places, found = places[found >= 0], found[found >= 0]
            by_rank = np.argsort(found, kind="stable")
            places, found = places[by_rank], found[by_rank]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for rank, part in zip(found[np.append(0, cuts)].tolist() if len(found) else (),
                                  np.split(places, cuts)):
                if rank in index:
                    index[rank].append(part)
                else:
                    index[rank] = [part]
                    heapq.heappush(order, rank)

        enter(np.arange(n))
        while order:
            rank = heapq.heappop(order)
            places = index.pop(rank)
            places = np.unique(np.concatenate(places)) if len(places) > 1 else places[0]
            places = places[pair[places] == rank]
            if not len(places):
                continue
            chained = np.append(False, after[places[:-1]] == places[1:])
            if chained.any():  # in a run such as "aaaa", every other pair merges
                at = np.arange(len(places))
                places = places[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
            second = after[places]
            token[places], token[second], pair[second] = rank, -1, -1
            after[places] = after[second]
            before[after[places]] = places
            enter(np.concatenate([(left := before[places])[left < n], places]))
        alive = token[:n] >= 0
        return token[:n][alive], np.add.reduceat(alive, ends - sizes, dtype=np.int64) if n else sizes

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        # A space followed or preceded by a visible sign begins a word, so most texts can be cut there.
        # Such a chunk is kept without its leading space; any other has a space added at its end.
        chunk_of: dict[str, int] = defaultdict(count().__next__)
        irregular = regex.compile(r"\s \s")
        cut = regex.compile(WORD_PATTERN).findall
        found = []
        for text in texts:
            if irregular.search(text):
                chunks = [word + " " for word in cut(text)]
            else:
                chunks = text.split(" ")
                chunks[0] += " "
            found.append(np.fromiter(map(chunk_of.__getitem__, chunks), np.int64, len(chunks)))
        word_of: dict[str, int] = defaultdict(count().__next__)
        parts = [cut(chunk[:-1] if chunk[-1:] == " " else " " + chunk) for chunk in chunk_of]
        part_counts = np.fromiter(map(len, parts), np.int64, len(parts))
        words = np.fromiter(map(word_of.__getitem__, chain.from_iterable(parts)), np.int64, part_counts.sum())
        del parts
        raw = [w.encode() for w in word_of]
        known = np.array([self.ranks.get(w, -1) for w in raw], dtype=np.int64)
        tokens, counts = self.replay([w for w, k in zip(raw, known.tolist()) if k < 0])
        # Words that are tokens themselves stand behind the others.
        word_counts = np.ones(len(raw), np.int64)
        word_counts[known < 0] = counts
        word_starts = np.empty(len(raw), np.int64)
        word_starts[known < 0] = np.cumsum(counts) - counts
        word_starts[known >= 0] = len(tokens) + np.arange((known >= 0).sum())
        tokens = np.append(tokens, known[known >= 0])
        tokens = tokens[_spread(word_starts[words], word_counts[words])].astype("<u4")
        ends = np.append(0, np.cumsum(word_counts[words]))
        part_ends = np.cumsum(part_counts)
        starts, counts = ends[part_ends - part_counts], ends[part_ends] - ends[part_ends - part_counts]
        for chunks in found:
            yield tokens[_spread(starts[chunks], counts[chunks])]


def encode(docs: DataFrame, ranks_path: str, corpus_size: int = 8_000_000, text: str = "text",
           key: str = "doc_id") -> DataFrame:
    """``key`` and ``token_ids`` (little-endian unsigned 32-bit numbers) of every whole text.

    Merges are replayed over about ``corpus_size`` characters at a time, which bounds a task's memory.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MergeTable(ranks.value)
        for batch in batches:
            at = 0
            for group in grouped((t.as_py() or "" for t in batch.column(1)), corpus_size):
                ids = pa.array([x.tobytes() for x in table.encode(group)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), ids], names=[key, "token_ids"])
                at += len(group)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text)).mapInArrow(run, f"`{key}` {kind}, token_ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            texts = [b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
