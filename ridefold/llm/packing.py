"""Packing of tokenised documents into training sequences of several lengths.

Documents go to the tier of the shortest context window that holds them. Longer
ones fill whole windows of the longest tier first, and their rest goes to its
own tier. Windows are opened for the longest documents first, and their gaps are
filled with documents of shorter tiers; only a gap that none fits is filled by
cutting one. What is left at the end of a batch makes sequences of power-of-two
lengths. As every tier is a power of two as well, no sequence needs padding.

Each task packs the documents it reads, so packing needs no shuffle. Steps of
equally many tokens group sequences of one task, longest first.

Null and empty texts are documents of one end token. Repeated rows are packed each.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.llm.byte_pairs import WORD_PATTERN, read_ranks

TIERS = (128, 256, 512, 1024)
SPECIAL = "<|endoftext|>"  # its id follows those of the rank file
Piece = tuple[int, int, int]  # length, document, start


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these lengths once.

    Every sequence is as long as a tier, or another power of two below the longest one.
    """
    longest = tiers[-1]
    full = [[(longest, doc, at)] for doc, n in enumerate(lengths) for at in range(0, n - longest + 1, longest)]
    pool = sorted((n % longest, doc, n - n % longest) for doc, n in enumerate(lengths) if n % longest)
    windows = []
    while pool:
        piece = pool.pop()
        size = next(t for t in tiers if t >= piece[0])
        window, gap = [piece], size - piece[0]
        while gap and pool:
            at = bisect_right(pool, (gap, len(lengths), 0))
            length, doc, start = pool.pop(max(0, at - 1))
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
                length = gap
            window.append((length, doc, start))
            gap -= length
        if gap:
            windows += _in_powers_of_two(window)
        else:
            windows.append(window)
    return full + windows


def _in_powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """The pieces of a window that isn't full, cut into full shorter ones."""
    left, out = sum(p[0] for p in window), []
    pieces = window[::-1]
    while left:
        size = gap = 1 << (left.bit_length() - 1)
        out.append([])
        while gap:
            length, doc, start = pieces.pop()
            if length > gap:
                pieces.append((length - gap, doc, start + gap))
                length = gap
            out[-1].append((length, doc, start))
            gap -= length
        left -= size
    return out


def packed_documents(docs: DataFrame, ranks_path: str, end_token: int = 0, tiers: tuple[int, ...] = TIERS,
                     step_tokens: int = 65_536, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents packed into sequences; ``SPECIAL`` in a text is encoded as its own token.

    One row per piece of a document: ``key``, ``start`` (the document's tokens before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``sequence_length`` and ``step_id``."""
    if sorted(tiers) != list(tiers) or any(t & (t - 1) for t in tiers):
        raise ValueError("tiers must be ascending powers of two")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema[key].dataType.simpleString()
    names = ["start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN.replace(r"\p{White_Space}", r"\s")
                                     .replace(r"\P{White_Space}", r"\S"),
                                     mergeable_ranks=ranks.value, special_tokens={SPECIAL: len(ranks.value)})
        end = np.array([end_token], dtype="<u4")
        first_id = TaskContext.get().partitionId() << 40
        sequences = tokens_before = 0
        for batch in batches:
            ids = [np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), end).astype("<u4")
                   for t in batch.column(1).to_pylist()]
            rows, parts = [], []
            for window in sorted(pack([len(x) for x in ids], tiers), key=lambda w: -sum(p[0] for p in w)):
                size, offset = sum(p[0] for p in window), 0
                for length, doc, start in window:
                    rows.append((doc, start, length, len(ids[doc]), first_id + sequences, offset, size,
                                 first_id + tokens_before // step_tokens))
                    parts.append(ids[doc][start:start + length].tobytes())
                    offset += length
                sequences += 1
                tokens_before += size
            table = np.array(rows, dtype=np.int64).reshape(-1, 8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(parts, pa.binary()),
                 *(pa.array(table[:, i]) for i in range(1, 8))], names=[key, "token_ids", *names])

    return docs.select(key, F.col(text)).mapInArrow(
        run, f"`{key}` {kind}, token_ids binary, " + ", ".join(f"`{n}` long" for n in names))
