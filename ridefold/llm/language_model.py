"""Log-probabilities of documents under an n-gram model of the corpus.

Each batch of documents lists its distinct n-grams with their training counts.
The n-grams are dealt by ranges of their hash, so frequent ones are added up
before they travel and every range gets an equal share. The task of a range sums
the counts, builds its part of the trie and sends each batch the values that it
asked for; no task and no broadcast ever holds the model as a whole.

Probabilities are smoothed by hierarchical Dirichlet priors:
``p(w | u v) = (c(u v w) + m p(w | v)) / (c(u v) + m)``, down to single words with half a
count added to each. Counts of longer n-grams are quantised to one per cent.

Null texts count as empty. Every text ends with an end token, which also stands
before the first word.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridefold.llm.ngram_trie import TrieLevel
from ridefold.llm.storage import stored
from ridefold.llm.word_hashes import grouped, hashed_words

END = np.uint64(0x5851F42D4C957F2D)
STEP = np.log(1.01)


def _shrunk(values: np.ndarray) -> bytes:
    """Compressed with equal bytes of all numbers side by side."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _restored(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by its end, and their numbers."""
    found, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for group in grouped(texts):
        words, counts = hashed_words(group)
        found.append(np.insert(words, np.cumsum(counts), END))
        sizes.append(counts + 1)
    return np.concatenate(found), np.concatenate(sizes)


def _ngrams(tokens: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """The 48-bit key of the n-gram that ends at each token, with ends before every text.

    Below 12 bits that spread the words of a frequent context over all ranges come the
    context's slot (20 bits) and the word relative to its context (16 bits).
    """
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context = np.zeros_like(tokens)
    for back in range(n - 1, 0, -1):
        context = (context ^ np.where(place >= back, np.roll(tokens, back), END)) * np.uint64(0xD6E8FEB86659FD93)
        context ^= context >> np.uint64(32)
    word = (context ^ tokens) * np.uint64(0xA0761D6478BD642F)
    slot = context >> np.uint64(44) << np.uint64(16)
    return word >> np.uint64(52) << np.uint64(36) | slot | word & np.uint64(0xFFFF)


def _edges(order: int, shards: int) -> list[int]:
    """The first key of each shard, and the end of the last."""
    universe = 1 << (64 if order == 1 else 48)
    return [-(-universe * i // shards) for i in range(shards)] + [universe]


def score_documents(docs: DataFrame, is_training: Column, order: int = 3, prior: float = 50.0,
                    shard_ngrams: int = 4_000_000, chunk_bytes: int = 16 << 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single words) and
    ``score`` (the n-gram model), as log10 of the probability of every whole text.

    Counts come from the documents where ``is_training`` holds. Tasks work on about
    ``chunk_bytes`` of text or ``shard_ngrams`` tokens' share of the model at a time.
    """
    kind = docs.schema[key].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        lists = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        for batch in batches:
            at = 0
            for texts in grouped((t.as_py() or b"" for t in batch.column(2)), chunk_bytes):
                tokens, sizes = _tokens(texts)
                words, where, counts = np.unique(tokens, return_inverse=True, return_counts=True)
                by_count = np.argsort(-counts, kind="stable")  # small numbers for frequent words
                place = np.empty(len(words), np.uint32)
                place[by_count] = np.arange(len(words), dtype=np.uint32)
                own = [lists(batch.column(i).slice(at, len(texts))) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *own, lists(pa.array(sizes)), pa.array([_shrunk(words[by_count])]),
                     pa.array([_shrunk(place[where])]), pa.array([len(tokens)])],
                    names=["chunk", "keys", "training", "sizes", "words", "tokens", "n"])
                at, number = at + len(texts), number + 1

    chunks = stored(docs.select(key, F.coalesce(is_training, F.lit(False)).alias("training"),
                                F.col(text).cast("binary"))
                    .mapInArrow(tokenise, f"chunk long, keys array<{kind}>, training array<boolean>, "
                                          "sizes array<long>, words binary, tokens binary, n long"), "tokens")
    shards = max(1, -(-(chunks.agg(F.sum("n")).first()[0] or 0) // shard_ngrams))

    def levels(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        tokens = _restored(row["words"], np.uint64)[_restored(row["tokens"], np.uint32)]
        for n in range(1, order + 1):
            keys = tokens if n == 1 else _ngrams(tokens, np.array(row["sizes"]), n)
            yield n, *np.unique(keys, return_inverse=True)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(lambda i: {c: batch.column(c)[i].as_py() for c in batch.schema.names}, range(len(batch))):
                used = np.repeat(np.array(row["training"]), row["sizes"])
                for n, keys, where in levels(row):
                    counts = np.bincount(where[used], minlength=len(keys))
                    edges = _edges(n, shards)
                    cuts = [0, *np.searchsorted(keys, np.array(edges[1:-1], np.uint64)).tolist(), len(keys)]
                    parts = [(_shrunk(np.diff(keys[a:b], prepend=np.uint64(0))), _shrunk(counts[a:b]))
                             for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["chunk"]] * shards), pa.array([n] * shards, pa.int32()),
                         pa.array(range(shards), pa.int32()), *map(pa.array, zip(*parts))],
                        names=["chunk", "n", "shard", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        n, shard = asked.column("n")[0].as_py(), asked.column("shard")[0].as_py()
        wanted = [np.cumsum(_restored(k.as_py(), np.uint64), dtype=np.uint64) for k in asked.column("keys")]
        counts = np.concatenate([_restored(c.as_py(), np.int64) for c in asked.column("counts")])
        keys = np.concatenate(wanted)
        trained = counts > 0
        keys, where = np.unique(keys[trained], return_inverse=True)
        counts = np.bincount(where, weights=counts[trained], minlength=len(keys)).astype(np.int64)
        codes = counts if n == 1 else (1 + np.rint(np.log(np.maximum(counts, 1)) / STEP)).astype(np.uint16)
        first, end = _edges(n, shards)[shard:shard + 2]
        with tempfile.TemporaryDirectory() as folder:
            level = TrieLevel(keys, codes, first, end - first, folder)
            values = [_shrunk(level.lookup(w)) for w in wanted]
            del level
        size = len(values)
        return pa.table({"chunk": asked.column("chunk"), "n": asked.column("n"), "shard": asked.column("shard"),
                         "values": pa.array(values, pa.binary()), "total": pa.array([int(counts.sum())] * size),
                         "distinct": pa.array([len(keys)] * size)})

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: chunk.column(c)[0].as_py() for c in chunk.column_names}
        replies = answers.sort_by([("n", "ascending"), ("shard", "ascending")]).to_pylist()
        sizes = np.array(row["sizes"])
        starts = np.cumsum(sizes) - sizes
        total = sum(r["total"] for r in replies if r["n"] == 1)
        distinct = sum(r["distinct"] for r in replies if r["n"] == 1)
        for n, _, where in levels(row):
            found = np.concatenate([_restored(r["values"], np.int64 if n == 1 else np.uint16)
                                    for r in replies if r["n"] == n])[where]
            if n == 1:
                counts = found
                probability = (counts + 0.5) / (total + 0.5 * (distinct + 1))
                base, known, texts = np.log10(probability), counts > 0, counts[sizes[0] - 1]
            else:
                counts = np.where(found > 0, np.exp((found - 1.0) * STEP), 0.0)
                # A context occurs as often as the shorter n-gram that it is.
                before = np.roll(context, 1)
                before[starts] = texts
                probability = (counts + prior * probability) / (np.maximum(before, counts) + prior)
            context = counts
        add = lambda x: np.add.reduceat(x, starts)
        return pa.table([pa.array(row["keys"], chunk.schema.field("keys").type.value_type), pa.array(sizes),
                         pa.array(add(known.astype(np.int64))), pa.array([total] * len(sizes)),
                         pa.array(add(base)), pa.array(add(np.log10(probability)))],
                        names=[key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = (chunks.mapInArrow(ask, "chunk long, n int, shard int, keys binary, counts binary")
               .groupBy("n", "shard").applyInArrow(
                   answer, "chunk long, n int, shard int, values binary, total long, distinct long"))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
