"""Toxicity scores from a small convolutional network over hashed words.

Words are hashed; those that occur in several training documents have an
embedding, all others share one. Filters of several widths slide over the
embeddings of the whole text, the strongest response of each filter counts, and
a logistic unit turns the responses into a score. The network is trained with
numpy on a bounded sample. On held-back documents of the sample, every language
gets the threshold that separates best; scores are shifted so that this threshold
has the same value everywhere. The language is guessed from function words in
the text, so a score depends on nothing but the text.

Null and empty texts are scored as texts without words. Without labels of both
kinds there is nothing to learn, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridefold.llm.word_hashes import BLANKS, PUNCTUATION, grouped, hashed_words

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
BUCKET_BITS = 24
#: Frequent function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the of and to is that it with for was",
    "de": "der die das und ist nicht ein zu von mit",
    "fr": "le les des est une pour dans du et au",
    "es": "el los las del y por con una para como",
}


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hashed_words(texts, BLANKS + PUNCTUATION)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), counts


@dataclass
class TextNetwork:
    """Row 0 of ``embeddings`` pads texts, row 1 stands for words without a row of their own."""

    row_of: np.ndarray  # by bucket
    embeddings: np.ndarray
    filters: list[np.ndarray]  # by width: (width * DIMENSIONS, FILTERS)
    biases: np.ndarray
    weights: np.ndarray
    intercept: float
    shifts: np.ndarray  # by language, the last for texts of no known one

    def padded(self, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows of all texts, each followed by padding, and where each begins."""
        pad = max(WIDTHS)
        starts = np.cumsum(counts) - counts
        places = np.arange(len(buckets)) + np.repeat(np.arange(len(counts)) * pad, counts)
        rows = np.zeros(len(buckets) + pad * len(counts), dtype=np.int32)
        rows[places] = self.row_of[buckets]
        return rows, starts + np.arange(len(counts)) * pad

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at every place, by width."""
        out = np.empty((len(rows), FILTERS * len(WIDTHS)), dtype=np.float32)
        for k, width in enumerate(WIDTHS):
            part = out[:, k * FILTERS:(k + 1) * FILTERS]
            part[:] = self.biases[k * FILTERS:(k + 1) * FILTERS]
            for j in range(width):
                table = self.embeddings @ self.filters[k][j * DIMENSIONS:(j + 1) * DIMENSIONS]
                part[:len(rows) - j] += table[rows[j:]]
        return out

    def raw_scores(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rows, starts = self.padded(buckets, counts)
        pooled = np.maximum(np.maximum.reduceat(self.responses(rows), starts, axis=0), 0)
        return pooled @ self.weights + self.intercept

    def scores(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        shifted = self.raw_scores(buckets, counts) + self.shifts[languages(buckets, counts)]
        return 1 / (1 + np.exp(-np.clip(shifted.astype(np.float64), -30, 30)))


_LANGUAGE_OF: dict[int, int] = {
    int(b): k for k, words in enumerate(FUNCTION_WORDS.values())
    for b in word_buckets([words.encode()])[0]}


def languages(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The number of each text's language in ``FUNCTION_WORDS``, or one more if it has none of the words."""
    known = np.array(sorted(_LANGUAGE_OF))
    at = np.minimum(np.searchsorted(known, buckets), len(known) - 1)
    hit = np.flatnonzero(known[at] == buckets)
    text = np.repeat(np.arange(len(counts)), counts)[hit]
    language = np.array([_LANGUAGE_OF[b] for b in known.tolist()])[at[hit]]
    n = len(FUNCTION_WORDS)
    votes = np.bincount(text * n + language, minlength=n * len(counts)).reshape(-1, n)
    return np.where(votes.any(axis=1), votes.argmax(axis=1), n)


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.05,
          threshold: float = 0.3, min_documents: int = 3, seed: int = 7) -> TextNetwork:
    """A network trained on the word buckets of labelled texts; a fifth of them sets the thresholds."""
    rng = np.random.default_rng(seed)
    seen, documents = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
    common = seen[np.argsort(-documents, kind="stable")][:min(65_000, int((documents >= min_documents).sum()))]
    row_of = np.ones(1 << BUCKET_BITS, dtype=np.uint16)
    row_of[common] = np.arange(2, len(common) + 2)
    size = FILTERS * len(WIDTHS)
    net = TextNetwork(
        row_of, rng.normal(0, 0.1, (len(common) + 2, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.3, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(size, np.float32), rng.normal(0.3, 0.1, size).astype(np.float32), -1.0,
        np.zeros(len(FUNCTION_WORDS) + 1))
    net.embeddings[0] = 0
    order = rng.permutation(len(texts))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    squares = [np.full_like(x, 1e-6) for x in (net.embeddings, *net.filters, net.biases, net.weights)]
    total = 1e-6
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), batch):
            part = used[at:at + batch]
            counts = np.array([len(texts[i]) for i in part])
            rows, starts = net.padded(np.concatenate([texts[i] for i in part]), counts)
            found = _conv(net, rows)
            ends = np.append(starts[1:], len(rows))
            peak = np.stack([s + found[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
            pooled = np.maximum(np.take_along_axis(found, peak, axis=0), 0)
            score = pooled @ net.weights + net.intercept
            error = ((1 / (1 + np.exp(-np.clip(score, -30, 30)))) - toxic[part]).astype(np.float32) / len(part)
            back = np.outer(error, net.weights) * (pooled > 0)
            steps = [np.zeros_like(net.embeddings), *map(np.zeros_like, net.filters), back.sum(axis=0), error @ pooled]
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    at_rows = rows[np.minimum(peak[:, own] + j, len(rows) - 1)]
                    piece = slice(j * DIMENSIONS, (j + 1) * DIMENSIONS)
                    steps[1 + k][piece] = np.einsum("bf,bfd->df", back[:, own], net.embeddings[at_rows])
                    np.add.at(steps[0], at_rows, back[:, own, None] * net.filters[k][piece].T[None])
            steps[0][0] = 0
            for value, square, step in zip((net.embeddings, *net.filters, net.biases, net.weights), squares, steps):
                square += step * step
                value -= rate * step / np.sqrt(square)
            total += float(error.sum()) ** 2
            net.intercept -= rate * float(error.sum()) / total ** 0.5
    _calibrate(net, [texts[i] for i in held], toxic[held], threshold)
    return net


def _conv(net: TextNetwork, rows: np.ndarray) -> np.ndarray:
    """As ``responses``, for few rows: without a table for every embedding."""
    padded = np.append(rows, np.zeros(max(WIDTHS) - 1, rows.dtype))
    values = net.embeddings[padded]
    wide = [np.hstack([values[j:j + len(rows)] for j in range(w)]) @ f for w, f in zip(WIDTHS, net.filters)]
    return np.hstack(wide) + net.biases


def _best_cut(scores: np.ndarray, toxic: np.ndarray) -> float | None:
    """The middle of the gap between scores where a cut gives the highest F1."""
    if not toxic.any() or toxic.all():
        return None
    order = np.argsort(-scores)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(scores) + 1) + toxic.sum())
    best = int(f1[:-1].argmax())
    return float(scores[order[best:best + 2]].mean())


def _calibrate(net: TextNetwork, texts: list[np.ndarray], toxic: np.ndarray, threshold: float) -> None:
    if not texts:
        return
    buckets, counts = np.concatenate(texts), np.array([len(t) for t in texts])
    scores, language = net.raw_scores(buckets, counts), languages(buckets, counts)
    level = float(np.log(threshold / (1 - threshold)))
    overall = _best_cut(scores, toxic)
    for k in range(len(net.shifts)):
        own = language == k
        # A handful of toxic documents says too little about a language's own threshold.
        cut = _best_cut(scores[own], toxic[own]) if toxic[own].sum() >= 10 else None
        cut = overall if cut is None else cut
        net.shifts[k] = 0.0 if cut is None else level - cut


def _bucket_rows(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_buckets([t.as_py() or b""])[0].tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["toxic", "buckets"])

    return docs.select("toxic", F.col(text).cast("binary")).mapInArrow(run, "toxic int, buckets binary")


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_documents: int = 8000, threshold: float = 0.3,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1; toxic from ``threshold``) of every whole text.

    Learns from at most ``max_documents`` of the documents in ``labels`` (``key``,
    ``toxic`` 0 or 1), half of them toxic if there are enough, chosen by a hash of the key.
    """
    known = labels.where(f"toxic in (0, 1) and `{key}` is not null").select(F.col(key).alias("_key"), "toxic")
    pick = lambda kind: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("_key"), "_key").limit(max_documents // 2)
    chosen = F.broadcast(pick(0).union(pick(1)))  # at most max_documents pairs of numbers
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sample = _bucket_rows(texts.join(chosen, "_key"), "_text").toArrow()
    toxic = sample.column(0).to_numpy().astype(np.float32)
    net = None
    if 0 < toxic.sum() < len(toxic):
        net = train([np.frombuffer(x.as_py(), np.int32) for x in sample.column(1)], toxic, threshold=threshold)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for group in grouped(t.as_py() or b"" for t in batch.column(1)):
                found.append(shared.value.scores(*word_buckets(group)) if shared.value else np.zeros(len(group)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {kind}, score double")
