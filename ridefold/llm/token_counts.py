"""Token counts of texts, kept in a cache that later runs share.

A text is known by the SHA-256 digest of its normalised content, and a tokenizer by
that of its vocabulary file and library version. Counts already in the cache are
joined to the texts by these digests. Of the others, one text for each digest is
encoded, and its count is added to the cache: a run over a corpus that has grown
encodes only what is new, and copies are encoded once.

The cache is a Parquet folder with one subfolder for each tokenizer. Two runs that
add the same text at once do no harm, as only one of their equal rows is read.

Null texts count as empty and have no tokens. Every row of ``docs`` gives a row,
repeated rows and null keys included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefold.llm.storage import stored
from ridefold.llm.word_hashes import grouped

CACHE = "digest binary, n_tokens long, tokenizer string"


def _read_vocabulary(path: str) -> tuple[bytes, str]:
    """A vocabulary file and the digest of it and its library's version."""
    library = tokenizers if path.endswith(".json") else sentencepiece
    with open(path, "rb") as file:
        data = file.read()
    return data, hashlib.sha256(data + f"{library.__name__} {library.__version__}".encode()).hexdigest()


def _counter(path: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts, without added special ones."""
    if path.endswith(".json"):
        encoder = tokenizers.Tokenizer.from_buffer(data)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda texts: [len(x) for x in encoder.encode_batch(texts, add_special_tokens=False)]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
    return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of the texts that this tokenizer has counted before."""
    found = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: str, cache: str, normalised: Callable[[Column], Column] = lambda text: text,
                 group_size: int = 1 << 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``vocabulary`` is a file of the tokenizers (.json) or sentencepiece library, ``cache``
    a folder that all executors share. Texts that ``normalised`` makes equal must have
    equal counts; by default only equal texts share one.
    """
    spark = docs.sparkSession
    data, tokenizer = _read_vocabulary(vocabulary)
    shared = spark.sparkContext.broadcast(data)
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(normalised(body), 256)).alias("digest")
    keyed = docs.select(F.col(key).alias("id"), digest, F.octet_length(body).cast("long").alias("n_bytes"))
    keyed = stored(keyed, "text-digests")
    spark.createDataFrame([], CACHE).write.partitionBy("tokenizer").mode("append").parquet(cache)  # the first run has none

    # A digest is reduced to one of its rows before it meets the cache, so copies never gather in one task.
    distinct = keyed.groupBy("digest").agg(F.min("id").alias("id"))
    missing = (distinct.join(_cached(spark, cache, tokenizer), "digest", "left_anti")
               .select("id", F.col("digest").alias("wanted")))
    texts = docs.select(F.col(key).alias("own"), body.alias("body"), digest).join(
        missing, F.col("own").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("wanted")), "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary, shared.value)
        for batch in batches:
            distinct = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            counts = [n for group in grouped(distinct.values(), group_size) for n in count(group)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.binary()), pa.array(counts, pa.int64())],
                                             names=["digest", "n_tokens"])

    (texts.select("digest", "body").mapInArrow(run, "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(tokenizer)).write.partitionBy("tokenizer").mode("append").parquet(cache))
    # Stored, the counts meet the texts in a plain join, of which Spark splits the parts that hold many copies.
    counts = stored(distinct.select("digest").join(_cached(spark, cache, tokenizer), "digest"), "token-counts")
    return (keyed.join(counts, "digest", "left")
            .select(F.col("id").alias(key), "n_bytes", "n_tokens"))
