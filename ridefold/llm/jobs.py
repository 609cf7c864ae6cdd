"""Runnable corpus jobs: ``(spark, data_dir) -> DataFrame`` over Parquet tables.

``data_dir`` holds ``documents``, ``labels`` and ``embeddings``. Tokenising jobs read
their vocabulary from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefold.llm import (byte_pairs, fill_in_middle, inner_products, language_model, packing, periodic_runs,
                          quality_rules, secrets, shared_lines, simhash, token_counts, toxicity)
from ridefold.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text statistics and whether it is worth keeping."""
    return quality_rules.judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    return inner_products.top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores; one fold of documents is held out of training."""
    held_out = _fold(4) == 2
    scores = toxicity.toxicity_scores(table(spark, data_dir, "documents"),
                                      table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents; one fold is held out of the counts."""
    held_out = _fold(5) == 1
    scores = language_model.score_documents(table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return shared_lines.without_copied_lines(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    path = vocabulary()
    coded = byte_pairs.decode(byte_pairs.encode(table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in each document."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secrets.written("pattern_spans"), 256).alias("base_sha256"),
                        secrets.written("spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document stands where in the training sequences."""
    pieces = packing.packed_documents(table(spark, data_dir, "documents"), vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_copies(table(spark, data_dir, "documents"))


def document_lengths(spark: SparkSession, data_dir: str, cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of all documents, and which have more than ``limit`` tokens.

    ``cache`` is the folder of counts to use and add to; by default the run starts a new one.
    """
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"),
                                       cache or new_run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run of words, with digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    # The greatest length, then the least start and period; null without a run.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length, start, period = best["length"], -best["start"], -best["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged to train the filling of gaps, with digests of the
    example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))
