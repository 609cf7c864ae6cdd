"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and stored. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridefold.llm import jobs, packing, quality_rules, secrets, shared_lines, simhash
from ridefold.llm.storage import stored


def _with_text(docs: DataFrame, frame: DataFrame) -> DataFrame:
    """``frame`` with the columns of ``docs`` and a character count that fits its text."""
    if "n_chars" in docs.columns:
        frame = frame.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return frame.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    verdicts = quality_rules.judge_documents(docs, jobs.table(spark, data_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing left go."""
    left = shared_lines.without_copied_lines(docs)
    return _with_text(docs, left.where((F.col(left.columns[-1]) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return _with_text(docs, secrets.without_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their tokens."""
    return packing.packed_documents(docs, jobs.vocabulary())


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_copied_lines),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
