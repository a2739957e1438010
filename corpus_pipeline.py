"""Corpus pipeline: language ID, near-deduplication, decontamination, secret redaction and sequence packing.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return only ``DOCUMENT_COLUMNS`` and drop any others.
See each operator's docstring for how its stage handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.decontamination import drop_contaminated
from airledger.llm.frames import read_table
from airledger.llm.queries import (
    CONTAMINATION_MATCH_CONFIG,
    pack_documents,
    with_learned_language,
)
from airledger.llm.secret_scan import default_secret_filter, scan_secrets
from airledger.llm.simhash import drop_near_duplicates
from airledger.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have under half of their words in any one learned language.

    A missing ``lang`` is filled with the prediction. If no row has a ``lang`` label to train on, the result is empty.
    """
    identified_df = with_learned_language(docs.select(DOCUMENT_COLUMNS)).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate, keeping the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or an excerpt of one. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS),
        read_table(spark, sf_dir, "benchmark"),
        CONTAMINATION_MATCH_CONFIG,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept, and rows without findings are unchanged."""
    scanned_df = scan_secrets(
        docs.select(DOCUMENT_COLUMNS), default_secret_filter(spark)
    )
    n_chars = F.when(F.size("findings") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    return scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_language),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
