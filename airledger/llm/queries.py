"""Queries that run each operator with its production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    chat,
    decontamination,
    discriminant,
    extraction,
    fertility,
    language,
    packing,
    secret_scan,
)
from airledger.llm.frames import is_held_out, read_table
from airledger.llm.simhash import group_near_duplicates
from airledger.llm.suffix_dedup import remove_duplicate_substrings
from airledger.llm.vocabularies import Vocabulary

PACKING_VOCABULARY = "word_bpe_49k.json"
# 80 characters approximate the 13-gram overlap that Brown et al. (2020) count as contamination.
CONTAMINATION_MATCH_CONFIG = decontamination.MatchConfig(excerpt_chars=80)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, tokeniser metrics and whether it passes the filter."""
    return fertility.apply_fertility_rules(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and the digest of the deduplicated text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, parse them back, and hash each conversation's turns and the text in its loss spans.

    Computing a digest requires the whole conversation in one row; the formatted samples have no such requirement.
    """
    samples = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("text"))
    )
    parsed_df = samples.withColumn("turns", chat.parse_turns(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = chat.extract_span_texts(F.col("text"), F.col("loss_spans"))
    texts = F.struct(
        "sample",
        F.array_join(lines, "").alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(texts)).alias("texts"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(texts.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(texts.loss, ''))) AS loss_chars",
        "sha2(array_join(texts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels outside the 25% holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = discriminant.score_quality(
        read_table(spark, data_dir, "documents"), labels
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the packing plan for the documents, replacing each chunk's token ids with a checksum."""
    chunks_df = packing.tokenize_and_chunk(
        docs, Vocabulary.read(PACKING_VOCABULARY, tokenizer_dir)
    )
    return packing.pack_best_fit(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and span of each secret detected in a document, along with the redacted text."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = secret_scan.scan_secrets(
        docs, secret_scan.default_secret_filter(spark)
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(findings)) AS n_secrets",
        "findings",
        "redacted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and code-switching spans, training on the documents outside the 25% holdout."""
    predictions_df = with_learned_language(read_table(spark, data_dir, "documents"))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def with_learned_language(docs: DataFrame) -> DataFrame:
    return language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full and partial matches of benchmark items in the documents, with their position and edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs, benchmark, CONTAMINATION_MATCH_CONFIG
    )
