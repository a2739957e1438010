"""Secret scanning: high-recall patterns find candidates, and a random forest filters out the false positives."""

import json
import re
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.forest import RandomForest, fit_random_forest
from airledger.llm.frames import with_struct_fields
from airledger.llm.secret_candidates import (
    RULES,
    CandidateFeatureExtractor,
    find_candidates,
)
from airledger.llm.secret_examples import generate_synthetic_findings
from airledger.llm.texts import Kernel, map_texts, struct_array
from airledger.llm.vocabularies import Vocabulary

DICTIONARY_FILE = "word_bpe_49k.json"
REDACTION = "<SECRET>"

_RESULT_SCHEMA = "n_candidates long, findings array<struct<rule:string, start:long, end:long, score:double>>, redacted string"
_FINDING_TYPE = pa.struct(
    {"rule": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SecretFilter:
    """A false-positive filter. If ``forest`` is None (no training data), every candidate is treated as a secret."""

    dictionary: tuple[str, ...]
    forest: RandomForest | None


def dictionary_words(vocabulary: Vocabulary) -> tuple[str, ...]:
    """Return the whole words of at least four letters from a vocabulary with end-of-word markers."""
    tokens = json.loads(vocabulary.content)["model"]["vocab"]
    return tuple(
        token.removesuffix("</w>")
        for token in tokens
        if re.fullmatch("[a-z]{4,}</w>", token)
    )


def fit_secret_filter(
    findings: DataFrame,
    dictionary: tuple[str, ...],
    max_findings: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretFilter:
    """Train on at most ``max_findings`` labelled findings with columns ``text``, ``path``, ``start`` and ``is_secret``.

    A label applies to the candidate whose span contains ``start``. Rows with no such candidate or no label are
    skipped, and findings with identical features and label are deduplicated.
    """
    features = map_texts(
        lambda: _make_feature_kernel(dictionary),
        "array<double>",
        "text",
        "path",
        F.col("start").cast("string"),
    )
    labelled_df = findings.filter("start IS NOT NULL AND is_secret IS NOT NULL")
    examples_df = labelled_df.select(
        features.alias("features"), F.col("is_secret").cast("int").alias("label")
    )
    examples_df = examples_df.filter("features IS NOT NULL").distinct()
    # Bagging samples per partition, so coalesce to one partition to make the forest reproducible on any cluster.
    train_df = (
        examples_df.orderBy(F.xxhash64("features"), "label")
        .limit(max_findings)
        .coalesce(1)
        .cache()
    )
    try:
        return SecretFilter(
            dictionary,
            (
                fit_random_forest(train_df, num_trees, max_depth)
                if train_df.count()
                else None
            ),
        )
    finally:
        train_df.unpersist()


def default_secret_filter(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SecretFilter:
    """Train a filter on the output of `generate_synthetic_findings`, using a public vocabulary as the dictionary."""
    dictionary = dictionary_words(Vocabulary.read(DICTIONARY_FILE, tokenizer_dir))
    return fit_secret_filter(generate_synthetic_findings(spark, dictionary), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, the ``findings`` that score at least ``threshold``, and the full ``redacted`` text.

    A finding contains its rule, score and span in code points, but not the secret itself. A null text has no findings
    and stays null, and a null path is treated as empty. Returns one row per input row, without a shuffle.
    """
    scanned_df = with_struct_fields(
        docs,
        map_texts(
            lambda: _make_scan_kernel(model, threshold),
            _RESULT_SCHEMA,
            "text",
            path_col,
        ),
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def _make_feature_kernel(dictionary: tuple[str, ...]) -> Kernel:
    extractor = CandidateFeatureExtractor(dictionary)

    def extract_features(text: str, path: str, start: str) -> list[float] | None:
        matching = (
            candidate
            for candidate in find_candidates(text)
            if candidate.start <= int(start) < candidate.end
        )
        return next(
            (extractor.features(text, path, candidate) for candidate in matching), None
        )

    return lambda *columns: pa.array(
        map(extract_features, *(c.to_pylist() for c in columns)), pa.list_(pa.float64())
    )


def _make_scan_kernel(model: SecretFilter, threshold: float) -> Kernel:
    extractor = CandidateFeatureExtractor(model.dictionary)

    def score_candidates(text: str, path: str) -> list[tuple[str, int, int, float]]:
        scored = []
        for candidates in batched(find_candidates(text), 1_000):
            features = np.array(
                [extractor.features(text, path, candidate) for candidate in candidates]
            )
            scores = (
                model.forest.probability(features)
                if model.forest
                else np.ones(len(features))
            )
            scored += [
                (c.rule, c.start, c.end, score)
                for c, score in zip(candidates, scores.tolist())
            ]
        return scored

    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        """Prefilter the batch with one Arrow regex, so only matching texts are processed in Python or sent back to the JVM."""
        counts = np.zeros(len(texts), np.int64)
        findings = [()] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "|".join(RULES.values()))
        ).to_pylist():
            text = texts[row].as_py()
            scored = score_candidates(text, paths[row].as_py())
            counts[row], findings[row] = len(scored), [
                finding for finding in scored if finding[3] >= threshold
            ]
            if findings[row]:
                boundaries = [
                    0,
                    *(pos for finding in findings[row] for pos in finding[1:3]),
                    len(text),
                ]
                redacted[row] = REDACTION.join(
                    text[start:end] for start, end in batched(boundaries, 2)
                )
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        return struct_array(
            n_candidates=counts,
            findings=findings_array,
            redacted=pa.array(redacted, pa.string()),
        )

    return scan
