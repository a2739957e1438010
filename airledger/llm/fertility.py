"""Quality filtering by tokeniser fertility: reject texts that are outliers for their language under public vocabularies."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import offsets_to_segment_ids, segment_sums
from airledger.llm.frames import with_struct_fields
from airledger.llm.statistics import compute_base_counts, count_codes_per_text
from airledger.llm.texts import (
    Kernel,
    Parts,
    code_points,
    map_texts,
    struct_array,
    split_words,
)
from airledger.llm.vocabularies import (
    ENCODING_SLICE_BYTES,
    Vocabulary,
    WordCache,
    unpack_token_ids,
)
from airledger.operators.joins import join_lookup
from airledger.session import materialize

VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Unicode scripts that get their own metric bounds. All remaining scripts are grouped under "Other".
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Han Hiragana Katakana Hangul".split()

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")

# The token entropy of prose plateaus at about this many bits, however long the text.
_ENTROPY_CEILING = 8


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the base rules and for outlier detection.

    Bounds extend beyond the quartiles by ``fence`` interquartile ranges or the metric's slack, whichever is larger.
    A language or script gets bounds only if at least ``min_documents`` distinct texts pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    chars_per_token_slack: float = 0.2
    fallback_share_slack: float = 0.05
    token_entropy_slack: float = 0.08
    min_documents: int = 30


def measure_fertility(
    docs: DataFrame, vocabularies: Sequence[Vocabulary] | None = None
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `METRIC_COLUMNS` and the dominant ``script``, computed from the full ``text``.

    Each metric is averaged over the vocabularies, and every word is tokenised as if preceded by a space.
    ``token_entropy`` is normalised by the maximum for a text of that length, so prose scores close to 1.
    Null or blank texts get zero for all counts and metrics, and the script "Other".
    """
    vocabularies = vocabularies or [Vocabulary.read(name) for name in VOCABULARY_FILES]
    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in METRIC_COLUMNS),
        "script string",
    ]
    metrics = map_texts(
        lambda: _make_fertility_kernel(vocabularies),
        ", ".join(fields),
        "text",
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    return with_struct_fields(docs, metrics)


def fit_metric_bounds(
    metrics_df: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Compute each metric's accepted range per ``script`` and ``lang``, plus a per-script fallback with null ``lang``.

    Quartiles are exact to three decimals, over all texts that pass the base rules. Rows are deduplicated first so
    that a heavily duplicated text can't skew the bounds. Rounding limits task memory for a dominant language.
    """
    distinct_df = (
        metrics_df.filter(~_fails_base_rules(rules))
        .select("script", "lang", *COUNT_COLUMNS, *METRIC_COLUMNS)
        .distinct()
    )
    lang_keys = F.array_distinct(F.array(F.col("lang"), F.lit(None)))
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.75]).alias(name)
        for name in METRIC_COLUMNS
    ]
    grouped = distinct_df.withColumn("lang", F.explode(lang_keys)).groupBy(
        "script", "lang"
    )

    def build_bounds(name: str) -> Column:
        q1, q3 = F.col(name)[0], F.col(name)[1]
        margin = F.greatest(
            (q3 - q1) * rules.fence, F.lit(getattr(rules, f"{name}_slack"))
        )
        return F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high")).alias(
            name
        )

    quartiles_df = grouped.agg(F.count("*").alias("texts"), *quartiles).filter(
        F.col("texts") >= rules.min_documents
    )
    return quartiles_df.select(
        "script", "lang", F.struct(*map(build_bounds, METRIC_COLUMNS)).alias("bands")
    )


def apply_fertility_rules(
    docs: DataFrame,
    rules: FertilityRules = FertilityRules(),
    vocabularies: Sequence[Vocabulary] | None = None,
    bounds_df: DataFrame | None = None,
) -> DataFrame:
    """Return the metrics, ``base_failed``, ``outside`` and ``kept`` for each (``doc_id``, ``text``, ``lang``) row.

    ``outside`` lists the metrics that are out of bounds; bounds are inclusive. Each row uses its language's bounds,
    falling back to its script's if the language is null or has none. Bounds are fitted on the input unless
    ``bounds_df`` is given. A text with no bounds is checked against the base rules only, which null and empty
    texts fail. Duplicate rows and null ids get no special handling, other columns are ignored, and empty input
    produces empty output.
    """
    input_df = docs.select("doc_id", F.col("lang").cast("string"), "text")
    metrics_df = materialize(measure_fertility(input_df, vocabularies).drop("text"))
    bounds_df = (
        materialize(fit_metric_bounds(metrics_df, rules))
        if bounds_df is None
        else bounds_df
    )
    script_bounds_df = bounds_df.filter("lang IS NULL").select(
        "script", F.col("bands").alias("script_bands")
    )
    joined_df = join_lookup(metrics_df, bounds_df, ["script", "lang"], "doc_id", "left")
    joined_df = join_lookup(joined_df, script_bounds_df, "script", "doc_id", "left")

    bounds = F.coalesce("bands", "script_bands")
    violations = [
        F.when(~F.col(name).between(bounds[name]["low"], bounds[name]["high"]), name)
        for name in METRIC_COLUMNS
    ]
    flagged_df = joined_df.withColumns(
        {
            "base_failed": _fails_base_rules(rules),
            "outside": F.array_compact(F.array(*violations)),
        }
    )
    passes_rules = ~F.col("base_failed") & (F.size("outside") == 0)
    return flagged_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        *METRIC_COLUMNS,
        "script",
        "outside",
    )


def _fails_base_rules(rules: FertilityRules) -> Column:
    word_count = F.col("n_words")
    return (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )


def _make_fertility_kernel(vocabularies: Sequence[Vocabulary]) -> Kernel:
    tokenizers = [
        (WordCache(vocabulary.encoder()), vocabulary.fallback_ids())
        for vocabulary in vocabularies
    ]

    def measure_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        counts = compute_base_counts(texts, words)
        vocab_metrics = [
            _compute_token_metrics(
                words.join(cache.encode(words.vocabulary)),
                fallback_ids,
                counts["word_chars"],
            )
            for cache, fallback_ids in tokenizers
        ]
        return struct_array(
            **counts,
            **dict(zip(METRIC_COLUMNS, np.mean(vocab_metrics, axis=0))),
            script=_detect_dominant_scripts(words),
        )

    return measure_batch


def _compute_token_metrics(
    encoded: pa.BinaryArray, fallback_ids: list[int], char_counts: np.ndarray
) -> list[np.ndarray]:
    token_ids, offsets = unpack_token_ids(encoded)
    token_counts = np.maximum(np.diff(offsets), 1)
    text_indices, _, frequencies = count_codes_per_text(token_ids, offsets)
    probabilities = frequencies / token_counts[text_indices]
    entropy = np.bincount(
        text_indices, probabilities * np.log2(1 / probabilities), len(token_counts)
    )
    fallback_counts = segment_sums(np.isin(token_ids, fallback_ids), offsets)
    return [
        char_counts / token_counts,
        fallback_counts / token_counts,
        entropy / np.clip(np.log2(token_counts), 1, _ENTROPY_CEILING),
    ]


def _detect_dominant_scripts(words: Parts) -> pa.Array:
    """Return each text's most common script, by each word's first character. Words starting with a non-letter are ignored."""
    script_names = ["Other", *SCRIPTS]
    pattern = regex.compile(
        "|".join([*(rf"(\p{{Script={name}}})" for name in SCRIPTS), r"\p{L}"])
    )
    characters, offsets = code_points(words.vocabulary)
    first_chars, first_char_indices = np.unique(
        characters[offsets[:-1]], return_inverse=True
    )
    matches = [pattern.match(chr(code_point)) for code_point in first_chars]
    script_ids = np.array(
        [(match.lastindex or 0) if match else len(script_names) for match in matches],
        np.int64,
    )
    num_bins = len(script_names) + 1
    flat_indices = (
        offsets_to_segment_ids(words.offsets) * num_bins
        + script_ids[first_char_indices][words.codes]
    )
    script_counts = np.bincount(flat_indices, minlength=len(words.counts) * num_bins)
    return pa.array(script_names).take(
        script_counts.reshape(-1, num_bins)[:, :-1].argmax(axis=1)
    )
