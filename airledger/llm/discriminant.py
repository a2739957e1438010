"""A quality classifier: regularized quadratic discriminant analysis (Friedman, 1989) on document statistics."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import segment_sums
from airledger.llm.statistics import compute_base_counts, count_codes_per_text
from airledger.llm.texts import (
    Kernel,
    all_characters,
    code_points,
    list_array,
    map_texts,
    split_words,
)
from airledger.session import materialize

STATISTICS = (
    "length",
    "word_length",
    "variety",
    "symbols",
    "capitals",
    "punctuation",
    "short_words",
    "letterless_words",
    "commonest_word",
    "repeated_words",
)

# Prevents a constant feature from making the covariance matrix singular.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. The inverse Cholesky factor is precomputed for scoring."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """Class densities for labels 0 and 1, omitting any label without training examples.

    Far from the training data the higher-variance class dominates, which could accept unseen kinds of low-quality
    text. Label 0 therefore also gets a uniform density, which outweighs label 1 beyond a Mahalanobis distance of
    ``max_distance`` from the positive examples.
    """

    classes: dict[int, ClassDensity]
    max_distance: float = 20.0

    def probability(self, statistics: Column | str) -> Column:
        """Return the probability of label 1. If training saw only one label, return that label; if none, 0.5."""
        if len(self.classes) < 2:
            return F.lit(float(next(iter(self.classes), 0.5)))
        negative = self.classes[0]
        positive = self.classes[1]
        uniform_log_density = positive.log_scale - self.max_distance**2 / 2

        def score(batch: pa.Array) -> pa.Array:
            features = batch.flatten().to_numpy().reshape(-1, len(positive.mean))
            log_odds = positive.log_density(features) - np.logaddexp(
                negative.log_density(features), uniform_log_density
            )
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        return F.arrow_udf(score, "double")(statistics)


def document_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` for a whole text, transformed toward normality: log for sizes, arcsine-sqrt for ratios."""
    return map_texts(_make_statistics_kernel, "array<double>", text)


def fit_discriminant(
    examples: DataFrame,
    width: int = len(STATISTICS),
    pooling: float = 0.2,
    shrinkage: float = 0.1,
) -> DiscriminantModel:
    """Fit on all (``statistics``, ``label``) rows in one aggregation, collecting only the moments to the driver.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward the pooled
    variances by ``shrinkage``. Labels other than 0 and 1 are ignored.
    """
    feature_exprs = [f"statistics[{i}]" for i in range(width)]
    means = ", ".join(f"avg({feature})" for feature in feature_exprs)
    products = ", ".join(
        f"avg({a} * {b})" for a, b in combinations_with_replacement(feature_exprs, 2)
    )
    by_label = examples.filter("label IN (0, 1)").groupBy("label")
    moments = by_label.agg(
        F.count("*"), F.expr(f"array({means})"), F.expr(f"array({products})")
    ).collect()

    total = sum(row[1] for row in moments)
    class_params = {}
    for label, count, mean, upper_triangle in moments:
        second_moment = np.zeros((width, width))
        second_moment[np.triu_indices(width)] = upper_triangle
        class_params[int(label)] = (
            count / total,
            np.array(mean),
            second_moment + np.triu(second_moment, 1).T - np.outer(mean, mean),
        )
    pooled_cov = sum(
        (prior * cov for prior, _, cov in class_params.values()),
        np.zeros((width, width)),
    )

    def regularize(cov: np.ndarray) -> np.ndarray:
        blended_cov = (1 - pooling) * cov + pooling * pooled_cov
        return (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE
        )

    return DiscriminantModel(
        {
            label: ClassDensity.of(prior, mean, regularize(cov))
            for label, (prior, mean, cov) in class_params.items()
        }
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return a ``score`` and ``predicted`` label for every document.

    Scores depend only on the text, and null text is scored as empty. A score equal to the threshold predicts 1.
    Null labels and ids are excluded from training, and duplicate labels count once. Each input row produces one
    output row, and other columns are ignored. See `DiscriminantModel.probability` for labels with no examples.
    """
    features_df = materialize(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )
    labels_df = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    model = fit_discriminant(features_df.join(labels_df, "doc_id"))
    scored_df = features_df.select(
        "doc_id", model.probability("statistics").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _make_statistics_kernel() -> Kernel:
    all_chars = all_characters()
    is_letter = np.strings.isalpha(all_chars)
    is_uppercase = np.strings.isupper(all_chars)
    is_punctuation = ~np.strings.isalnum(all_chars)

    def compute_statistics(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        counts = compute_base_counts(texts, words)
        n_words = counts["n_words"]
        n_chars = counts["word_chars"]
        characters, offsets = code_points(words.vocabulary)
        letter_counts = segment_sums(is_letter[characters], offsets)
        text_indices, _, word_counts = count_codes_per_text(words.codes, words.offsets)
        top_word_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(top_word_repeats, text_indices, word_counts - 1)

        def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            # Additive smoothing prevents extreme ratios for very short texts.
            return np.arcsin(np.sqrt(numerator / (denominator + 10)))

        columns = [
            np.log1p(n_words),
            np.log((n_chars + 50) / (n_words + 10)),
            np.log(np.bincount(text_indices, minlength=len(texts)) + 2)
            / np.log(n_words + 2),
            arcsine_ratio(counts["n_symbols"], n_chars),
            arcsine_ratio(
                words.total(segment_sums(is_uppercase[characters], offsets)), n_chars
            ),
            arcsine_ratio(
                words.total(segment_sums(is_punctuation[characters], offsets)), n_chars
            ),
            arcsine_ratio(
                words.total((letter_counts > 0) & (letter_counts <= 3)) + 4, n_words
            ),
            arcsine_ratio(words.total(letter_counts == 0), n_words),
            arcsine_ratio(top_word_repeats, n_words),
            arcsine_ratio(counts["n_repeat_words"], n_words),
        ]
        return list_array(
            np.arange(len(texts) + 1) * len(columns), np.column_stack(columns).ravel()
        )

    return compute_statistics
