"""Tests for the quality classifier against the closed-form posterior and held-out labels."""

import numpy as np
import pytest

from airledger.llm.discriminant import fit_discriminant, score_quality
from airledger.llm.frames import read_table
from airledger.llm.queries import quality_scores
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    points = [
        rng.normal(size=(40, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(0.5, size=(60, 3)),
    ]
    rows = [(point.tolist(), label) for label in (0, 1) for point in points[label]]
    train_df = table(spark, "statistics array<double>, label int", rows)
    model = fit_discriminant(train_df, width=3, pooling=0.3, shrinkage=0.2)

    class_covs = [np.cov(class_points.T, bias=True) for class_points in points]
    pooled_cov = 0.4 * class_covs[0] + 0.6 * class_covs[1]
    densities = []
    for label, prior in enumerate([0.4, 0.6]):
        covariance = 0.8 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + 0.2 * np.diag(
            np.diag(pooled_cov)
        )
        centered = np.vstack(points) - points[label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        row[0] for row in train_df.select(model.probability("statistics")).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def test_outliers_score_low_even_when_positive_class_has_higher_variance(spark):
    rows = [([-1.0], 1), ([1.0], 1), ([1.9], 0), ([2.1], 0)]
    model = fit_discriminant(
        table(spark, "statistics array<double>, label int", rows), width=1
    )
    points_df = table(
        spark,
        "statistics array<double>",
        [([value],) for value in (-50.0, -10.0, 2.0, 50.0)],
    )
    scored_df = points_df.withColumn("score", model.probability("statistics"))
    assert collect_sorted_tuples(scored_df.filter("score > 0.5"), "statistics[0]") == [
        (-10.0,)
    ]


def test_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_tuples(
        predictions_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.15 and true_positive_rate > 0.97


@pytest.mark.parametrize(
    "labels, fixed",
    [([], 0.5), ([(1, 1), (2, None)], 1.0), ([(1, 1), (2, 0), (None, 0)], None)],
)
def test_edge_case_rows_with_few_labels(spark, labels, fixed):
    rows = [(1, generate_text(1)), (2, "BUY!! " * 99), *make_edge_case_rows()]
    scores = collect_sorted_tuples(
        score_quality(documents(spark, rows), table(spark, LABELS_SCHEMA, labels * 2)),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 and fixed in (None, score) for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901]


def test_empty_input(spark):
    assert score_quality(
        documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()
