"""Tests for the language identification CRF against brute-force enumeration and held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from airledger.llm import chain
from airledger.llm.frames import read_table
from airledger.llm.language import fit_language_model, identify_language
from airledger.llm.queries import document_languages
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text

TRAINING_ROWS = [
    (n, generate_text(n, 100, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark, [*TRAINING_ROWS, (90, None, "north"), (91, "unlabelled", None)]
        )
    )


@pytest.mark.parametrize("lane_steps", [2, 96])
def test_forward_backward_matches_brute_force(monkeypatch, lane_steps):
    monkeypatch.setattr(chain, "LANE_STEPS", lane_steps)
    rng = np.random.default_rng(0)
    boundaries = [0, 1, 8, 10]
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3)) + 4 * np.eye(3)
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(boundaries):
        steps = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[steps, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[steps, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = chain.forward_backward(
        chain.scores_to_potentials(scores),
        transitions,
        np.isin(np.arange(10), boundaries),
    )
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-4)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-4
    )


def test_labels_spans_in_code_switched_text(spark, model):
    text = f"{generate_text(100, 30, 'north')} 1999 {generate_text(101, 10, 'south')} {generate_text(102, 20, 'north')}"
    row = identify_language(documents(spark, [(1, text, "east")]), model).first()
    assert list(map(tuple, row.spans)) == [
        ("north", 0, 29),
        ("south", 31, 40),
        ("north", 41, 60),
    ]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(5 / 6, abs=0.03))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_words_in_unseen_script_are_labeled_undetermined(spark, model):
    greek_text = "λόγος και πράξη " * 10
    predictions_df = identify_language(
        documents(
            spark, [(1, greek_text), (2, greek_text + generate_text(100, 10, "south"))]
        ),
        model,
    )
    greek_row, mixed_row = predictions_df.orderBy("doc_id").collect()
    assert greek_row.lang_pred in SYLLABLES and greek_row.score == 0
    assert list(map(tuple, mixed_row.spans)) == [("und", 0, 29), ("south", 30, 39)]
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "south",
        pytest.approx(1 / 4, abs=0.02),
    )


def test_edge_case_rows_and_empty_input(spark, model):
    predictions = collect_sorted_tuples(
        identify_language(documents(spark, make_edge_case_rows()), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert (
        predictions[:4] == [(doc_id, "und", 0) for doc_id in range(900, 904)]
        and predictions[4][1] in SYLLABLES
    )
    assert [(lang, score > 0.95) for _, lang, score in predictions[5:]] == [
        ("north", True)
    ] * 5
    for text in (None, "1", "я"):
        assert (
            identify_language(documents(spark, [(1, text)]), model).first().lang_pred
            == "und"
        ) == (text != "я")
    untrained_model = fit_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        identify_language(documents(spark, [(1, "word")]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_training_does_not_depend_on_row_order(spark, model):
    retrained_model = fit_language_model(
        documents(spark, TRAINING_ROWS[::-1]).repartition(3)
    )
    assert (retrained_model.weights == model.weights).all()


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
