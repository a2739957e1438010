"""Tests for base counts, tokenizer metrics and their thresholds. The noisy texts are synthetic."""

import math
from collections import Counter

import pytest

from airledger.llm.fertility import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    VOCABULARY_FILES,
    apply_fertility_rules,
    measure_fertility,
)
from airledger.llm.queries import fertility_verdicts
from airledger.llm.queries_sql import BASE_COUNTS
from airledger.llm.vocabularies import Vocabulary
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, run_sql


def test_base_counts_match_reference_sql(spark, data_root):
    columns, expected = run_sql(BASE_COUNTS, data_root / "sf0.001", "documents")
    assert (
        collect_sorted_tuples(
            fertility_verdicts(spark, data_root / "sf0.001"), *columns
        )
        == expected
    )


def test_base_counts_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "a a a a", "é<|>\n \n \né<|>\né<|>\r", "x a b", "c d"]
    counts = collect_sorted_tuples(
        measure_fertility(documents(spark, list(enumerate(texts)))),
        "doc_id",
        *COUNT_COLUMNS,
    )
    expected = [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 12, 9, 1, 0),
        (3, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
    ]
    assert [row[1:] for row in counts] == expected


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_metrics_match_full_text_tokenization(spark, name):
    text = generate_text(1, 40) + " 𓀀𓀁"
    vocabulary = Vocabulary.read(name)
    token_ids = vocabulary.encoder()(text)
    num_fallbacks = sum(map(set(vocabulary.fallback_ids()).__contains__, token_ids))
    entropy = -sum(
        n / len(token_ids) * math.log2(n / len(token_ids))
        for n in Counter(token_ids).values()
    )
    expected = (
        len(text.replace(" ", "")) / len(token_ids),
        num_fallbacks / len(token_ids),
        entropy / math.log2(len(token_ids)),
    )
    assert num_fallbacks > 0
    metrics_df = measure_fertility(documents(spark, [(1, text)]), [vocabulary])
    assert collect_sorted_tuples(metrics_df, *METRIC_COLUMNS) == [
        pytest.approx(expected)
    ]


def test_thresholds_are_per_language_with_fallback_to_script(spark):
    clean_rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["north", "east"] * 40)
    ]
    noise = " ".join(f"z{chr(0x13000 + n)}q{n}" for n in range(100))
    duplicate_noise_rows = [(200 + n, noise, "north") for n in range(60)]
    fallback_rows = [(100, noise, None), (101, generate_text(101, 300, "east"), "rare")]
    result_df = apply_fertility_rules(
        documents(spark, clean_rows + fallback_rows + duplicate_noise_rows)
    )
    assert [
        doc_id
        for doc_id, is_kept in collect_sorted_tuples(result_df, "doc_id", "kept")
        if is_kept
    ] == [*range(80), 101]
    assert collect_sorted_tuples(
        result_df.filter("doc_id = 100"), "script", "outside"
    ) == [("Latin", list(METRIC_COLUMNS))]


def test_edge_case_rows_and_empty_input(spark):
    actual = collect_sorted_tuples(
        apply_fertility_rules(documents(spark, make_edge_case_rows())),
        "doc_id",
        "n_words",
        "kept",
    )
    short_rows = [
        (900, 0, False),
        (901, 0, False),
        (902, 0, False),
        (903, 2, False),
        (904, 3, False),
    ]
    assert actual == [
        *short_rows,
        (905, 50_000, True),
        *[(950, 120, True)] * 3,
        (None, 120, True),
    ]
    assert apply_fertility_rules(documents(spark, [])).isEmpty()
