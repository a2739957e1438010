"""Tests for pigeonhole matching against a full edit distance matrix. Benchmark items and edited copies are synthetic."""

from random import Random

import numpy as np
import pytest

from airledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from airledger.llm.edit_distance import find_best_match
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(pattern, 1):
        row = np.concatenate(
            [[prefix_len], np.minimum(row[:-1] + (text_chars != char), row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_myers_distance_matches_reference():
    rng = Random(1)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(min_len, 150)))
            for min_len in (1, 0)
        )
        assert find_best_match(pattern, text)[0] == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(0.25, block_chars=400),
        MatchConfig(0.0),
        MatchConfig(0.02),
    ],
)
def test_finds_exactly_the_items_within_max_edit_distance(spark, matching):
    rng = Random(2)
    items = [
        "".join(rng.choices("abcdя", k=size)) for size in (20, 21, 39, 64, 65, 130, 300)
    ] + ["ab" * 30]
    texts = []
    for item in items * 10:
        num_edits = max(int(len(item) * matching.error_rate) + rng.randint(-2, 3), 0)
        prefix, suffix = (
            "".join(rng.choices("abcd", k=rng.choice([0, 40]))) for _ in range(2)
        )
        texts.append(prefix + apply_random_edits(item, num_edits, rng) + suffix)
    distances = [
        (d, i, reference_edit_distance(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, distance)
        for d, i, distance in distances
        if distance <= int(len(items[i]) * matching.error_rate)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    assert (
        collect_sorted_tuples(
            find_contamination(docs_df, benchmark_df, matching),
            "doc_id",
            "item_id",
            "distance",
        )
        == expected
    )
    assert (
        drop_contaminated(docs_df, benchmark_df, matching).count()
        == len(texts) - len({d for d, *_ in expected})
        > 0
    )


def test_locates_reformatted_item_and_ignores_edge_case_rows(spark):
    item = "Which river runs through the old town?"
    reformatted_item = "WHICH river,\n  runs thru the old-town"
    text = f"{generate_text(1, 50_000)} 😀 {reformatted_item}!"
    rows = [
        (1, text),
        (1, text),
        (2, item[:19]),
        (3, item[19:]),
        (None, item),
        *make_edge_case_rows(),
    ]
    items = [
        (7, item + " "),
        (7, item + " "),
        (8, None),
        (9, ""),
        (10, "the"),
        (None, "?" * 99),
    ]
    benchmark_df = add_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    matches = collect_sorted_tuples(
        find_contamination(documents(spark, rows), benchmark_df)
    )
    assert matches == [
        (1, 7, 3, text.index(reformatted_item), len(text) - 1, True)
    ] * 2 + [(None, 7, 0, 0, len(item) - 1, True)]
    assert find_contamination(documents(spark, [(1, None)]), benchmark_df).isEmpty()
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    assert drop_contaminated(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(rows)


def test_finds_exactly_the_excerpts_within_max_edit_distance(spark):
    rng = Random(3)
    item = "".join(rng.choices("abcdя", k=239))
    # The item's 24 segments form six sections. Each excerpt is (start, end, max_edits).
    excerpts = [(0, 119, 11), (39, 119, 7), (79, 159, 7), (119, 199, 7), (159, 239, 7)]
    substrings = [
        item[start : start + rng.randint(60, 239)]
        for start in rng.choices(range(120), k=80)
    ]
    texts = [
        f"dcba{apply_random_edits(text, rng.randint(0, len(text) // 6), rng)}abcd"
        for text in [item, *substrings]
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        excerpt_distances = [
            distance
            for start, end, max_edits in excerpts
            if (distance := reference_edit_distance(item[start:end], text)) <= max_edits
        ]
        if (distance := reference_edit_distance(item, text)) <= 23:
            expected.append((doc_id, distance, True))
        elif excerpt_distances:
            expected.append((doc_id, min(excerpt_distances), False))
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, item)])
    matches_df = find_contamination(
        docs_df, benchmark_df, MatchConfig(excerpt_chars=80)
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "distance", "whole") == expected
    assert {is_full_match for *_, is_full_match in expected} == {True, False} and len(
        expected
    ) < len(texts)


def test_drops_long_overlaps_and_keeps_short_ones(spark):
    item = generate_text(7, 70)
    padding = generate_text(8, 20, "east")
    substrings = [
        (size, item[start : start + size])
        for size in (60, 160)
        for start in range(len(item) - size)
    ]
    docs_df = documents(
        spark, [(size, f"{padding} {text} {padding}") for size, text in substrings]
    )
    clean_df = drop_contaminated(
        docs_df,
        table(spark, BENCHMARK_SCHEMA, [(1, item)]),
        MatchConfig(excerpt_chars=80),
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == [(60,)] * (len(item) - 60)


def test_repeated_matches_in_one_document_yield_one_row(spark):
    docs_df = documents(spark, [(1, "x" + "ab" * 20_000)])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(7, "ab" * 100)])
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df, MatchConfig(excerpt_chars=80))
    ) == [(1, 7, 0, 1, 201, True)]
