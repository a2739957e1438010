"""Tests for substring deduplication against a brute-force implementation."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from airledger.llm import suffix_dedup
from airledger.llm.block_exchange import FAN_OUT
from airledger.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def brute_force_dedup(rows: list[tuple], min_bytes: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_by_substring.setdefault(text[start : start + min_bytes], doc_id)
    results = Counter()
    for doc_id, text in encoded_docs:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[text[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = True
        span_boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        results[
            doc_id,
            tuple(span_boundaries.tolist()),
            np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
        ] += 1
    return results


def run_suffix_dedup(spark, rows: list[tuple], **kwargs) -> Counter:
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), **kwargs
    ).collect()
    return Counter(
        (row.doc_id, sum(map(tuple, row.spans), ()), bytes(row.kept))
        for row in result_rows
    )


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3], ids=["direct", "through hubs"])
def test_shared_substrings_duplicates_and_edge_case_rows_across_blocks(spark, fan_out):
    rng = Random(1)
    shared_text = generate_text(1, 2_000, "south")
    slices = [
        (rng.randrange(10_000), rng.choice([30, 45, 60, 300, 2_000])) for _ in range(80)
    ]
    rows = [
        (
            100 - n,
            generate_text(n, 30)
            + shared_text[start : start + size]
            + generate_text(-n - 1, 9),
        )
        for n, (start, size) in enumerate(slices)
    ]
    digits = "".join(map(str, range(100, 140)))
    rows += [(-5, digits), (200, f"<{digits[:49]}>"), (201, f"<{digits[3:53]}>")]
    rows += [(202, digits[:25]), (203, digits[25:60])]
    rows += [
        (300, "ab" * 4_000),
        (301, "ba" * 30),
        (302, "\0" * 70),
        (303, "\0" * 60),
        (304, generate_text(7) * 2),
    ]
    rows += (
        [(400 + n, generate_text(8)) for n in range(60)]
        + make_edge_case_rows()
        + [(999, generate_text(900, 50_000)[5:]), (None, digits)]
    )
    assert run_suffix_dedup(
        spark, rows, block_bytes=20_000, fan_out=fan_out
    ) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("width", [2, 13, 70])
def test_custom_min_bytes_on_small_alphabet(spark, width):
    rng = Random(width)
    rows = [
        (n, "".join(rng.choices("aé", [width, 2], k=rng.randrange(200))))
        for n in range(40)
    ]
    assert run_suffix_dedup(
        spark, rows, min_bytes=width, block_bytes=1_000
    ) == brute_force_dedup(rows, width)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1)), (2, generate_text(2))]],
    ids=["no rows", "no repeats"],
)
def test_input_without_duplicates(spark, rows):
    assert run_suffix_dedup(spark, rows) == brute_force_dedup(rows, 50)


def test_groups_equal_pairs_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        suffix_dedup,
        "pair_hashes",
        lambda left, right: (left & np.uint64(1)) << np.uint64(63),
    )
    left, right = np.random.default_rng(0).integers(0, 6, (2, 500), np.uint64)
    pairs = suffix_dedup.sort_pairs(left, right)
    assert sorted(zip(zip(pairs.left, pairs.right), pairs.counts)) == sorted(
        Counter(zip(left, right)).items()
    )
    assert (right[pairs.order] == np.repeat(pairs.right, pairs.counts)).all()
