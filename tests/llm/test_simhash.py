"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute-force results."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from airledger.llm import simhash
from airledger.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from airledger.session import materialize
from tests.comparing import collect_sorted_tuples
from tests.explaining import get_operator_inputs
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(0, 256), (1, 256), (2, 256), (2, 25), (5, 256)]
)
def test_near_duplicate_pairs_match_brute_force(spark, max_distance, bucket_limit):
    rng = Random(1)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(450)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_near_duplicate_pairs(
        table(
            spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
        ),
        max_distance,
        bucket_limit,
    )
    assert collect_sorted_tuples(pairs_df) == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    rows = [(60 - n, generate_text(1, 600 + n)) for n in range(40)] + [
        (70, "One  TWO"),
        (71, "one\ntwo"),
        (72, "É"),
        (73, "é"),
    ]
    rows += [(74, "a b c d"), (None, "one two"), *make_edge_case_rows()]
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 2:
            group_ids = [group_ids[a] if g == group_ids[b] else g for g in group_ids]
    min_id_by_group = {
        g: min(
            (r[0] for r, row_group in zip(rows, group_ids) if row_group == g and r[0]),
            default=None,
        )
        for g in group_ids
    }

    docs_df = documents(spark, rows)
    expected = [
        (doc_id, fingerprint, min_id_by_group[g])
        for (doc_id, _), fingerprint, g in zip(rows, fingerprints, group_ids)
    ]
    assert sorted(
        collect_sorted_tuples(group_near_duplicates(docs_df)), key=str
    ) == sorted(expected, key=str)
    assert len(set(group_ids[:40])) < len(set(fingerprints[:40]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == sorted(
        min_id_by_group.values(), key=str
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_signatures_of_materialized_fingerprints_are_not_broadcast(spark):
    fingerprints_df = materialize(table(spark, "fingerprint long", [(0,), (3,), (-1,)]))
    pairs_df = find_near_duplicate_pairs(fingerprints_df, 2)
    assert "Generate" not in get_operator_inputs("BroadcastExchange", pairs_df)
    assert collect_sorted_tuples(pairs_df) == [(0, 3)]


def test_splitting_oversized_buckets_does_not_broadcast_exploded_rows(
    spark, monkeypatch
):
    broadcast_inputs = []

    def materialize_spy(df):
        broadcast_inputs.append(get_operator_inputs("BroadcastExchange", df))
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    pairs_df = find_near_duplicate_pairs(
        materialize(spark.range(6).toDF("fingerprint")), 2, bucket_limit=4
    )
    assert "Generate" not in "".join(broadcast_inputs)
    assert collect_sorted_tuples(pairs_df) == [
        pair for pair in combinations(range(6), 2) if distance(*pair) <= 2
    ]
