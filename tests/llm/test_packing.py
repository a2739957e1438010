"""Tests for sequence packing: lossless token round trips and comparison with a reference best-fit implementation."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airledger.llm import vocabularies
from airledger.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_best_fit,
)
from airledger.llm.queries import PACKING_VOCABULARY, pack_documents
from airledger.llm.vocabularies import Vocabulary, make_text_encoder
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_optimized_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", 3_000)
    rng, vocabulary = Random(1), Vocabulary.read(name)
    fragments = [
        *"aZs İſΣßŉµ'.,!&;:<|>1\n\x1c\x85 ̸́😀日",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|EndOfText|>",
        "the",
    ]
    fragments += [chr(code_point) for code_point in range(0xA0, 0x180, 7)]
    encode = make_text_encoder(vocabulary)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    for max_fragments in (0, 6, 6, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(2_000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert list(map(ids_of, encode(pa.array(texts)).to_pylist())) == expected


def test_packed_sequences_round_trip_every_document(spark):
    vocabulary = Vocabulary.read(PACKING_VOCABULARY)
    rows = [(1, "a " * 255), (2, "a " * 256), *make_edge_case_rows()]
    packed_df = pack_best_fit(
        tokenize_and_chunk(documents(spark, rows), vocabulary, 256),
        256,
        group_items=100,
        fan_in=2,
    )
    sequences = {
        row.sequence_id: ids_of(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            *sequences[chunk.sequence_id][chunk.offset :][: chunk.length],
        )
        for chunk in packed_df.collect()
    )

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, *token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        )
    assert actual == expected and max(map(len, sequences.values())) == 256
    assert sum(map(len, sequences.values())) == sum(
        len(chunk) - 2 for chunk in expected.elements()
    )


def test_bin_loads_match_reference_best_fit():
    lengths = Random(2).choices(range(1, 101), k=400)
    assert sorted(
        np.bincount(best_fit(lengths, 100)[0], lengths)
    ) == reference_best_fit(lengths, 100)


def test_merging_reclaims_unused_capacity_from_small_groups(spark):
    lengths = Random(3).choices(range(1, 30), k=300)
    items_df = add_conflicting_columns(
        table(
            spark, "length long", [(length,) for length in [*lengths, None, 0, 1_001]]
        )
    )
    bins = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        pack_best_fit(items_df, 1_000, 10, 4), "sequence_id", "offset", "length"
    ):
        assert offset == (None if sequence_id is None else sum(bins[sequence_id]))
        bins[sequence_id].append(length)
    assert bins.pop(None) == [0, 1_001, None]
    assert (
        len(bins) <= sum(lengths) // 1_000 + 3 and max(map(sum, bins.values())) <= 1_000
    )


def test_empty_and_single_row_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        pack_documents(documents(spark, [(1, generate_text(1))])), "piece", "offset"
    ) == [(0, 0)]
