"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion-variant signatures to find candidate pairs."""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import offsets_to_segment_ids
from airledger.llm.frames import row_identity, temp_column_name
from airledger.llm.texts import map_texts, word_lists
from airledger.operators.graph import connected_components
from airledger.operators.joins import join_lookup
from airledger.session import materialize

BITS = 64
BUCKET_LIMIT = 256

_SIGNATURE = ["mask", "wildcard", "bits"]


@dataclass(frozen=True)
class SimHashConfig:
    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42


def fingerprint(
    text: Column | str, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles, with ties giving 0.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than the shingle width is
    treated as one shingle. A null or blank text has the fingerprint 0.
    """
    return map_texts(
        lambda: lambda texts: _compute_fingerprints(texts, settings), "long", text
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    By the pigeonhole principle, one of ``max_distance // 2 + 1`` segments differs in at most one bit. Each segment
    is therefore indexed once per bit, with that bit as a wildcard, and fingerprints with the same signature are
    compared. Buckets larger than ``bucket_limit`` are first split until they fit the limit, without losing any pairs.
    """
    # Splitting requires a bucket to vary in more than max_distance bits, which holds for any bucket above this size.
    bucket_limit = max(bucket_limit, 2**max_distance)
    segments = fingerprints.select(
        "fingerprint",
        F.inline(_segment_masks(max_distance)).alias("segment", "variants"),
    )
    entries = _explode_signatures(segments)
    # A bucket covers two values of a segment, so it can only be skewed if one value's count exceeds half the limit.
    value_counts = segments.groupBy(
        "segment", F.expr("fingerprint & segment").alias("fingerprint")
    ).count()
    hot_values = value_counts.filter(2 * F.col("count") > bucket_limit)
    hot_values = hot_values.withColumn(
        "variants", F.map_from_entries(_segment_masks(max_distance))[F.col("segment")]
    )
    skew_candidates = entries.join(
        materialize(_explode_signatures(hot_values).select(_SIGNATURE)),
        _SIGNATURE,
        "left_semi",
    )

    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    pair_dfs = []
    while True:
        buckets = skew_candidates.groupBy(_SIGNATURE).agg(
            F.count("*").alias("members"), varying_bits.alias("varying")
        )
        skewed_buckets = materialize(buckets.filter(F.col("members") > bucket_limit))
        if skewed_buckets.isEmpty():
            return reduce(
                DataFrame.union, pair_dfs, _find_verified_pairs(entries, max_distance)
            ).distinct()
        pair_dfs.append(
            _find_verified_pairs(
                entries.join(skewed_buckets, _SIGNATURE, "left_anti"), max_distance
            )
        )
        entries = skew_candidates = materialize(
            _split_skewed_buckets(entries, skewed_buckets, max_distance)
        )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Null and blank texts share the fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row
    with a null id is still assigned to its component, whose id is null only if all its members' ids are null. Other
    columns are ignored, and empty input gives empty output.
    """
    rows, representatives = _find_representatives(docs, settings)
    duplicate_lookup = representatives.filter("copies > 1 OR linked").select(
        "fingerprint", "leader"
    )
    joined_df = join_lookup(rows, duplicate_lookup, "fingerprint", "identity", "left")
    return joined_df.selectExpr(
        "identity.doc_id",
        "fingerprint",
        "coalesce(leader, identity).doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Exactly one is kept even if ids repeat."""
    identity_col = temp_column_name()
    row_number_col = temp_column_name()
    _, representatives = _find_representatives(docs, settings)
    representative_keys = representatives.filter("leader = first").select(
        F.col("leader").cast("string").alias(identity_col)
    )
    # Cast the struct key to a string so that the window and the join share one shuffle of the texts.
    numbered_df = docs.withColumn(identity_col, row_identity().cast("string"))
    numbered_df = numbered_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(identity_col).orderBy(identity_col)),
    )
    return (
        numbered_df.filter(F.col(row_number_col) == 1)
        .join(representative_keys, identity_col, "left_semi")
        .drop(identity_col, row_number_col)
    )


def _find_representatives(
    docs: DataFrame, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's first row and group representative (``leader``).

    Identical fingerprints are deduplicated before searching for pairs.
    """
    rows = materialize(
        docs.select(row_identity(), fingerprint("text", settings)).toDF(
            "identity", "fingerprint"
        )
    )
    distinct_df = rows.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df)
    components = connected_components(
        find_near_duplicate_pairs(distinct_df, settings.max_distance)
    ).toDF("fingerprint", "component")
    members = materialize(distinct_df.join(components, "fingerprint", "left"))
    matched_df = members.filter("component IS NOT NULL")
    matched_df = join_lookup(
        matched_df,
        matched_df.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
        "fingerprint",
    )
    unmatched_df = members.filter("component IS NULL").withColumn(
        "leader", F.col("first")
    )
    return rows, matched_df.unionByName(unmatched_df).withColumn(
        "linked", F.isnotnull("component")
    )


def _segment_masks(max_distance: int) -> Column:
    """Build an array of segment masks, each with one (mask, wildcard) variant per bit.

    Identical segments collide in every variant. To avoid duplicate pairs, they are accepted only in the first
    variant, whose wildcard is set to 0.
    """
    num_segments, segments = max_distance // 2 + 1, []
    for low, high in pairwise(
        BITS * i // num_segments for i in range(num_segments + 1)
    ):
        mask, bits = (1 << high) - (1 << low), [1 << bit for bit in range(low, high)]
        variants = (
            f"({_long_literal(mask - bit)}, {_long_literal(bit if bit > bits[0] else 0)})"
            for bit in bits
        )
        segments.append(f"({_long_literal(mask)}, array({', '.join(variants)}))")
    return F.expr(f"array({', '.join(segments)})")


def _long_literal(bits: int) -> str:
    return f"{np.uint64(bits).view(np.int64)}L"


def _explode_signatures(segments: DataFrame) -> DataFrame:
    return _with_masked_bits(
        segments.select("fingerprint", F.inline("variants").alias("mask", "wildcard"))
    )


def _with_masked_bits(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "fingerprint", "mask", "wildcard", "fingerprint & mask AS bits"
    )


def _find_verified_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (entries.withColumnRenamed("fingerprint", name) for name in "ab")
    match_condition = f"a < b AND bit_count(a ^ b) <= {max_distance} AND (a ^ b) & wildcard = wildcard"
    # Force a sort-merge join: Spark's size estimate assumes one entry per fingerprint, so it would try to broadcast.
    return (
        left.join(right.hint("merge"), _SIGNATURE)
        .filter(match_condition)
        .select("a", "b")
    )


def _split_skewed_buckets(
    entries: DataFrame, skewed_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Split each skewed bucket by assigning its varying bits round-robin to ``max_distance + 1`` blocks.

    Any near-duplicate pair is identical in at least one block, so no pairs are lost.
    """
    varying_positions = (
        f"filter(sequence(0, {BITS - 1}), place -> bit_get(varying, place) = 1)"
    )
    block_positions = (
        f"filter({varying_positions}, (place, i) -> i % {max_distance + 1} = n)"
    )
    block_mask = f"aggregate({block_positions}, 0L, (block, place) -> block | shiftleft(1L, place))"
    blocks = skewed_buckets.selectExpr(
        *_SIGNATURE,
        f"transform(sequence(0, {max_distance}), n -> {block_mask}) AS blocks",
    )
    members = join_lookup(entries, blocks, _SIGNATURE, "fingerprint").withColumn(
        "block", F.explode_outer("blocks")
    )
    return _with_masked_bits(
        members.withColumn("mask", F.expr("mask | block"))
    ).distinct()


def _compute_fingerprints(texts: pa.Array, settings: SimHashConfig) -> pa.Array:
    shingles, text_indices = _build_shingles(
        word_lists(pc.ascii_lower(texts).cast(pa.string())), settings.shingle_words
    )
    shingle_bytes = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(settings.seed)),
        "<u8",
        len(shingle_bytes),
    )

    # Build a per-text histogram of each hash byte to count eight bit positions at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histogram_offsets = text_indices * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_shingles(
    words_per_text: pa.ListArray, width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles in a batch, and the index of the text each one belongs to."""
    words = words_per_text.flatten()
    offsets = words_per_text.offsets.to_numpy()
    text_indices = offsets_to_segment_ids(offsets)
    word_counts = np.diff(offsets)
    num_windows = max(len(words) - width + 1, 0)
    is_within_text = text_indices[:num_windows] == text_indices[width - 1 :]
    ngrams = pc.binary_join_element_wise(
        *(words[shift : shift + num_windows] for shift in range(width)), " "
    )
    short_text_indices = np.flatnonzero((word_counts > 0) & (word_counts < width))
    shingles = pa.concat_arrays(
        [
            ngrams.filter(is_within_text),
            pc.binary_join(words_per_text.take(short_text_indices), " "),
        ]
    )
    return shingles, np.concatenate(
        [text_indices[:num_windows][is_within_text], short_text_indices]
    )
