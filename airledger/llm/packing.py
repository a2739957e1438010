"""Best-fit packing of documents into training sequences (Ding et al., 2024), merged hierarchically across partitions."""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import counts_to_offsets, concat_ranges
from airledger.llm.frames import temp_column_name, with_struct_fields
from airledger.llm.texts import Kernel, binary_array, list_array, map_texts
from airledger.llm.vocabularies import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    Vocabulary,
    make_text_encoder,
    unpack_token_ids,
)
from airledger.session import materialize

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = (
    "item long, group long, bin long, offset long, fill long, handed_up boolean"
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Only the last chunk of a document can be shorter than ``capacity``. Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and the ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``.
    Every row is processed, including duplicates and rows with a null ``doc_id``; other columns are ignored.
    """
    kernel_factory = partial(_make_chunking_kernel, vocabulary, capacity, end_id)
    chunks = map_texts(
        kernel_factory, "array<binary>", "text", slice_bytes=ENCODING_SLICE_BYTES
    )
    chunks_df = docs.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    )
    start = F.col("piece").cast("long") * capacity
    length = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return chunks_df.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_best_fit(
    items: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = 20_000,
    fan_in: int = 16,
    min_fill_ratio: float = 0.99,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Rows are hash-partitioned into groups of about ``group_items``, and each group is packed with best-fit
    decreasing. Bins that reach ``min_fill_ratio`` are final. Underfilled bins are promoted to items of the next
    level, where ``fan_in`` groups are packed together, until one group is left.

    Ties in length are broken by input order, and duplicate rows are separate items. A row whose length is null,
    below 1 or above the capacity gets nulls. Other columns are preserved, and empty input gives empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    item_col = temp_column_name()
    placement_col = temp_column_name()
    items = materialize(items.withColumn(item_col, F.monotonically_increasing_id()))
    num_groups = max(1, math.ceil(items.count() / group_items))
    level_df = items.filter(F.col("length").between(1, capacity)).select(
        F.col(item_col).alias("item"), "length"
    )
    level_df = level_df.withColumn("group", F.xxhash64("item"))
    # Best fit leaves at most one bin per group half empty, so only a limited number of bins benefit from merging.
    max_promoted_bins = max(fan_in, group_items // fan_in)

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, capacity, min_fill_ratio * capacity, max_promoted_bins
        )

    packed_levels = []
    while True:
        partitioned_df = level_df.withColumn(
            "group", F.pmod("group", F.lit(num_groups))
        )
        packed_levels.append(
            materialize(
                partitioned_df.groupBy("group").applyInArrow(pack, _PLACEMENT_SCHEMA)
            )
        )
        if num_groups == 1:
            break
        num_groups = math.ceil(num_groups / fan_in)
        level_df = (
            packed_levels[-1]
            .filter("handed_up AND offset = 0")
            .selectExpr("bin AS item", "fill AS length", "group")
        )

    placements_df = packed_levels.pop().select("item", "bin", "offset")
    for lower_level_df in reversed(packed_levels):
        joined_df = lower_level_df.join(
            placements_df.toDF("bin", "outer_bin", "shift"), "bin", "left"
        )
        placements_df = joined_df.selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    placements_df = placements_df.selectExpr(
        f"item AS {item_col}", f"struct(bin AS sequence_id, offset) AS {placement_col}"
    )
    return with_struct_fields(
        items.join(placements_df, item_col, "left"), F.col(placement_col)
    ).drop(item_col, placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids`` and the ``offsets`` where attention must reset."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped_df = (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits in. Returns each item's bin and offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r free space.
    free_space_mask = num_bins = 0
    bins, offsets = [], []
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _pack_group(
    group: pa.Table, capacity: int, min_fill: float, max_promoted_bins: int
) -> pa.Table:
    """Pack one group with best-fit decreasing, using the id of each bin's first item as the bin id.

    The emptiest underfilled bins, up to ``max_promoted_bins``, are flagged for the next level; the rest are final.
    """
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    fills = np.bincount(bins, lengths).astype(np.int64)
    is_promoted = fills < min_fill
    is_promoted[np.argsort(fills, kind="stable")[max_promoted_bins:]] = False
    columns = [
        items,
        group["group"],
        items[offsets == 0][bins],
        offsets,
        fills[bins],
        is_promoted[bins],
    ]
    return pa.table(columns, ["item", "group", "bin", "offset", "fill", "handed_up"])


def _make_chunking_kernel(vocabulary: Vocabulary, capacity: int, end_id: int) -> Kernel:
    encode = make_text_encoder(vocabulary)

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = unpack_token_ids(encode(texts))
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        starts = (
            np.repeat(offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * capacity
        )
        return list_array(
            counts_to_offsets(counts),
            binary_array(np.append(starts, len(ids)) * ID_TYPE.itemsize, ids),
        )

    return chunk_texts
