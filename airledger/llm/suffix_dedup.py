"""Exact substring deduplication (Lee et al., 2022) by distributed prefix doubling (Manber and Myers, 1993).

A position's rank at length n + k is computed by sorting pairs of its rank at length n and the rank k positions
later. Each doubling step exchanges these pairs through Spark's shuffle. Positions with a unique prefix are
dropped, and doubling stops when none remain or the prefixes reach the minimum duplicate length. Positions with
equal rank then start equal substrings, which are the suffix array runs that deduplication needs.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    concat_ranges,
    find_runs,
    mix_hash64,
)
from airledger.llm.block_exchange import (
    FAN_OUT,
    RequestBatch,
    StepCheckpointer,
    compress_array,
    decompress_array,
)
from airledger.llm.suffix_blocks import (
    BLOCK_SCHEMA,
    BLOCK_BYTES,
    PIECE_BYTES,
    BlockPieces,
    WinnowingFilter,
    build_blocks,
    prefix_keys,
    records,
)

SPAN = "doc_id long, text_key long, start long, end long"

# Prefixes up to this length use their packed bytes as the rank, so they need no shuffle.
_OWN_RANK_BYTES = 8
_BYTES_PER_ANCHOR = 8
_BLOCKS_PER_TASK = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from each ``text`` every ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may not be valid
    UTF-8. Substrings are matched against the original input and never cross document boundaries. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and each gets its own output
    row. Rows with a null id can't be ordered, so they are left intact and don't affect other rows. Other columns
    are ignored, and empty input gives empty output.
    ``block_bytes`` and ``fan_out`` tune task and message sizes and don't affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_bytes).alias("text_key"),
        text_bytes.alias("bytes"),
    )
    checkpointer = StepCheckpointer(docs.sparkSession, fan_out)
    spans = checkpointer.write(
        _merge_spans(_find_duplicate_spans(texts, min_bytes, block_bytes, checkpointer))
    )
    with_spans = texts.join(spans, ["doc_id", "text_key"], "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduplicated = evaluate_once(
        F.col("bytes"), lambda text: _remove_spans(text, F.col("spans"))
    )
    return with_spans.select(
        "doc_id",
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        "spans",
        deduplicated.alias("kept"),
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, block_bytes: int, checkpointer: StepCheckpointer
) -> DataFrame:
    def count_partitions(size: Column, df: DataFrame, partition_bytes: int) -> int:
        return math.ceil((df.agg(F.sum(size)).first()[0] or 0) / partition_bytes)

    blocks = checkpointer.write(
        build_blocks(
            _pieces(texts, min_bytes, min(PIECE_BYTES, block_bytes)), block_bytes
        )
    )
    num_buckets = count_partitions(
        F.col("size"), blocks, block_bytes * min(_BYTES_PER_ANCHOR, 1 + min_bytes // 6)
    )
    segments = checkpointer.exchange(blocks, WinnowingFilter(min_bytes), num_buckets)

    # Co-locate similar segments in one block so their pairs are shuffled only once. Partitioning by id as well
    # avoids skew from very common passages.
    num_partitions = max(
        count_partitions(
            F.octet_length("bytes"), segments, block_bytes * _BLOCKS_PER_TASK
        ),
        1,
    )
    sorted_segments = segments.repartitionByRange(
        num_partitions, "anchor", "doc_id", "start"
    ).sortWithinPartitions("anchor")
    blocks = checkpointer.write(build_blocks(sorted_segments, block_bytes))

    prefix_length = min(_OWN_RANK_BYTES, math.ceil(min_bytes / 2))
    while num_buckets := count_partitions(F.col("size"), blocks, block_bytes):
        if 2 * prefix_length >= min_bytes:
            return checkpointer.exchange(
                blocks, _FindSourcesStep(prefix_length, min_bytes), num_buckets
            )
        blocks = checkpointer.exchange(
            blocks, _RerankStep(prefix_length, 2 * prefix_length), num_buckets
        )
        prefix_length *= 2
    return texts.sparkSession.createDataFrame([], SPAN)


def _pieces(texts: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split texts into overlapping pieces so that every ``min_bytes`` window lies in exactly one piece."""
    last_window_start = F.octet_length("bytes") - min_bytes
    eligible = texts.filter(F.isnotnull("doc_id") & (last_window_start >= 0))
    eligible = eligible.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_window_start, F.lit(stride)))
    )
    piece = F.substring("bytes", F.col("start") + 1, stride + min_bytes - 1)
    return eligible.withColumns({"bytes": piece, "start": F.col("start").cast("long")})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted ``spans`` array per text."""
    key_cols = ["doc_id", "text_key"]
    window = Window.partitionBy(key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.when(F.col("start") > prev_max_end, 1).otherwise(0)
    )
    merged = flagged.withColumn("run", F.sum("opens").over(window)).groupBy(
        *key_cols, "run"
    )
    merged = merged.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy(key_cols).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.octet_length(text))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


@dataclass(frozen=True)
class _PrefixDoublingStep:
    """Represents each prefix of ``new_length`` as a pair of ranks of prefixes of ``length``."""

    length: int
    new_length: int

    def pairs(
        self, block: dict, pieces: BlockPieces
    ) -> tuple[np.ndarray, "SortedPairs"]:
        """Return the positions where neither half is unique, sorted by rank pair, and the sorted pairs."""
        offset = self.new_length - self.length
        valid_mask = pieces.holding(self.new_length)
        if self.length <= _OWN_RANK_BYTES:
            ranks = prefix_keys(decompress_array(block["ranks"], np.uint8), self.length)
        else:
            ranks = decompress_array(block["ranks"], np.uint64)
            valid_mask[:-offset] &= (ranks[:-offset] > 0) & (ranks[offset:] > 0)
        positions = np.flatnonzero(valid_mask)
        pairs = sort_pairs(ranks[positions], ranks[offset:][positions])
        return positions[pairs.order], pairs


class _RerankStep(_PrefixDoublingStep):
    question_type = np.dtype([("left", "<u8"), ("right", "<u8"), ("repeated", "?")])
    answer_type = np.dtype("<u8")
    result_type = BLOCK_SCHEMA

    def ask(self, block: dict) -> RequestBatch:
        pieces = BlockPieces(block)
        positions, pairs = self.pairs(block, pieces)
        is_repeated = (pairs.counts > 1) | np.repeat(pieces.copies > 1, pieces.lengths)[
            positions[pairs.starts]
        ]
        requests = records(self.question_type, pairs.left, pairs.right, is_repeated)
        return RequestBatch(
            requests, pairs.hashes, (positions, pairs.counts, pieces.offsets[-1])
        )

    def combine(self, requests: np.ndarray) -> RequestBatch:
        pairs = sort_pairs(requests["left"].copy(), requests["right"].copy())
        is_repeated = (pairs.counts > 1) | requests["repeated"].copy()[
            pairs.order[pairs.starts]
        ]
        return RequestBatch(
            records(self.question_type, pairs.left, pairs.right, is_repeated),
            pairs.hashes,
            pairs,
        )

    def answer(self, combined: np.ndarray, bucket: int) -> np.ndarray:
        """Rank each pair by its bucket and its index among the bucket's repeated pairs. Unique pairs get 0."""
        is_repeated = combined["repeated"].copy()
        return (((bucket << 32) + np.cumsum(is_repeated)) * is_repeated).view(np.uint64)

    def share(
        self, requests: np.ndarray, combined: RequestBatch, ranks: np.ndarray
    ) -> np.ndarray:
        return combined.items.spread(ranks)

    def finish(
        self, block: dict, request_batch: RequestBatch, responses: np.ndarray
    ) -> pa.Table:
        positions, counts, num_positions = request_batch.items
        ranks = np.zeros(num_positions, np.uint64)
        ranks[positions] = np.repeat(responses, counts)
        return pa.Table.from_pylist(
            [
                block
                | {"size": int(np.count_nonzero(ranks)), "ranks": compress_array(ranks)}
            ]
        )


class _FindSourcesStep(_PrefixDoublingStep):
    """Final doubling step, which finds the smallest document id per run of equal pairs instead of reranking."""

    question_type = np.dtype([("left", "<u8"), ("right", "<u8"), ("first_doc", "<i8")])
    answer_type = np.dtype(bool)
    result_type = SPAN

    def ask(self, block: dict) -> RequestBatch:
        pieces = BlockPieces(block)
        positions, pairs = self.pairs(block, pieces)
        first_doc = np.minimum.reduceat(
            np.repeat(pieces.first_doc, pieces.lengths)[positions], pairs.starts
        )
        requests = records(self.question_type, pairs.left, pairs.right, first_doc)
        return RequestBatch(requests, pairs.hashes, (positions, pairs.counts, pieces))

    def combine(self, requests: np.ndarray) -> RequestBatch:
        pairs = sort_pairs(requests["left"].copy(), requests["right"].copy())
        first_doc = np.minimum.reduceat(
            requests["first_doc"].copy()[pairs.order], pairs.starts
        )
        return RequestBatch(
            records(self.question_type, pairs.left, pairs.right, first_doc),
            pairs.hashes,
            pairs,
        )

    def answer(self, combined: np.ndarray, bucket: int) -> np.ndarray:
        """Return all False: ``first_doc`` is the global minimum here, so no earlier document exists."""
        return np.zeros(len(combined), bool)

    def share(
        self, requests: np.ndarray, combined: RequestBatch, has_earlier_doc: np.ndarray
    ) -> np.ndarray:
        """Return whether any block has each pair in an earlier document than the requester's ``first_doc``."""
        return (
            combined.items.spread(combined.records["first_doc"] - has_earlier_doc)
            < requests["first_doc"]
        )

    def finish(
        self, block: dict, request_batch: RequestBatch, has_earlier_doc: np.ndarray
    ) -> pa.Table:
        positions, counts, pieces = request_batch.items
        # The window at each position is removed from documents with an id above this threshold.
        max_kept_doc = np.full(pieces.offsets[-1], np.iinfo(np.int64).max)
        max_kept_doc[positions] = np.repeat(
            request_batch.records["first_doc"] - has_earlier_doc, counts
        )

        locations = pieces.places
        lengths = pieces.lengths[pieces.places["piece"]]
        is_duplicate = (
            np.repeat(locations["doc_id"], lengths)
            > max_kept_doc[concat_ranges(pieces.offsets[locations["piece"]], lengths)]
        )
        starts, counts = find_runs(is_duplicate)
        starts, counts, offsets = (
            starts[is_duplicate[starts]],
            counts[is_duplicate[starts]],
            counts_to_offsets(lengths),
        )
        location_ids = np.searchsorted(offsets, starts, "right") - 1
        starts = locations["start"][location_ids] + starts - offsets[location_ids]
        columns = [
            locations["doc_id"][location_ids],
            locations["text_key"][location_ids],
            starts,
            starts + counts + self.new_length - 1,
        ]
        return pa.table(columns, ["doc_id", "text_key", "start", "end"])


class SortedPairs(NamedTuple):
    """The sort permutation (``order``), plus the start, count, values and hash of each run of equal pairs."""

    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    left: np.ndarray
    right: np.ndarray
    hashes: np.ndarray

    def spread(self, run_values: np.ndarray) -> np.ndarray:
        """Expand one value per run to one value per pair, in the original input order."""
        values = np.empty(len(self.order), run_values.dtype)
        values[self.order] = np.repeat(run_values, self.counts)
        return values


def sort_pairs(left: np.ndarray, right: np.ndarray) -> SortedPairs:
    """Sort pairs by the high bits of their hash, breaking ties by the pair values.

    Any order that groups equal pairs would work. Hash order distributes them evenly across buckets and leaves
    room for the row number in a single 64-bit key, which sorts several times faster than two columns.
    """
    row_bits = np.uint64(len(left).bit_length())
    keys = pair_hashes(left, right) >> row_bits << row_bits | np.arange(
        len(left), dtype=np.uint64
    )
    keys.sort()
    high_bits = keys >> row_bits
    order = (keys & ((np.uint64(1) << row_bits) - np.uint64(1))).view(np.int64)
    left, right = left[order], right[order]
    collisions = np.unique(
        high_bits[run_start_mask(left, right) & ~run_start_mask(high_bits)]
    )
    low, high = (
        np.searchsorted(high_bits, collisions, side) for side in ("left", "right")
    )
    tied_rows = concat_ranges(low, high - low)
    sorted_tied_rows = tied_rows[
        np.lexsort((right[tied_rows], left[tied_rows], high_bits[tied_rows]))
    ]
    for column in (order, left, right):
        column[tied_rows] = column[sorted_tied_rows]
    starts, counts = find_runs(left, right)
    left, right = left[starts], right[starts]
    return SortedPairs(order, starts, counts, left, right, pair_hashes(left, right))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix_hash64(mix_hash64(left) + right)
