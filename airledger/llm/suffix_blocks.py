"""Blocks of text pieces, and a winnowing prefilter that drops non-duplicate text before prefix doubling."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import counts_to_offsets, concat_ranges, find_runs, mix_hash64
from airledger.llm.block_exchange import RequestBatch, compress_array, decompress_array
from airledger.llm.texts import binary_array

BLOCK_BYTES = 1 << 21
PIECE_BYTES = 1 << 18

# A block stores each distinct piece once, with its source locations in ``places``. ``ranks`` has one entry per
# position: initially its byte, later the rank of its prefix, or 0 once the prefix is unique. ``size`` is the
# number of positions not yet known to be unique.
BLOCK_SCHEMA = "block long, size long, places binary, lengths binary, ranks binary"
LOCATION_DTYPE = np.dtype(
    [("piece", "<i4"), ("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i8")]
)
PIECE_SCHEMA = "doc_id long, text_key long, start long, bytes binary"

_WORD_BYTES = 8
_ANCHORS_PER_SEGMENT = 64
_CACHE_BYTES = 1 << 15


def build_blocks(pieces: DataFrame, block_bytes: int) -> DataFrame:
    """Pack consecutive `PIECE_SCHEMA` rows into `BLOCK_SCHEMA` rows. Checkpoint the result before reusing it."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, free_bytes = [], block_bytes
        for batch in batches:
            while batch.num_rows:
                ends = np.cumsum(pc.binary_length(batch["bytes"]).to_numpy())
                if num_rows := max(
                    int(np.searchsorted(ends, free_bytes, "right")),
                    0 if buffered else 1,
                ):
                    buffered.append(batch[:num_rows])
                    free_bytes = free_bytes - ends[num_rows - 1]
                    batch = batch[num_rows:]
                if batch.num_rows:
                    yield _build_block(pa.concat_batches(buffered))
                    buffered, free_bytes = [], block_bytes
        if buffered:
            yield _build_block(pa.concat_batches(buffered))

    blocks = pieces.select("doc_id", "text_key", "start", "bytes").mapInArrow(
        pack_partition, BLOCK_SCHEMA
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_block(pieces: pa.RecordBatch) -> pa.RecordBatch:
    encoded = pieces["bytes"].dictionary_encode()
    columns = [encoded.indices, pieces["doc_id"], pieces["text_key"], pieces["start"]]
    locations = records(LOCATION_DTYPE, *(column.to_numpy() for column in columns))
    lengths = pc.binary_length(encoded.dictionary).to_numpy().astype(np.int64)
    block = {
        "block": 0,
        "size": int(lengths.sum()),
        "places": compress_array(
            locations[np.argsort(locations["piece"], kind="stable")]
        ),
        "lengths": compress_array(lengths),
        "ranks": compress_array(
            np.frombuffer(encoded.dictionary.buffers()[2], np.uint8, lengths.sum())
        ),
    }
    return pa.RecordBatch.from_pylist([block])


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    result = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        result[name] = column
    return result


class BlockPieces:
    """Index of a block's distinct pieces: their offsets, their lengths and the documents that contain them."""

    def __init__(self, block: dict):
        self.places = decompress_array(block["places"], LOCATION_DTYPE)
        self.lengths = decompress_array(block["lengths"], np.int64)
        self.offsets = counts_to_offsets(self.lengths)
        self.first_place, self.copies = find_runs(self.places["piece"])
        self.first_doc = np.minimum.reduceat(self.places["doc_id"], self.first_place)
        self.last_doc = np.maximum.reduceat(self.places["doc_id"], self.first_place)

    def holding(self, length: int) -> np.ndarray:
        """Return a mask of the positions with at least ``length`` bytes remaining in their piece."""
        valid_counts = np.maximum(self.lengths - length + 1, 0)
        run_lengths = np.column_stack(
            [valid_counts, self.lengths - valid_counts]
        ).ravel()
        return np.repeat(np.tile([True, False], len(valid_counts)), run_lengths)


def prefix_keys(text: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes (at most 8) at each position into an integer key that sorts lexicographically."""
    padded = np.concatenate([text, np.zeros(_WORD_BYTES, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=1).astype(
        np.uint64
    ) >> np.uint64(8 * (_WORD_BYTES - width))


@dataclass(frozen=True)
class WinnowingFilter:
    """Keeps text segments whose windows may occur in multiple documents (winnowing; Schleimer et al., 2003).

    A window's anchor is the minimum hash of its k-grams. Equal windows have equal anchors, so dropping windows
    whose anchor occurs in only one document never loses a duplicate. Hash collisions only cause false positives.
    Segment boundaries are content-defined, so copies of a passage produce identical segments.
    """

    window: int

    question_type = np.dtype([("anchor", "<u8"), ("shared", "?")])
    answer_type = np.dtype(bool)
    result_type = f"anchor long, {PIECE_SCHEMA}"

    def ask(self, block: dict) -> RequestBatch:
        pieces = BlockPieces(block)
        text = decompress_array(block["ranks"], np.uint8)
        anchors = self._anchors(text)
        valid_mask = pieces.holding(self.window)
        starts, counts = find_runs(anchors, valid_mask)
        starts, counts = starts[valid_mask[starts]], counts[valid_mask[starts]]
        piece_ids = np.searchsorted(pieces.offsets, starts, "right") - 1

        unique_anchors, inverse = np.unique(
            mix_hash64(anchors[starts]), return_inverse=True
        )
        ref_doc = np.empty(len(unique_anchors), np.int64)
        ref_doc[inverse] = pieces.first_doc[piece_ids]
        in_other_doc = (pieces.first_doc[piece_ids] != ref_doc[inverse]) | (
            pieces.last_doc[piece_ids] != ref_doc[inverse]
        )
        requests = records(
            self.question_type,
            unique_anchors,
            np.bincount(inverse, in_other_doc, len(unique_anchors)) > 0,
        )
        return RequestBatch(
            requests, unique_anchors, (pieces, text, inverse, starts, counts, piece_ids)
        )

    def combine(self, requests: np.ndarray) -> RequestBatch:
        unique_anchors, inverse, counts = np.unique(
            requests["anchor"], return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        is_shared[inverse[requests["shared"]]] = True
        return RequestBatch(
            records(self.question_type, unique_anchors, is_shared),
            unique_anchors,
            inverse,
        )

    def answer(self, combined: np.ndarray, bucket: int) -> np.ndarray:
        return combined["shared"].copy()

    def share(
        self, requests: np.ndarray, combined: RequestBatch, is_shared: np.ndarray
    ) -> np.ndarray:
        return is_shared[combined.items]

    def finish(
        self, block: dict, request_batch: RequestBatch, is_shared: np.ndarray
    ) -> pa.Table:
        pieces, text, inverse, *window_runs = request_batch.items
        keep_mask = is_shared[inverse]
        starts, counts, piece_ids = (column[keep_mask] for column in window_runs)
        anchors = request_batch.records["anchor"][inverse[keep_mask]]
        is_boundary = (anchors % np.uint64(_ANCHORS_PER_SEGMENT) == 0) | (
            starts != np.roll(starts + counts, 1)
        )
        boundaries = np.flatnonzero(is_boundary)
        starts = starts[boundaries]
        piece_ids = piece_ids[boundaries]
        sizes = np.add.reduceat(counts, boundaries) + self.window - 1

        segment_ids = np.repeat(np.arange(len(boundaries)), pieces.copies[piece_ids])
        locations = pieces.places[
            concat_ranges(pieces.first_place[piece_ids], pieces.copies[piece_ids])
        ]
        return pa.table(
            {
                "anchor": np.minimum.reduceat(anchors, boundaries).view(np.int64)[
                    segment_ids
                ],
                "doc_id": locations["doc_id"].copy(),
                "text_key": locations["text_key"].copy(),
                "start": locations["start"]
                + (starts - pieces.offsets[piece_ids])[segment_ids],
                "bytes": binary_array(
                    counts_to_offsets(sizes), text[concat_ranges(starts, sizes)]
                ).take(segment_ids),
            }
        )

    def _anchors(self, text: np.ndarray) -> np.ndarray:
        """Compute the anchor of the window at each position, in chunks that fit the CPU cache."""
        kgram_bytes = max(self.window * 2 // 3, 1)
        word_bytes = min(kgram_bytes, _WORD_BYTES)
        kgram_bytes -= kgram_bytes % word_bytes
        padded = np.concatenate([text, np.zeros(self.window, np.uint8)])
        anchors = []
        for offset in range(0, len(text), _CACHE_BYTES):
            word_hashes = mix_hash64(
                prefix_keys(
                    padded[offset : offset + _CACHE_BYTES + self.window - 1], word_bytes
                )
            )
            hashes = word_hashes[: len(word_hashes) - kgram_bytes + 1]
            for shift in range(word_bytes, kgram_bytes, word_bytes):
                hashes = (
                    hashes * np.uint64(0x100000001B3)
                    + word_hashes[shift : shift + len(hashes)]
                )
            covered_bytes = kgram_bytes
            while step := min(
                covered_bytes - kgram_bytes + 1, self.window - covered_bytes
            ):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                covered_bytes = covered_bytes + step
            anchors.append(hashes)
        return np.concatenate(anchors)[: len(text)]
