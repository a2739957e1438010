"""Helpers to run vectorised kernels on text columns and split Arrow strings into words, lines and characters."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.llm.arrays import counts_to_offsets, find_runs, segment_sums

SLICE_BYTES = 2 << 20

Kernel = Callable[..., pa.Array]


def map_texts(
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    *texts: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised kernel to text columns as an Arrow UDF, without a shuffle.

    Each task calls ``kernel_factory`` once and passes the kernel about ``slice_bytes`` of rows at a time, so
    memory use scales with the longest text rather than the partition size. Nulls are replaced with empty strings,
    and invalid UTF-8 bytes with U+FFFD.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            ends = np.cumsum(pc.binary_length(batch.field(0)).to_numpy())
            for start, count in zip(*find_runs(ends // slice_bytes)):
                yield kernel(*batch.slice(start, count).flatten())
        # Python workers are reused, so release the memory for the next task.
        del kernel
        pa.default_memory_pool().release_unused()

    fields = [
        F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias(f"text_{i}")
        for i, text in enumerate(texts)
    ]
    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter on its result.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(
        F.struct(*fields)
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_array(offsets: np.ndarray, data) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines of texts, so expensive operations run once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's parts, given one value per vocabulary entry."""
        return segment_sums(entry_values[self.codes], self.offsets)

    def join(self, entry_values: pa.BinaryArray) -> pa.BinaryArray:
        """Concatenate the values of each text's parts, given one byte string per vocabulary entry."""
        sizes = self.total(pc.binary_length(entry_values).to_numpy())
        return binary_array(
            counts_to_offsets(sizes), entry_values.take(self.codes).buffers()[2] or b""
        )


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return list_array(
        counts_to_offsets(segment_sums(is_nonempty, lists.offsets.to_numpy())),
        words.filter(is_nonempty),
    )


def split_words(texts: pa.Array) -> Parts:
    return Parts.of(word_lists(texts))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, and the offsets of each text."""
    joined = pc.binary_join(
        list_array(np.array([0, len(texts)]), texts.cast(pa.string())), ""
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables with ``numpy.strings``."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def lower_case_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, truncated to a single code point."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(np.strings.isupper(all_characters()))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
