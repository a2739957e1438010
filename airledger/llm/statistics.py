"""Exact full-text statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import offsets_to_segment_ids, find_runs, segment_sums
from airledger.llm.texts import Parts, code_points

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def compute_base_counts(texts: pa.Array, words: Parts) -> dict[str, np.ndarray]:
    """Count each text's words, word code points, `SYMBOLS`, duplicate non-blank lines and words in repeated n-grams."""
    characters, offsets = code_points(words.vocabulary)
    is_symbol = np.isin(characters, [ord(symbol) for symbol in SYMBOLS])
    return {
        "n_words": words.counts,
        "word_chars": words.total(np.diff(offsets)),
        "n_symbols": words.total(segment_sums(is_symbol, offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def count_codes_per_text(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of (text index, code, count), with one entry per distinct code in each text."""
    keys = np.sort(offsets_to_segment_ids(offsets) << 32 | codes)
    starts, counts = find_runs(keys)
    return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    text_indices, codes, counts = count_codes_per_text(lines.codes, lines.offsets)
    return np.bincount(text_indices, (counts - 1) * has_word[codes], len(texts)).astype(
        np.int64
    )


def _count_words_in_repeated_windows(words: Parts) -> np.ndarray:
    text_indices = offsets_to_segment_ids(words.offsets)
    last_word_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(
        text_indices[:-last_word_offset] == text_indices[last_word_offset:]
    )
    # Extend the n-grams one word at a time. Identical n-grams within a text share an id, and unique ones are pruned.
    ngram_ids = text_indices[starts]
    for shift in range(REPEAT_WINDOW):
        extended_keys = ngram_ids.astype(np.int64) << 32 | words.codes[starts + shift]
        ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_indices), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return segment_sums(is_covered, words.offsets)
