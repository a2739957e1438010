"""Benchmark decontamination: fuzzy-match test items in documents using the pigeonhole principle.

If an item is split into k + 1 pieces, any occurrence with at most k edits leaves one piece intact. Exact matches of
the pieces therefore yield a candidate for every occurrence, and each is verified with Myers' edit distance.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import counts_to_offsets, run_start_mask, concat_ranges
from airledger.llm.edit_distance import (
    WORD_BITS,
    find_best_match,
    batch_min_distances,
    build_match_masks,
)
from airledger.llm.texts import (
    all_characters,
    code_points,
    list_array,
    lower_case_table,
    map_texts,
    struct_array,
)
from airledger.session import materialize

_SPACE = ord(" ")
_PIECES_PER_SECTION = 4
# The prefilter hashes characters into this many classes, which can add false positives but never false negatives.
_SYMBOLS = 61
_HIT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. An item of m characters may have up to ``error_rate * m`` edits, rounded down.

    Matching is case-insensitive, and each run of non-alphanumeric characters is normalized to one space. Items
    shorter than ``min_chars`` after normalization are skipped because they would match by chance.

    If ``excerpt_chars`` is set, an excerpt of that length also counts as contamination, such as a question without
    its answer. An excerpt consists of consecutive whole sections (up to 40 characters each at the default rate) and
    may have one edit fewer than it has pieces, so a copied span of ``excerpt_chars`` plus two sections is always found.

    The benchmark is sent to tasks in blocks of about ``block_chars``, and the documents are scanned once per block.
    """

    error_rate: float = 0.1
    min_chars: int = 20
    block_chars: int = 2_000_000
    excerpt_chars: int | None = None


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it. Clean documents are omitted.

    Each row has the minimum edit ``distance``, and the ``start`` and ``end`` of the first such match as code point
    offsets into the document. These refer to the ``whole`` item if it matches, and otherwise to its closest excerpt.
    Null and empty texts on either side never match. Duplicate documents each get their own rows, duplicate items
    count once, and null ids are preserved. Other columns are ignored; an empty input produces no rows.
    """
    # Materialize each block's matches before reading the next block, so no query plan holds the whole benchmark.
    block_dfs = (
        docs.select("doc_id", matches.alias("leaks"))
        for matches in _contamination_columns(benchmark, config)
    )
    return reduce(
        DataFrame.union,
        (materialize(df.select("doc_id", F.inline("leaks"))) for df in block_dfs),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns. Documents are not shuffled."""
    for block_index, matches in enumerate(_contamination_columns(benchmark, config)):
        # Materialize between blocks so that each task holds only one index in memory at a time.
        docs = (materialize(docs) if block_index else docs).filter(F.size(matches) == 0)
    return docs


def _contamination_columns(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield one column per benchmark block (always at least one), listing the block's items found in ``text``."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    fields = (
        f"item_id: {id_type}, distance: long, start: long, end: long, whole: boolean"
    )

    def build_match_column(items: list[tuple]) -> Column:
        return map_texts(
            lambda: ItemIndex(items, config).search, f"array<struct<{fields}>>", "text"
        )

    items = (
        benchmark.filter("text IS NOT NULL")
        .select("item_id", F.make_valid_utf8("text"))
        .distinct()
    )
    block, block_size = [], 0
    for item_id, text in items.toLocalIterator(prefetchPartitions=True):
        if block_size >= config.block_chars:
            yield build_match_column(block)
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    yield build_match_column(block)


@dataclass(frozen=True)
class _NormalizedTexts:
    """Normalized texts, concatenated. ``places`` maps each character to its position before normalization."""

    text: str
    characters: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    origins: np.ndarray


class _MatchTarget(NamedTuple):
    """A span to verify: an item's characters from ``start`` to ``end``, allowing up to ``budget`` edits."""

    item: int
    start: int
    end: int
    budget: int


class ItemIndex:
    """An Aho-Corasick index over the pieces of one block of benchmark items.

    Short pieces also match by chance, so hits are prefiltered (Navarro and Baeza-Yates, 1998): pieces are grouped
    into sections, and in a true match some section of n pieces has fewer than n edits and an intact piece. This
    holds for excerpts as well as whole items, so the same hits generate candidates for both.
    """

    def __init__(self, items: list[tuple], config: MatchConfig):
        self._table = np.where(
            np.strings.isalnum(all_characters()), lower_case_table(), _SPACE
        ).astype(np.uint32)
        normalized = self._fold(pa.array([text for _, text in items], pa.string()))
        self._ids = pa.array([item_id for item_id, _ in items])
        self._items = [
            normalized.text[start:end].strip()
            for start, end in zip(normalized.offsets, normalized.offsets[1:])
        ]

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        postings = []
        sections = []
        targets = []
        memberships = []
        for item_index, item in enumerate(self._items):
            if len(item) < max(config.min_chars, 1):
                continue
            max_edits = min(int(len(item) * config.error_rate), len(item) - 1)
            section_bounds = list(_section_boundaries(len(item), max_edits + 1))
            for section_range in [
                range(len(section_bounds)),
                *_excerpt_ranges(section_bounds, config.excerpt_chars),
            ]:
                memberships += [
                    (len(sections) + section, len(targets)) for section in section_range
                ]
                num_pieces = sum(
                    len(section_bounds[section]) - 1 for section in section_range
                )
                targets.append(
                    _MatchTarget(
                        item_index,
                        section_bounds[section_range[0]][0],
                        section_bounds[section_range[-1]][-1],
                        num_pieces - 1,
                    )
                )
            for bounds in section_bounds:
                for start, end in zip(bounds, bounds[1:]):
                    piece_id = self._automaton.get(
                        item[start:end], len(self._automaton)
                    )
                    self._automaton.add_word(item[start:end], piece_id)
                    postings.append(
                        (piece_id, len(sections), end, end - bounds[0], len(bounds) - 2)
                    )
                sections.append(item[bounds[0] : bounds[-1]][:WORD_BITS])
        self._automaton.make_automaton()
        self._uses, self._use_offsets = _sort_and_index(postings, 5)
        self._memberships, self._membership_offsets = _sort_and_index(memberships, 2)
        self._targets = np.array(targets, np.int64).reshape(-1, 4)
        self._section_lengths = np.array(
            [len(section) for section in sections], np.int64
        )
        self._masks = np.zeros((len(sections), _SYMBOLS), np.uint64)
        for row, section in zip(self._masks, sections):
            for character, mask in build_match_masks(section).items():
                row[ord(character) % _SYMBOLS] |= np.uint64(mask)

    def search(self, texts: pa.Array) -> pa.Array:
        normalized = self._fold(texts)
        # Prefer a whole-item match over any excerpt, then the smaller edit distance.
        best_matches: dict[tuple[int, int], tuple[bool, int, int, int]] = {}
        for text_index, target_index, low, high in self._windows(normalized).tolist():
            target = _MatchTarget(*self._targets[target_index].tolist())
            pattern = self._items[target.item][target.start : target.end]
            is_excerpt = len(pattern) < len(self._items[target.item])
            current_best = best_matches.get((text_index, target.item))
            if current_best and current_best[:2] <= (is_excerpt, 0):
                continue
            window = normalized.text[low:high]
            distance, end = find_best_match(pattern, window)
            if distance <= target.budget and (
                not current_best or (is_excerpt, distance) < current_best[:2]
            ):
                start = (
                    end
                    - find_best_match(
                        pattern[::-1],
                        window[max(end - len(pattern) - distance, 0) : end][::-1],
                    )[1]
                )
                first, last = (
                    normalized.places[[low + start, low + end - 1]]
                    - normalized.origins[text_index]
                )
                best_matches[text_index, target.item] = (
                    is_excerpt,
                    distance,
                    first,
                    last + 1,
                )
        rows = np.array(
            [(*key, *match) for key, match in best_matches.items()], np.int64
        ).reshape(-1, 6)
        text_indices, item_indices, excerpt_flags, distances, starts, ends = (
            np.ascontiguousarray(rows.T)
        )
        item_ids = self._ids.take(item_indices)
        matches = struct_array(
            item_id=item_ids,
            distance=distances,
            start=starts,
            end=ends,
            whole=excerpt_flags == 0,
        )
        return list_array(
            counts_to_offsets(np.bincount(text_indices, minlength=len(texts))), matches
        )

    def _fold(self, texts: pa.Array) -> _NormalizedTexts:
        characters, source_offsets = code_points(texts)
        characters = self._table[characters]
        keep_mask = characters != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        positions = np.flatnonzero(keep_mask)
        characters = characters[positions]
        return _NormalizedTexts(
            str(characters, "utf-32-le"),
            characters,
            np.searchsorted(positions, source_offsets),
            positions,
            source_offsets,
        )

    def _windows(self, normalized: _NormalizedTexts) -> np.ndarray:
        """Return sorted candidate windows as (text, target, low, high) rows, with overlaps merged."""
        windows = [np.empty((0, 4), np.int64)]
        target_counts = np.diff(self._membership_offsets)
        for text_indices, sections, item_starts in self._screened_hits(normalized):
            targets = self._memberships[
                concat_ranges(
                    self._membership_offsets[sections], target_counts[sections]
                ),
                1,
            ]
            text_indices, item_starts = np.repeat(
                [text_indices, item_starts], target_counts[sections], axis=1
            )
            _, starts, ends, max_edits = self._targets[targets].T
            lows = np.maximum(
                item_starts + starts - max_edits, normalized.offsets[text_indices]
            )
            highs = np.minimum(
                item_starts + ends + max_edits, normalized.offsets[text_indices + 1]
            )
            # Merge each batch to limit memory use on repetitive text, which produces hits at every position.
            windows.append(
                _merge_windows(np.column_stack([text_indices, targets, lows, highs]))
            )
        return _merge_windows(np.vstack(windows))

    def _screened_hits(
        self, normalized: _NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text, section, implied item start) for piece hits whose section also matches."""
        if not len(self._uses):
            return
        symbols = (normalized.characters % _SYMBOLS).astype(np.uint8)
        posting_counts = np.diff(self._use_offsets)
        hits = self._automaton.iter(normalized.text)
        batch_size = max(1, _HIT_BATCH_SIZE // int(posting_counts.max()))
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, batch_size)), np.int64
            )
        ):
            piece_ids = batch[1::2]
            ends = np.repeat(batch[::2] + 1, posting_counts[piece_ids])
            postings = self._uses[
                concat_ranges(self._use_offsets[piece_ids], posting_counts[piece_ids])
            ]
            _, sections, end_in_item, end_in_section, max_edits = postings.T
            lengths = self._section_lengths[sections]
            width = int((lengths + 2 * max_edits).max())
            passed = (
                batch_min_distances(
                    self._masks,
                    sections,
                    lengths,
                    symbols,
                    ends - end_in_section - max_edits,
                    width,
                )
                <= max_edits
            )
            yield np.searchsorted(normalized.offsets, ends[passed]) - 1, sections[
                passed
            ], (ends - end_in_item)[passed]


def _sort_and_index(
    rows: list[tuple], num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted rows and the start offset of each key in the first column."""
    table = np.array(sorted(rows), np.int64).reshape(-1, num_columns)
    return table, counts_to_offsets(np.bincount(table[:, 0]))


def _merge_windows(windows: np.ndarray) -> np.ndarray:
    text_indices, targets, lows, highs = windows[np.lexsort(windows.T[2::-1])].T
    is_start = run_start_mask(text_indices, targets)
    group_shifts = np.cumsum(is_start) * (highs.max(initial=0) + 1)
    running_max = np.maximum.accumulate(highs + group_shifts) - group_shifts
    is_start[1:] |= lows[1:] > running_max[:-1]
    return np.column_stack(
        [
            text_indices[is_start],
            targets[is_start],
            lows[is_start],
            running_max[np.roll(is_start, -1)],
        ]
    )


def _excerpt_ranges(
    section_bounds: list[list[int]], min_chars: int | None
) -> Iterator[range]:
    """For each start section, yield the shortest section range covering ``min_chars``, unless it is the whole item."""
    ends = [bounds[-1] for bounds in section_bounds]
    for first, bounds in enumerate(section_bounds if min_chars else ()):
        section_range = range(first, bisect_left(ends, bounds[0] + min_chars) + 1)
        if section_range.stop <= len(section_bounds) and len(section_range) < len(
            section_bounds
        ):
            yield section_range


def _section_boundaries(length: int, num_pieces: int) -> Iterator[list[int]]:
    """Yield the piece boundaries of each section. Only a single-piece section can exceed `WORD_BITS` characters."""
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    pieces_per_section = min(
        max(WORD_BITS // -(-length // num_pieces), 1), _PIECES_PER_SECTION
    )
    num_sections = -(-num_pieces // pieces_per_section)
    for section in range(num_sections):
        yield bounds[
            num_pieces
            * section
            // num_sections : num_pieces
            * (section + 1)
            // num_sections
            + 1
        ]
