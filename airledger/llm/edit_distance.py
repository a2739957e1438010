"""Approximate string search with the bit-parallel edit distance of Myers (1999)."""

import numpy as np

WORD_BITS = 64


def build_match_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring, and the end offset of the first such match."""
    masks = build_match_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    best_end = 0
    for end, character in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            masks.get(character, 0), v_pos, v_neg
        )
        v_pos &= full_mask
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        if distance < min_distance:
            min_distance, best_end = distance, end
            if not min_distance:
                break
    return min_distance, best_end


def batch_min_distances(
    masks: np.ndarray,
    pattern_ids: np.ndarray,
    lengths: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Vectorized search: return each pattern's minimum edit distance within ``width`` symbols of its start offset.

    ``masks[pattern_id, symbol]`` holds the match masks. Patterns must have at most `WORD_BITS` symbols.
    """
    high_bits = np.uint64(1) << (lengths - 1).astype(np.uint64)
    row_offsets = pattern_ids * masks.shape[1]
    flat_masks = masks.ravel()
    v_neg = np.zeros(len(starts), np.uint64)
    v_pos = ~v_neg
    distances = lengths.copy()
    min_distances = lengths.copy()
    for column in range(width):
        match_mask = flat_masks[row_offsets + text.take(starts + column, mode="clip")]
        v_pos, v_neg, h_pos, h_neg = _advance_column(match_mask, v_pos, v_neg)
        distances += (h_pos & high_bits) != 0
        distances -= (h_neg & high_bits) != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def _advance_column(match_mask, v_pos, v_neg):
    """Advance the DP matrix by one column, on ints or arrays. Return the vertical and horizontal +1/-1 delta masks."""
    xv = match_mask | v_neg
    xh = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos, h_neg = v_neg | ~(xh | v_pos), v_pos & xh
    return (h_neg << 1) | ~(xv | (h_pos << 1)), (h_pos << 1) & xv, h_pos, h_neg
