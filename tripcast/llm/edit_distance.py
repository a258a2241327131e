"""Exact Levenshtein distance between long texts, bounded by a maximum distance."""

from __future__ import annotations

import math

import numpy as np

from tripcast.llm.edit_embedding import symbols

COLUMNS_AT_ONCE = 192

_NGRAM_SIZE = 6
# Below this limit, the banded DP rejects unrelated texts faster than sorting their n-grams does.
_GRAM_TEST_LIMIT = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def edit_distance_within(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or ``None`` if it exceeds ``limit``.

    The common prefix and suffix are stripped first, as they do not affect the distance. Small
    distances use Ukkonen's diagonal algorithm; larger ones use banded dynamic programming (DP),
    computed one column at a time.
    """
    length_diff = abs(len(second) - len(first))
    if length_diff > limit:
        return None
    for _ in range(2):
        prefix_len = _slide(first, second, 0, 0)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    if not first or not second:
        return length_diff
    if _count_unmatched_chars(first, second) > 2 * limit:
        return None
    cutoff = min(limit, math.isqrt(len(first)) // 4)
    if (
        length_diff <= cutoff
        and (distance := _ukkonen_distance(first, second, cutoff)) is not None
    ):
        return distance
    if (
        limit > _GRAM_TEST_LIMIT
        and _count_unmatched_ngrams(first, second) > _NGRAM_SIZE * limit
    ):
        return None
    return _banded_distance(first, second, limit)


def hash_ngrams(text: str, width: int, step: int = 1) -> np.ndarray:
    """Hash every ``step``-th n-gram of ``width`` characters to 64 bits; the high bits mix best."""
    padded = symbols(text) + bytes(width + 8)
    hashes = np.zeros(len(range(0, len(text) - width + 1, step)), np.uint64)
    for offset in range(0, width, 8):
        words = np.ndarray(len(hashes), "<u8", padded, offset, (step,))
        hashes ^= hashes >> 32
        hashes += words & (256 ** min(8, width - offset) - 1)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _ukkonen_distance(first: str, second: str, limit: int) -> int | None:
    """Compute the distance by tracking each diagonal's furthest row per edit (Ukkonen, 1985).

    The cost is quadratic in the limit; text length only affects the scans of matching substrings.
    """
    target_diag = len(second) - len(first)
    unreached = -len(first) - len(second) - 2
    furthest = {0: -1}
    for edits in range(limit + 1):
        remaining = limit - edits
        previous = furthest
        furthest = {}
        min_diag = max(-edits, target_diag - remaining, -len(first))
        for diagonal in range(
            min_diag, min(edits, target_diag + remaining, len(second)) + 1
        ):
            substitution = previous.get(diagonal, unreached) + 1
            deletion = previous.get(diagonal + 1, unreached) + 1
            insertion = previous.get(diagonal - 1, unreached)
            row = min(
                max(substitution, deletion, insertion),
                len(first),
                len(second) - diagonal,
            )
            furthest[diagonal] = _slide(first, second, row, diagonal)
        if furthest.get(target_diag) == len(first):
            return edits
    return None


def _banded_distance(first: str, second: str, limit: int) -> int | None:
    """Compute the distance with banded DP, pruning rows that cannot finish within ``limit``.

    ``column[i]`` is the distance between ``first[: top + i]`` and the consumed prefix of ``second``.
    """
    code_points = _code_points(first)
    top = 0
    column = np.arange(min(limit, len(first)) + 1)
    for start in range(0, len(second), COLUMNS_AT_ONCE):
        target_row = len(first) - len(second) + start - top
        lower_bounds = column + np.abs(np.arange(-target_row, len(column) - target_row))
        [active] = (lower_bounds <= limit).nonzero()
        if not len(active):
            return None
        piece = second[start : start + COLUMNS_AT_ONCE]
        # Each row below the target diagonal costs two edits: one to reach it and one to return.
        max_row = int(
            (np.maximum(active, target_row) + (limit - lower_bounds[active]) // 2).max()
        )
        bottom = top + max_row + len(piece)
        top = top + int(active[0])
        column = column[active[0] : active[-1] + 1]
        column = _advance_column(column, code_points[top:bottom], piece)
    distance = int(column[-1]) + len(first) - (top + len(column) - 1)
    return distance if distance <= limit else None


def _advance_column(
    column: np.ndarray, code_points: np.ndarray, piece: str
) -> np.ndarray:
    """Return the DP column after consuming ``piece``: the top row plus one row per code point.

    Adjacent cells differ by at most one, so a column is encoded as two bit vectors, ``vp`` and
    ``vn``, marking its positive and negative vertical deltas (Myers, 1999). Rows beyond the input
    column start with a delta of +1.
    """
    deltas = np.ones(len(code_points), column.dtype)
    deltas[: len(column) - 1] = column[1:] - column[:-1]
    vp, vn = _pack_bits_to_ints(deltas == [[1], [-1]])
    chars = "".join(set(piece))
    match_masks = dict(
        zip(chars, _pack_bits_to_ints(code_points == _code_points(chars)[:, None]))
    )
    row_mask = (1 << len(code_points)) - 1
    for matches in map(match_masks.get, piece):
        diag_zero = (((matches & vp) + vp) ^ vp) | matches | vn
        hp_shifted = (vn | (diag_zero | vp) ^ row_mask) << 1 | 1
        vp = ((diag_zero & vp) << 1 | (diag_zero | hp_shifted) ^ row_mask) & row_mask
        vn = diag_zero & hp_shifted
    num_bytes = len(code_points) // 8 + 1
    packed = b"".join(
        ((bits & row_mask) << 1).to_bytes(num_bytes, "little") for bits in (vp, vn)
    )
    pos, neg = np.unpackbits(np.frombuffer(packed, "u1"), bitorder="little").reshape(
        2, -1
    )
    return (pos - neg)[: len(code_points) + 1].view(np.int8).cumsum() + (
        column[0] + len(piece)
    )


def _pack_bits_to_ints(rows: np.ndarray) -> list[int]:
    return [
        int.from_bytes(row, "little")
        for row in np.packbits(rows, axis=1, bitorder="little")
    ]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _count_unmatched_chars(first: str, second: str) -> int:
    """Count characters with no match in the other text; each edit accounts for at most two."""
    counts = (
        np.bincount(np.frombuffer(symbols(t), "u1"), minlength=256)
        for t in (first, second)
    )
    return int(np.abs(np.subtract(*counts)).sum())


def _count_unmatched_ngrams(first: str, second: str) -> int:
    """Count the longer text's unmatched n-grams; an edit only affects those that overlap it."""
    shorter, longer = sorted(
        (hash_ngrams(t, _NGRAM_SIZE) for t in (first, second)), key=len
    )
    shorter.sort()
    ngrams, counts = np.unique(longer, return_counts=True)
    match_counts = shorter.searchsorted(ngrams, "right") - shorter.searchsorted(ngrams)
    return int(np.maximum(counts - match_counts, 0).sum())


def _slide(first: str, second: str, row: int, diagonal: int) -> int:
    """Return the row where the texts stop matching along a diagonal, using galloping search."""
    stride = 1
    while stride:
        chunk = first[row : row + stride]
        column = row + diagonal
        if len(chunk) == stride and second.startswith(chunk, column):
            row, stride = row + stride, 2 * stride
        else:
            stride //= 2
    return row
