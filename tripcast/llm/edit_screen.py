"""Batch filtering of a text's near-duplicate candidates by edit distance lower bounds.

Variants of a page share most of their segments, so only the edit distance identifies duplicates.
The DP matrices of all candidates are computed together, 64 rows per machine word (Myers, 1999).
Characters are first mapped to a small alphabet. This can only lower a distance, so there are no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from tripcast.llm.batches import batch_by_size

CHARS_PER_BATCH = 2**22

_LETTER_BITS = 6
_ONES = ~np.uint64(0)


def may_be_within(
    text: bytes, candidates: Iterable[bytes], limit: int
) -> Iterator[bool]:
    """Yield a flag per candidate, false only if it is more than ``limit`` edits from ``text``.

    All inputs must be encoded with ``symbols``, with lengths within ``limit`` of ``len(text)``.
    """
    for batch in batch_by_size(candidates, len, CHARS_PER_BATCH):
        yield from (
            _compute_distance_lower_bounds(text, batch, limit) <= limit
        ).tolist()


def _compute_distance_lower_bounds(
    text: bytes, candidates: Sequence[bytes], limit: int
) -> np.ndarray:
    """Compute edit distances over the reduced alphabet, exact up to ``limit``.

    Each word lags one column behind the word above it and consumes its carry. ``vp``/``vn`` and
    ``hp``/``hn`` mark the positive/negative vertical and horizontal deltas.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    num_words = int(lengths.max()) // 64 + 1
    match_masks = _build_position_masks(candidates, num_words)
    offsets = (np.frombuffer(text, "u1") % 2**_LETTER_BITS).astype(np.intp)[
        ::-1
    ] * num_words
    band_below = (limit + int(lengths.max()) - len(text)) // 2
    band_above = (limit - int(lengths.min()) + len(text)) // 2 + 1
    vp, vn, hp_carry, hn_carry = (
        np.full((num_words + 1, len(candidates)), initial, np.uint64)
        for initial in (_ONES, 0, 1, 0)
    )
    word_ids = np.arange(num_words)
    msb_shift = np.array(63, np.uint64)
    for step in range(len(text) + num_words - 1):
        rev_idx = len(text) - 1 - step
        low = max(0, (step + 1 - band_above) // 65, -rev_idx)
        high = min(num_words - 1, (step + band_below) // 65, step) + 1
        if low >= high:
            break
        pos = vp[low:high]
        neg = vn[low:high]
        carry = hn_carry[low:high]
        matches = match_masks.take(
            offsets[rev_idx + low : rev_idx + high] + word_ids[low:high], axis=0
        )
        matches |= carry
        diag_zero = (((matches & pos) + pos) ^ pos) | matches | neg
        hp, hn = neg | ~(diag_zero | pos), pos & diag_zero
        hp_shifted = hp + hp | hp_carry[low:high]
        np.bitwise_or(hn + hn | carry, ~(diag_zero | hp_shifted), out=pos)
        np.bitwise_and(diag_zero, hp_shifted, out=neg)
        np.right_shift(hp, msb_shift, out=hp_carry[low + 1 : high + 1])
        np.right_shift(hn, msb_shift, out=hn_carry[low + 1 : high + 1])
        hp_carry[low], hn_carry[low] = 1, 0
    row_mask = _pack_bits_to_uint64(np.arange(64 * (num_words + 1)) < lengths[:, None])
    pos, neg = (
        np.bitwise_count(bits & row_mask).sum(axis=0, dtype=int) for bits in (vp, vn)
    )
    return len(text) + pos - neg


def _build_position_masks(texts: Sequence[bytes], num_words: int) -> np.ndarray:
    """Build bitmasks of symbol positions, with a row per (symbol, word) and a column per text."""
    padded = b"".join(text.ljust(64 * num_words) for text in texts)
    codes = np.frombuffer(padded, "u1").reshape(len(texts), -1)
    masks = np.full((2**_LETTER_BITS, num_words, len(texts)), _ONES)
    for bit_value in (2**bit for bit in range(_LETTER_BITS)):
        is_set = _pack_bits_to_uint64(codes & bit_value)
        np.bitwise_and(masks[:bit_value], is_set, out=masks[bit_value : 2 * bit_value])
        masks[:bit_value] &= ~is_set
    return masks.reshape(-1, len(texts))


def _pack_bits_to_uint64(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1, bitorder="little").view("<u8").T.copy()
