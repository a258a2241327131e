"""Find every candidate cluster that may contain a near-duplicate of a given text.

Each text is split into non-overlapping segments. An edit changes at most one segment and shifts
later ones by at most one position. By the pigeonhole principle, at least n of any k + n segments
appear unchanged, within k positions of their original offset, in every text at most k edits away.
Hash collisions only add false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tripcast.llm.edit_distance import hash_ngrams

# The settings below only affect performance; they never change the result.
SEGMENT_LENGTH = 14

_ZONE_BITS = 6
_PREFILTER_BITS = 24


def find_candidate_clusters(
    texts: Sequence[str], cluster_ids: Sequence[int], limits: Mapping[int, int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield each text index in ``limits`` with all clusters that may match within its edit limit.

    ``cluster_ids`` holds each text's zero-based cluster. A limit must be below its text's length.
    """
    width = min(
        [SEGMENT_LENGTH, *(len(texts[i]) // (limit + 1) for i, limit in limits.items())]
    )
    zone_length = (max(map(len, texts)) >> _ZONE_BITS) + 1
    cluster_bits = max(cluster_ids).bit_length()
    cluster_mask = 2**cluster_bits - 1
    low_bits = cluster_bits + _ZONE_BITS

    def make_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        zones = np.minimum(np.maximum(offsets, 0) // zone_length, 2**_ZONE_BITS - 1)
        return hashes >> low_bits << low_bits | zones.astype(np.uint64) << cluster_bits

    segment_hashes = {
        text_idx: hash_ngrams(texts[text_idx], width, step=width) for text_idx in limits
    }
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    for hashes in segment_hashes.values():
        prefilter[_prefilter_indices(hashes)] = True

    def build_postings(text: str, cluster_id: int) -> np.ndarray:
        hashes = hash_ngrams(text, width)
        offsets = np.flatnonzero(prefilter.take(_prefilter_indices(hashes)))
        return make_keys(hashes[offsets], offsets) | cluster_id

    # Build an inverted index, sorted and deduplicated by (segment hash, position zone, cluster).
    index = np.concatenate(list(map(build_postings, texts, cluster_ids)))
    index.sort()
    index = np.delete(index, np.flatnonzero(index[1:] == index[:-1]))

    for text_idx, limit in limits.items():
        hashes = segment_hashes[text_idx]
        offsets = np.arange(len(hashes)) * width
        starts = index.searchsorted(make_keys(hashes, offsets - limit))
        counts = (
            index.searchsorted(
                make_keys(hashes, offsets + limit) | cluster_mask, "right"
            )
            - starts
        )
        min_matches = (len(hashes) - limit + 1) // 2
        rarest = counts.argsort()[: limit + min_matches]
        starts, counts = starts[rarest], counts[rarest]
        entries = np.arange(counts.sum()) + (starts + counts - counts.cumsum()).repeat(
            counts
        )
        candidates, match_counts = np.unique(
            index[entries] & cluster_mask, return_counts=True
        )
        yield text_idx, candidates[match_counts >= min_matches].tolist()


def _prefilter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
