"""Text fingerprints that embed edit distance into Hamming distance.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016). A random walk emits the
current character, then stays or advances based on a random bit that depends only on the step and
that character. All texts share the random bits. Two walks diverge after an edit but stay in sync
once they realign, so a small number of edits changes few of the emitted characters.

A fingerprint samples the output of several walks using size-one reservoir sampling with shared
randomness. Each sample is uniform over the steps of a walk of any length, and two walks sample
the same step as often as their lengths allow.
"""

from __future__ import annotations

import heapq
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

TEXTS_PER_BATCH = 512

_RANDOM_POOL_SIZE = 2**14
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding with one byte per sample and ``band_samples`` samples of one walk per band."""

    walks: int = 8
    bands_per_walk: int = 3
    band_samples: int = 12
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of bands in a fingerprint."""
        return self.walks * self.bands_per_walk

    def fingerprints(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a row of samples per ``symbols``-encoded text; only empty texts produce zeros."""
        samples = np.zeros((len(texts), self.bands * self.band_samples), np.uint8)
        longest_first = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch_indices = longest_first[start : start + TEXTS_PER_BATCH]
            samples[batch_indices] = self._walk([texts[i] for i in batch_indices])
        return samples

    def shared_bands(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Count the identical bands between two arrays of fingerprints, row by row."""
        equal = (first == second).reshape(len(first), self.bands, self.band_samples)
        return equal.all(axis=2).sum(axis=1)

    def _walk(self, texts: Sequence[bytes]) -> np.ndarray:
        """Run all walks, vectorized over texts of similar length that are sorted longest first."""
        samples = np.zeros((len(texts), self.bands * self.band_samples), np.uint8)
        chars = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.array([len(text) for text in texts])
        ends = lengths.cumsum().repeat(self.walks)
        pos = ends - lengths.repeat(self.walks)
        walk_offsets = np.tile(np.arange(self.walks) * _ALPHABET_SIZE, len(texts))
        # Each step reads its bits, one per walk and symbol, from a random offset in a shared pool.
        rng = np.random.RandomState(self.seed)
        pool = rng.randint(
            2, size=_RANDOM_POOL_SIZE + self.walks * _ALPHABET_SIZE
        ).astype(np.uint8)
        step, num_active_texts = 0, len(texts)
        for sampled_step, slot, salt in self._schedule():
            for offset in rng.randint(
                _RANDOM_POOL_SIZE, size=sampled_step - step
            ).tolist():
                pos += pool[offset:].take(
                    walk_offsets + chars.take(pos, mode="clip"), mode="clip"
                )
            if sampled_step > step or not step:
                active_lanes = np.flatnonzero(pos < ends)
                if not len(active_lanes):
                    return samples
                step = sampled_step
                num_active_texts = active_lanes[-1] // self.walks + 1
                num_lanes = num_active_texts * self.walks
                pos = pos[:num_lanes]
                ends = ends[:num_lanes]
                walk_offsets = walk_offsets[:num_lanes]
            walk = slice(
                slot // (self.bands_per_walk * self.band_samples), None, self.walks
            )
            emitted = np.maximum(chars.take(pos[walk], mode="clip") ^ salt, 1)
            np.copyto(
                samples[:num_active_texts, slot], emitted, where=pos[walk] < ends[walk]
            )

    def _schedule(self) -> Iterator[tuple[int, int, int]]:
        """Yield (step, slot, salt) reservoir replacements indefinitely, in ascending step order.

        The salt prevents false matches between equal characters sampled at different steps.
        """
        uniform = random.Random(self.seed).random
        heap = [(0, slot) for slot in range(self.bands * self.band_samples)]
        while True:
            step, slot = heap[0]
            yield step, slot, int(uniform() * _ALPHABET_SIZE)
            heapq.heapreplace(heap, (int((step + 1) / (1 - uniform())), slot))


def symbols(text: str) -> bytes:
    """Encode each code point as one byte, preserving Latin-1 and hashing everything else."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points + 167 * (code_points >> 8)).astype(np.uint8).tobytes()
