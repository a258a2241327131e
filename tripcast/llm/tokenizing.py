"""Encode Arrow batches of text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripcast.llm.batches import values_of

REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 200
TEXT_BYTES_AT_ONCE = 6 * 2**20

_SEPARATOR = " ~ "
_VALIDATION_TEXT = " It's  a\ttrial,\r\n\nof 12 Wörter ́ ~ . "


class Encoder:
    """A serializable tokenizer wrapper for executors that cannot access the tokenizer file.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes each word independently.
    Each distinct word is then encoded once and cached, which is several times faster. Raises
    ``ValueError`` if that assumption fails on a validation text.
    """

    def __init__(self, path: str, by_word: bool = False):
        self.definition = Path(path).read_text("utf-8")
        self.by_word = by_word
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        tokenizer = self._load()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._separator = _encode_text(tokenizer, _SEPARATOR)
        per_word_ids = [
            token
            for word in _VALIDATION_TEXT.split()
            for token in _encode_text(tokenizer, word)
        ]
        if by_word and per_word_ids != _encode_text(tokenizer, _VALIDATION_TEXT):
            raise ValueError(f"{path} does not encode each word on its own")

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode full texts in chunks of a few megabytes, without adding special tokens."""
        # Disable tokenizer parallelism by default because Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = self._tokenizer or self._load()
        chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // TEXT_BYTES_AT_ONCE
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        encode = self._encode_by_word if self.by_word else self._encode_each
        return (
            encode(texts.slice(start, count)) for start, count in zip(starts, counts)
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [_encode_text(self._tokenizer, t) for t in values_of(texts)], self._ids.type
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words, encoding misses and caching them up to capacity."""
        # Probe the small input with the cached words to avoid building a large hash table.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(matches >= 0)
        indices = np.full(len(words), -1)
        indices[matches[hit_indices]] = hit_indices
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, WORDS_PER_CALL)
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        if (remaining_capacity := REMEMBERED_WORDS - len(self._words)) > 0:
            self._words = pa.concat_arrays([self._words, misses[:remaining_capacity]])
            self._ids = ids[:REMEMBERED_WORDS]
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in one tokenizer call, or individually if the separator is ambiguous."""
        [joined] = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _SEPARATOR
        )
        ids = np.array(
            _encode_text(self._tokenizer, joined.as_py() + _SEPARATOR), np.uint32
        )
        sep_indices = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(sep_indices) != len(words):
            return self._encode_each(words)
        offsets = np.concatenate(
            [[0], sep_indices - np.arange(len(sep_indices))]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, sep_indices))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
