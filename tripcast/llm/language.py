"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed
character n-grams separates the languages with that bit set from the rest. Loss-weighted decoding
(Escalera et al., 2010) then selects the nearest codeword, weighting each bit by its accuracy for
that language, which makes the prediction robust to a few misclassified bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.llm.batches import sum_arrays, values_of
from tripcast.llm.rows import text_or_empty
from tripcast.sources.files import checkpoint
from tripcast.sources.tables import create_local_table

UNDETERMINED = "und"
MAX_LANGUAGES = 128
MAX_NGRAM_SIZE = 4
BUCKET_BITS = 17
CHARS_PER_BATCH = 2**14

# Interpolation weight of the pooled distribution in each language's n-gram distribution.
_SMOOTHING = 0.02
# Per-bit log-odds for a typical text, and the n-gram count at which half that value is reached.
_TYPICAL_LOG_ODDS = 8.0
_HALF_CONFIDENCE_NGRAMS = 20
_GOLDEN_RATIO_HASH = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``trust`` have shape (languages, bits); ``weights`` has shape
    (n-gram buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 10_000,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> LanguageModel:
        """Train a model on the executors, using rows with a non-null label and text.

        Languages with more than ``rows_per_language`` rows are downsampled to about that many by
        text hash. If there are no usable rows, the model has no languages.
        """
        labelled = docs.select(named(label_column), named(text_column)).toDF(
            "label", "text"
        )
        languages, sample = _sample_training_data(labelled.dropna(), rows_per_language)

        def iter_examples(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
            return zip(values_of(batch["language"]), values_of(batch["text"]))

        def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for language, text in iter_examples(batch):
                for buckets in _hash_ngrams(text):
                    np.add.at(counts[language], buckets, 1.0)

        codewords = make_codewords(len(languages))
        counts = sum_arrays(sample, count_ngrams, (len(languages), 2**BUCKET_BITS))
        model = cls(
            languages,
            codewords,
            _compute_bit_weights(counts, codewords),
            np.ones_like(codewords),
        )

        def evaluate_bits(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            for language, text in iter_examples(batch):
                if (margins := model.margins(text)) is not None:
                    agreement = margins * codewords[language]
                    sums[:, language] += (
                        np.ones_like(agreement),
                        agreement > 0,
                        np.abs(agreement),
                    )

        n_tested, n_correct, abs_margin_sums = sum_arrays(
            sample, evaluate_bits, (3, *codewords.shape)
        )
        accuracy = (n_correct + 1) / (n_tested + 2)
        scale = (
            _TYPICAL_LOG_ODDS
            * n_tested.sum(axis=0)
            / (abs_margin_sums.sum(axis=0) + 1e-9)
        )
        decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
        return replace(
            model,
            weights=(model.weights * scale).astype(np.float32),
            trust=decoding_weights,
        )

    def margins(self, text: str) -> np.ndarray | None:
        """Return the per-bit log-odds for the full text, or ``None`` if it has no letters."""
        weight_sums = np.zeros(self.weights.shape[1])
        n_ngrams = 0
        for buckets in _hash_ngrams(text):
            weight_sums += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            n_ngrams += len(buckets)
        return weight_sums / (n_ngrams + _HALF_CONFIDENCE_NGRAMS) if n_ngrams else None

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language scores: the softmax of the negative weighted logistic losses."""
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        return odds / odds.sum()

    def predict(self, text: str, min_score_gap: float) -> tuple[str, float, bool, bool]:
        """Classify a text and return (language, score, ambiguous, rejected)."""
        margins = self.margins(text)
        if margins is None or not self.languages:
            return UNDETERMINED, 0.0, False, margins is None
        scores = self.decode(margins)
        top_score, second_score = sorted([*scores.tolist(), 0.0], reverse=True)[:2]
        is_ambiguous = top_score - second_score < min_score_gap
        return self.languages[scores.argmax()], top_score, is_ambiguous, is_ambiguous


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected`` columns.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties go to
    the language that sorts first. Null texts and texts without letters are labelled ``und`` with
    score 0. Both ambiguous texts and these texts are rejected. A model with no languages labels
    every text ``und``, but does not reject texts that contain letters.
    """
    prediction = _build_prediction_column(model, min_score_gap, text_column)
    field_names = [field.split()[0] for field in _PREDICTION_SCHEMA.split(", ")]
    return docs.withColumns({name: prediction[name] for name in field_names})


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, without adding columns."""
    return docs.filter(
        ~_build_prediction_column(model, min_score_gap, text_column)["rejected"]
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build +1/-1 codewords with a pairwise Hamming distance of at least half their length.

    Uses an exhaustive code (one bit per binary split) for up to five languages, and rows of a
    Hadamard matrix otherwise.
    """
    use_exhaustive_code = n_languages <= 5
    rows = (
        (1 << np.arange(n_languages)) >> 1
        if use_exhaustive_code
        else np.arange(n_languages)
    )
    columns = np.arange(1, 2 ** int(rows.max(initial=0)).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(rows[:, None] & columns) % 2)


def _build_prediction_column(
    model: LanguageModel, min_score_gap: float, text_column: str
) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        field_types = {"lang_pred": pa.string(), "score": pa.float64()}
        result_type = pa.struct(
            field_types | dict.fromkeys(["ambiguous", "rejected"], pa.bool_())
        )
        return pa.array(
            [model.predict(text, min_score_gap) for text in values_of(texts)],
            result_type,
        )

    return predict_language(text_or_empty(text_column))


def _sample_training_data(
    labelled: DataFrame, limit: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages and a stratified sample of (language index, text) rows."""
    counts = (
        labelled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model tells at most {MAX_LANGUAGES} languages apart")
    rows = [
        (label, index, limit / count) for index, (label, count) in enumerate(counts)
    ]
    fractions = create_local_table(
        labelled.sparkSession, rows, "label string, language int, share double"
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**32)) / 2**32
    sampled = labelled.join(F.broadcast(fractions), "label").filter(
        uniform_hash < F.col("share")
    )
    examples = sampled.select(
        "language", text_or_empty("text").alias("text")
    ).distinct()
    return tuple(label for label, _ in counts), checkpoint(examples)


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute the log-ratio of each n-gram's mean frequency in each bit's +1 and -1 classes."""
    freqs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    pooled = freqs.sum(axis=0) / max(1, len(freqs))
    freqs = (1 - _SMOOTHING) * freqs + _SMOOTHING * (pooled + 1 / freqs.shape[1])
    positive, negative = (
        freqs.T @ (mask / mask.sum(axis=0)) for mask in (codewords > 0, codewords < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets of the lowercased text, collapsing non-letter runs to a space."""
    for start in range(0, len(text), CHARS_PER_BATCH):
        chunk = f" {text[start : start + CHARS_PER_BATCH].lower()} "
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        if is_letter.any():
            keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
            code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[
                keep_mask
            ]
            hashes = [code_points * _GOLDEN_RATIO_HASH]
            for shift in range(1, MAX_NGRAM_SIZE):
                hashes.append(
                    (hashes[-1][:-1] + code_points[shift:]) * _GOLDEN_RATIO_HASH
                )
            yield np.concatenate(hashes) >> (32 - BUCKET_BITS)
