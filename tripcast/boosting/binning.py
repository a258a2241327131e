"""Feature binning, which determines the candidate splits available to the trees."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import finite
from tripcast.operators.layout import FeatureLayout
from tripcast.operators.order_statistics import running_totals
from tripcast.operators.tables import melt_numbers

# Split predicate (column, first, last, missing_left): tests if the column's bin is in [first, last].
# The range never includes the missing-value bin, so missing values take the opposite branch.
BinTest = tuple[int, int, int, bool]


class SplitCandidate(NamedTuple):
    """A candidate split: values of the layout's ``feature`` below ``threshold`` go left."""

    feature: int
    threshold: float
    test: BinTest

    @property
    def split(self) -> tuple[int, float, bool]:
        """The feature, the threshold and whether missing values go left."""
        return self.feature, self.threshold, self.test[-1]


def rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct finite values with cumulative row and distinct counts."""
    value_counts = (
        melt_numbers(df, columns)
        .filter(finite(F.col("value")).isNotNull())
        .groupBy("key", "value")
        .agg(F.count("*").alias("n"), F.lit(1).alias("one"))
    )
    return running_totals(value_counts, ["n", "one"])


def compute_bin_ranges(ranked_df: DataFrame, max_bins: int) -> DataFrame:
    """Return up to ``max_bins`` rows (key, bin, low, high, n, n_values) per column index ``key``.

    If a column has at most ``max_bins`` distinct values, each gets its own bin. Otherwise row
    quantiles and distinct-value quantiles are weighted equally, so a mostly zero feature still has
    bins for its other values. Ranks are exact, so the bins and model do not depend on partitioning.
    """
    quantile = "((n_through - n) / n_total + (one_through - 1) / one_total) / 2"
    bin_expr = (
        f"if(one_total <= {max_bins}, one_through - 1, floor({quantile} * {max_bins}))"
    )
    return ranked_df.groupBy("key", F.expr(bin_expr).alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("n"),
        F.count("*").alias("n_values"),
    )


class ColumnBins(NamedTuple):
    """One column's bins and their approximate row counts. Bin 0 is for missing values.

    A numeric column also has one bin below its first cut point and one starting at each cut point.
    A categorical column has no cut points and one bin per level, so all of its one-hot indicators
    together cost no more than one numeric column.
    """

    name: str
    cuts: tuple[float, ...] | None
    counts: tuple[int, ...]


class HistogramEntries(NamedTuple):
    """Padded histogram indices for a batch of rows; ``lengths`` gives each row's unpadded length.

    Rows flagged in ``has_gaps`` also belong to every missing-value bin in ``gaps``. Those indices
    are omitted from their ``places``.
    """

    places: np.ndarray
    lengths: np.ndarray
    gaps: np.ndarray
    has_gaps: np.ndarray


class JaggedEntries(NamedTuple):
    """``HistogramEntries`` in jagged diagonal format: unpadded, with rows sorted longest first.

    ``places[i]`` holds the i-th histogram index of every row that has one. ``widths`` holds each
    column's bin count, and ``fullest`` its most frequent bin, which is omitted from ``places``.
    """

    places: list[np.ndarray]
    gaps: np.ndarray
    has_gaps: np.ndarray
    widths: np.ndarray
    fullest: np.ndarray

    def bins(self) -> np.ndarray:
        """Reconstruct the dense (column, row) bin matrix, which is faster than fetching it."""
        row_ids = np.arange(len(self.has_gaps))
        column_ids = np.arange(len(self.widths)).repeat(self.widths)
        bin_ids = np.concatenate(
            [np.arange(n, dtype=self.fullest.dtype) for n in self.widths]
        )
        bins = np.empty((len(self.widths), len(row_ids)), self.fullest.dtype)
        bins[:] = self.fullest[:, None]
        bins[column_ids[self.gaps]] *= ~self.has_gaps
        flat = bins.reshape(-1)
        offsets = column_ids * len(row_ids)
        for layer in self.places:
            indices = layer.astype(np.intp)
            flat[offsets.take(indices) + row_ids[: len(indices)]] = bin_ids.take(
                indices
            )
        return bins


@dataclass(frozen=True)
class Bins:
    """The bins of a layout's numeric, then categorical, columns concatenated into one histogram.

    The ``unused`` columns are excluded from the layout but keep their positions, so models with
    and without them can share the binned rows.
    """

    columns: tuple[ColumnBins, ...]
    unused: tuple[str, ...] = ()

    @property
    def size(self) -> int:
        """The total number of bins."""
        return sum(len(column.counts) for column in self.columns)

    @property
    def starts(self) -> np.ndarray:
        """The histogram offset of each column's first bin."""
        return np.cumsum([0, *(len(column.counts) for column in self.columns[:-1])])

    @property
    def fullest(self) -> np.ndarray:
        """The histogram index of each column's most frequent bin."""
        return self.starts + [np.argmax(column.counts) for column in self.columns]

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Map a (column, row) matrix of numeric values and category level indices to bins."""
        max_bin_count = max(len(column.counts) for column in self.columns)
        bins = np.empty(values.shape, np.min_scalar_type(max_bin_count))
        for i, (_, cuts, _) in enumerate(self.columns):
            indices = (
                values[i] if cuts is None else np.searchsorted(cuts, values[i], "right")
            )
            bins[i] = np.where(np.isnan(values[i]), 0, indices + 1)
        return bins

    def entries(self, bins: np.ndarray) -> HistogramEntries:
        """Return each row's sparse histogram indices, padded with ``size``.

        Each column's most frequent bin is omitted because its totals can be derived by subtraction,
        which saves about half of the work. Columns that are often missing together, such as after
        an outer join, are aggregated once as a group.
        """
        starts, size = self.starts, self.size
        is_stored = bins != (self.fullest - starts).astype(bins.dtype)[:, None]
        is_missing = is_stored & (bins == 0)
        missing_pattern = _find_dominant_missing_pattern(is_missing)
        has_gaps = is_missing[missing_pattern].all(axis=0)
        is_stored[missing_pattern] &= ~has_gaps
        indices = np.where(
            is_stored, bins + starts.astype(np.min_scalar_type(size))[:, None], size
        )
        lengths = is_stored.sum(axis=0, dtype=np.min_scalar_type(len(bins)))
        indices = np.sort(np.ascontiguousarray(indices.T), axis=1)[:, : lengths.max()]
        return HistogramEntries(
            np.ascontiguousarray(indices), lengths, starts[missing_pattern], has_gaps
        )

    def layers(self, bins: np.ndarray) -> tuple[np.ndarray, JaggedEntries]:
        """Return row indices by descending entry count, and the jagged entries in that order."""
        indices, lengths, gaps, has_gaps = self.entries(bins)
        order = lengths.argsort(kind="stable")[::-1]
        layer_sizes = len(lengths) - np.bincount(lengths).cumsum()
        layers = [
            layer[:size].copy() for layer, size in zip(indices[order].T, layer_sizes)
        ]
        widths = np.diff(self.starts, append=self.size)
        most_frequent_bins = (self.fullest - self.starts).astype(bins.dtype)
        return order, JaggedEntries(
            layers, gaps, has_gaps[order], widths, most_frequent_bins
        )

    def candidates(self) -> Iterator[SplitCandidate]:
        """Yield every candidate split, ordered by feature and threshold."""
        feature_ids = count()
        for column, (name, cuts, counts) in enumerate(self.columns):
            if name in self.unused:
                continue
            if cuts is None:
                for level in range(1, len(counts)):
                    yield SplitCandidate(
                        next(feature_ids), 0.5, (column, level, level, True)
                    )
                continue
            feature_id = next(feature_ids)
            for last_left_bin, cut in enumerate(cuts, start=1):
                yield SplitCandidate(
                    feature_id, cut, (column, last_left_bin + 1, len(counts) - 1, True)
                )
                if counts[0]:
                    yield SplitCandidate(
                        feature_id, cut, (column, 1, last_left_bin, False)
                    )


def fit_bins(
    train_df: DataFrame, layout: FeatureLayout, row_count: int, max_bins: int
) -> Bins:
    """Fit bin cut points on ``train_df``, which has ``row_count`` rows."""
    ranges = defaultdict(list)
    if layout.numeric:
        for row in sorted(
            compute_bin_ranges(
                rank_distinct_values(train_df, layout.numeric), max_bins
            ).collect()
        ):
            ranges[layout.numeric[row.key]].append(row)
    columns = []
    for name in layout.numeric:
        lows, highs, counts = (
            [r[field] for r in ranges[name]] for field in ("low", "high", "n")
        )
        # The first cut point is the minimum, which separates missing from non-missing values.
        cuts = (*lows[:1], *map(_split_midpoint, highs, lows[1:]))
        columns.append(ColumnBins(name, cuts, (row_count - sum(counts), 0, *counts)))
    for name in layout.vocabulary.columns:
        counts = [level.n for level in layout.vocabulary.levels_of(name)]
        columns.append(ColumnBins(name, None, (0, *counts)))
    return Bins(tuple(columns))


def _find_dominant_missing_pattern(is_missing: np.ndarray) -> np.ndarray:
    """Return the per-row pattern covering the most missing values in a (column, row) mask."""
    packed = np.ascontiguousarray(np.packbits(is_missing, axis=0).T)
    patterns = packed.view(f"V{packed.shape[1]}").ravel()
    _, first_rows, counts = np.unique(patterns, return_index=True, return_counts=True)
    return is_missing[
        :, first_rows[np.argmax(counts * is_missing[:, first_rows].sum(axis=0))]
    ]


def _split_midpoint(lower: float, upper: float) -> float:
    midpoint = lower / 2 + upper / 2
    return midpoint if midpoint > lower else upper
