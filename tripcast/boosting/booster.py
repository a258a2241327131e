"""Gradient boosting as a sequence of Spark aggregations.

A single pass over the binned rows covers one tree level for every class and every model being
trained together. It produces histograms whose size depends on the model shape rather than the row
count, and the executors search them for splits. The rows are shuffled once, at the start, and are
never collected to the driver. Fits with the same rows and bins share one cached copy.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.boosting.binning import Bins, BinTest, fit_bins
from tripcast.boosting.blocks import CachedBlocks, SumsByKey, as_matrix, pack
from tripcast.boosting.growth import GrowingTree, Node, SplitSearch
from tripcast.boosting.histograms import (
    MAX_ROWS_PER_TASK,
    BinnedTree,
    Block,
    HistogramRequest,
    add_block,
    add_trees,
)
from tripcast.boosting.levels import LevelwiseGrower
from tripcast.boosting.model import Model
from tripcast.boosting.settings import BoostSettings
from tripcast.functions.columns import named
from tripcast.functions.ranking import encode_label
from tripcast.operators.labels import class_counts
from tripcast.operators.layout import FeatureLayout

MIN_ROWS_PER_TASK = 8_000
MIN_ROWS_TO_SHUFFLE = 16_000
MAX_BYTES_PER_TASK = 128 * 2**20
HISTOGRAM_BYTES_PER_PASS = 64 * 2**20
BATCHES_PER_BLOCK = 5


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature rows, with the class counts and bins needed for training.

    ``bins`` describes the columns of ``binned_layout``; ``layout`` is the subset a model may use.
    """

    rows: DataFrame
    layout: FeatureLayout
    id_column: str
    label: str
    class_counts: Mapping[str, int]
    bins: Bins
    max_bins: int
    binned_layout: FeatureLayout

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        layout: FeatureLayout,
        id_column: str,
        label: str,
        max_bins: int = BoostSettings.max_bins,
    ) -> TrainingSet:
        """Count rows per class and fit the bins. Persist ``rows`` first: it is read three times."""
        if not layout.numeric and not layout.vocabulary.columns:
            raise ValueError("there are no features to train on")
        rows = rows.filter(named(label).isNotNull())
        counts = class_counts(rows, label)
        bins = fit_bins(rows, layout, sum(counts.values()), max_bins)
        return cls(rows, layout, id_column, label, counts, bins, max_bins, layout)

    @property
    def classes(self) -> tuple[str, ...]:
        """The distinct labels, in code point order."""
        return tuple(sorted(self.class_counts))

    @property
    def row_count(self) -> int:
        """The number of training rows."""
        return sum(self.class_counts.values())

    def without(self, columns: Collection[str]) -> TrainingSet:
        """Return a copy excluding the given numeric or categorical columns. Runs no Spark job."""
        bins = replace(self.bins, unused=tuple(sorted({*self.bins.unused, *columns})))
        return replace(self, layout=self.layout.without(columns), bins=bins)


@dataclass(frozen=True)
class FitSpec:
    """Data and settings for one model. ``held_out`` rows are used only for evaluation."""

    data: TrainingSet
    settings: BoostSettings = BoostSettings()
    held_out: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.data.max_bins != self.settings.max_bins:
            raise ValueError(
                "the rows were binned with another max_bins than the settings have"
            )


class RankingMetrics(NamedTuple):
    """Metrics for the current model. ``by_rank[r]`` counts rows whose true label has rank r."""

    summed_loss: float
    by_rank: tuple[int, ...]

    @property
    def rows(self) -> int:
        """The number of rows."""
        return sum(self.by_rank)

    @property
    def log_loss(self) -> float | None:
        """The mean negative log probability of the true class."""
        return self._mean(self.summed_loss)

    @property
    def error(self) -> float | None:
        """The fraction of rows whose top class is wrong."""
        return self._mean(self.rows - sum(self.by_rank[1:2]))

    def ndcg(self, k: int) -> float | None:
        """Return the mean NDCG over the top ``k`` classes."""
        hits = enumerate(self.by_rank[1 : k + 1], start=1)
        return self._mean(sum(count / math.log2(rank + 1) for rank, count in hits))

    def _mean(self, total: float) -> float | None:
        return total / self.rows if self.rows else None


class Booster:
    """Trains several models in shared passes over the data. Use as a context manager.

    The models depend only on the rows, their ids and the settings: not on partitioning, on
    task retries, or on which other fits share the passes.
    """

    def __init__(self, fits: Sequence[FitSpec]):
        self.fits = list(fits)
        self.round_no = 0
        self._nodes: list[list[Node]] = [[] for _ in fits]
        self._begun: tuple[list[list[GrowingTree]], SumsByKey] | None = None
        self._searches = [SplitSearch(fit.data.bins, fit.settings) for fit in fits]
        self._tests = [
            {c.split: c.test for c in fit.data.bins.candidates()} for fit in fits
        ]
        self._held_out: CachedBlocks | None = None
        self._trees_for_held_out: dict[int, list[BinnedTree]] = defaultdict(list)
        self._caches = ExitStack()

    def __enter__(self) -> Booster:
        self._training = self._cache(
            [(fit.data.rows, fit.data.row_count) for fit in self.fits]
        )
        self._levels = LevelwiseGrower(self._searches, self._search_tasks())
        self._caches.callback(self._levels.clear)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._caches.close()

    def boost(self) -> list[list[Node]]:
        """Run one boosting round for every unfinished fit and return each fit's new nodes."""
        trees, _ = self._begin_round()
        while any(tree.wanted for fit_trees in trees for tree in fit_trees):
            self._grow_level(trees, measure=False)
        nodes = [
            sorted(node for tree in fit_trees for node in tree.nodes)
            for fit_trees in trees
        ]
        self.adopt(nodes, self.round_no + 1)
        return nodes

    def finish(self) -> None:
        """Run the remaining boosting rounds for every fit."""
        while any(self.round_no < fit.settings.rounds for fit in self.fits):
            self.boost()

    def adopt(self, nodes: Sequence[Sequence[Node]], round_no: int) -> None:
        """Add completed trees (e.g. from a checkpoint) to each fit and advance to ``round_no``."""
        trees = {}
        for fit_id, fit_nodes in enumerate(nodes):
            self._nodes[fit_id].extend(fit_nodes)
            trees[fit_id] = _build_binned_trees(fit_nodes, self._tests[fit_id])
            self._trees_for_held_out[fit_id] += trees[fit_id]
        self._training.update(partial(add_trees, trees))
        self._levels.clear()
        self.round_no, self._begun = round_no, None

    def training_quality(self) -> list[RankingMetrics]:
        """Return each fit's current metrics on its training rows."""
        _, sums = self._begin_round()
        return self._qualities(sums)

    def held_out_quality(self) -> list[RankingMetrics]:
        """Return each fit's current metrics on its held-out rows, which are cached separately."""
        if self._held_out is None:
            self._held_out = self._cache(
                [(f.held_out, f.held_out.count()) for f in self.fits]
            )
        self._held_out.update(partial(add_trees, self._trees_for_held_out))
        self._trees_for_held_out = defaultdict(list)
        nbytes = sum(8 * (len(fit.data.classes) + 2) for fit in self.fits)
        return self._qualities(self._held_out.sum(partial(add_block, {}, True), nbytes))

    def models(self) -> list[Model]:
        """Return the models trained so far."""
        return [
            Model(fit.data.classes, fit.data.layout, fit.settings, tuple(nodes))
            for fit, nodes in zip(self.fits, self._nodes)
        ]

    def _begin_round(self) -> tuple[list[list[GrowingTree]], SumsByKey]:
        """Split the next round's roots and compute current metrics in the same pass (memoized)."""
        if self._begun is None:
            round_no = self.round_no + 1
            trees = [
                (
                    [
                        GrowingTree(search, round_no, i)
                        for i in range(len(fit.data.classes))
                    ]
                    if round_no <= fit.settings.rounds
                    else []
                )
                for fit, search in zip(self.fits, self._searches)
            ]
            self._begun = trees, self._grow_level(trees, measure=True)
        return self._begun

    def _grow_level(self, trees: list[list[GrowingTree]], measure: bool) -> SumsByKey:
        """Grow all trees by one level, using as many passes as the histograms require."""
        results, sums = {}, {}
        for pass_no, nodes in enumerate(self._passes(trees)):
            requests = {
                fit_id: HistogramRequest(
                    tests=[tree.tests for tree in trees[fit_id]],
                    nodes=[
                        by_class[class_id] for class_id in range(len(trees[fit_id]))
                    ],
                    sample_keys=[tree.sample_key for tree in trees[fit_id]],
                    subsample=self.fits[fit_id].settings.subsample,
                    bin_count=self.fits[fit_id].data.bins.size,
                )
                for fit_id, by_class in nodes.items()
            }
            accumulate = partial(add_block, requests, measure and not pass_no)
            with self._training.task_sums(accumulate) as partials:
                pass_results, pass_sums = self._levels.settle(
                    partials, self.round_no + 1
                )
            results |= pass_results
            sums |= pass_sums
        self._levels.descend()
        for fit_id, fit_trees in enumerate(trees):
            for class_id, tree in enumerate(fit_trees):
                keys = [(fit_id, class_id, node) for node in tree.wanted]
                tree.grow([result for key in keys for result in results[key]])
        return sums

    def _passes(
        self, trees: list[list[GrowingTree]]
    ) -> list[dict[int, dict[int, list[int]]]]:
        """Group pending nodes by fit and class, in batches of ``HISTOGRAM_BYTES_PER_PASS``."""
        passes, used_bytes = [{}], 0
        for fit_id, fit_trees in enumerate(trees):
            histogram_bytes = 16 * self.fits[fit_id].data.bins.size
            for class_id, tree in enumerate(fit_trees):
                for node in tree.wanted:
                    if (
                        used_bytes
                        and used_bytes + histogram_bytes > HISTOGRAM_BYTES_PER_PASS
                    ):
                        passes.append({})
                        used_bytes = 0
                    passes[-1].setdefault(fit_id, defaultdict(list))[class_id].append(
                        node
                    )
                    used_bytes += histogram_bytes
        return passes

    def _search_tasks(self) -> int:
        """Return the split search task count, or 0 if the data is too small to be worth a shuffle."""
        if sum(fit.data.row_count for fit in self.fits) < MIN_ROWS_TO_SHUFFLE:
            return 0
        cores = self.fits[0].data.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            cores, self._training.tasks, max(len(fit.data.classes) for fit in self.fits)
        )

    def _qualities(self, sums: SumsByKey) -> list[RankingMetrics]:
        totals = (
            np.sum(sums.get((fit_id,), [[0.0]]), axis=0)
            for fit_id in range(len(self.fits))
        )
        return [
            RankingMetrics(float(loss), tuple(map(int, by_rank)))
            for loss, *by_rank in totals
        ]

    def _cache(self, dfs_with_counts: Sequence[tuple[DataFrame, int]]) -> CachedBlocks:
        """Cache the fits' rows as blocks, balancing partition size against task overhead."""
        fit_ids_by_dataset = defaultdict(list)
        for fit_id, (fit, (df, _)) in enumerate(zip(self.fits, dfs_with_counts)):
            fit_ids_by_dataset[id(df), id(fit.data.rows), fit.data.bins.columns].append(
                fit_id
            )
        block_dfs = []
        for fit_ids in fit_ids_by_dataset.values():
            (df, row_count), data = (
                dfs_with_counts[fit_ids[0]],
                self.fits[fit_ids[0]].data,
            )
            cores = df.sparkSession.sparkContext.defaultParallelism / len(self.fits)
            nbytes = row_count * (
                3 * len(data.bins.columns) + 8 * len(data.classes) * len(fit_ids)
            )
            target_tasks = round(
                len(fit_ids) * min(cores, row_count / MIN_ROWS_PER_TASK)
            )
            min_tasks = math.ceil(
                max(nbytes / MAX_BYTES_PER_TASK, row_count / MAX_ROWS_PER_TASK)
            )
            block_dfs.append(
                _pack_rows(df, data, fit_ids, max(1, target_tasks, min_tasks))
            )
        return self._caches.enter_context(
            CachedBlocks(reduce(DataFrame.union, block_dfs))
        )


def _pack_rows(
    rows: DataFrame, data: TrainingSet, fit_ids: Sequence[int], num_partitions: int
) -> DataFrame:
    layout = data.binned_layout
    bins = data.bins
    class_count = len(data.classes)
    vocabulary = layout.vocabulary

    def make_block(*batches: pa.RecordBatch) -> Block:
        table = pa.Table.from_batches(batches)
        encoded = np.hstack(
            [bins.encode(as_matrix(batch["values"])) for batch in batches]
        )
        order, layers = bins.layers(encoded)
        block = Block(
            labels=table["label"].fill_null(-1).to_numpy()[order],
            id_hashes=table["id_hash"].to_numpy().view(np.uint64)[order],
            layers=tuple(layers),
            margins={},
            normalizers={},
        )
        return block.with_margins(
            {fit_id: np.zeros((class_count, table.num_rows)) for fit_id in fit_ids}
        )

    feature_cols = [
        *map(named, layout.numeric),
        *map(vocabulary.position, vocabulary.columns),
    ]
    selected_df = rows.select(
        encode_label(named(data.label).cast("string"), data.classes).alias("label"),
        F.xxhash64(named(data.id_column)).alias("id_hash"),
        F.array(*feature_cols).cast("array<double>").alias("values"),
    )
    return pack(selected_df.repartition(num_partitions), make_block, BATCHES_PER_BLOCK)


def _build_binned_trees(
    nodes: Iterable[Node], tests: Mapping[tuple, BinTest]
) -> list[BinnedTree]:
    trees: dict[tuple[int, int], BinnedTree] = {}
    for node in nodes:
        tree = trees.setdefault(
            (node.round_no, node.class_id), BinnedTree(node.class_id, {}, {})
        )
        if node.feature is None:
            tree.leaves[node.node_no] = node.leaf_value
        else:
            tree.tests[node.node_no] = tests[
                node.feature, node.threshold, node.missing_left
            ]
    return list(trees.values())
