import os
import pickle
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD, TaskContext, cloudpickle

from tests.support import (
    Stopped,
    collect_rows,
    session_settings,
    stop_before_publishing,
)
from tripcast.boosting import blocks, booster, forest
from tripcast.boosting.binning import Bins, ColumnBins
from tripcast.boosting.booster import Booster, FitSpec, RankingMetrics, TrainingSet
from tripcast.boosting.forest import Forest, Split
from tripcast.boosting.histograms import add_block, in_sample
from tripcast.boosting.model import Model
from tripcast.boosting.settings import BoostSettings
from tripcast.boosting.training import (
    find_best_round,
    fit_models,
    fit_with_checkpoints,
    load_saved_rounds,
)
from tripcast.operators.encoding import Vocabulary
from tripcast.operators.layout import FeatureLayout
from tripcast.operators.ranking import rank_classes, evaluate_ranking
from tripcast.sources.tables import create_local_table

SUBSAMPLED_SETTINGS = BoostSettings(
    rounds=6, max_depth=2, min_child_weight=3, subsample=0.7
)
FULL_SAMPLE_SETTINGS = BoostSettings(
    rounds=3, max_depth=3, min_child_weight=4, subsample=1.0
)


@pytest.fixture(scope="module")
def frame():
    """Return training data with low enough cardinality that every feature value gets a cut point."""
    rng = np.random.default_rng(3)
    size = 400
    columns = {
        "id": [f"row{i}" for i in range(size)],
        "amount": rng.choice([-1e300, -1.0, 0.0, 0.1, 0.1 + 2**-56, 7.0, np.nan], size),
        "gappy": rng.choice([5.0, np.nan], size),
        "constant": 1.0,
        "empty": np.nan,
        "noise": rng.integers(0, 12, size).astype(float),
        "kind": rng.choice(["a", "b", "c", ""], size),
    }
    frame = pd.DataFrame(columns)
    conditions = [frame.amount > 0.1, frame.gappy.isna(), frame.kind == "a"]
    true_labels = np.select(conditions, ["x", "y", "Z"], "")
    frame["label"] = np.where(
        rng.random(size) < 0.7, true_labels, rng.choice(["x", "y"], size)
    )
    return frame


@pytest.fixture(scope="module")
def data(spark, frame):
    df = spark.createDataFrame(frame)
    numeric_cols = ("amount", "constant", "empty", "gappy", "noise")
    layout = FeatureLayout(numeric_cols, Vocabulary.fit(df, ["kind"]))
    return TrainingSet.prepare(df, layout, "id", "label")


@pytest.fixture(scope="module")
def model(data):
    return fit_models([FitSpec(data, SUBSAMPLED_SETTINGS)])[0]


def verify_greedy_splits(model, frame):
    """Check every node against an exhaustive split search over its rows and return the margins."""
    settings = model.settings
    indicators = [frame.kind == level.level for level in model.layout.vocabulary.levels]
    values = np.array(
        [*(frame[name] for name in model.layout.numeric), *indicators], float
    )
    one_hot_labels = frame.label.to_numpy() == np.array(model.classes)[:, None]
    nodes = {node[:3]: node for node in model.nodes}
    margins = np.zeros(one_hot_labels.shape)

    def leaf_weight(g, h):
        max_step = settings.max_leaf_step or np.inf
        return np.clip(-g.sum() / (h.sum() + settings.l2), -max_step, max_step)

    def loss(g, h):
        return (
            g.sum() * leaf_weight(g, h)
            + (h.sum() + settings.l2) * leaf_weight(g, h) ** 2 / 2
        )

    def gain(g, h, left):
        if min(h[left].sum(), h[~left].sum()) < settings.min_child_weight:
            return 0.0
        return loss(g, h) - loss(g[left], h[left]) - loss(g[~left], h[~left])

    def verify_node(key, row_indices, g, h):
        node = nodes.pop(key)
        assert node.cover == pytest.approx(h.sum())
        best_gain = max(
            gain(g, h, np.where(np.isnan(x), missing_left, x < threshold))
            for x in values[:, row_indices]
            for threshold in np.unique(x)
            for missing_left in (False, True)
        )
        if node.node_no >= 2**settings.max_depth or best_gain <= max(
            settings.min_split_gain, 1e-6
        ):
            assert node.leaf_value == pytest.approx(
                settings.learning_rate * leaf_weight(g, h)
            )
            margins[node.class_id, row_indices] += node.leaf_value
            return
        x = values[node.feature, row_indices]
        left = np.where(np.isnan(x), node.missing_left, x < node.threshold)
        assert node.gain == pytest.approx(best_gain) and gain(
            g, h, left
        ) == pytest.approx(best_gain)
        for child, mask in ((2 * node.node_no, left), (2 * node.node_no + 1, ~left)):
            verify_node((*key[:2], child), row_indices[mask], g[mask], h[mask])

    for round_no in range(1, settings.rounds + 1):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=0)
        for class_id, (p, y) in enumerate(zip(probabilities, one_hot_labels)):
            verify_node(
                (round_no, class_id, 1), np.arange(len(frame)), p - y, 2 * p * (1 - p)
            )
    assert not nodes
    return margins


def test_trees_match_exhaustive_greedy_search(data, frame):
    regularized_settings = replace(
        FULL_SAMPLE_SETTINGS, rounds=2, l2=5.0, min_split_gain=0.8, max_leaf_step=0.4
    )
    specs = [
        FitSpec(data, FULL_SAMPLE_SETTINGS),
        FitSpec(data, regularized_settings),
        FitSpec(data.without(["kind"]), FULL_SAMPLE_SETTINGS),
    ]
    for fitted in fit_models(specs):
        margins = verify_greedy_splits(fitted, frame)
        margins_by_id = dict(
            collect_rows(fitted.score(data.rows, ["id"]).select("id", "margins"))
        )
        np.testing.assert_allclose(
            [margins_by_id[row_id] for row_id in frame.id], margins.T
        )


def test_model_is_independent_of_partitioning(spark, data, model, monkeypatch):
    monkeypatch.setattr(booster, "MAX_BYTES_PER_TASK", 5_000)
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        reordered = TrainingSet.prepare(
            data.rows.orderBy("noise"), data.layout, "id", "label"
        )
        [refitted] = fit_models(
            [FitSpec(reordered, replace(SUBSAMPLED_SETTINGS, rounds=2))]
        )
    assert refitted.nodes == tuple(node for node in model.nodes if node.round_no <= 2)


def test_only_splits_are_collected_to_driver(data, model, monkeypatch):
    monkeypatch.setattr(booster, "MIN_ROWS_TO_SHUFFLE", 0, raising=False)
    collected = []

    def spy_on(action):
        return lambda dataset: collected.append(action(dataset)) or collected[-1]

    monkeypatch.setattr(RDD, "collect", spy_on(RDD.collect))
    monkeypatch.setattr(type(data.rows), "toArrow", spy_on(type(data.rows).toArrow))
    sizes = []
    for rows_per_task in (200, 50):
        monkeypatch.setattr(booster, "MAX_ROWS_PER_TASK", rows_per_task)
        collected.clear()
        [fitted] = fit_models([FitSpec(data, replace(SUBSAMPLED_SETTINGS, rounds=1))])
        assert fitted.nodes == tuple(node for node in model.nodes if node.round_no == 1)
        sizes.append(len(pickle.dumps(collected)))
    assert sizes[1] < 1.5 * sizes[0]


@pytest.mark.parametrize("rows_per_task", [400, 150])
def test_histograms_stay_on_executors_for_small_input(
    data, model, monkeypatch, rows_per_task
):
    monkeypatch.setattr(booster, "MAX_ROWS_PER_TASK", rows_per_task)
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    [fitted] = fit_models([FitSpec(data, replace(SUBSAMPLED_SETTINGS, rounds=1))])
    assert fitted.nodes == tuple(node for node in model.nodes if node.round_no == 1)
    assert (
        0
        < sum(len(cloudpickle.dumps(result)) for result in collected)
        < 100 * len(fitted.nodes)
    )


def test_new_nodes_are_collected_without_pickled_class_definitions(
    data, model, monkeypatch
):
    monkeypatch.setattr(booster, "MIN_ROWS_TO_SHUFFLE", 0)
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    [fitted] = fit_models([FitSpec(data, replace(SUBSAMPLED_SETTINGS, rounds=1))])
    assert fitted.nodes == tuple(node for node in model.nodes if node.round_no == 1)
    assert (
        0
        < sum(len(cloudpickle.dumps(result)) for result in collected)
        < 100 * len(fitted.nodes)
    )


def test_executors_find_same_splits_with_multiple_passes_and_cache_loss(
    data, monkeypatch
):
    settings = replace(FULL_SAMPLE_SETTINGS, rounds=2)
    specs = [
        FitSpec(data, settings),
        FitSpec(data.without(["kind"]), replace(settings, rounds=1)),
    ]

    def train():
        with Booster(specs) as trainer:
            trainer.finish()
            return trainer.models(), [
                metrics.by_rank for metrics in trainer.training_quality()
            ]

    expected = train()
    monkeypatch.setattr(booster, "MIN_ROWS_TO_SHUFFLE", 0)
    monkeypatch.setattr(booster, "MAX_ROWS_PER_TASK", 150)
    monkeypatch.setattr(booster, "HISTOGRAM_BYTES_PER_PASS", 7 * 16 * data.bins.size)
    # Disable caching so that every parent histogram has to be recomputed.
    monkeypatch.setattr(RDD, "cache", lambda rdd: rdd)
    assert train() == expected


def test_oversized_tree_level_is_built_in_multiple_passes(data, model, monkeypatch):
    monkeypatch.setattr(booster, "HISTOGRAM_BYTES_PER_PASS", 3 * 16 * data.bins.size)
    [fitted] = fit_models([FitSpec(data, replace(SUBSAMPLED_SETTINGS, rounds=2))])
    assert fitted.nodes == tuple(node for node in model.nodes if node.round_no <= 2)


def test_fits_with_shared_bins_pack_rows_once(data, monkeypatch):
    pack_calls, pack = [], booster.pack
    monkeypatch.setattr(
        booster, "pack", lambda *args: pack_calls.append(args) or pack(*args)
    )
    settings = replace(SUBSAMPLED_SETTINGS, rounds=2)
    reduced_data = data.without(["amount"])
    *_, jointly_fitted = fit_models(
        [
            FitSpec(data, settings),
            FitSpec(data, FULL_SAMPLE_SETTINGS),
            FitSpec(reduced_data, settings),
        ]
    )
    assert len(pack_calls) == 1
    standalone_data = TrainingSet.prepare(data.rows, reduced_data.layout, "id", "label")
    assert fit_models([FitSpec(standalone_data, settings)]) == [jointly_fitted]


@pytest.mark.parametrize("max_bins, cuts", [(32, 30), (4, 3)])
def test_skewed_feature_keeps_all_cut_points_up_to_max_bins(spark, max_bins, cuts):
    df = spark.range(5000).selectExpr("id", "if(id < 30, id, 0) AS x", "'a' AS label")
    data = TrainingSet.prepare(
        df, FeatureLayout(("x",), Vocabulary()), "id", "label", max_bins
    )
    assert len(data.bins.columns[0].cuts) == cuts


def test_jointly_missing_columns_are_aggregated_once():
    bins = Bins(tuple(ColumnBins(name, (0.0, 1.0), (3, 0, 4, 1)) for name in "abcd"))
    nan = np.nan
    rows = [
        [nan, nan, nan, 0],
        [nan, nan, nan, 1],
        [nan] * 4,
        [nan, 0, 1, 0],
        [0, 0, 0, 0],
    ]
    entries = bins.entries(bins.encode(np.array(rows).T))
    indices_per_row = [
        indices[:length].tolist()
        for indices, length in zip(entries.places, entries.lengths)
    ]
    assert indices_per_row == [[], [15], [12], [0, 11], []]
    assert entries.gaps.tolist() == [0, 4, 8]
    assert entries.has_gaps.tolist() == [True, True, True, False, False]


@pytest.mark.parametrize("cut_count", [2, 300])
def test_layers_store_each_entry_once_and_round_trip_bins(cut_count):
    cuts = tuple(map(float, range(cut_count)))
    counts = (3, 0, 4, *[1] * (cut_count - 1))
    bins = Bins(tuple(ColumnBins(name, cuts, counts) for name in "abcd"))
    values = np.random.default_rng(5).choice([np.nan, -1, 0, 0, 1, 299], (4, 200))
    values[:3, ::3] = np.nan
    encoded = bins.encode(values)
    order, layers = bins.layers(encoded)
    assert sum(map(len, layers.places)) == bins.entries(encoded).lengths.sum()
    np.testing.assert_array_equal(layers.bins(), encoded[:, order])


def test_single_dense_row_does_not_inflate_sparse_storage(spark, monkeypatch):
    feature_names = tuple(f"x{i}" for i in range(40))
    feature_exprs = [f"if(id = 0, 1, 0) AS {name}" for name in feature_names]
    df = spark.range(2000).selectExpr("id", "string(id % 2) AS label", *feature_exprs)
    sparse_data = TrainingSet.prepare(
        df, FeatureLayout(feature_names, Vocabulary()), "id", "label"
    )
    packed, pack = [], booster.pack
    monkeypatch.setattr(
        booster, "pack", lambda *args: packed.append(pack(*args)) or packed[-1]
    )
    with Booster([FitSpec(sparse_data)]):
        assert (
            sum(len(block_bytes) for [block_bytes] in packed[0].collect()) < 50 * 2000
        )


def test_chunked_blocks_yield_same_model_after_cache_loss(
    spark, data, model, monkeypatch
):
    monkeypatch.setattr(blocks, "PIECE_BYTES", 100)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    cached, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: cached.append(persist(*args)) or cached[-1]
    )
    small_batches = session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    )
    with small_batches, Booster([FitSpec(data, SUBSAMPLED_SETTINGS)]) as trainer:
        for _ in range(4):
            trainer.boost()
        for rdd in cached:
            rdd.unpersist(blocking=True)
        trainer.finish()
        assert trainer.models() == [model]
    assert cached and not any(rdd.getStorageLevel().useMemory for rdd in cached)


def test_sums_are_exact_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)

    def accumulate(sums, block):
        sums[(0,)] += np.array([2.0**52 + 1, -(2.0**52) - 3])

    with blocks.CachedBlocks(
        blocks.pack(spark.range(7, numPartitions=7), lambda _: ())
    ) as cached_blocks:
        high, low = cached_blocks.sum(accumulate, 16)[(0,)]
    assert [int(a) + int(b) for a, b in zip(high, low)] == [
        7 * (2**52 + 1),
        -7 * (2**52 + 3),
    ]


def test_training_recovers_from_worker_crashes_and_cache_loss(
    spark, data, model, monkeypatch
):
    def crash_on_first_attempt(*args):
        add_block(*args)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    with Booster([FitSpec(data, SUBSAMPLED_SETTINGS)]) as trainer:
        trainer.boost()
        with monkeypatch.context() as patch:
            patch.setattr(booster, "add_block", crash_on_first_attempt)
            trainer.boost()
        spark.catalog.clearCache()
        trainer.finish()
        assert trainer.models() == [model]


def test_training_resumes_from_last_completed_round(
    spark, data, model, tmp_path, monkeypatch
):
    spec = FitSpec(data, SUBSAMPLED_SETTINGS)
    checkpoint_dir = str(tmp_path)
    assert fit_with_checkpoints(spec, checkpoint_dir, stop_after=2) is None
    with pytest.raises(Stopped), stop_before_publishing(monkeypatch, "round-00004"):
        fit_with_checkpoints(spec, checkpoint_dir)
    assert fit_with_checkpoints(spec, checkpoint_dir) == model
    assert [saved.run_no for saved in load_saved_rounds(spark, checkpoint_dir)] == [
        1,
        1,
        2,
        3,
        3,
        3,
    ]
    for mismatched_spec in (
        FitSpec(data, replace(SUBSAMPLED_SETTINGS, seed=1)),
        FitSpec(data.without(["noise"]), SUBSAMPLED_SETTINGS),
    ):
        with pytest.raises(ValueError, match="belongs to a run"):
            fit_with_checkpoints(mismatched_spec, checkpoint_dir)


def test_rows_are_subsampled_per_tree(model, frame):
    row_cover = 2 * 0.25 * 0.75
    sizes = [
        n.cover / row_cover for n in model.nodes if (n.round_no, n.node_no) == (1, 1)
    ]
    assert len(set(sizes)) > 1
    assert sizes == pytest.approx([0.7 * len(frame)] * 4, rel=0.12)


def test_samples_are_independent_and_match_sampling_rate():
    hashes = np.arange(100_000, dtype=np.uint64)
    first, second = (in_sample(hashes, key, 0.5) for key in (2**40, 2**41))
    assert first.mean() == pytest.approx(0.5, abs=0.01)
    assert (first & second).mean() == pytest.approx(0.25, abs=0.01)
    assert in_sample(hashes, 1, 1.0).all()


def test_features_are_subsampled_per_tree(data):
    [fitted] = fit_models(
        [FitSpec(data, replace(FULL_SAMPLE_SETTINGS, colsample=0.01))]
    )
    features_by_tree = defaultdict(set)
    for node in fitted.nodes:
        if node.feature is not None:
            features_by_tree[node.round_no, node.class_id].add(node.feature)
    assert {len(features) for features in features_by_tree.values()} == {1}
    assert len(set().union(*features_by_tree.values())) > 1


def test_held_out_rows_are_evaluated_but_not_trained_on(data, model):
    held_out_df = data.rows.replace({"x": "y", "Z": "unknown"}, subset="label").replace(
        7.0, -1e308
    )
    with Booster([FitSpec(data, SUBSAMPLED_SETTINGS, held_out_df)]) as trainer:
        trainer.boost()
        trainer.held_out_quality()
        trainer.finish()
        assert trainer.models() == [model]
        [train_metrics], [held_out_metrics] = (
            trainer.training_quality(),
            trainer.held_out_quality(),
        )
    for df, metrics in ((data.rows, train_metrics), (held_out_df, held_out_metrics)):
        ranking_df = rank_classes(model.score(df, ["label"]), model.classes, 2)
        [expected] = collect_rows(evaluate_ranking(ranking_df, "label"))
        assert (metrics.rows, metrics.error, metrics.ndcg(2)) == pytest.approx(expected)
    scored = collect_rows(model.score(data.rows, ["label"]))
    true_class_probs = [probs[model.classes.index(label)] for label, _, probs in scored]
    assert train_metrics.log_loss == pytest.approx(-np.log(true_class_probs).mean())


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert Model.load(spark, f"{tmp_path}/model") == model


@pytest.mark.parametrize("condition, expected", [("label = 'x'", [1.0]), ("false", [])])
def test_fit_handles_single_class_and_empty_input(data, condition, expected):
    filtered_data = TrainingSet.prepare(
        data.rows.where(condition), data.layout, "id", "label"
    )
    [fitted] = fit_models(
        [FitSpec(filtered_data, replace(SUBSAMPLED_SETTINGS, rounds=1))]
    )
    assert fitted.score(data.rows, ["id"]).first().probabilities == expected


def test_ranking_metrics_match_known_values():
    metrics = RankingMetrics(2.0, by_rank=(1, 1, 1, 0, 0, 1))
    assert (metrics.rows, metrics.error, metrics.log_loss) == (4, 0.75, 0.5)
    assert metrics.ndcg(5) == pytest.approx(0.5044456402)
    assert RankingMetrics(0.0, ()).ndcg(5) is None
    worse_metrics = RankingMetrics(0.0, (1, 0))
    assert (
        find_best_round(
            [
                (worse_metrics, held_out)
                for held_out in (worse_metrics, metrics, metrics)
            ],
            5,
        )
        == 2
    )


def test_split_supports_dedicated_missing_value_branch(spark):
    contents = {
        4: 1.0,
        9: Split("x", 2.0, below=4, not_below=5, missing=6),
        5: 2.0,
        6: 3.0,
    }
    trees = Forest.from_nodes(
        (1, "only", node_id, c) for node_id, c in contents.items()
    )
    df = create_local_table(
        spark, [([1.9],), ([2.0],), ([None],)], "inputs array<double>"
    )
    assert collect_rows(trees.score(df).select("margins")) == [
        ([1.0],),
        ([2.0],),
        ([3.0],),
    ]


@pytest.mark.parametrize(
    "contents",
    [
        {1: 0.5, 2: 0.5},
        {1: Split("x", 0.0, 2, 3, 3), 2: 0.5},
        {1: Split("x", 0.0, 2, 2, 2), 2: Split("x", 0.0, 2, 3, 3), 3: 0.5},
    ],
)
def test_rejects_invalid_tree_structure(contents):
    with pytest.raises(ValueError, match="one tree"):
        Forest.from_nodes((1, "only", node_id, c) for node_id, c in contents.items())


def test_rejects_model_too_large_to_send_to_executors(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 3)
    with pytest.raises(ValueError, match="at most 3 nodes"):
        forest.collect_nodes(spark.range(4))


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="max_depth.*subsample"):
        BoostSettings(max_depth=0, subsample=1.5)
