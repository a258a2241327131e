"""Training entry points: full runs, checkpointed runs and early stopping."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, astuple
from typing import NamedTuple

from pyspark.sql import SparkSession

from tripcast.boosting.booster import Booster, FitSpec, RankingMetrics
from tripcast.boosting.growth import Node
from tripcast.boosting.model import Model
from tripcast.sources import files


class SavedRound(NamedTuple):
    """Checkpoint of a completed boosting round, with its run number and training metrics."""

    round_no: int
    run_no: int
    nodes: list[Node]
    quality: RankingMetrics


def fit_models(specs: Sequence[FitSpec]) -> list[Model]:
    """Fit several models together, sharing each pass over the data."""
    with Booster(specs) as booster:
        booster.finish()
        return booster.models()


def held_out_quality(specs: Sequence[FitSpec]) -> list[RankingMetrics]:
    """Fit several models together and return the held-out ranking metrics for each."""
    with Booster(specs) as booster:
        booster.finish()
        return booster.held_out_quality()


def fit_with_checkpoints(
    spec: FitSpec, checkpoint_dir: str, stop_after: int | None = None
) -> Model | None:
    """Fit one model, checkpointing each round and resuming from any existing checkpoints.

    The result is identical to an uninterrupted run. If ``stop_after`` is set, stop after that
    round and return None if the model is incomplete. Increasing ``rounds`` extends a completed run.
    """
    spark = spec.data.rows.sparkSession
    files.record_or_verify_lineage(
        spark, f"{checkpoint_dir}/setup.json", _build_resume_signature(spec)
    )
    saved = load_saved_rounds(spark, checkpoint_dir)[: spec.settings.rounds]
    run_no = saved[-1].run_no + 1 if saved else 1
    last_round = (
        spec.settings.rounds
        if stop_after is None
        else min(stop_after, spec.settings.rounds)
    )
    with Booster([spec]) as booster:
        if saved:
            booster.adopt(
                [[node for ckpt in saved for node in ckpt.nodes]], saved[-1].round_no
            )
        while booster.round_no < last_round:
            [nodes] = booster.boost()
            [metrics] = booster.training_quality()
            ckpt = SavedRound(booster.round_no, run_no, nodes, metrics)
            files.publish_json(
                spark, _round_path(checkpoint_dir, ckpt.round_no), ckpt._asdict()
            )
        return booster.models()[0] if booster.round_no == spec.settings.rounds else None


def load_saved_rounds(spark: SparkSession, checkpoint_dir: str) -> list[SavedRound]:
    """Load the checkpointed rounds in order. Partially written rounds are never returned."""
    rounds: list[SavedRound] = []
    while files.exists(spark, path := _round_path(checkpoint_dir, len(rounds) + 1)):
        record = files.read_json(spark, path)
        loss, by_rank = record["quality"]
        nodes = [Node(*node) for node in record["nodes"]]
        metrics = RankingMetrics(loss, tuple(by_rank))
        rounds.append(SavedRound(record["round_no"], record["run_no"], nodes, metrics))
    return rounds


def compute_learning_curve(
    spec: FitSpec, k: int, patience: int
) -> list[tuple[RankingMetrics, RankingMetrics]]:
    """Return the training and held-out metrics after each round.

    Training stops early if held-out NDCG@k does not improve for ``patience`` consecutive rounds.
    """
    curve: list[tuple[RankingMetrics, RankingMetrics]] = []
    with Booster([spec]) as booster:
        while len(curve) < min(
            spec.settings.rounds, find_best_round(curve, k) + patience
        ):
            booster.boost()
            curve += zip(booster.training_quality(), booster.held_out_quality())
    return curve


def find_best_round(
    curve: Sequence[tuple[RankingMetrics, RankingMetrics]], k: int
) -> int:
    """Return the earliest round with the highest held-out NDCG@k, or 0 if ``curve`` is empty."""
    scores = [held_out.ndcg(k) or 0.0 for _, held_out in curve]
    return scores.index(max(scores)) + 1 if scores else 0


def _round_path(checkpoint_dir: str, round_no: int) -> str:
    return f"{checkpoint_dir}/round-{round_no:05d}.json"


def _build_resume_signature(spec: FitSpec) -> dict:
    """Return the settings and data fingerprint that must match to resume from a checkpoint."""
    data = [
        sorted(spec.data.class_counts.items()),
        spec.data.layout.names,
        astuple(spec.data.bins),
    ]
    settings = {
        name: value for name, value in asdict(spec.settings).items() if name != "rounds"
    }
    return {
        "settings": settings,
        "data": hashlib.sha256(json.dumps(data).encode()).hexdigest(),
    }
