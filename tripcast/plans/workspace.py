"""Versioned pipeline stages: feature building, training and submission.

Versions are immutable. Each stage reuses a completed version, so an interrupted run resumes
when rerun. Using an existing version with different input raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tripcast import preset
from tripcast.boosting.booster import FitSpec, TrainingSet
from tripcast.boosting.model import Model
from tripcast.boosting.settings import BoostSettings
from tripcast.boosting.training import fit_with_checkpoints
from tripcast.operators.features import FeatureTable
from tripcast.operators.ranking import rank_classes
from tripcast.sources import files
from tripcast.sources.submission import write_submission


@dataclass(frozen=True)
class Workspace:
    """Manages the artifacts of one feature version and one model version under ``root``."""

    spark: SparkSession
    root: str
    feature_version: str = preset.FEATURE_VERSION
    model_version: str = preset.MODEL_VERSION

    @property
    def features_path(self) -> str:
        """Path to the train and test feature tables."""
        return f"{self.root}/features/{self.feature_version}"

    @property
    def progress_path(self) -> str:
        """Path to the boosting round checkpoints."""
        return f"{self.root}/progress/{self.model_version}"

    @property
    def model_path(self) -> str:
        """Path to the trained model and its feature importance table."""
        return f"{self.root}/models/{self.model_version}"

    def store_features(
        self,
        build: Callable[[], FeatureTable],
        origin: Mapping[str, str],
        any_source: bool = False,
    ) -> FeatureTable:
        """Load the stored feature tables, or call ``build`` and save them if they do not exist.

        ``origin`` maps the source type to the input digest. A lineage mismatch raises an error,
        unless ``any_source`` is set and the tables were built from a different source type.
        """
        if not files.exists(self.spark, self.features_path):
            return replace(build(), origin=origin).save(self.features_path)
        table = FeatureTable.load(self.spark, self.features_path)
        if table.origin != origin and not (
            any_source and table.origin.keys() != origin.keys()
        ):
            version = self.feature_version
            raise ValueError(
                f"features {version} come from other input; choose a new version"
            )
        return table

    def train(
        self, settings: BoostSettings = BoostSettings(), stop_after: int | None = None
    ) -> None:
        """Fit the model on the stored train table and save it, resuming from any checkpoint.

        ``stop_after`` stops training after that boosting round so a later run can resume it.
        """
        origin = {"feature_version": self.feature_version}
        files.record_or_verify_lineage(
            self.spark, f"{self.progress_path}/origin.json", origin
        )
        if files.exists(self.spark, self.model_path):
            if Model.load(self.spark, self.model_path).settings != settings:
                raise ValueError(
                    f"model {self.model_version} was trained with other settings"
                )
            return
        table = FeatureTable.load(self.spark, self.features_path)
        id_and_label = table.id_column, table.label
        train_set = TrainingSet.prepare(
            table.train, table.layout, *id_and_label, settings.max_bins
        )
        model = fit_with_checkpoints(
            FitSpec(train_set, settings), self.progress_path, stop_after
        )
        if model:
            model.save(self.spark, self.model_path)

    def submit(self, k: int = preset.TOP_K, name: str | None = None) -> DataFrame:
        """Score the stored test table with the saved model and return the top ``k`` ranking.

        Also writes it as CSV to ``submissions/res_<name>``. ``name`` defaults to the model version.
        """
        name = name or self.model_version
        table = FeatureTable.load(self.spark, self.features_path)
        ranking_dir = f"{self.root}/rankings/{name}"
        csv_path = f"{self.root}/submissions/res_{name}"
        origin = {
            "features": self.feature_version,
            "model": self.model_version,
            "list_length": k,
        }
        files.record_or_verify_lineage(self.spark, f"{ranking_dir}/origin.json", origin)
        if not files.exists(self.spark, f"{ranking_dir}/lists"):
            files.publish_table(self._rank(table, k), f"{ranking_dir}/lists")
        ranking = self.spark.read.parquet(f"{ranking_dir}/lists")
        if not files.exists(self.spark, csv_path):
            label_header = "country" if table.label == preset.LABEL else table.label
            with files.publish(self.spark, csv_path) as staging_path:
                write_submission(ranking, staging_path, table.id_column, label_header)
        return ranking

    def _rank(self, table: FeatureTable, k: int) -> DataFrame:
        model = Model.load(self.spark, self.model_path)
        if table.layout != model.layout:
            raise ValueError(
                f"features {self.feature_version} are not laid out as the model's"
            )
        scored = model.score(table.test, keep=[*table.carry, table.id_column])
        return rank_classes(scored, model.classes, k).drop("margins", "probabilities")
