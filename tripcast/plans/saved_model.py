"""Saved tree models and the logic to derive their features from raw users and actions.

An externally trained model is a node table. Its features are numeric user columns, session
statistics, or ``column=text``. The latter is a 0/1 indicator for a user column, or the fraction of
the user's rows that match for a session column. A model trained by tripcast is saved as a
directory and uses the standard features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.boosting.forest import INPUTS_COLUMN, Forest, Split, collect_nodes
from tripcast.boosting.model import Model
from tripcast.boosting.settings import MAX_DEPTH
from tripcast.functions.columns import named
from tripcast.functions.conditions import Equals
from tripcast.operators.features import prepare_entities
from tripcast.operators.measures import (
    Measure,
    RowCount,
    Share,
    join_measures,
    build_spread_measures,
)
from tripcast.operators.ranking import rank_classes
from tripcast.sources import schemas
from tripcast.sources.digests import digest

_ACTION_COUNT = RowCount("sessions_nb")
_STATISTICS = {
    measure.name: measure
    for measure in (_ACTION_COUNT, *build_spread_measures("secs_elapsed"))
}


class SavedModel:
    """A saved tree ensemble with its ``digest`` and the session ``measures`` it requires."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        records = collect_nodes(nodes)
        self.digest = digest(sorted(repr(sorted(node.items())) for node in records))
        self.covers = {node["node_id"]: node["cover"] for node in records}
        self.forest = Forest.from_nodes(
            (node["round_no"], node["country"], node["node_id"], _parse_node(node))
            for node in records
        )
        self.measures: list[Measure] = [_ACTION_COUNT]
        self._values = {
            feature: self._resolve(feature) for feature in self.forest.features
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        """Load a model from the Parquet node table at ``path``."""
        return cls(
            schemas.require_schema(spark.read.parquet(path), schemas.SAVED_MODEL, path)
        )

    def measure(self, users: DataFrame, sessions: DataFrame) -> DataFrame:
        """Aggregate the session ``measures`` per user and join them to the raw user rows."""
        return join_measures(users, "id", sessions, "user_id", self.measures)

    def inputs(
        self, users_with_measures: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_columns`` and the forest's ``inputs`` for each user."""
        return self.forest.select_inputs(
            users_with_measures, self._values.get, passthrough_columns
        )

    def rank(
        self, users_with_measures: DataFrame, passthrough_columns: Sequence[str], k: int
    ) -> DataFrame:
        """Return ``passthrough_columns`` and the top ``k`` predicted countries for each user."""
        scored = self.forest.score(
            self.inputs(users_with_measures, passthrough_columns)
        )
        return rank_classes(scored, self.forest.classes, k).drop(
            "margins", "probabilities"
        )

    def _resolve(self, feature: str) -> Column:
        column, equals_sign, category = feature.partition("=")
        if column in schemas.TEST_USERS.names:
            value = named(column)
            return (
                value.cast("string").eqNullSafe(category) if equals_sign else value
            ).cast("double")
        if equals_sign and column in schemas.SESSIONS.names:
            measure = Share(
                f"share_{len(self.measures)}", Equals(column, category), strict=True
            )
        elif feature in _STATISTICS:
            measure = _STATISTICS[feature]
        else:
            raise ValueError(
                f"the model splits on {feature!r}, which is not a known feature"
            )
        if measure not in self.measures:
            self.measures.append(measure)
        return named(measure.name)


class TrainedModel(SavedModel):
    """A model trained by tripcast, which encodes raw rows with its saved vocabulary."""

    def __init__(self, model: Model, holidays: DataFrame):
        self._layout = model.layout
        self._holidays = holidays
        super().__init__(
            _link_nodes(model.node_table(holidays.sparkSession), len(model.classes))
        )
        self.digest = digest([self.digest, model.layout.vocabulary.levels])

    def inputs(
        self, users_with_measures: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        # Cleaning and encoding overwrite columns, so preserve the passthrough columns in a struct.
        df = users_with_measures.withColumn(
            "_kept", F.struct(*map(named, passthrough_columns))
        )
        prepared = prepare_entities(df, preset.FEATURES, self._holidays)
        encoded = self._layout.vocabulary.merge_rare(prepared)
        return super().inputs(encoded, ["_kept"]).select("_kept.*", INPUTS_COLUMN)

    def _resolve(self, feature: str) -> Column:
        matching_measures = (
            measure for measure in preset.SESSION_MEASURES if measure.name == feature
        )
        self.measures += [
            measure for measure in matching_measures if measure not in self.measures
        ]
        return self._layout.value(self._layout.names.index(feature))


def _link_nodes(nodes: DataFrame, num_classes: int) -> DataFrame:
    """Convert a trained model's per-tree node numbers to globally unique node and child ids."""
    tree_offset = (
        f"(bigint(round_no) * {num_classes} + class_id) * {2 ** (MAX_DEPTH + 1)}"
    )
    return nodes.selectExpr(
        f"{tree_offset} + node_no AS node_id",
        "round_no",
        "label AS country",
        "feature IS NULL AS is_leaf",
        "feature",
        "threshold",
        f"{tree_offset} + 2 * node_no AS yes_id",
        f"{tree_offset} + 2 * node_no + 1 AS no_id",
        f"{tree_offset} + 2 * node_no + int(NOT missing_left) AS missing_id",
        "leaf_value",
        "gain",
        "cover",
    )


def _parse_node(node: dict) -> Split | float:
    if node["is_leaf"]:
        return node["leaf_value"]
    child_ids = node["yes_id"], node["no_id"], node["missing_id"]
    return Split(node["feature"], node["threshold"], *child_ids)
