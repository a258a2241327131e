"""A trained model, including everything needed to score in a separate job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.boosting.forest import Forest, Split, collect_nodes
from tripcast.boosting.growth import Node
from tripcast.boosting.importance import compute_feature_importance
from tripcast.boosting.settings import BoostSettings
from tripcast.operators.layout import FeatureLayout
from tripcast.sources import files
from tripcast.sources.tables import create_local_table

_NODE_SCHEMA = (
    "round_no int, class_id int, node_no int, cover double, leaf_value double, feature_no int, "
    "threshold double, missing_left boolean, gain double, label string, feature string"
)


@dataclass(frozen=True)
class Model:
    """Softmax gradient-boosted trees over the features in ``layout``. The base margin is 0."""

    classes: tuple[str, ...]
    layout: FeatureLayout
    settings: BoostSettings
    nodes: tuple[Node, ...]

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score each row, returning the ``keep`` columns, ``margins`` and ``probabilities``."""
        forest = Forest.from_nodes(
            (
                node.round_no,
                self.classes[node.class_id],
                node.node_no,
                _to_split_or_leaf(node),
            )
            for node in self.nodes
        )
        return forest.score(forest.select_inputs(df, self.layout.value, keep))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with its class name (``label``) and ``feature`` name."""
        feature_names = dict(enumerate(self.layout.names))
        rows = (
            (*n, self.classes[n.class_id], feature_names.get(n.feature))
            for n in self.nodes
        )
        return create_local_table(spark, rows, _NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``nodes`` and ``importance`` tables, plus the classes, layout and settings."""
        nodes_df = self.node_table(spark).coalesce(1)
        metadata = {"classes": self.classes, "settings": asdict(self.settings)}
        with files.publish(spark, path) as staging_dir:
            nodes_df.write.parquet(f"{staging_dir}/nodes")
            splits_df = nodes_df.filter(F.isnotnull("feature"))
            compute_feature_importance(splits_df).write.parquet(
                f"{staging_dir}/importance"
            )
            self.layout.save(spark, staging_dir)
            files.write_json(spark, f"{staging_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        nodes_df = spark.read.parquet(f"{path}/nodes").drop("label", "feature")
        records = collect_nodes(nodes_df.withColumnRenamed("feature_no", "feature"))
        return cls(
            tuple(metadata["classes"]),
            FeatureLayout.load(spark, path),
            BoostSettings(**metadata["settings"]),
            tuple(sorted(Node(**record) for record in records)),
        )


def _to_split_or_leaf(node: Node) -> Split | float:
    if node.feature is None:
        return node.leaf_value
    left = 2 * node.node_no
    right = 2 * node.node_no + 1
    return Split(
        node.feature, node.threshold, left, right, left if node.missing_left else right
    )
