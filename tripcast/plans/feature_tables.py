"""Jobs that build the train and test feature tables, and profile them before training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.boosting import screening
from tripcast.config import config_to_json
from tripcast.functions.ranking import encode_label
from tripcast.operators.encoding import Vocabulary
from tripcast.operators.features import (
    SPLIT_COLUMN,
    FeatureConfig,
    FeatureTable,
    build_features,
)
from tripcast.operators.labels import class_counts, build_label_index
from tripcast.operators.profiling import describe_numbers, sketch_quantiles
from tripcast.operators.tables import stack
from tripcast.plans.users import USER_TABLES, load_labelled_users
from tripcast.plans.workspace import Workspace
from tripcast.sources.digests import compute_listing_digest
from tripcast.sources.files import (
    record_or_verify_lineage,
    exists,
    resolve_output_dir,
    publish,
    publish_table,
)
from tripcast.sources.tables import read_validated_table


def load_validated_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the unioned train and test users, sessions and holidays, validating each schema."""
    train, test, sessions, holidays = (
        read_validated_table(spark, data_dir, name)
        for name in (*USER_TABLES, "sessions", "holiday_calendar")
    )
    return stack(train, test), sessions, holidays


def get_input_lineage(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return a fingerprint of the input tables for the standard features."""
    table_names = (*USER_TABLES, "sessions", "holiday_calendar")
    return {"tables": compute_listing_digest(spark, data_dir, table_names)}


def user_features(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> FeatureTable:
    """Build the standard features. Extra columns in the user tables also become features."""
    users, sessions, holidays = load_validated_inputs(spark, data_dir)
    return build_features(users, sessions, preset.FEATURES, holidays, vocabulary)


def stored_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feature_version: str = preset.FEATURE_VERSION,
    any_kind: bool = True,
) -> FeatureTable:
    """Load a feature version from ``output_dir``, building the standard features if missing."""
    workspace = Workspace(
        spark, resolve_output_dir(spark, output_dir, "features"), feature_version
    )
    build_table = partial(user_features, spark, data_dir)
    return workspace.store_features(
        build_table, get_input_lineage(spark, data_dir), any_kind
    )


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_version: str = preset.FEATURE_VERSION,
) -> DataFrame:
    """Build and store one row per modelled user, with 87 numeric features and 12 indicators."""
    return stored_features(
        spark, data_dir, output_dir, feature_version, any_kind=False
    ).listed()


def build_features_from_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = preset.FEATURES,
    entity_tables: Sequence[str] = USER_TABLES,
    log_table: str = "sessions",
    holiday_table: str | None = "holiday_calendar",
    feature_version: str = preset.FEATURE_VERSION,
) -> DataFrame:
    """Build and store features for any entities and event log, and return them one-hot encoded.

    If a label is configured, the wide train and test tables are also exported for other learners.
    """
    workspace = Workspace(
        spark, resolve_output_dir(spark, output_dir, "features"), feature_version
    )
    record_or_verify_lineage(
        spark,
        f"{workspace.root}/configs/{feature_version}.json",
        config_to_json(config),
    )

    def build_table() -> FeatureTable:
        entities = reduce(
            stack,
            (read_validated_table(spark, data_dir, name) for name in entity_tables),
        )
        holidays = (
            read_validated_table(spark, data_dir, holiday_table)
            if holiday_table
            else None
        )
        return build_features(
            entities, read_validated_table(spark, data_dir, log_table), config, holidays
        )

    table_names = filter(None, [*entity_tables, log_table, holiday_table])
    table = workspace.store_features(
        build_table,
        {"configured": compute_listing_digest(spark, data_dir, table_names)},
    )
    export_path = f"{workspace.root}/exports/{feature_version}"
    if config.label and not exists(spark, export_path):
        table.export(export_path)
    return table.wide()


def label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each country a class id for training, and save the mapping as ``label_dictionary``."""
    label_index = build_label_index(load_labelled_users(spark, data_dir), preset.LABEL)
    country_index = label_index.withColumnsRenamed(
        {"label": "country", "rows": "users"}
    ).coalesce(1)
    output_root = resolve_output_dir(spark, output_dir, "labels")
    return publish_table(country_index, f"{output_root}/label_dictionary")


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's class id and feature vector, and save the feature order as ``layout``."""
    table = user_features(spark, data_dir)
    with publish(
        spark, f"{resolve_output_dir(spark, output_dir, 'design')}/layout"
    ) as staging_path:
        table.layout.save(spark, staging_path)
    classes = list(class_counts(load_labelled_users(spark, data_dir), preset.LABEL))
    label = encode_label(F.col(preset.LABEL), classes)
    return table.rows.select(
        "id", label.alias("label"), table.layout.vector().alias("features")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per numeric feature and split to detect empty features or drift."""
    table = user_features(spark, data_dir, vocabulary=Vocabulary())
    return describe_numbers(table.rows, table.layout.numeric, by=SPLIT_COLUMN)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges per numeric training feature using quantile sketches."""
    table = user_features(spark, data_dir, vocabulary=Vocabulary())
    return sketch_quantiles(table.train, table.layout.numeric, bins)


def best_first_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best root split and its gain for each country and numeric feature."""
    table = user_features(spark, data_dir, vocabulary=Vocabulary())
    label_counts = class_counts(load_labelled_users(spark, data_dir), preset.LABEL)
    splits = screening.find_best_root_splits(
        table.train, table.layout.numeric, preset.LABEL, label_counts
    )
    return splits.withColumnRenamed("label", "country")


def split_resolution_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resolutions: Sequence[int] = (16, 32, 256),
) -> DataFrame:
    """Report each feature's split thresholds and gain lost to binning at several ``max_bins``."""
    table = stored_features(spark, data_dir, output_dir)
    columns = table.layout.numeric
    label_counts = class_counts(table.train, table.label)
    return screening.compute_gains_by_resolution(
        table.train, columns, table.label, label_counts, resolutions
    )
