"""Build train and test feature tables from an entity table and an event log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from tripcast.functions.columns import flag, named
from tripcast.operators.calendar import CalendarRules, add_date_features
from tripcast.operators.cleaning import Rule, apply_rules
from tripcast.operators.encoding import DEFAULT_MIN_SHARE, Vocabulary
from tripcast.operators.layout import FeatureLayout
from tripcast.operators.measures import Measure, summarize
from tripcast.operators.skew import join_spread
from tripcast.operators.tables import Cohort, columns_of_type, split_by_label
from tripcast.session import run_concurrently
from tripcast.sources import files

SPLIT_COLUMN = "split"


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for the feature pipeline. Steps run in field order.

    The id, label and ``carry`` columns pass through unchanged. Every other column left after
    ``drop`` is converted to features by type: numeric and boolean columns are used directly, dates
    and timestamps expand into calendar features, and strings are one-hot encoded. With
    ``repeated_ids``, any number of entity rows may share an id, and each gets that id's measures.
    """

    id_column: str
    log_key: str
    label: str | None = None
    carry: tuple[str, ...] = ()
    repeated_ids: bool = False
    cohort: Cohort | None = None
    rules: tuple[Rule, ...] = ()
    drop: tuple[str, ...] = ()
    calendar: CalendarRules = CalendarRules()
    min_level_share: float = DEFAULT_MIN_SHARE
    measures: tuple[Measure, ...] = ()

    @property
    def non_features(self) -> list[str]:
        """The id, label and passthrough columns, which are excluded from the features."""
        return [self.id_column, *([self.label] if self.label else []), *self.carry]


@dataclass(frozen=True)
class FeatureTable:
    """Features with one row per entity; ``split`` is 'train' if labelled and 'test' otherwise.

    Each categorical feature is stored as a single column with rare levels merged, which is far
    smaller than its one-hot encoding. ``wide`` and ``listed`` expand it into indicators.
    ``origin`` records the lineage of a saved table.
    """

    rows: DataFrame
    layout: FeatureLayout
    id_column: str
    label: str | None
    carry: tuple[str, ...] = ()
    origin: Mapping[str, str] = field(default_factory=dict)

    @property
    def train(self) -> DataFrame:
        """The labelled rows."""
        return self.rows.filter(F.col(SPLIT_COLUMN) == "train")

    @property
    def test(self) -> DataFrame:
        """The unlabelled rows."""
        return self.rows.filter(F.col(SPLIT_COLUMN) == "test")

    def listed(self) -> DataFrame:
        """Return all rows with numeric features and active indicator names in ``indicators``."""
        return self._select(self.layout.vocabulary.indicator_list().alias("indicators"))

    def wide(self) -> DataFrame:
        """Return all rows with numeric features and one 0/1 column per indicator."""
        vocabulary = self.layout.vocabulary
        return vocabulary.one_hot(self._select(*map(named, vocabulary.columns)))

    def export(self, path: str) -> None:
        """Write wide tables for other ML tools: ``train`` without ids, ``test`` without labels."""
        wide_df = self.wide().drop(SPLIT_COLUMN, *self.carry)
        train_df, test_df = split_by_label(wide_df, self.id_column, self.label)
        with files.publish(wide_df.sparkSession, path) as staging_path:
            train_df.write.parquet(f"{staging_path}/train")
            test_df.write.parquet(f"{staging_path}/test")

    def save(self, path: str) -> FeatureTable:
        """Write both splits in one pass, along with the layout, and return the saved table."""
        spark = self.rows.sparkSession
        metadata = {
            "id_column": self.id_column,
            "label": self.label,
            "carry": self.carry,
            "origin": self.origin,
            "schema": self.rows.schema.jsonValue(),
        }
        with files.publish(spark, path) as staging_path:
            self.rows.write.partitionBy(SPLIT_COLUMN).parquet(f"{staging_path}/rows")
            self.layout.save(spark, staging_path)
            files.write_json(spark, f"{staging_path}/table.json", metadata)
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(f"{path}/rows")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        """Load a feature table written by ``save``."""
        metadata = files.read_json(spark, f"{path}/table.json")
        df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/rows"
        )
        layout = FeatureLayout.load(spark, path)
        column_roles = (
            metadata["id_column"],
            metadata["label"],
            tuple(metadata["carry"]),
        )
        return cls(df, layout, *column_roles, metadata.get("origin", {}))

    def _select(self, *category_columns: Column) -> DataFrame:
        label_columns = [self.label] if self.label else []
        numeric_columns = [
            name for name in self.rows.columns if name in self.layout.numeric
        ]
        names = [
            *self.carry,
            self.id_column,
            SPLIT_COLUMN,
            *label_columns,
            *numeric_columns,
        ]
        return self.rows.select(*map(named, names), *category_columns)


def prepare_entities(
    entities: DataFrame, config: FeatureConfig, holidays: DataFrame | None = None
) -> DataFrame:
    """Select the cohort, clean it and add date features. Row-wise, so it supports streaming."""
    if config.cohort:
        entities = config.cohort.select(entities)
    cleaned_df = apply_rules(entities, config.rules).drop(*config.drop)
    return add_date_features(
        cleaned_df, config.calendar, holidays, skip=config.non_features
    )


def get_category_columns(prepared: DataFrame, config: FeatureConfig) -> list[str]:
    """Return the columns to one-hot encode in the output of ``prepare_entities``."""
    return columns_of_type(prepared, StringType, skip=config.non_features)


def build_features(
    entities: DataFrame,
    log: DataFrame,
    config: FeatureConfig,
    holidays: DataFrame | None = None,
    vocabulary: Vocabulary | None = None,
) -> FeatureTable:
    """Build features for labelled and unlabelled ``entities`` together.

    Rare levels are determined from the whole cohort unless an existing ``vocabulary`` is provided.
    """
    prepared = _validate_prepared_entities(
        prepare_entities(entities, config, holidays), config
    )
    ids = prepared.select(named(config.id_column))
    unique_ids = ids.distinct() if config.repeated_ids else ids
    summary, vocabulary = run_concurrently(
        log.sparkSession,
        partial(summarize, log, config.log_key, config.measures, unique_ids),
        partial(_get_or_fit_vocabulary, prepared, config, vocabulary),
    )
    return _assemble_feature_table(prepared, summary, config, vocabulary)


def assemble_features(
    entities: DataFrame,
    summary: DataFrame,
    config: FeatureConfig,
    holidays: DataFrame | None = None,
    vocabulary: Vocabulary | None = None,
) -> FeatureTable:
    """Build features like ``build_features``, but from a precomputed, reusable log ``summary``."""
    prepared = _validate_prepared_entities(
        prepare_entities(entities, config, holidays), config
    )
    return _assemble_feature_table(
        prepared, summary, config, _get_or_fit_vocabulary(prepared, config, vocabulary)
    )


def _get_or_fit_vocabulary(
    prepared: DataFrame, config: FeatureConfig, given: Vocabulary | None
) -> Vocabulary:
    if given is not None:
        return given
    return Vocabulary.fit(
        prepared, get_category_columns(prepared, config), config.min_level_share
    )


def _assemble_feature_table(
    prepared: DataFrame,
    summary: DataFrame,
    config: FeatureConfig,
    vocabulary: Vocabulary,
) -> FeatureTable:
    measures_df = summary.withColumnRenamed(config.log_key, config.id_column)
    join_fn = join_spread if config.repeated_ids else DataFrame.join
    joined_df = join_fn(
        vocabulary.merge_rare(prepared), measures_df, config.id_column, "left"
    )
    return as_feature_table(
        joined_df, config.id_column, config.label, config.carry, vocabulary
    )


def as_feature_table(
    df: DataFrame,
    id_column: str,
    label: str | None,
    carry: tuple[str, ...] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> FeatureTable:
    """Wrap precomputed features in a ``FeatureTable``.

    All numeric and boolean columns except the id, label and ``carry`` columns become features.
    """
    non_features = [id_column, label, *carry]
    is_labelled = named(label).isNotNull() if label else F.lit(False)
    boolean_columns = columns_of_type(df, BooleanType, skip=non_features)
    df = df.withColumns(
        {name: flag(named(name)) for name in boolean_columns}
        | {SPLIT_COLUMN: F.when(is_labelled, "train").otherwise("test")}
    )
    numeric = sorted(columns_of_type(df, NumericType, skip=non_features))
    return FeatureTable(
        df, FeatureLayout(tuple(numeric), vocabulary), id_column, label, carry
    )


def _validate_prepared_entities(
    prepared: DataFrame, config: FeatureConfig
) -> DataFrame:
    missing_columns = [
        name for name in config.non_features if name not in prepared.columns
    ]
    if missing_columns:
        raise ValueError(f"the entity table lacks the columns {missing_columns}")
    measure_names = [measure.name for measure in config.measures]
    names = [name.lower() for name in (*prepared.columns, *measure_names, SPLIT_COLUMN)]
    duplicate_columns = sorted({name for name in names if names.count(name) > 1})
    if duplicate_columns:
        raise ValueError(
            f"the feature table would hold these columns twice: {duplicate_columns}"
        )
    return prepared
