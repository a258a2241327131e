"""Jobs that count, encode and compare the levels of categorical user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import preset
from tripcast.operators.encoding import (
    Vocabulary,
    count_unseen,
    flag_rare_levels,
    count_levels,
)
from tripcast.operators.features import get_category_columns, prepare_entities
from tripcast.operators.tables import melt
from tripcast.plans.users import load_all_users
from tripcast.sources.files import (
    checkpoint,
    resolve_output_dir,
    publish,
    publish_table,
)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort users per level of each categorical feature and flag rare levels."""
    users, columns = _load_user_categories(spark, data_dir)
    return flag_rare_levels(count_levels(users, columns), preset.MIN_LEVEL_SHARE)


def indicator_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the encoder and save each level's position and indicator name to ``vocabulary``."""
    vocabulary, _ = _encode_user_categories(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir, "vocabulary")
    return publish_table(vocabulary.to_table(spark), f"{output_root}/vocabulary").drop(
        "raw_values"
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the one-hot encoded table to ``one_hot`` and return each user's active indicators."""
    vocabulary, users = _encode_user_categories(spark, data_dir)
    users = checkpoint(users)
    output_root = resolve_output_dir(spark, output_dir, "one-hot")
    publish_table(vocabulary.one_hot(users), f"{output_root}/one_hot")
    return users.select("id", vocabulary.indicator_list().alias("indicators"))


def encode_with_train_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an encoder on labelled users, save and reload it, then encode the unlabelled users.

    ``unseen`` counts each user's values that do not occur in the training data.
    """
    users, columns = _load_user_categories(spark, data_dir)
    encoder_path = f"{resolve_output_dir(spark, output_dir, 'encoder')}/train_encoder"
    with publish(spark, encoder_path) as staging_dir:
        labelled = users.filter(F.isnotnull(preset.LABEL))
        count_levels(labelled, columns).write.parquet(f"{staging_dir}/level_counts")
        train_counts = spark.read.parquet(f"{staging_dir}/level_counts")
        fitted_vocabulary = Vocabulary.from_tallies(
            train_counts, columns, preset.MIN_LEVEL_SHARE
        )
        fitted_vocabulary.to_table(spark).write.parquet(f"{staging_dir}/vocabulary")

    vocabulary = Vocabulary.from_table(
        spark.read.parquet(f"{encoder_path}/vocabulary"), columns
    )
    train_counts = spark.read.parquet(f"{encoder_path}/level_counts")
    unlabelled = count_unseen(
        users.filter(F.isnull(preset.LABEL)), "id", vocabulary, train_counts
    )
    indicators = vocabulary.indicator_list().alias("indicators")
    return vocabulary.merge_rare(unlabelled).select("id", indicators, "unseen")


def destination_mix_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share per encoded level and its lift over the overall share."""
    labelled = _melt_user_levels(spark, data_dir).filter(F.isnotnull(preset.LABEL))
    counts = labelled.groupBy(
        "column_name", "level", F.col(preset.LABEL).alias("country")
    ).agg(F.count("*").alias("users"))
    # The windows run over aggregated counts: one row per vocabulary level and country.
    level_total, country_total, overall_total = (
        F.sum("users").over(Window.partitionBy("column_name", *extra_keys))
        for extra_keys in (["level"], ["country"], [])
    )
    share = F.col("users") / level_total
    return counts.withColumns(
        {"share": share, "lift": share / (country_total / overall_total)}
    )


def level_shift_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution shift as the ratio of each level's test share to its train share."""
    counts = (
        _melt_user_levels(spark, data_dir)
        .groupBy("column_name", "level")
        .agg(
            F.count(preset.LABEL).alias("train_n"),
            F.count_if(F.isnull(preset.LABEL)).alias("test_n"),
        )
    )
    feature_window = Window.partitionBy("column_name")
    train_share, test_share = (
        F.try_divide(n, F.sum(n).over(feature_window)) for n in ("train_n", "test_n")
    )
    return counts.withColumns(
        {
            "train_share": train_share,
            "test_share": test_share,
            "ratio": F.try_divide(test_share, train_share),
        }
    )


def _load_user_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    users = prepare_entities(load_all_users(spark, data_dir), preset.FEATURES)
    columns = get_category_columns(users, preset.FEATURES)
    return users.select("id", preset.LABEL, *columns), columns


def _encode_user_categories(
    spark: SparkSession, data_dir: str
) -> tuple[Vocabulary, DataFrame]:
    users, columns = _load_user_categories(spark, data_dir)
    vocabulary = Vocabulary.fit(users, columns, preset.MIN_LEVEL_SHARE)
    return vocabulary, vocabulary.merge_rare(users)


def _melt_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    vocabulary, users = _encode_user_categories(spark, data_dir)
    return melt(
        users, vocabulary.columns, "string", ("column_name", "level"), [preset.LABEL]
    )
