"""Write the submission file, with one ``id,country`` line per user and rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.functions.csv_fields import NULL_TEXT
from tripcast.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # A per-file record limit could split a user's rows across files.
    "maxRecordsPerFile": 0,
}


def write_submission(
    ranking_df: DataFrame,
    path: str,
    id_column: str = "id",
    label_column: str = "country",
) -> None:
    """Write a ranking as a directory of CSV files, quoting values only where needed.

    There is no rank column: each user's rows are consecutive, highest ranked first. Each array is
    exploded in the task that writes it, so no sort is needed.
    """
    submission_df = ranking_df.select(
        named(id_column), F.explode("top_labels").alias(label_column)
    )
    submission_df.write.options(**_CSV_OPTIONS).csv(path)


def publish_ranking(ranking_df: DataFrame, path: str) -> DataFrame:
    """Publish a ranking as a table (``lists``) and a submission (``csv``); return the table."""
    spark = ranking_df.sparkSession
    top_k_df = ranking_df.select("id", "top_labels", "top_scores")
    reader = spark.read.schema(top_k_df.schema)
    with files.publish(spark, path) as staging_path:
        top_k_df.write.parquet(f"{staging_path}/lists")
        write_submission(reader.parquet(f"{staging_path}/lists"), f"{staging_path}/csv")
    return reader.parquet(f"{path}/lists")
