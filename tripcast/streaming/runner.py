"""Helpers for Structured Streaming sources, sinks and query execution."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tripcast.sources.commits import UpsertTable
from tripcast.sources.files import list_published_names
from tripcast.sources.schemas import TABLES


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and an optional trigger interval, such as '1 minute'."""

    files_per_batch: int = 1_000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_config: Pace
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source needs a glob pattern to accept a single file as well as a directory.
    return (
        batch_config.reader(spark)
        .schema(TABLES[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def append_stream(
    stream_df: DataFrame, job_dir: str, table_name: str, batch_config: Pace
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    path = f"{job_dir}/{table_name}"
    _run_query(
        stream_df.writeStream.format("parquet").option("path", path),
        job_dir,
        table_name,
        batch_config,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    agg_df: DataFrame,
    key_columns: Sequence[str],
    job_dir: str,
    table_name: str,
    batch_config: Pace,
) -> DataFrame:
    """Upsert a streaming aggregation's updated groups after each micro-batch and return the table."""
    target_table = UpsertTable(
        agg_df.sparkSession, f"{job_dir}/{table_name}", key_columns
    )

    def upsert_batch(name: str, batch_df: DataFrame) -> None:
        if not target_table.commit(name, batch_df):
            # A replayed batch must still be evaluated for Spark to commit the aggregation state.
            batch_df.write.format("noop").mode("append").save()

    run_foreach_batch(agg_df, upsert_batch, job_dir, table_name, batch_config)
    return target_table.read()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[str, DataFrame], object],
    job_dir: str,
    job_name: str,
    batch_config: Pace,
) -> None:
    """Call ``handler(batch_name, batch_df)`` for each micro-batch. A restart may replay a batch name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(f"batch-{batch_id}", batch_df)

    spark = stream_df.sparkSession
    _run_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        job_dir,
        job_name,
        batch_config,
    )
    if not list_published_names(
        spark, f"{_get_checkpoint_path(job_dir, job_name)}/commits"
    ):
        # No input has arrived yet, so process an empty batch to create empty output tables.
        handler("no-input", spark.createDataFrame([], stream_df.schema))


def _get_checkpoint_path(job_dir: str, job_name: str) -> str:
    return f"{job_dir}/checkpoints/{job_name}"


def _run_query(
    writer: DataStreamWriter, job_dir: str, job_name: str, batch_config: Pace
) -> None:
    trigger = (
        {"processingTime": batch_config.interval}
        if batch_config.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=_get_checkpoint_path(job_dir, job_name)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
