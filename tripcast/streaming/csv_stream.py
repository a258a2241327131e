"""Streaming ingestion of action-log CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.incremental import MeasureStore
from tripcast.operators.measures import DistinctCount, RowCount
from tripcast.sources.csv_lines import SESSION_CSV, is_data_line, with_file_metadata
from tripcast.sources.csv_table import CsvTable, CsvBatch
from tripcast.sources.files import resolve_output_dir
from tripcast.streaming.runner import Pace, run_foreach_batch, stream_table

_AUDIT_METRICS = (
    RowCount("skipped", where="verdict = 'skipped'"),
    RowCount("accepted", where="verdict = 'accepted'"),
    RowCount("rejected", where="verdict = 'rejected'"),
    DistinctCount("users", "user_id", count_null=False),
    RowCount("empty_types", where="action_type = ''"),
    RowCount("null_types", where="verdict = 'accepted' AND action_type IS NULL"),
    RowCount("timed", where="secs_elapsed IS NOT NULL"),
)


def stream_session_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV lines into a typed table, quarantine invalid ones and return per-file audit metrics.

    Reads the CSV files in ``csv_dir`` if given, otherwise the ``session_csv_lines`` table.
    """
    job_dir = resolve_output_dir(spark, output_dir, "session-csv")
    table = CsvTable(spark, f"{job_dir}/sessions", SESSION_CSV)
    audit_store = MeasureStore(
        spark, f"{job_dir}/sessions/audit", "file_name", _AUDIT_METRICS
    )
    if csv_dir:
        text_df = pace.reader(spark).text(
            csv_dir, pathGlobFilter=SESSION_CSV.file_pattern
        )
        stream_df = with_file_metadata(text_df)
    else:
        stream_df = stream_table(spark, data_dir, "session_csv_lines", pace)

    def ingest_batch(batch_name: str, batch_df: DataFrame) -> None:
        if csv_dir:
            lines = table.load_batch(batch_name, CsvBatch.of_text(batch_df))
        else:
            table.append(batch_name, lines := batch_df)
        audit_df = table.rows.read_commit(batch_name).withColumn(
            "verdict", F.lit("accepted")
        )
        for status, excluded_df in (
            ("rejected", table.quarantine.read_commit(batch_name)),
            ("skipped", lines.filter(~is_data_line())),
        ):
            status_df = excluded_df.select("file_name", F.lit(status).alias("verdict"))
            audit_df = audit_df.unionByName(status_df, allowMissingColumns=True)
        audit_store.absorb(batch_name, audit_df)

    run_foreach_batch(stream_df, ingest_batch, job_dir, "sessions", pace)
    return audit_store.read()
