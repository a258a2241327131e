"""Tests that streaming jobs match their reference SQL regardless of batching or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, stop_before_publishing, write_csv_files
from tripcast.plans.deliveries_sql import LOADED_SESSIONS
from tripcast.sources.csv_lines import SESSION_CSV
from tripcast.sources.csv_table import CsvTable
from tripcast.streaming import (
    actions,
    actions_sql,
    csv_stream,
    csv_stream_sql,
    signups,
    signups_sql,
)
from tripcast.streaming.runner import Pace

USERS = ["train_users", "test_users"]

# Maps each job to its streaming source tables and the reference SQL for its final result.
STREAMS = {
    signups.stream_user_features: (USERS, signups_sql.USER_FEATURES),
    signups.stream_daily_cohort: (USERS, signups_sql.DAILY_COHORT),
    signups.stream_level_counts: (["test_users"], signups_sql.LEVEL_STATUS),
    signups.stream_rank_new_users: (["test_users"], signups_sql.INITIAL_RANKINGS),
    actions.stream_session_features: (["sessions"], actions_sql.ACTIVE_USER_FEATURES),
    actions.stream_live_rankings: (
        ["test_users", "sessions"],
        actions_sql.LIVE_RANKINGS,
    ),
    csv_stream.stream_session_csv: (["session_csv_lines"], csv_stream_sql.FILE_AUDIT),
}


class IncrementalSource:
    """An input directory where each streamed table's rows arrive in three random batches."""

    def __init__(self, source_dir, target_dir, streamed_tables):
        self.source = source_dir
        self.folder = target_dir
        self.streamed = streamed_tables
        ignore_streamed = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in streamed_tables)
        )
        shutil.copytree(source_dir, target_dir, ignore=ignore_streamed)

    def deliver(self, batch_index, table_names=None):
        for name in table_names or self.streamed:
            table = pq.read_table(f"{self.source}/{name}.parquet")
            row_indices = np.random.default_rng(0).permutation(table.num_rows)[
                batch_index::3
            ]
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(row_indices), table_dir / f"part-{batch_index}.parquet"
            )


def remove_last_batch_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash just after writing the batch output."""
    [commits_dir] = Path(output_dir).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restart_preserves_exactly_once_semantics(spark, awkward_dir, tmp_path, job):
    streamed_tables, sql = STREAMS[job]
    source = IncrementalSource(awkward_dir, tmp_path / "in", streamed_tables)
    output_dir = f"{tmp_path}/out"
    source.deliver(0)
    job(spark, str(source.folder), output_dir)
    remove_last_batch_commit(output_dir)
    source.deliver(1)
    source.deliver(2)
    assert_matches_sql(job(spark, str(source.folder), output_dir), awkward_dir, sql)


def test_recovers_from_partially_written_batch(spark, small_dir, tmp_path, monkeypatch):
    injected_failure = stop_before_publishing(monkeypatch, "live_behaviour/measures")
    with pytest.raises(StreamingQueryException, match="Stopped"), injected_failure:
        actions.stream_live_rankings(spark, small_dir, str(tmp_path))
    ranking_df = actions.stream_live_rankings(spark, small_dir, str(tmp_path))
    assert_matches_sql(ranking_df, small_dir, actions_sql.LIVE_RANKINGS)


def test_ingests_one_csv_file_per_micro_batch(spark, awkward_dir, tmp_path):
    landing_dir = write_csv_files(awkward_dir, tmp_path / "landing")
    output_dir = f"{tmp_path}/out"
    audit_df = csv_stream.stream_session_csv(
        spark, awkward_dir, output_dir, Pace(1), csv_dir=landing_dir
    )
    assert_matches_sql(audit_df, awkward_dir, csv_stream_sql.FILE_AUDIT)

    table = CsvTable(spark, f"{output_dir}/sessions", SESSION_CSV)
    assert len(table.rows.commit_names()) == 3
    from_clause = f"FROM session_csv_lines JOIN ({LOADED_SESSIONS}) USING (line_id)"
    accepted_sql = (
        f"SELECT * EXCLUDE (line_id, line, accepted) {from_clause} WHERE accepted"
    )
    rejected_sql = f"SELECT file_name, line_no, line {from_clause} WHERE NOT accepted"
    assert_matches_sql(table.rows.read().drop("line_id"), awkward_dir, accepted_sql)
    assert_matches_sql(
        table.quarantine.read().drop("line_id"), awkward_dir, rejected_sql
    )


def test_stream_without_input_returns_empty_result(spark, small_dir, tmp_path):
    assert csv_stream.stream_session_csv(
        spark, small_dir, csv_dir=str(tmp_path)
    ).isEmpty()
