from types import SimpleNamespace

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    read_submission,
    collect_rows,
    session_settings,
    stop_before_publishing,
)
from tripcast.sources import files
from tripcast.sources.commits import AppendTable, UpsertTable
from tripcast.sources.submission import write_submission
from tripcast.sources.tables import create_local_table


def make_key_value_df(spark, *rows):
    return create_local_table(spark, rows, "key string, x int")


def test_output_dir_defaults_to_configured_checkpoint_dir(spark, tmp_path):
    fake_session = SimpleNamespace(
        conf={files.CHECKPOINT_SETTING: f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert files.resolve_output_dir(fake_session, None, "job").startswith(
        f"{tmp_path}/job-"
    )
    assert files.resolve_output_dir(fake_session, "/chosen/", "job") == "/chosen"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=files.CHECKPOINT_SETTING):
        files.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    with pytest.raises(Stopped), stop_before_publishing(monkeypatch, "table"):
        files.publish_table(make_key_value_df(spark, ("a", 1)), path)
    assert files.list_published_names(spark, str(tmp_path)) == []

    published_df = files.publish_table(make_key_value_df(spark, ("b", 2)), path)
    with pytest.raises(FileExistsError):
        files.publish_table(make_key_value_df(spark, ("c", 3)), path)
    assert collect_rows(published_df) == [("b", 2)]


def test_rejects_lineage_mismatch_for_existing_path(spark, tmp_path):
    for _ in range(2):
        files.record_or_verify_lineage(
            spark, f"{tmp_path}/origin.json", {"k": 5, "name": "é"}
        )
    with pytest.raises(ValueError, match="belongs to a run"):
        files.record_or_verify_lineage(
            spark, f"{tmp_path}/origin.json", {"k": 3, "name": "é"}
        )


def test_named_commits_remain_idempotent_after_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), merge_every=2)
    commit_names = ["a-1", *"bcdefg"]
    assert all(
        table.commit(name, make_key_value_df(spark, (name, 1))) for name in commit_names
    )
    assert not any(
        table.commit(name, make_key_value_df(spark, (name, 2))) for name in commit_names
    )
    reopened = AppendTable(spark, str(tmp_path))
    assert sorted(collect_rows(reopened.read())) == [(name, 1) for name in commit_names]
    assert len({path.rpartition("/")[0] for path in reopened.read().inputFiles()}) == 3
    assert collect_rows(reopened.read_commit("b")) == [("b", 1)]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], merge_every=3)
    table.commit("first", make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    first_snapshot_df = table.read()
    table.commit("empty", make_key_value_df(spark))
    table.commit("second", make_key_value_df(spark, ("b", None), (None, 2), ("c", 2)))
    table.commit("third", make_key_value_df(spark, ("c", 3)))
    assert_same_rows(
        collect_rows(table.read()), [("a", 1), ("b", None), (None, 2), ("c", 3)]
    )
    assert collect_rows(
        table.lookup(make_key_value_df(spark, ("c", 0), ("c", 0), ("z", 0)))
    ) == [("c", 3)]
    assert_same_rows(collect_rows(first_snapshot_df), [("a", 1), ("b", 1), (None, 1)])


def test_submission_uses_minimal_quoting_and_keeps_each_ranking_in_one_file(
    spark, tmp_path
):
    rankings_by_id = {"u1": ["ZZ", " a ", ""], "u2": ["x,y", 'q"', "AA"]}
    ranking_df = create_local_table(
        spark, rankings_by_id.items(), "id string, top_labels array<string>"
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        write_submission(ranking_df.coalesce(1), f"{tmp_path}/csv")
    [text] = [path.read_text() for path in (tmp_path / "csv").glob("*.csv")]
    assert text == 'id,country\nu1,ZZ\nu1, a \nu1,\nu2,"x,y"\nu2,"q"""\nu2,AA\n'
    assert read_submission(tmp_path / "csv") == rankings_by_id
