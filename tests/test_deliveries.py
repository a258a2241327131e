import gzip
import os
import shutil
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    run_query,
    collect_rows,
    session_settings,
    stop_before_publishing,
    write_csv_files,
)
from tripcast.plans import deliveries
from tripcast.plans.deliveries_sql import LOADED_SESSIONS, LOADED_USERS
from tripcast.sources.csv_lines import LINE_KEY, SESSION_CSV
from tripcast.sources.csv_table import CsvTable, CsvBatch
from tripcast.sources.schemas import SESSIONS, TEST_USERS

HEADER = ",".join(SESSIONS.names)


def build_rejected_lines_sql(table, loaded_sql):
    return f"SELECT * FROM {table} SEMI JOIN (FROM ({loaded_sql}) WHERE NOT accepted) USING (line_id)"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 501)]
    (tmp_path / "sessions_b.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "sessions_a.csv.gz").write_bytes(gzip.compress(b"header\nlater\n"))
    (tmp_path / "sessions_c.csv").write_text("")
    (tmp_path / "sessions_d.csv.part").write_text("still being copied\n")
    os.utime(tmp_path / "sessions_b.csv", (0, 1_000_000))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        batch = CsvBatch.of_folder(spark, str(tmp_path), SESSION_CSV.file_pattern)
        lines_df = batch.judged_lines(SESSION_CSV, batch.files, first_id=1)
        actual = sorted(collect_rows(lines_df.select(*LINE_KEY, "line")))
    assert [file.header for file in batch.files] == ["header", "line 1"]
    older_rows = [
        (n, "sessions_b.csv", n, line) for n, line in enumerate(lines, start=1)
    ]
    newer_rows = [
        (501, "sessions_a.csv.gz", 1, "header"),
        (502, "sessions_a.csv.gz", 2, "later"),
    ]
    assert actual == older_rows + newer_rows


def test_redelivered_file_is_loaded_only_once(spark, awkward_dir, tmp_path):
    source_dir = Path(write_csv_files(awkward_dir, tmp_path / "all"))
    for i, pattern in enumerate(["test*", "train*", "*"]):
        landing_dir = tmp_path / f"landing{i}"
        landing_dir.mkdir()
        for path in source_dir.glob(pattern):
            shutil.copy(path, landing_dir)
        loaded_df = deliveries.load_user_csv(
            spark, awkward_dir, f"{tmp_path}/out", str(landing_dir)
        )
    expected_sql = f"SELECT * EXCLUDE (line_id) FROM ({LOADED_USERS})"
    assert_matches_sql(loaded_df.drop("line_id"), awkward_dir, expected_sql)
    assert loaded_df.select("line_id").distinct().count() == loaded_df.count()


def test_interrupted_load_resumes_and_writes_quarantine(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with pytest.raises(Stopped), stop_before_publishing(monkeypatch, "/quarantine/"):
        deliveries.load_session_csv(spark, awkward_dir, str(tmp_path))
    loaded_df = deliveries.load_session_csv(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(loaded_df, awkward_dir, LOADED_SESSIONS)
    quarantine_df = CsvTable(
        spark, f"{tmp_path}/sessions", SESSION_CSV
    ).quarantine.read()
    assert_matches_sql(
        quarantine_df,
        awkward_dir,
        build_rejected_lines_sql("session_csv_lines", LOADED_SESSIONS),
    )


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    with pytest.raises(Stopped), stop_before_publishing(monkeypatch, "/merges/"):
        deliveries.upsert_csv_users(spark, awkward_dir, str(tmp_path))
    first_df, second_df = (
        deliveries.upsert_csv_users(spark, awkward_dir, str(tmp_path)) for _ in "12"
    )
    assert set(collect_rows(first_df.select("change"))) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(collect_rows(second_df.select("change"))) == {("unchanged",)}
    assert_same_rows(
        collect_rows(second_df.drop("change")), collect_rows(first_df.drop("change"))
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/merges/000001/rejected")
    expected = run_query(
        awkward_dir, build_rejected_lines_sql("user_csv_lines", LOADED_USERS)
    )
    assert_same_rows(collect_rows(rejected_df), expected)


def test_extra_schema_columns_become_features(spark, awkward_dir, tmp_path):
    # Synthetic user record.
    profile = "u1,2014-1-2,20140102030405,,MALE,30,basic,0,en,none,none,Web,iPad,Safari"
    header = ",".join([*TEST_USERS.names, "tier", "credit", "country_destination"])
    (tmp_path / "train_users.csv").write_text(f"{header}\n{profile},gold,2.5,AA\n")
    (tmp_path / "sessions.csv").write_text(f"{HEADER}\nu1,book,,p5,iPhone,NA\n")
    schema = f"{TEST_USERS.toDDL()}, tier string, credit double"
    features_df = deliveries.build_feature_tables_from_csv(
        spark, awkward_dir, csv_dir=str(tmp_path), user_columns=schema
    )
    [user] = features_df.collect()
    assert (user.country_destination, user.credit, user.type_null_pct) == (
        "AA",
        2.5,
        1.0,
    )
    assert "tier_gold" in user.indicators


def write_landing_file(landing_dir, header, *lines, name="sessions.csv"):
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / name).write_text("\n".join([header, *lines]))
    return str(landing_dir)


def test_file_with_same_name_and_new_content_is_fully_loaded(spark, tmp_path):
    for i, users in enumerate(["ab", "cde", "ab"]):
        landing_dir = write_landing_file(
            tmp_path / f"d{i}", HEADER, *(f"{user},,,,,1" for user in users)
        )
        loaded_df = deliveries.load_session_csv(
            spark, "", f"{tmp_path}/out", landing_dir
        )
    actual = sorted(collect_rows(loaded_df.select("line_id", "user_id")))
    assert actual == [(2, "a"), (3, "b"), (5, "c"), (6, "d"), (7, "e")]


@pytest.mark.parametrize(
    "header", ["a,,,,,1", HEADER.replace("action,", "user_id,"), '"']
)
def test_rejects_invalid_header_before_loading_any_file(spark, tmp_path, header):
    write_landing_file(tmp_path / "in", HEADER, "a,,,,,1", name="sessions_good.csv")
    with pytest.raises(ValueError, match="sessions.csv is refused"):
        deliveries.load_session_csv(
            spark, "", f"{tmp_path}/out", write_landing_file(tmp_path / "in", header)
        )
    assert not (tmp_path / "out").exists()


def test_interrupted_load_blocks_new_batches(spark, tmp_path, monkeypatch):
    first_dir, second_dir = (
        write_landing_file(tmp_path / user, HEADER, f"{user},,,,,1") for user in "ab"
    )
    with pytest.raises(Stopped), stop_before_publishing(monkeypatch, "/manifest/"):
        deliveries.load_session_csv(spark, "", f"{tmp_path}/out", first_dir)
    with pytest.raises(ValueError, match="repeat it"):
        deliveries.load_session_csv(spark, "", f"{tmp_path}/out", second_dir)
    assert (
        deliveries.load_session_csv(spark, "", f"{tmp_path}/out", first_dir).count()
        == 1
    )


def test_ingestion_matches_fields_by_header_and_records_each_file(spark, tmp_path):
    monday_dir = write_landing_file(tmp_path / "monday", "name,n", "a,1")
    tuesday_dir = write_landing_file(tmp_path / "tuesday", '"n",name', "2,b")
    write_landing_file(tmp_path / "tuesday", "3,c", name="extra.csv")
    for landing_dir in (monday_dir, tuesday_dir, monday_dir):
        df = deliveries.ingest_csv_delivery(
            spark, landing_dir, str(tmp_path), "name string, n int"
        )
    actual = sorted(collect_rows(df.select("delivery", "name", "n")))
    assert actual == [("monday", "a", 1), ("tuesday", "b", 2)]
    history = CsvTable(spark, f"{tmp_path}/ingested", SESSION_CSV).history().collect()
    assert [row.status for row in history] == [
        "loaded",
        "refused",
        "loaded",
        "repeated",
    ]
    assert "first line" in history[1].reason
