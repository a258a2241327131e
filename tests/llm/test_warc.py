import datetime as dt
import gzip
import hashlib
import re

import pytest

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm import jobs
from tripcast.llm.warc_reader import find_candidate_records, read_warc
from tripcast.llm.warc_records import format_record
from tripcast.llm.warc_writer import write_warc
from tripcast.sources.tables import create_local_table

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(number, block, gzip_level=None):
    return format_record({"WARC-Type": "resource", "Number": number}, block, gzip_level)


def run_archive_job(spark, data_dir, rows):
    pages = samples.with_conflicting_columns(
        create_local_table(spark, rows, PAGE_SCHEMA)
    )
    pages.write.parquet(f"{data_dir}/pages.parquet")
    return collect_rows(jobs.archive_pages(spark, str(data_dir), f"{data_dir}/out put"))


@pytest.mark.parametrize("gzip_level", [None, 0])
def test_embedded_records_are_candidates_but_not_returned(spark, tmp_path, gzip_level):
    # The embedded records are deliberate false positives; gzip level 0 stores them verbatim.
    embedded_records = (
        make_warc_record("false", b"x" * 150, gzip_level) * 3
        + b"WARC/1.1\r\nContent-Length: 9"
    )
    blocks = [embedded_records * (i % 3) + b"9" * 30 + b"\r\n\r\n" for i in range(12)]
    path = tmp_path / ("a.warc" if gzip_level is None else "a.warc.gz")
    path.write_bytes(
        b"".join(
            make_warc_record(n, block, gzip_level) for n, block in enumerate(blocks)
        )
    )
    files_df = create_local_table(
        spark, [(str(path), path.stat().st_size)], "file string, size long"
    )
    embedded_matches = re.finditer(
        re.escape(make_warc_record("false", b"x" * 150, gzip_level)), path.read_bytes()
    )
    embedded_offsets = {(match.start(),) for match in embedded_matches}
    assert len(embedded_offsets) == 36
    assert embedded_offsets < set(
        collect_rows(find_candidate_records(files_df, 700).select("offset"))
    )
    records_df = read_warc(spark, str(tmp_path), split_bytes=700)
    assert_same_rows(
        collect_rows(records_df.selectExpr("int(fields.number)", "payload")),
        enumerate(blocks),
    )


def test_truncated_file_raises_unless_allow_damage_is_set(spark, tmp_path):
    # Deliberately corrupted: the last record is truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        (make_warc_record(1, b"a", 6) + make_warc_record(2, b"b", 6))[:-9]
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    recovered_df = read_warc(spark, str(tmp_path), allow_damage=True)
    assert collect_rows(recovered_df.select("payload")) == [(b"a",)]
    with pytest.raises(Exception, match="no whole record"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, as_if_large):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = make_warc_record(0, b"inner").decode() * 20_000
    rows = [
        (5, "http://a/\r\nWARC-Type: revisit", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "http://é/ b", large_html),
        *[(i, "http://a/", large_html) for i in range(100, 160)],
        (6, "", small_html),
        (7, "", small_html),
        (8, "http://a/", None),
        (9, "http://a/", ""),
        (10, "http://a/" + "b" * 100_000, huge_html),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3)
            if html == large_html and page_id != 3
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(run_archive_job(spark, tmp_path, rows), expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_empty_input_produces_no_records(spark, tmp_path):
    assert run_archive_job(spark, tmp_path, []) == []


def test_writer_rolls_over_at_file_size_limit(spark, tmp_path):
    pages = create_local_table(
        spark, [(n, "u", f"{n}" * 600) for n in range(5)], PAGE_SCHEMA
    ).coalesce(1)
    warc_date = dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc)
    write_warc(pages, f"{tmp_path}/out", warc_date, gzip_level=None, file_bytes=1500)
    texts = [path.read_text() for path in sorted(tmp_path.glob("out/*.warc"))]
    assert [text.count("WARC-Date: 2020-01-02T00:00:00Z") for text in texts] == [
        2,
        2,
        1,
    ]
