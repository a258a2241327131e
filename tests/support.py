"""Helpers shared by the tests."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripcast.sources import files
from tripcast.sources.schemas import TABLES

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def run_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(collect_rows(df), expected.fetchall())


def write_table(data_dir, name, records):
    """Write records as a Parquet input table; missing fields are null."""
    schema = to_arrow_schema(TABLES[name]) if name in TABLES else None
    pq.write_table(
        pa.Table.from_pylist(list(records), schema), Path(data_dir) / f"{name}.parquet"
    )


def write_csv_files(data_dir, output_dir):
    """Reconstruct the CSV files from the user and session CSV line tables."""
    Path(output_dir).mkdir(exist_ok=True)
    for table in ("user_csv_lines", "session_csv_lines"):
        sql = f"SELECT file_name, list(line ORDER BY line_no) FROM {table} GROUP BY 1 ORDER BY 1"
        for name, lines in run_query(data_dir, sql):
            (Path(output_dir) / name).write_text(
                "".join(f"{line}\n" for line in lines), "utf-8"
            )
    return str(output_dir)


def read_submission(submission_dir):
    """Return each id's countries in file order, checking headers and that its rows are contiguous."""
    countries_by_id = {}
    for path in Path(submission_dir).glob("*.csv"):
        header, *lines = csv.reader(path.read_text("utf-8").splitlines())
        assert header == ["id", "country"]
        previous_id = None
        for user_id, country in lines:
            assert user_id == previous_id or user_id not in countries_by_id
            countries_by_id.setdefault(user_id, []).append(country)
            previous_id = user_id
    return countries_by_id


def collect_rankings_by_id(ranking_df):
    """Return each id's countries in rank order, given one row per (id, rank)."""
    countries_by_id = {}
    for user_id, _, country in sorted(
        collect_rows(ranking_df.select("id", "rank", "country"))
    ):
        countries_by_id.setdefault(user_id, []).append(country)
    return countries_by_id


def get_file_mtimes(directory):
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(monkeypatch, path_part):
    """Stop a job after it has written, but not yet published, a path containing ``path_part``."""
    publish = files.publish

    @contextmanager
    def interrupt_publish(spark, path):
        with publish(spark, path) as staging_path:
            yield staging_path
            if path_part in path:
                raise Stopped(path)

    with monkeypatch.context() as patch:
        patch.setattr(files, "publish", interrupt_publish)
        yield


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
