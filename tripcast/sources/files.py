"""Shared file system utilities and atomic writes.

Nothing is ever overwritten or deleted. Like Spark's streaming checkpoints, ``publish`` requires
a file system with atomic renames and a single writer per path.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.tripcast.outputDir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured for checkpoints and intermediate data.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path under ``spark.tripcast.outputDir``.

    If neither is set, the output is treated as scratch data and goes in the checkpoint directory.
    """
    if chosen:
        return chosen.rstrip("/")
    parent_dir = spark.conf.get(OUTPUT_SETTING, None) or get_checkpoint_dir(spark)
    return f"{parent_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint directory and read it back.

    Unlike a checkpoint, the result has accurate size statistics. This matters in iterative
    joins, where size estimates would otherwise grow without bound.
    """
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_published_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entries in sorted order, excluding staging and hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: fetching entries individually takes three Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and atomically rename it to ``path`` if the block succeeds.

    Output at ``path`` is always complete. An interrupted run leaves only hidden staging files.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    staging_path = f"{target_path.getParent().toString()}/_drafts/{uuid.uuid4().hex}"
    yield staging_path
    if fs.exists(target_path):
        raise FileExistsError(path)
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write ``df`` as Parquet and read it back."""
    spark = df.sparkSession
    with publish(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a small JSON document so that readers never see a partial file."""
    with publish(spark, path) as staging_path:
        write_json(spark, staging_path, document)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def record_or_verify_lineage(spark: SparkSession, path: str, purpose: Any) -> None:
    """Record an output's lineage at ``path``, or verify that it matches the existing record."""
    if not exists(spark, path):
        publish_json(spark, path, purpose)
    elif read_json(spark, path) != purpose:
        raise ValueError(
            f"{path} belongs to a run with other inputs; choose a new version or name"
        )
