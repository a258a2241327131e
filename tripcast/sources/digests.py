"""Digests for detecting previously processed input without relying on its name alone."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.sources.tables import get_table_path


def digest(document: Any) -> str:
    """Return a truncated SHA-256 digest of a small JSON document."""
    return hashlib.sha256(json.dumps(document, default=str).encode()).hexdigest()[:20]


def sum_row_hashes(columns: Iterable[str]) -> Column:
    """Return a checksum over all rows that is independent of row order and partitioning.

    The checksum is additive: a dataset's checksum is the sum of the checksums of its parts.
    """
    # xxhash64 skips nulls, so include an explicit null indicator for each column.
    hash_inputs = [
        expr for name in columns for expr in (named(name), named(name).isNull())
    ]
    return F.zeroifnull(F.sum(F.xxhash64(*hash_inputs).cast("decimal(28)")))


def compute_table_digest(df: DataFrame) -> str:
    """Compute a digest of a table's rows in a single scan."""
    return digest(df.agg(sum_row_hashes(df.columns)).first()[0])


def compute_listing_digest(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> str:
    """Hash the tables' file names, sizes and modification times without reading any rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing_df = reader.load([get_table_path(data_dir, name) for name in table_names])
    return compute_table_digest(
        listing_df.select("_metadata.file_name", "length", "modificationTime")
    )
