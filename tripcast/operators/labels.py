"""Count and index the classes of a label column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripcast.functions.columns import named
from tripcast.sources.tables import create_local_table

MAX_CLASSES = 10_000


def class_counts(rows: DataFrame, label: str) -> dict[str, int]:
    """Return the row count per non-null label, keyed by label string in code point order."""
    labels = rows.select(named(label).cast("string").alias("label")).dropna()
    counts = (
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_CLASSES} values, too many for a class label"
        )
    return dict(counts)


def sort_classes_by_frequency(counts: Mapping[str, int]) -> list[str]:
    """Sort classes by descending frequency, breaking ties in code point order."""
    return sorted(counts, key=lambda label: (-counts[label], label))


def build_label_index(rows: DataFrame, label: str) -> DataFrame:
    """Return (label, class_id, rows, num_class), indexing classes from 0 in code point order."""
    counts = class_counts(rows, label)
    index_rows = [
        (name, i, n, len(counts)) for i, (name, n) in enumerate(counts.items())
    ]
    schema = "label string, class_id int, rows bigint, num_class int"
    return create_local_table(rows.sparkSession, index_rows, schema)
