"""Column expressions for ranking classes within a row and evaluating the ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.functions.columns import string_array


def top_k(scores: Column, k: int) -> Column:
    """Return the 0-based indices of the top ``k`` scores, by descending score, then by index."""
    entries = F.transform(
        scores, lambda score, i: F.struct((-score).alias("loss"), i.alias("i"))
    )
    return F.slice(F.sort_array(entries), 1, k)["i"]


def encode_label(label: Column, classes: Sequence[str]) -> Column:
    """Return the label's 0-based index in ``classes``, or null if it is not found."""
    return (
        F.nullif(F.array_position(string_array(classes), label), F.lit(0)) - 1
    ).cast("int")


def decode_label(class_id: Column, classes: Sequence[str]) -> Column:
    """Return the label at index ``class_id`` in ``classes``."""
    return F.get(string_array(classes), class_id.cast("int"))


def label_rank(label: Column, ranked_labels: Column) -> Column:
    """Return the label's 1-based rank in ``ranked_labels``, or 0 if it is not found."""
    return F.coalesce(F.array_position(ranked_labels, label), F.lit(0))


def discounted_gain(rank: Column) -> Column:
    """Compute NDCG for a single relevant item: 1 / log2(rank + 1), or 0 for a miss (rank 0)."""
    return F.when(rank > 0, 1 / F.log2(rank + 1)).otherwise(0.0)
