"""Repeating and thinning documents until their sources have chosen weights.

Only built-in functions run. Sizes are summed per source before the shuffle, and a document's
number of copies depends on nothing but its source's rate and its own hash. So documents stay
where they are, however large one source is, and a repeated task or run gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named, unique_column_name
from tripcast.operators.order_statistics import running_totals
from tripcast.operators.skew import LookupTable
from tripcast.sources.files import checkpoint

_RANDOM_BITS = 53
_WEIGHT_BITS = 32


@dataclass(frozen=True)
class MixConfig:
    """The wanted mix.

    ``weights`` maps sources to weights; ``None`` names the null source, and an unlisted source
    weighs nothing. A sequence is instead dealt round and round to the sources in code-point
    order, null last. The sources share ``volume`` times the corpus's size, but none gets more
    than ``max_repeats`` times its own; the excess is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_copy_counts(
    docs: DataFrame,
    mix: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the row's ``copies``.

    ``size`` counts a row's tokens, by default its words. With rate = target / source_size, a row
    gets floor(rate) copies, and one more with the probability of the fraction, drawn from a hash
    of the seed, its id and its text. Repeated rows all count and draw alike. Null is a source of
    its own. A source of size 0 has the target 0 and no copies.
    """
    size = (
        word_count(named(text_column)) if size is None else F.coalesce(size, F.lit(0))
    )
    key = unique_column_name("_source", docs)
    quota = unique_column_name("_quota", docs)
    source = F.struct(named(source_column).alias("name"))
    sizes = docs.groupBy(source.alias("source")).agg(F.sum(size).alias("source_size"))
    quotas = _compute_target_sizes(sizes, mix).select(
        "source", F.struct("source_size", "target")
    )
    joined = LookupTable.of(quotas.toDF(key, quota)).join_to(
        docs.withColumn(key, source), key, "left"
    )

    source_size = named(quota)["source_size"]
    target = named(quota)["target"]
    rate = F.coalesce(F.try_divide(target, source_size), F.lit(0.0))
    hashed = F.xxhash64(F.lit(mix.seed), named(id_column), named(text_column))
    draw = F.shiftrightunsigned(hashed, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    results = {
        "size": size,
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }
    return joined.withColumns(results).drop(key, quota)


def explode_copies(allotted: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Each row ``copies`` times, numbered from 1 in ``copy``.

    With ``keep_skipped``, a row without copies appears once, its ``copy`` being null.
    """
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return allotted.withColumn(
        "copy", (F.explode_outer if keep_skipped else F.explode)(numbers)
    )


def mix_sources(
    docs: DataFrame,
    mix: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mixed corpus: every row unchanged, as often as ``allot_copies`` says."""
    size = word_count(named(text_column)) if size is None else size
    roles = [
        named(id_column),
        named(text_column),
        named(source_column),
        size,
        F.struct("*"),
    ]
    rows = docs.select(roles).toDF("doc_id", "text", "source", "size", "row")
    return explode_copies(compute_copy_counts(rows, mix, F.col("size"))).select("row.*")


def _compute_target_sizes(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Add ``target`` to a table with one row per source. No task needs to hold all of them.

    Raising the amount per unit of weight fills the sources up in order of cap / weight. Each
    guess of how many are full gives an amount that is at most the true one, and the right guess
    gives that, so it is the largest.
    """
    weight = F.col("weight")
    repeats = float(mix.max_repeats)
    usable = F.when(weight > 0, F.col("source_size")).otherwise(0)
    weighted = _add_source_weights(checkpoint(sizes), mix.weights).withColumn(
        "usable", usable
    )
    filling = F.struct(F.try_divide("usable", weight), "source")
    summed = _add_running_totals(weighted, filling, ["source_size", "usable", "weight"])

    spent = (F.col("usable_through") - F.col("usable")) * repeats
    amount_left = F.col("source_size_total") * float(mix.volume) - spent
    weight_left = F.col("weight_total") - F.col("weight_through") + weight
    per_weight = (
        summed.agg(F.max(F.try_divide(amount_left, weight_left))).first()[0] or 0.0
    )
    return weighted.withColumn(
        "target", F.least(F.col("usable") * repeats, weight * per_weight)
    )


def _add_source_weights(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``."""
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        pairs = zip(weights, _to_integer_weights(weights.values()))
        listed = [F.when(name.eqNullSafe(source), weight) for source, weight in pairs]
        return sizes.withColumn("weight", F.coalesce(*listed, F.lit(0)))
    counted = _add_running_totals(
        sizes.withColumn("n", F.lit(1)), F.struct(name.isNull(), name), ["n"]
    )
    turn = ((F.col("n_through") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit(_to_integer_weights(weights)), turn)
    return counted.select(*sizes.columns, weight.alias("weight"))


def _to_integer_weights(weights: Collection[float]) -> list[int]:
    """The weights in the same proportions, as integers whose sums are equal in any order."""
    _, exponent = math.frexp(max(weights))
    return [
        math.ceil(math.ldexp(weight, _WEIGHT_BITS - exponent)) for weight in weights
    ]


def _add_running_totals(
    sources: DataFrame, order: Column, amounts: Sequence[str]
) -> DataFrame:
    return running_totals(
        sources.withColumns({"key": F.lit(0), "value": order}), amounts
    )
