"""One-hot encoding with rare levels merged.

Fit and transform are separate steps, so a vocabulary fitted on one dataset can encode another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import is_in, named, quoted
from tripcast.functions.ranking import encode_label
from tripcast.operators.skew import join_spread
from tripcast.operators.tables import melt
from tripcast.sources.tables import create_local_table

# Placeholder levels for all rare values, and for null when it is not rare.
RARE_LEVEL = "Z_RARE"
NULL_LEVEL = "NA"

DEFAULT_MIN_SHARE = 0.001
SMALLEST_MIN_SHARE = 0.0001

_LEVEL_SCHEMA = (
    "column_name string, level string, n bigint, position int, indicator string, "
    "safe_name string, raw_values array<string>"
)


def is_rare(n: Column, total: Column, min_share: float) -> Column:
    """Return whether ``n`` is strictly below ``min_share`` of ``total``, without rounding error."""
    threshold = Fraction(min_share).limit_denominator(100_000)
    return n * threshold.denominator < total * threshold.numerator


def count_levels(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return (column_name, level, n) for all ``columns`` in one pass, counting null as a level."""
    levels_df = melt(
        df, columns, "string", ("column_name", "level"), [weight] if weight else []
    )
    n = F.sum(named(weight)) if weight else F.count("*")
    return levels_df.groupBy("column_name", "level").agg(n.alias("n"))


def flag_rare_levels(
    counts_df: DataFrame, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """Add each level's ``share`` of its column total and an ``is_rare`` flag."""
    # Safe to broadcast: one row per column.
    totals_df = F.broadcast(
        counts_df.groupBy("column_name").agg(F.sum("n").alias("total"))
    )
    n, total = F.col("n"), F.col("total")
    output_columns = {"share": n / total, "is_rare": is_rare(n, total, min_share)}
    return (
        counts_df.join(totals_df, "column_name")
        .withColumns(output_columns)
        .drop("total")
    )


def sanitize_column_names(names: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Return unique column names using only a-z, 0-9 and _, with a numeric suffix on collision."""
    sanitized = [re.sub(r"[^A-Za-z0-9]", "_", name).lower() for name in names]
    used = {name.lower() for name in taken}
    reserved = used | set(sanitized)
    result = []
    for name in sanitized:
        if name in used:
            name = next(
                f"{name}_{i}" for i in count(2) if f"{name}_{i}" not in reserved
            )
        used.add(name)
        reserved.add(name)
        result.append(name)
    return result


@dataclass(frozen=True)
class Level:
    """A categorical level and its indicator. ``raw_values`` are the common values mapped to it."""

    column_name: str
    level: str
    n: int
    position: int
    indicator: str
    safe_name: str
    raw_values: tuple[str | None, ...]


@dataclass(frozen=True)
class Vocabulary:
    """The levels of a set of categorical columns, sorted by column and level in code point order.

    A column has at most 1 / ``min_share`` common values, so the vocabulary stays small regardless
    of the size and cardinality of the training data.
    """

    columns: tuple[str, ...] = ()
    levels: tuple[Level, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], min_share: float = DEFAULT_MIN_SHARE
    ) -> Vocabulary:
        """Count the values of ``columns`` and merge those below ``min_share`` of the rows."""
        if not columns:
            return cls()
        return cls.from_tallies(count_levels(df, columns), columns, min_share)

    @classmethod
    def from_tallies(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        min_share: float = DEFAULT_MIN_SHARE,
    ) -> Vocabulary:
        """Fit on ``count_levels`` output. Rare values are summed, never collected to the driver."""
        if min_share < SMALLEST_MIN_SHARE:
            raise ValueError(
                f"a min_share below {SMALLEST_MIN_SHARE} keeps too many levels"
            )
        common_value = F.when(~F.col("is_rare"), F.col("level"))
        grouped = flag_rare_levels(counts_df, min_share).groupBy(
            "column_name", "is_rare", common_value
        )
        level_counts: dict[tuple[str, str], int] = defaultdict(int)
        raw_values = defaultdict(list)
        for column, rare, value, n in grouped.sum("n").collect():
            level = RARE_LEVEL if rare else NULL_LEVEL if value is None else value
            level_counts[column, level] += n
            if not rare:
                raw_values[column, level].append(value)

        sorted_keys = sorted(level_counts)
        indicators = [f"{column}_{level}" for column, level in sorted_keys]
        positions = defaultdict(count)
        levels = []
        for key, indicator, safe_name in zip(
            sorted_keys, indicators, sanitize_column_names(indicators)
        ):
            position = next(positions[key[0]])
            values = tuple(sorted(raw_values[key], key=repr))
            levels.append(
                Level(*key, level_counts[key], position, indicator, safe_name, values)
            )
        return cls(tuple(sorted(columns)), tuple(levels))

    @classmethod
    def from_table(
        cls, levels_df: DataFrame, columns: Sequence[str] = ()
    ) -> Vocabulary:
        """Load ``to_table`` output. ``columns`` is needed only if the training data was empty."""
        rows = levels_df.select(*Level.__dataclass_fields__).collect()
        levels = [Level(*row[:-1], tuple(row.raw_values)) for row in rows]
        levels.sort(key=lambda level: (level.column_name, level.position))
        names = {*columns, *(level.column_name for level in levels)}
        return cls(tuple(sorted(names)), tuple(levels))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per level, for saving and inspection."""
        return create_local_table(
            spark, map(astuple, self.levels), _LEVEL_SCHEMA
        ).coalesce(1)

    @property
    def widths(self) -> tuple[int, ...]:
        """The number of levels in each column."""
        return tuple(len(self.levels_of(column)) for column in self.columns)

    def levels_of(self, column: str) -> list[Level]:
        """Return a column's levels, ordered by position."""
        return [level for level in self.levels if level.column_name == column]

    def is_common(self, column: str) -> Column:
        """Return whether a raw value was frequent enough during fitting to get its own level."""
        values = [
            value for level in self.levels_of(column) for value in level.raw_values
        ]
        return is_in(named(column).cast("string"), values)

    def merge_rare(self, df: DataFrame) -> DataFrame:
        """Replace raw values with their levels.

        A rare or unseen value maps to the rare level, or to null if its column has no rare level.
        """
        merged_columns = {}
        for column in self.columns:
            has_rare = any(
                level.level == RARE_LEVEL for level in self.levels_of(column)
            )
            common_level = F.ifnull(named(column).cast("string"), F.lit(NULL_LEVEL))
            fallback = RARE_LEVEL if has_rare else None
            merged_columns[column] = F.when(
                self.is_common(column), common_level
            ).otherwise(fallback)
        return df.withColumns(merged_columns)

    def position(self, column: str) -> Column:
        """Return the index of a merged level among its column's levels."""
        return encode_label(
            named(column), [level.level for level in self.levels_of(column)]
        )

    def indicator_list(self) -> Column:
        """Return the sorted names of the active indicators for a row of merged levels."""
        names = [
            F.concat(F.lit(f"{column}_"), named(column)) for column in self.columns
        ]
        return F.sort_array(F.array_compact(F.array(*names).cast("array<string>")))

    def one_hot(self, merged_df: DataFrame) -> DataFrame:
        """Replace columns of merged levels with one 0/1 indicator column per level."""
        passthrough_columns = [
            name for name in merged_df.columns if name not in self.columns
        ]
        names = sanitize_column_names(
            [level.safe_name for level in self.levels], taken=passthrough_columns
        )
        indicators = [
            f"int({quoted(level.column_name)} <=> {level.position}) AS {quoted(name)}"
            for level, name in zip(self.levels, names)
        ]
        indexed_df = merged_df.withColumns(
            {column: self.position(column) for column in self.columns}
        )
        return indexed_df.selectExpr(*map(quoted, passthrough_columns), *indicators)


def count_unseen(
    df: DataFrame, id_column: str, vocabulary: Vocabulary, train_counts_df: DataFrame
) -> DataFrame:
    """Add ``unseen``, the number of columns in each row whose value was not seen during fitting.

    Only out-of-vocabulary values are looked up in ``train_counts_df``, which can be of any size.
    """
    oov_exprs = [
        F.when(
            ~vocabulary.is_common(column),
            F.struct(
                F.lit(column).alias("column_name"),
                named(column).cast("string").alias("level"),
            ),
        )
        for column in vocabulary.columns
    ]
    oov_df = df.select(named(id_column), F.explode(F.array(*oov_exprs)).alias("value"))
    seen_df = train_counts_df.select(F.struct("column_name", "level").alias("value"))
    unseen_df = join_spread(
        oov_df.filter(F.isnotnull("value")), seen_df, "value", "left_anti"
    )
    unseen_counts_df = unseen_df.groupBy(named(id_column)).agg(
        F.count("*").cast("int").alias("unseen")
    )
    return df.join(unseen_counts_df, id_column, "left").fillna({"unseen": 0})
