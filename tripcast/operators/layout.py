"""The feature ordering shared by training and scoring."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.operators.encoding import Vocabulary
from tripcast.sources import files


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns followed by one indicator per vocabulary level.

    Its expressions expect categorical columns already processed by ``Vocabulary.merge_rare``.
    """

    numeric: tuple[str, ...]
    vocabulary: Vocabulary

    @property
    def names(self) -> list[str]:
        """All feature names, in vector order."""
        return [*self.numeric, *(level.indicator for level in self.vocabulary.levels)]

    def value(self, index: int) -> Column:
        """Return the feature at ``index`` as a double."""
        if index < len(self.numeric):
            return named(self.numeric[index]).cast("double")
        level = self.vocabulary.levels[index - len(self.numeric)]
        return named(level.column_name).eqNullSafe(level.level).cast("double")

    def vector(self) -> Column:
        """Return the feature vector as an array of doubles, with nulls for missing values."""
        parts = [F.array(*[self.value(index) for index in range(len(self.numeric))])]
        zero, one = F.lit(0.0), F.lit(1.0)
        for column, width in zip(self.vocabulary.columns, self.vocabulary.widths):
            position = self.vocabulary.position(column) + 1
            one_hot = F.array_insert(F.array_repeat(zero, width - 1), position, one)
            parts.append(F.coalesce(one_hot, F.array_repeat(zero, width)))
        return F.concat(*parts).cast("array<double>")

    def without(self, columns: Iterable[str]) -> FeatureLayout:
        """Return a copy of the layout excluding the given numeric or categorical columns."""
        dropped = set(columns)
        vocabulary = Vocabulary(
            tuple(name for name in self.vocabulary.columns if name not in dropped),
            tuple(
                level
                for level in self.vocabulary.levels
                if level.column_name not in dropped
            ),
        )
        return FeatureLayout(
            tuple(name for name in self.numeric if name not in dropped), vocabulary
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``features.json`` and the ``vocabulary`` table into ``folder``."""
        self.vocabulary.to_table(spark).write.parquet(f"{path}/vocabulary")
        metadata = {
            "numeric": self.numeric,
            "categories": self.vocabulary.columns,
            "ordered": self.names,
        }
        files.write_json(spark, f"{path}/features.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureLayout:
        """Load a layout written by ``save``."""
        metadata = files.read_json(spark, f"{path}/features.json")
        levels_df = spark.read.parquet(f"{path}/vocabulary")
        vocabulary = Vocabulary.from_table(levels_df, metadata["categories"])
        return cls(tuple(metadata["numeric"]), vocabulary)
