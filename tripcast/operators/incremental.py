"""A persisted table of measures, updated incrementally from event log batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.operators.measures import (
    Latest,
    Maximum,
    Measure,
    Minimum,
    Range,
    RowCount,
    Share,
    TableMeasure,
)
from tripcast.operators.skew import HotKeys, LookupTable
from tripcast.operators.tables import filter_events_by_entities
from tripcast.session import run_concurrently
from tripcast.sources.commits import AppendTable, UpsertTable, build_bucket_filter
from tripcast.sources.digests import compute_table_digest
from tripcast.sources.files import (
    checkpoint,
    record_or_verify_lineage,
    materialize_table,
)

_ROW_COUNT_COLUMN = "_rows"


class MeasureStore:
    """Incremental per-key measures that always match ``summarize`` over all ingested batches.

    Counts, shares and min/max values are merged into the stored row. Exact medians and distinct
    counts are computed from value counts stored per column. Each batch reads only the stored rows
    and value counts for its own keys, skipping other pages. No single row or task has to hold all
    of a key's values.

    If ``members`` (a DataFrame with the key column) is provided, other keys are ignored. An
    existing store can only be reopened with the measures and members it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        measures: Sequence[Measure],
        members: DataFrame | None = None,
    ):
        self.key = key
        self.measures = list(measures)
        self._summaries = UpsertTable(spark, f"{path}/measures", [key])
        self._from_values = [m for m in measures if isinstance(m, TableMeasure)]
        self._tallies = {
            column: AppendTable(spark, f"{path}/values/{index}", key=[key])
            for index, column in enumerate(
                dict.fromkeys(m.column for m in self._from_values)
            )
        }
        mergeable = [
            RowCount(_ROW_COUNT_COLUMN),
            *(m for m in measures if m not in self._from_values),
        ]
        mergeable += [
            bound
            for m in measures
            if isinstance(m, Range)
            for bound in _build_min_max_measures(m)
        ]
        self._merged = [
            _merge_measure(measure).alias(measure.name) for measure in mergeable
        ]
        self._aggregates = [
            measure.aggregate().alias(measure.name) for measure in mergeable
        ]
        definition = {
            "key": key,
            "measures": list(map(repr, measures)),
            "members": None,
        }
        self._members = None
        if members is not None:
            self._members = LookupTable.of(
                members.select(named(key)).dropna().distinct()
            )
            definition["members"] = compute_table_digest(self._members.table)
        record_or_verify_lineage(spark, f"{path}/definition.json", definition)

    def batch_names(self) -> list[str]:
        """Return the names of the ingested batches, oldest first."""
        return self._summaries.commit_names()

    def absorb(self, name: str, log: DataFrame, enrol: bool = False) -> bool:
        """Ingest a batch idempotently, returning False if ``name`` was already committed.

        On the first batch, ``enrol`` adds a row of null measures for each member with no events.
        """
        committed_batches = self.batch_names()
        if name in committed_batches:
            return False
        key = named(self.key)
        log = log.filter(key.isNotNull())
        summary, _ = run_concurrently(
            log.sparkSession,
            lambda: checkpoint(
                self._of_members(log.groupBy(key).agg(*self._aggregates))
            ),
            partial(self._commit_tallies, name, log),
        )
        batch_keys, bucket_filter = None, F.lit(True)
        if committed_batches:
            batch_keys = LookupTable.of(summary.select(key))
            bucket_filter = build_bucket_filter(batch_keys.table, [self.key])
            stored_df = self._summaries.lookup(batch_keys.side, bucket_filter).filter(
                F.isnotnull(_ROW_COUNT_COLUMN)
            )
            combined_df = summary.unionByName(stored_df, allowMissingColumns=True)
            summary = checkpoint(combined_df.groupBy(key).agg(*self._merged))
        hot_keys = HotKeys.from_counts(summary, self.key, _ROW_COUNT_COLUMN)
        for measure in self._from_values:
            value_counts = self._tallies[measure.column].read_near(bucket_filter)
            if committed_batches:
                value_counts = self._of_touched(value_counts, batch_keys, hot_keys)
            measure_df = measure.table(
                value_counts, self.key, named(_ROW_COUNT_COLUMN), hot_keys
            )
            summary = summary.join(measure_df, self.key, "left")
        if enrol and not committed_batches:
            summary = self._members.table.join(summary, self.key, "left")
        return self._summaries.commit(name, summary)

    def touched_by(self, name: str) -> DataFrame:
        """Return the keys upserted by the given batch."""
        return self._summaries.read_commit(name).select(named(self.key))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current measures for ``keys``, or for all keys if omitted."""
        df = self._summaries.read() if keys is None else self._summaries.lookup(keys)
        return df.select(
            named(self.key), *[named(measure.name) for measure in self.measures]
        )

    def _commit_tallies(self, name: str, log: DataFrame) -> None:
        for column, table in self._tallies.items():
            value_counts = log.groupBy(named(self.key), named(column)).agg(
                F.count("*").alias(_ROW_COUNT_COLUMN)
            )
            table.commit(name, self._of_members(value_counts))

    def _of_touched(
        self, value_counts: DataFrame, batch_keys: LookupTable, hot_keys: HotKeys
    ) -> DataFrame:
        """Filter value counts to ``batch_keys`` in one scan; a small key set avoids a shuffle."""
        keys_to_salt = HotKeys() if batch_keys.is_small else hot_keys
        filtered_df = filter_events_by_entities(
            value_counts, self.key, batch_keys.side, self.key, keys_to_salt
        )
        # Hot and non-hot keys are aggregated separately; materialize to avoid rescanning the store.
        return materialize_table(filtered_df) if hot_keys else filtered_df

    def _of_members(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._members is None
            else self._members.join_to(df, self.key, "left_semi")
        )


def _build_min_max_measures(measure: Range) -> list[Measure]:
    return [
        Minimum(f"_{measure.name}_low", measure.column),
        Maximum(f"_{measure.name}_high", measure.column),
    ]


def _merge_measure(measure: Measure) -> Column:
    """Return an expression that merges the partial aggregates of ``measure``."""
    value = named(measure.name)
    match measure:
        case RowCount():
            return F.sum(value)
        case Minimum():
            return F.min(value)
        case Maximum() | Latest():
            return F.max(value)
        case Range():
            low, high = map(_merge_measure, _build_min_max_measures(measure))
            return high - low
        case Share():
            # Rounding recovers the exact match count from a share. Null shares propagate.
            share = F.try_divide(
                F.sum(F.rint(value * named(_ROW_COUNT_COLUMN))),
                F.sum(_ROW_COUNT_COLUMN),
            )
            return F.when(F.every(F.isnotnull(value)), share)
    raise ValueError(f"{measure.name} cannot be updated batch by batch")
