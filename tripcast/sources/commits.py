"""Parquet tables with exactly-once commits for batch loads and streaming micro-batches.

Each batch is published as one directory named after the batch. Commits are idempotent by name,
so a job interrupted at any point can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast.functions.columns import named
from tripcast.sources import files

COMPACTION_INTERVAL = 16
NUM_BUCKETS = 2**16
MAX_BUCKET_RANGES = 64

# Disable dictionary encoding: reading any page would require reading the whole dictionary.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 2_000,
    "parquet.enable.dictionary": False,
}
_COMMIT_NO, _SLOT = "_commit_no", "_slot"


def build_bucket_filter(keys_df: DataFrame, key: Sequence[str]) -> Column:
    """Build a predicate that lets a keyed table scan skip pages with no keys from ``keys_df``.

    The keys' hash buckets (at most ``NUM_BUCKETS``) are merged into ranges across the smallest
    gaps, so the predicate allows false positives. It matches all rows if there is little to skip.
    """
    buckets = sorted(
        bucket for (bucket,) in keys_df.select(_hash_bucket(key)).distinct().collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    bounds = [0, *sorted(indices_by_gap[: MAX_BUCKET_RANGES - 1]), len(buckets)]
    ranges = [
        (buckets[start], buckets[end - 1]) for start, end in pairwise(bounds) if buckets
    ]
    if sum(high - low for low, high in ranges) > NUM_BUCKETS / 2:
        return F.lit(True)
    predicates = [f"({_SLOT} >= {low} AND {_SLOT} <= {high})" for low, high in ranges]
    return F.expr(" OR ".join(predicates) or "false")


def _hash_bucket(key: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*[named(name).cast("string") for name in key]), F.lit(NUM_BUCKETS)
    )


class AppendTable:
    """An append-only table that retains every committed row.

    Each commit is stored in ``commits/<number>-<name>``. To limit the directories readers open,
    every ``merge_every`` commits are compacted into ``merged/<first>-<last>``, as are every
    ``merge_every`` compacted directories. This tiered compaction rewrites a row only a few times.
    If ``key`` is set, each file is sorted by hash bucket so that small lookups read few pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_every: int = COMPACTION_INTERVAL,
        key: Sequence[str] = (),
    ):
        self.key = list(key)
        self.spark = spark
        self.path = path
        self.merge_every = merge_every
        self._schema: StructType | None = None

    def commit_names(self) -> list[str]:
        """Return the names of all commits, oldest first."""
        return [entry.partition("-")[2] for entry in self._entries("commits")]

    def commit(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` unless ``name`` is already committed; return whether it was written."""
        committed_names = self.commit_names()
        if name in committed_names:
            return False
        commit_no = len(committed_names) + 1
        self._write(
            f"commits/{commit_no:010d}-{name}",
            df.withColumn(_COMMIT_NO, F.lit(commit_no)),
        )
        span = 1
        while commit_no % (span * self.merge_every) == 0:
            span *= self.merge_every
        if span > 1:
            first_commit_no = commit_no - span + 1
            compacted_df = self._combine(self._folders(first_commit_no)).hint(
                "rebalance"
            )
            self._write(f"merged/{first_commit_no:010d}-{commit_no:010d}", compacted_df)
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._combine(self._folders()).drop(_COMMIT_NO, _SLOT)

    def read_near(self, bucket_filter: Column) -> DataFrame:
        """Return all committed rows that match a predicate from ``build_bucket_filter``."""
        return self._scan(self._folders()).filter(bucket_filter).drop(_COMMIT_NO, _SLOT)

    def read_commit(self, name: str) -> DataFrame:
        """Return the rows written by a single commit."""
        entry = self._entries("commits")[self.commit_names().index(name)]
        return self._scan([f"commits/{entry}"]).drop(_COMMIT_NO, _SLOT)

    def _folders(self, commit_no: int = 1) -> list[str]:
        """Return the fewest directories covering commits from ``commit_no`` on, oldest first."""
        commits = self._entries("commits")
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        longest_spans = {
            i: (f"commits/{entry}", i) for i, entry in enumerate(commits, start=1)
        }
        for entry in self._entries("merged"):
            first_commit_no, last_commit_no = map(int, entry.split("-"))
            longest_spans[first_commit_no] = f"merged/{entry}", last_commit_no
        folders = []
        while commit_no in longest_spans:
            folder, last_commit_no = longest_spans[commit_no]
            folders.append(folder)
            commit_no = last_commit_no + 1
        return folders

    def _combine(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _entries(self, folder: str) -> list[str]:
        return files.list_published_names(self.spark, f"{self.path}/{folder}")

    def _write(self, folder: str, df: DataFrame) -> None:
        options = {}
        if self.key:
            df = df.withColumn(_SLOT, _hash_bucket(self.key)).sortWithinPartitions(
                _SLOT
            )
            options = _SMALL_PAGE_OPTIONS
        with files.publish(self.spark, f"{self.path}/{folder}") as staging_path:
            df.write.options(**options).parquet(staging_path)
        self._schema = df.schema


class UpsertTable(AppendTable):
    """A table whose commits upsert rows by key.

    Keys must be unique within a commit. Each commit writes only its own rows (merge-on-read).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, merge_every, key)

    def lookup(
        self, keys_df: DataFrame, bucket_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, reusing ``bucket_filter`` if given."""
        folders = self._folders()
        bucket_filter = (
            build_bucket_filter(keys_df, self.key)
            if bucket_filter is None
            else bucket_filter
        )
        matched_df = (
            self._scan(folders)
            .filter(bucket_filter)
            .join(keys_df.select(self.key), self.key, "left_semi")
        )
        return (self._latest(matched_df) if len(folders) > 1 else matched_df).drop(
            _COMMIT_NO, _SLOT
        )

    def _combine(self, folders: Sequence[str]) -> DataFrame:
        """Merge by key without sorting the oldest directory, which is usually most of the table."""
        base_df = self._scan(folders[:1])
        if len(folders) == 1:
            return base_df
        updates_df = self._scan(folders[1:])
        join_condition = [
            base_df[name].eqNullSafe(updates_df[name]) for name in self.key
        ]
        return base_df.join(updates_df, join_condition, "left_anti").unionByName(
            self._latest(updates_df)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(F.desc(_COMMIT_NO))
        ranked_df = df.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age")
