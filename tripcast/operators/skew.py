"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import named, unique_column_name
from tripcast.sources.files import checkpoint

HOT_KEY_ROWS_SETTING = "spark.tripcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
BROADCAST_BYTES_SETTING = "spark.tripcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 32
_SLOTS_PER_HASH = 256


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(df: DataFrame) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed DataFrame with size statistics used to choose a join strategy."""

    table: DataFrame
    row_count: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Checkpoint ``df`` and mark it small if it fits in ``spark.tripcast.broadcastBytes``."""
        checkpointed_df = checkpoint(df)
        row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        row_count, total_bytes = checkpointed_df.agg(
            F.count("*"), F.sum(row_bytes)
        ).first()
        threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return cls(checkpointed_df, row_count, (total_bytes or 0) <= int(threshold))

    def __bool__(self) -> bool:
        return self.row_count > 0

    @property
    def side(self) -> DataFrame:
        """The table as the right side of a join, with a broadcast hint if it is small."""
        return F.broadcast(self.table) if self.is_small else self.table

    def join_to(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        """Join ``rows`` to this table, broadcasting it if small and salting hot keys otherwise."""
        if self.is_small:
            return rows.join(self.side, key, how)
        return join_spread(rows, self.table, key, how)


@dataclass(frozen=True)
class HotKeys:
    """All hot keys of a column, stored as a table of 64-bit hashes.

    The hashes only affect how rows are partitioned, never the results. A false positive from a
    hash collision just causes unnecessary skew handling.
    """

    hashes: LookupTable | None = None

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect hot keys with a single count that reads only the key column."""
        counts = rows.groupBy(F.xxhash64(named(key)).alias("hash")).count()
        return cls(
            LookupTable.of(
                counts.filter(F.col("count") > hot_key_rows(rows)).select("hash")
            )
        )

    @classmethod
    def from_counts(cls, key_counts: DataFrame, key: str, count_column: str) -> HotKeys:
        """Detect hot keys from precomputed row counts, given as one row per key."""
        hot_df = key_counts.filter(named(count_column) > hot_key_rows(key_counts))
        if not hot_df.count():
            return cls()
        return cls(
            LookupTable.of(
                hot_df.select(F.xxhash64(named(key)).alias("hash")).distinct()
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def mark(self, rows: DataFrame, key: Column, flag_column: str) -> DataFrame:
        """Add a non-null boolean ``flag_column`` indicating whether each row's ``key`` is hot."""
        if not self:
            return rows.withColumn(flag_column, F.lit(False))
        hashes = self.hashes.side
        join_key = F.xxhash64(key)
        if not self.hashes.is_small:
            # Salt the hashes so that this shuffle join is not itself skewed by the hot keys.
            all_salts = F.explode(F.sequence(F.lit(0), F.lit(_SLOTS_PER_HASH - 1)))
            hashes = hashes.select("hash", all_salts.alias("place")).select(
                F.struct("*")
            )
            row_salt = F.spark_partition_id() % _SLOTS_PER_HASH
            join_key = F.struct(join_key.alias("hash"), row_salt.alias("place"))
        join_column = unique_column_name(f"{flag_column}_hash", rows)
        hot_df = hashes.toDF(join_column).withColumn(flag_column, F.lit(True))
        joined_df = (
            rows.withColumn(join_column, join_key)
            .join(hot_df, join_column, "left")
            .drop(join_column)
        )
        return joined_df.withColumn(flag_column, named(flag_column).isNotNull())


def join_spread(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, hot: HotKeys | None = None
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key when neither can be broadcast.

    Hot key rows are salted with their source partition id to preserve parallelism, and only the
    lookup rows for hot keys are replicated across salts. ``how`` must be inner, left, left_semi or
    left_anti. Pass ``hot`` if the hot keys can be derived more cheaply than by scanning ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot = HotKeys.find(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    num_salts = get_shuffle_partitions(rows)
    salt_column = unique_column_name("_salt", rows, lookup)
    row_salt = F.when(named(salt_column), F.spark_partition_id() % num_salts).otherwise(
        0
    )
    salted_df = hot.mark(rows, named(key), salt_column).withColumn(
        salt_column, row_salt
    )
    # Cast to the key type of ``rows``: equal numbers only hash equally if their types match.
    cast_key = named(key).try_cast(rows.schema[key].dataType.simpleString())
    all_salts = F.sequence(
        F.lit(0), F.when(named(salt_column), num_salts - 1).otherwise(0)
    )
    replicated_df = hot.mark(lookup, cast_key, salt_column).withColumn(
        salt_column, F.explode(all_salts)
    )
    return salted_df.join(replicated_df, [key, salt_column], how).drop(salt_column)
