"""Match keys to all their prefixes with a sort-merge range join, using only built-in functions.

Keys that share a prefix form an interval in byte order, and any two such intervals are either
nested or disjoint. A sweep in key order pushes each prefix at the start of its interval and pops
it at the end, so the stack always holds exactly the prefixes of the current key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripcast.llm.ranges import KeyRanges
from tripcast.sources.files import checkpoint

# Neither byte occurs in UTF-8, so these sentinels sort after any valid suffix.
_END_OF_KEY = b"\xfe"
_END_OF_INTERVAL = b"\xff"


def join_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add a ``matches`` array with the values of all prefixes of ``key``, shortest prefix first.

    ``df`` should be narrow and deduplicated. ``prefixes`` must have a unique ``prefix`` column and
    a ``value`` column. Both inputs can be large. Each task sweeps one key range, and keys are
    salted with a row hash so that a hot key can span multiple ranges.
    """
    salt = F.hex(F.xxhash64("*")).cast("binary")
    position = F.concat(key.cast("binary"), F.lit(_END_OF_KEY), salt)
    points = checkpoint(
        df.select(position.alias("position"), F.struct("*").alias("row"))
    )
    ranges = KeyRanges.of(points, F.col("position"))
    points = points.withColumn("range", ranges.number(F.col("position")))
    merged = points.unionByName(
        _build_stack_events(prefixes, ranges), allowMissingColumns=True
    )
    stack = F.last("stack", ignorenulls=True).over(_cumulative_window())
    forward_filled = merged.repartitionById(len(ranges), "range").select(
        "row", stack.alias("stack")
    )
    matches = F.coalesce("stack", F.array()).alias("matches")
    return forward_filled.filter("row IS NOT NULL").select("row.*", matches)


def _build_stack_events(prefixes: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Return (range, position, stack) rows with the stack state after each push and pop.

    Intervals are replicated to every range they overlap, so each range starts with the correct
    stack.
    """
    start = F.col("prefix").cast("binary")
    end = F.concat(start, F.lit(_END_OF_INTERVAL))
    range_id = F.explode(F.sequence(ranges.number(start), ranges.number(end)))
    push_and_pop = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
        "position", "step"
    )
    events = prefixes.withColumn("range", range_id).select(
        "range", "value", push_and_pop
    )
    events = checkpoint(
        events.withColumn("depth", F.sum("step").over(_cumulative_window()))
    )
    max_depth = events.agg(F.max("depth")).first()[0] or 1
    slots = [
        F.last(F.expr(f"if(step = 1 AND depth = {depth}, value, NULL)"), True).over(
            _cumulative_window()
        )
        for depth in range(1, max_depth + 1)
    ]
    stack = F.slice(F.array(*slots), 1, F.col("depth").cast("int"))
    return events.select("range", "position", stack.alias("stack"))


def _cumulative_window() -> WindowSpec:
    window = Window.partitionBy("range").orderBy("position")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
