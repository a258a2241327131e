"""Build training examples from conversations by prefix-target expansion.

Each assistant turn becomes one example: the preceding turns are the context, and the loss covers
only its own text. Expansion uses only built-in functions and shuffles the text once, before it is
exploded. No row or task holds more than ``turns_per_part`` turns, so examples from longer
conversations are split into multiple parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.batches import map_rows
from tripcast.llm.rows import text_or_empty
from tripcast.operators.skew import LookupTable
from tripcast.sources.files import checkpoint

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``start``, role, ``separator``, text and ``end``.

    The three delimiters and the ``reserved`` strings are control strings. Inside a role or text,
    each is escaped by inserting a backslash after its first character, even if backslashes are
    already there. Escaping is reversible and leaves all other text unchanged.
    """

    start: str = "<s>"
    separator: str = "<|says|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        special = {control[:1] for control in self.controls} | {"\\"}
        for i, control in enumerate(self.controls):
            others = self.controls[:i] + self.controls[i + 1 :]
            is_valid = (
                len(control) > 1
                and control[0] != "\\"
                and not special & set(control[1:])
            )
            if not is_valid or control.startswith(others):
                raise ValueError(
                    f"{control!r} could be confused with other control strings"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in a text."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return F.regexp_replace(text, f"({self._openings()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, rf"({self._openings()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted turns into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            fields = F.split(
                F.substr(turn, F.lit(len(self.start) + 1)), re.escape(self.separator)
            )
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.transform(turns, parse_turn)

    def _openings(self) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
        )


def expand_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 64
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one training example per assistant turn.

    Returns ``conv_id``, ``example`` (0-based), ``part`` (0-based), ``text``, ``loss_start``,
    ``loss_end`` and ``is_last``. An example's text is its parts concatenated in order. The loss
    covers code points from ``loss_start`` (0-based) to ``loss_end`` (exclusive); both are null in
    context-only parts. Trailing turns with no reply produce one extra example without a loss span,
    so the example marked ``is_last`` always contains the full conversation.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and all rows with a null ``conv_id``
    form a single conversation.
    """
    parts = _add_part_offsets(_render_parts(turns, template, turns_per_part))
    example_index = F.explode(F.sequence("replies_before", "last_example")).alias(
        "example"
    )
    reply = F.get("replies", (F.col("example") - F.col("replies_before")).cast("int"))
    truncated_text = F.left("text", reply["end"] + len(template.end))
    return parts.select("*", example_index).select(
        "conv_id",
        "example",
        "part",
        F.coalesce(truncated_text, "text").alias("text"),
        reply["start"].alias("loss_start"),
        reply["end"].alias("loss_end"),
        (F.col("example") == F.col("last_example")).alias("is_last"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that no text was lost or added.

    ``n_turns`` and ``turns_sha256`` (of role, newline, text, newline per turn) come from the last
    example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss spans in
    order, and ``formatted_chars`` covers all examples. Checksums are computed incrementally.
    """
    target = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parts = examples.select(
        "conv_id",
        "example",
        "part",
        F.length("text").alias("chars"),
        template.unescape(target).alias("loss"),
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
    )

    def compute_checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, n_chars, loss_text, turns in conv_rows:
                formatted_chars += n_chars
                loss_chars += len(loss_text or "")
                loss_hash.update((loss_text or "").encode())
                for turn in turns or ():
                    n_turns += 1
                    turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            audit_fields = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
            yield conv_id, n_turns, *audit_fields, formatted_chars

    schema = (
        f"conv_id {examples.schema['conv_id'].dataType.simpleString()}, n_turns long, "
        "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example", "part"
    )
    return map_rows(sorted_parts, compute_checksums, schema)


def _render_parts(turns: DataFrame, template: ChatTemplate, size: int) -> DataFrame:
    """Concatenate up to ``size`` rendered turns per part and record the reply spans.

    Turns are partitioned into ranges of ``size`` turn numbers. A range that exceeds ``size`` rows
    because of duplicate turn numbers is split further. ``place`` is the sort key of the parts.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / size), F.lit(2**63 - 1)).alias("stretch"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "text"
    )
    role = template.escape(F.col("role"))
    body = template.escape(F.col("text"))
    header = F.concat(F.lit(template.start), role, F.lit(template.separator))
    columns = {"number": F.row_number().over(turn_window), "head": header, "body": body}
    rendered = rows.withColumns(columns).withColumn(
        "cut", F.floor((F.col("number") - 1) / size)
    )

    turn_text = F.concat("head", "body", F.lit(template.end))
    running_window = Window.partitionBy("conv_id", "stretch", "cut").orderBy("number")
    end_offset = (
        F.sum(F.length(turn_text)).over(running_window) - len(template.end)
    ).cast("int")
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    is_reply = F.col("role") == ASSISTANT
    texts = F.sort_array(F.collect_list(F.struct("number", turn_text.alias("whole"))))[
        "whole"
    ]
    parts = (
        rendered.withColumn("end", end_offset)
        .groupBy("conv_id", "stretch", "cut")
        .agg(
            F.array_join(texts, "").alias("text"),
            F.sort_array(F.collect_list(F.when(is_reply, span))).alias("replies"),
            F.max_by(~is_reply, "number").alias("ends_open"),
        )
    )
    part_key = F.struct("conv_id", "stretch", "cut").alias("place")
    return checkpoint(parts.select(part_key, "text", "replies", "ends_open"))


def _add_part_offsets(parts: DataFrame) -> DataFrame:
    """Add part and example offsets, windowing over counts only so the text stays distributed."""
    counts = parts.select("place", F.size("replies").alias("count"), "ends_open")
    running_window = Window.partitionBy("place.conv_id").orderBy("place")
    full_frame = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_examples = F.sum("count").over(full_frame) + F.last("ends_open").over(
        full_frame
    ).cast("int")
    offsets = counts.select(
        "place",
        (F.row_number().over(running_window) - 1).alias("part"),
        (F.sum("count").over(running_window) - F.col("count")).alias("replies_before"),
        (n_examples - 1).alias("last_example"),
        F.count("*").over(full_frame).alias("parts"),
    )
    joined = parts.join(
        LookupTable.of(offsets.filter("parts > 1")).side, "place", "left"
    )
    fallback = F.size("replies") + F.col("ends_open").cast("int") - 1
    return joined.fillna(0, ["part", "replies_before"]).withColumns(
        {
            "conv_id": F.col("place.conv_id"),
            "last_example": F.coalesce("last_example", fallback),
        }
    )
