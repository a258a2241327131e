"""Number the lines of incoming CSV files and parse them into typed rows.

Each line is validated independently, so a malformed line never affects adjacent lines.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast.functions.csv_fields import is_valid_record, split_record, parse_field
from tripcast.sources import schemas
from tripcast.sources.files import checkpoint

LINE_KEY = ["line_id", "file_name", "line_no"]
MAX_BROADCAST_SPLITS = 1_000_000


@dataclass(frozen=True)
class CsvFormat:
    """A CSV format, defined by a file name glob and an ordered schema.

    Files have ``field_count`` fields, unless ``longer_files`` overrides the count for their file
    name prefix. Schema fields beyond a file's count are null.
    """

    name: str
    file_pattern: str
    schema: StructType
    field_count: int
    longer_files: Mapping[str, int] = field(default_factory=dict)

    def accepts(self) -> Column:
        """Return a predicate for lines with valid quoting and their file's expected field count."""
        line = F.col("line")
        is_valid = is_valid_record(line, self.field_count)
        for prefix, count in self.longer_files.items():
            has_prefix = F.col("file_name").startswith(prefix)
            is_valid = F.when(has_prefix, is_valid_record(line, count)).otherwise(
                is_valid
            )
        return is_valid

    def names_in(self, file_name: str) -> list[str]:
        """Return the expected field names for a file."""
        counts = [
            n for prefix, n in self.longer_files.items() if file_name.startswith(prefix)
        ]
        return self.schema.names[: counts[-1] if counts else self.field_count]

    def field_places(self, file_name: str, header: str) -> list[int] | None:
        """Return each field's index in the header.

        Return ``None`` unless the header lists exactly the expected fields, once each.
        """
        expected = self.names_in(file_name)
        try:
            [actual] = csv.reader([header], strict=True)
        except csv.Error:
            return None
        return (
            list(map(actual.index, expected))
            if sorted(actual) == sorted(expected)
            else None
        )

    def accepted_rows(self, lines_df: DataFrame) -> DataFrame:
        """Parse valid lines into typed columns, preceded by line_id, file_name and line_no.

        The input may include a precomputed ``accepted`` flag and a ``places`` column holding the
        indices from ``field_places``.
        """
        position_cols = [name for name in lines_df.columns if name == "places"]
        valid_df = lines_df.filter(is_data_line() & self._verdict(lines_df))
        fields_df = valid_df.select(
            *LINE_KEY, *position_cols, split_record(F.col("line")).alias("fields")
        )
        typed_cols = []
        for index, column in enumerate(self.schema):
            raw_value = F.get(
                "fields", F.get("places", index) if position_cols else index
            )
            typed_cols.append(
                parse_field(raw_value, column.dataType).alias(column.name)
            )
        return fields_df.select(*LINE_KEY, *typed_cols)

    def rejected_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return the malformed lines with their raw text."""
        return lines_df.filter(is_data_line() & ~self._verdict(lines_df)).select(
            *LINE_KEY, "line"
        )

    def _verdict(self, lines_df: DataFrame) -> Column:
        return F.col("accepted") if "accepted" in lines_df.columns else self.accepts()


def build_user_format(profile_schema: StructType) -> CsvFormat:
    """Build the user CSV format: the profile columns, followed by the label in train files."""
    schema = StructType([*profile_schema, schemas.LABEL_FIELD])
    pattern = "{train,test}_users*.csv{,.gz,.bz2}"
    return CsvFormat(
        "user",
        pattern,
        schema,
        len(profile_schema),
        longer_files={"train": len(schema)},
    )


USER_CSV = build_user_format(schemas.TEST_USERS)
SESSION_CSV = CsvFormat(
    "session",
    "sessions*.csv{,.gz,.bz2}",
    schemas.SESSIONS,
    field_count=len(schemas.SESSIONS),
)


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Attach file split metadata to each line of a batch or streaming text source."""
    split = F.struct(
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    return text_df.select(split.alias("split"), F.col("value").alias("line"))


def number_lines(source_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Turn the output of ``with_origin`` into (line_id, file_name, line_no, line, ...).

    Ids run on from older files to newer ones. Large files stay split over many tasks: each split
    numbers its own lines and adds the lengths of the splits before it.
    """
    # The generated IDs are used twice, so checkpoint to keep them stable.
    lines_df = checkpoint(
        source_df.withColumn("place", F.monotonically_increasing_id())
    )
    # One row per file split: no more than Spark already lists to plan the scan.
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    file_window = Window.partitionBy("split.file_name").orderBy("split")
    batch_window = Window.orderBy("split")
    offsets_df = splits_df.select(
        "split",
        (F.sum("n").over(file_window) - F.expr("n + first")).alias("to_line_no"),
        (F.sum("n").over(batch_window) - F.expr("n + first")).alias("to_line_id"),
    )
    offsets_df = checkpoint(offsets_df)
    if offsets_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    return lines_df.join(offsets_df, "split").select(
        (F.expr("place + to_line_id") + first_id).alias("line_id"),
        "split.file_name",
        F.expr("int(place + to_line_no + 1)").alias("line_no"),
        *source_df.drop("split").columns,
    )
