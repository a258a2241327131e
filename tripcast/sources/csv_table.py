"""Exactly-once ingestion of CSV files into a typed table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.sources import files
from tripcast.sources.commits import AppendTable
from tripcast.sources.csv_lines import CsvFormat, number_lines, with_file_metadata
from tripcast.sources.digests import digest, sum_row_hashes
from tripcast.sources.tables import create_local_table

LOADED = "loaded"
REPEATED = "repeated"
REFUSED = "refused"


class FileMetadata(NamedTuple):
    """A file's name, content checksum, line count and header.

    If ``header`` is ``None``, fields are matched by position.
    """

    name: str
    content: str
    lines: int
    header: str | None


@dataclass(frozen=True)
class CsvBatch:
    """A batch of CSV files. ``files`` holds one metadata entry per file, collected in one pass."""

    source: DataFrame
    files: tuple[FileMetadata, ...]

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str, pattern: str) -> CsvBatch:
        """Create a batch from the files in ``folder`` whose names match the glob ``pattern``."""
        return cls.of_text(
            with_file_metadata(spark.read.text(folder, pathGlobFilter=pattern))
        )

    @classmethod
    def of_text(cls, source_df: DataFrame) -> CsvBatch:
        """Create a batch from the output of ``with_file_metadata``, matching fields by header."""
        indexed_df = source_df.withColumn("place", F.monotonically_increasing_id())
        header = F.min_by("line", F.struct("split.start", "place"))
        return cls(
            source_df, _collect_file_metadata(indexed_df, "split.file_name", header)
        )

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> CsvBatch:
        """Create a batch from numbered lines whose fields are in schema order."""
        return cls(lines_df, _collect_file_metadata(lines_df, "file_name", F.lit(None)))

    def judged_lines(
        self,
        csv_format: CsvFormat,
        selected_files: Sequence[FileMetadata],
        first_id: int,
    ) -> DataFrame:
        """Return the selected files' numbered lines, checkpointed with an ``accepted`` flag."""
        is_text_source = "split" in self.source.columns
        lines_df = (
            self.source.select("*", "split.file_name")
            if is_text_source
            else self.source
        )
        if len(selected_files) < len(self.files):
            lines_df = lines_df.filter(
                F.col("file_name").isin([file.name for file in selected_files])
            )
        validated_df = lines_df.withColumn("accepted", csv_format.accepts())
        if not is_text_source:
            return files.checkpoint(validated_df)
        positions = [
            (file.name, csv_format.field_places(file.name, file.header))
            for file in selected_files
        ]
        positions_df = create_local_table(
            lines_df.sparkSession, positions, "file_name string, places array<int>"
        )
        numbered_df = number_lines(validated_df.drop("file_name"), first_id).join(
            positions_df, "file_name"
        )
        return numbered_df.withColumn(
            "accepted", F.col("accepted") & F.isnotnull("places")
        )


class CsvTable:
    """A table that stores parsed records in ``rows`` and malformed lines in ``quarantine``.

    ``manifest/`` holds one manifest per load, recording the status of each file.
    """

    def __init__(self, spark: SparkSession, path: str, csv_format: CsvFormat):
        self.spark = spark
        self.format = csv_format
        self.rows = AppendTable(spark, f"{path}/rows")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")
        self._manifest = f"{path}/manifest"

    def load(
        self, batch: CsvBatch, label: str | None = None, strict: bool = True
    ) -> None:
        """Load each file in full, skipping files already loaded with the same name and content.

        If ``label`` is set, it is written to the ``delivery`` column and deduplication is scoped
        to that label. In ``strict`` mode, an invalid header raises before anything is loaded;
        otherwise the file is skipped and recorded as refused.
        """
        manifests = self._notes()
        loaded_files = {
            (entry["name"], entry["content"])
            for manifest in manifests
            for entry in manifest["files"]
            if manifest["label"] == label and entry["status"] == LOADED
        }
        statuses = {}
        for file in batch.files:
            statuses[file] = (
                REPEATED if (file.name, file.content) in loaded_files else LOADED
            )
            if reason := self._refusal(file):
                if strict:
                    raise ValueError(f"{file.name} is refused: {reason}")
                statuses[file] = REFUSED
        new_files = [file for file in batch.files if statuses[file] == LOADED]
        name = f"load-{len(manifests) + 1}-{digest([label, new_files])}"
        if set(self.rows.commit_names()) - {
            name,
            *(manifest["name"] for manifest in manifests),
        }:
            raise ValueError(
                "an earlier load was stopped; repeat it before loading other files"
            )
        if new_files or not manifests:
            self.append(
                name,
                batch.judged_lines(
                    self.format, new_files, _get_next_line_id(manifests)
                ),
                label,
            )
        self._note(name, label, statuses, _get_next_line_id(manifests))

    def load_batch(self, name: str, batch: CsvBatch) -> DataFrame:
        """Idempotently load a micro-batch, which may be replayed, and return its lines.

        A stream cannot wait for an invalid header to be fixed, so the entire file is quarantined.
        """
        manifests = self._notes(last=2)
        prior_manifests = [
            manifest for manifest in manifests if manifest["name"] != name
        ]
        lines_df = batch.judged_lines(
            self.format, batch.files, _get_next_line_id(prior_manifests)
        )
        self.append(name, lines_df)
        if prior_manifests == manifests:
            self._note(
                name,
                None,
                dict.fromkeys(batch.files, LOADED),
                _get_next_line_id(prior_manifests),
            )
        return lines_df

    def append(self, name: str, lines_df: DataFrame, label: str | None = None) -> None:
        """Append a batch of lines known to be new, unless ``name`` is already committed."""
        label_cols = {} if label is None else {"delivery": F.lit(label)}
        self.rows.commit(
            name, self.format.accepted_rows(lines_df).withColumns(label_cols)
        )
        self.quarantine.commit(
            name, self.format.rejected_lines(lines_df).withColumns(label_cols)
        )

    def verdicts(self) -> DataFrame:
        """Return line_id, ``accepted`` and the fields (null if rejected) of every loaded line."""
        accepted_df = self.rows.read().select(
            "line_id",
            F.lit(True).alias("accepted"),
            *map(named, self.format.schema.names),
        )
        rejected_df = self.quarantine.read().select(
            "line_id", F.lit(False).alias("accepted")
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)

    def history(self) -> DataFrame:
        """Return one row per load and file, with its status and any refusal reason."""
        rows = [
            (
                load_no,
                manifest["label"],
                entry["name"],
                entry["status"],
                entry["reason"],
            )
            for load_no, manifest in enumerate(self._notes(), start=1)
            for entry in manifest["files"]
        ]
        schema = "load_no int, delivery string, file_name string, status string, reason string"
        return create_local_table(self.spark, rows, schema)

    def _refusal(self, file: FileMetadata) -> str | None:
        if file.header is None or self.format.field_places(file.name, file.header):
            return None
        return (
            f"its first line must name each of {self.format.names_in(file.name)} once"
        )

    def _notes(self, last: int = 0) -> list[dict]:
        names = files.list_published_names(self.spark, self._manifest)[-last:]
        return [
            files.read_json(self.spark, f"{self._manifest}/{name}") for name in names
        ]

    def _note(
        self,
        name: str,
        label: str | None,
        statuses: dict[FileMetadata, str],
        first_id: int,
    ) -> None:
        entries = [
            {
                "name": f.name,
                "content": f.content,
                "status": status,
                "reason": self._refusal(f),
            }
            for f, status in statuses.items()
        ]
        next_id = first_id + sum(
            file.lines for file in statuses if statuses[file] == LOADED
        )
        manifest = {
            "name": name,
            "label": label,
            "next_line_id": next_id,
            "files": entries,
        }
        load_no = len(files.list_published_names(self.spark, self._manifest)) + 1
        files.publish_json(
            self.spark, f"{self._manifest}/{load_no:010d}.json", manifest
        )


def _collect_file_metadata(
    lines_df: DataFrame, name: str, header: Column
) -> tuple[FileMetadata, ...]:
    metadata_df = lines_df.groupBy(name).agg(
        sum_row_hashes(["line"]).cast("string"), F.count("*"), header
    )
    return tuple(sorted(FileMetadata(*row) for row in metadata_df.collect()))


def _get_next_line_id(manifests: Sequence[dict]) -> int:
    return manifests[-1]["next_line_id"] if manifests else 1
