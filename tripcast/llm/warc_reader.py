"""Read WARC files in parallel splits, ignoring records embedded in payloads.

A task that starts mid-file cannot tell whether a record header is real or part of an archived
page. Tasks therefore emit only candidates, each with the offset at which its successor would
start. The real records are those on the chain of successors from the start of the file. Pointer
jumping finds them: first within each split, then across splits in a logarithmic number of joins.
Payloads are read afterwards and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import storage
from tripcast.llm.batches import map_rows
from tripcast.llm.warc_records import GZIP_MAGIC, PLAIN_MAGIC, parse_record
from tripcast.operators.skew import join_spread, get_shuffle_partitions
from tripcast.sources.files import checkpoint, materialize_table

SPLIT_BYTES = 4 * 2**20

_CANDIDATE_SCHEMA = "file string, size long, offset long, successor long, exit long"
_RECORD_SCHEMA = "file string, offset long, fields map<string, string>, payload binary"


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into one (file, offset, fields, payload) row per record.

    Field names are lowercased. A corrupt or truncated record raises an error, unless
    ``allow_damage`` is set, in which case the records before it in that file are returned. Empty
    files produce no rows.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files_df = reader.load(path).select("path", "length").toDF("file", "size")
    max_file_size = files_df.agg(F.max("size")).first()[0] or 1
    candidates_df = checkpoint(find_candidate_records(files_df, split_bytes))
    entries_df = _find_split_entry_offsets(
        files_df, candidates_df, math.ceil(max_file_size / split_bytes)
    )

    def read_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_size, offset in rows:
            end = min(file_size, (offset // split_bytes + 1) * split_bytes)
            with storage.open_file(file) as stream:
                while offset < end and (
                    record := parse_record(stream, offset, file_size, True)
                ):
                    yield file, offset, record.fields, record.payload
                    offset = record.end
            if offset < end and not allow_damage:
                raise ValueError(f"{file} has no whole record at byte {offset}")

    return map_rows(
        entries_df.repartition(get_shuffle_partitions(entries_df)),
        read_splits,
        _RECORD_SCHEMA,
    )


def find_candidate_records(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Scan each (file, size) in ``files_df`` for offsets that parse as a well-formed record.

    ``successor`` is the offset just after the candidate. ``exit`` is the offset at which its chain
    leaves the split, or null if the chain breaks within the split.
    """

    def scan_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_size, start in rows:
            end = min(file_size, start + split_bytes)
            offsets, successors = _scan(file, file_size, start, end)
            for candidate in zip(
                offsets.tolist(),
                successors.tolist(),
                _find_exit_offsets(offsets, successors),
            ):
                yield file, file_size, *candidate[:2], (
                    candidate[2] if candidate[2] >= end else None
                )

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits_df = files_df.filter("size > 0").select("file", "size", split_starts)
    return map_rows(
        splits_df.repartition(get_shuffle_partitions(splits_df)),
        scan_splits,
        _CANDIDATE_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, summary: Column) -> DataFrame:
    """Return each record's ``type``, ``summary`` and ``source``, resolving revisit references.

    ``summary`` is an expression that reduces a ``read_warc`` row to a small value. ``source`` is
    the record's own summary or, for a revisit, the summary of the referenced record. It is null
    if the referenced record is missing from the input.
    """
    fields = F.col("fields")
    referenced_id = F.when(fields["warc-type"] == "revisit", fields["warc-refers-to"])
    columns = (
        fields["warc-type"],
        referenced_id.otherwise(fields["warc-record-id"]),
        summary,
    )
    summaries_df = checkpoint(
        records_df.select(*columns).toDF("type", "holder", "summary")
    )
    originals_df = summaries_df.filter("NOT type <=> 'revisit'").withColumn(
        "source", F.col("summary")
    )
    sources_df = originals_df.groupBy("holder").agg(F.min("source").alias("source"))
    revisits_df = join_spread(
        summaries_df.filter("type = 'revisit'"), sources_df, "holder", "left"
    )
    return originals_df.unionByName(revisits_df).drop("holder")


def _scan(
    file: str, file_size: int, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a split's candidate offsets in ascending order, and their successor offsets."""
    with storage.open_file(file) as stream:
        stream.seek(start)
        data = stream.read(end - start + len(PLAIN_MAGIC))
        magic_matches = (
            re.finditer(re.escape(magic), data) for magic in (PLAIN_MAGIC, GZIP_MAGIC)
        )
        offsets = sorted(
            start + match.start() for matches in magic_matches for match in matches
        )
        records = (
            (offset, parse_record(stream, offset, file_size, False))
            for offset in offsets
            if offset < end
        )
        links = [(offset, record.end) for offset, record in records if record]
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> list[int]:
    """Return the first offset along each candidate's chain that is not itself a candidate."""
    successor_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[successor_idx] == successors, successor_idx, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers].tolist()


def _find_split_entry_offsets(
    files_df: DataFrame, candidates_df: DataFrame, max_splits: int
) -> DataFrame:
    """Return the (file, size, offset) at which the chain from a file's start enters each split.

    Each iteration follows the jumps from all offsets reached so far, then doubles the jump length.
    """
    key_columns = ["file", "size", "offset"]
    reached_df = files_df.filter("size > 0").withColumn("offset", F.lit(0).cast("long"))
    jumps_df = candidates_df.filter("exit < size").select(*key_columns, "exit")
    targets_df = jumps_df.drop("offset").union(reached_df).toDF(*key_columns).distinct()
    jumps_df = jumps_df.join(targets_df, key_columns, "left_semi")
    for _ in range((max_splits - 1).bit_length()):
        jumps_df = materialize_table(jumps_df)
        newly_reached_df = jumps_df.join(reached_df, key_columns, "left_semi").drop(
            "offset"
        )
        reached_df = materialize_table(reached_df.union(newly_reached_df))
        next_jumps_df = jumps_df.toDF("file", "size", "exit", "beyond")
        jumps_df = jumps_df.join(next_jumps_df, ["file", "size", "exit"]).selectExpr(
            *key_columns, "beyond AS exit"
        )
    return reached_df
