"""Read and write a corpus as flat token id files that can be memory-mapped for training.

The output directory contains shards ordered by document id. Shard ``n`` consists of:

- ``n.tokens``: concatenated token ids, as little-endian unsigned 16- or 32-bit integers;
- ``n.offsets``: each document's unsigned 64-bit start offset in that file, plus the end offset;
- ``n.keys``: the document ids, as an Arrow stream.

``shards/`` is a Parquet table with each shard's counts and its ``base``, the total token count of
all preceding shards. Offsets are shard-local, so shards are written independently in one pass.
``format.json`` records the token dtype.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import named, quoted
from tripcast.llm import storage
from tripcast.llm.batches import map_rows
from tripcast.llm.rows import text_or_empty
from tripcast.llm.tokenizing import Encoder
from tripcast.operators.skew import get_shuffle_partitions
from tripcast.sources import files

OFFSET_DTYPE = "<u8"

_SHARD_COUNTS_SCHEMA = "shard int, n_docs long, n_tokens long"


@dataclass(frozen=True)
class Shard:
    """A single shard's files, readable without a Spark session."""

    folder: str
    number: int
    token_type: str

    def path(self, extension: str) -> str:
        """Return the path of the shard's ``tokens``, ``offsets`` or ``keys`` file."""
        return f"{self.folder}/{self.number:06d}.{extension}"

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` without reading other documents."""
        start, stop = storage.map_array(
            self.path("offsets"), OFFSET_DTYPE, index, index + 2
        )
        return storage.map_array(
            self.path("tokens"), self.token_type, int(start), int(stop)
        )

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Yield (key, shard-local offset, token ids) for each document, in order."""
        docs_read = 0
        with storage.open_file(self.path("keys")) as stream:
            for keys in pa.ipc.open_stream(stream):
                span = docs_read, docs_read + len(keys) + 1
                offsets = storage.map_array(
                    self.path("offsets"), OFFSET_DTYPE, *span
                ).tolist()
                batch_start = offsets[0]
                token_ids = storage.map_array(
                    self.path("tokens"), self.token_type, batch_start, offsets[-1]
                )
                for key, start, stop in zip(keys[0].to_pylist(), offsets, offsets[1:]):
                    yield key, start, token_ids[
                        start - batch_start : stop - batch_start
                    ]
                docs_read += len(keys)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and publish the shards to ``path``.

    ``path`` must not already exist. Documents are sorted by ascending id, nulls last. Rows with
    duplicate ids are all written, ordered by text hash. Null or empty texts yield only ``end_id``.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    token_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    texts = docs.select(named(id_column), text_or_empty(text_column)).toDF(
        "key", "text"
    )
    sort_keys = [F.col("key").asc_nulls_last(), F.xxhash64("text")]
    # Use the input partition id as a tiebreaker so that identical rows can span multiple shards.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    sorted_texts = partitioned.drop("origin").sortWithinPartitions(*sort_keys)

    with files.publish(spark, files.qualify_path(spark, path)) as staging_dir:

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                shard = Shard(staging_dir, TaskContext.get().partitionId(), token_type)
                all_batches = chain([first_batch], batches)
                yield _write_shard(
                    shard,
                    all_batches,
                    first_batch.field("key"),
                    broadcast_encoder.value,
                    end_id,
                )

        base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shard_counts = sorted_texts.mapInArrow(write_shard, _SHARD_COUNTS_SCHEMA)
        shard_counts.withColumn("base", base_offset).write.parquet(
            f"{staging_dir}/shards"
        )
        key_ddl = f"{quoted(id_column)} {texts.schema['key'].dataType.simpleString()}"
        metadata = {"token_type": token_type, "end_id": end_id, "key": key_ddl}
        files.write_json(spark, f"{staging_dir}/format.json", metadata)
    broadcast_encoder.unpersist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's id, global ``start`` offset, ``n_tokens`` and ``token_ids``."""
    return _read_documents(
        spark, path, "token_ids array<bigint>", lambda ids: ids.astype(np.int64)
    )


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but return an ``ids_crc32`` checksum instead of ``token_ids``.

    The CRC-32 is computed over the token ids as little-endian 32-bit integers.
    """
    return _read_documents(
        spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4"))
    )


def _write_shard(
    shard: Shard,
    batches: Iterable[pa.RecordBatch],
    key_field: pa.Field,
    encoder: Encoder,
    end_id: int,
) -> pa.RecordBatch:
    n_docs = n_tokens = 0
    with (
        storage.create(shard.path("tokens")) as token_file,
        storage.create(shard.path("offsets")) as offset_file,
        storage.create(shard.path("keys")) as key_file,
        pa.ipc.new_stream(key_file, pa.schema([key_field])) as key_writer,
    ):
        offset_file.write(np.zeros(1, OFFSET_DTYPE))
        for batch in batches:
            key_writer.write(batch.select(["key"]))
            n_docs += len(batch)
            for encoded in encoder.encode(batch["text"]):
                lengths = encoded.value_lengths().to_numpy()
                token_ids = encoded.flatten().to_numpy().astype(shard.token_type)
                token_file.write(np.insert(token_ids, lengths.cumsum(), end_id))
                end_offsets = n_tokens + (lengths + 1).cumsum()
                offset_file.write(end_offsets.astype(OFFSET_DTYPE))
                n_tokens = int(end_offsets[-1])
    # The worker is reused and would otherwise retain the encoder's freed memory during later jobs.
    pa.default_memory_pool().release_unused()
    shard_id = pa.array([shard.number], pa.int32())
    return pa.record_batch(
        {"shard": shard_id, "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _read_documents(
    spark: SparkSession,
    path: str,
    column_ddl: str,
    transform: Callable[[np.ndarray], object],
) -> DataFrame:
    input_dir = files.qualify_path(spark, path)
    metadata = files.read_json(spark, f"{input_dir}/format.json")

    def read_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, base_offset in rows:
            for key, offset, token_ids in Shard(
                input_dir, shard_id, metadata["token_type"]
            ).documents():
                yield key, base_offset + offset, len(token_ids), transform(token_ids)

    shards = spark.read.schema(f"{_SHARD_COUNTS_SCHEMA}, base long").parquet(
        f"{input_dir}/shards"
    )
    partitioned = shards.select("shard", "base").repartition(
        get_shuffle_partitions(shards)
    )
    return map_rows(
        partitioned,
        read_shards,
        f"{metadata['key']}, start long, n_tokens long, {column_ddl}",
    )
