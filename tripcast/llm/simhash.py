"""Near-duplicate document detection using SimHash (Charikar, 2002).

The search reads each text once and never shuffles it. Fingerprints are deduplicated beforehand,
so any number of exact duplicates costs the same to search as a single document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import named, unique_column_name
from tripcast.llm.batches import values_of
from tripcast.llm.bits import FINGERPRINT_BITS
from tripcast.llm.components import connected_components
from tripcast.llm.hamming_join import find_hamming_links
from tripcast.llm.rows import min_by_id, row_key, anti_join_keys
from tripcast.operators.skew import LookupTable, join_spread
from tripcast.sources.files import checkpoint

SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint as the bitwise strict majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    is counted. A text with fewer than ``shingle_words`` words forms a single shingle; null texts
    and texts without words return zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(data or b"", shingle_words)
            for data in values_of(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return fingerprint(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Texts without words are grouped like any others. Rows with duplicate ids are
    each grouped by their own text. ``component_id`` is null only if all ids in the group are null.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return assignments.select(
        F.col("row.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, ordering nulls last. Ties are broken by a row hash.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_counts = assignments.groupBy(
        "row", F.expr("row = leader").alias("stays")
    ).count()
    duplicate_keys = checkpoint(key_counts.filter("NOT stays OR count > 1"))
    key = row_key(id_column, text_column)
    temp_column = unique_column_name("_key", docs)
    unique_docs = anti_join_keys(docs, key, duplicate_keys.select("row"))
    tied_keys = LookupTable.of(
        duplicate_keys.filter("stays").select(F.col("row").alias(temp_column))
    )
    if not tied_keys:
        return unique_docs
    # Spark also applies the window group limit before the shuffle, so duplicates cause no skew.
    window = Window.partitionBy(named(temp_column)).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    tied_docs = tied_keys.join_to(
        docs.withColumn(temp_column, key), temp_column, "left_semi"
    )
    deduplicated = tied_docs.withColumn(
        temp_column, F.row_number().over(window)
    ).filter(named(temp_column) == 1)
    return unique_docs.unionByName(deduplicated.drop(temp_column))


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's canonical row key as ``leader``."""
    fingerprint = simhash(named(text_column), shingle_words).alias("fingerprint")
    fingerprints = checkpoint(
        docs.select(row_key(id_column, text_column).alias("row"), fingerprint)
    )
    min_keys = checkpoint(
        fingerprints.groupBy("fingerprint").agg(min_by_id(F.col("row")).alias("first"))
    )
    edges = find_hamming_links(min_keys.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "root")
    with_roots = min_keys.join(components, "fingerprint", "left")
    with_roots = checkpoint(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = with_roots.groupBy("root").agg(
        min_by_id(F.col("first")).alias("leader")
    )
    assignments = join_spread(
        with_roots.drop("first"), checkpoint(canonical_keys), "root", "inner"
    )
    return join_spread(fingerprints, assignments.drop("root"), "fingerprint", "inner")


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
