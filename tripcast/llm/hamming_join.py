"""Similarity self-join of 64-bit fingerprints by Hamming distance.

Each fingerprint is indexed by its value in every bit partition, and probes the values within its
own thresholds. To limit skew, oversized buckets are salted into cells of at most a few hundred
fingerprints, and each probe is replicated to every cell of its bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.bits import FINGERPRINT_BITS, make_flip_masks, make_bitmask
from tripcast.llm.components import LINK_SCHEMA, build_spanning_stars
from tripcast.llm.pigeonhole import Partitioning
from tripcast.operators.skew import LookupTable

CELL_SIZE = 256
PROBES_PER_BATCH = 500_000


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int,
    num_partitions: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return (high, low) edges with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be a materialized single-column DataFrame without nulls or duplicates.
    Each task emits spanning stars, so the pairs of a dense group are never shuffled.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1} bits")
    fingerprints = fingerprints.toDF("fingerprint")
    plan = Partitioning.fit(fingerprints, radius, num_partitions)
    masks = [make_bitmask(bits) for bits in plan.partitions]

    def expand_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(plan, batch[0].to_numpy())

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            queries = (
                batch["fingerprint"].to_numpy().repeat(batch["members"].value_lengths())
            )
            distances = np.bitwise_count((queries ^ members).view(np.uint64))
            is_match = (distances <= radius) & (members < queries)
            yield build_spanning_stars(queries[is_match], members[is_match])

    values = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = fingerprints.select(
        "fingerprint", F.posexplode(values).alias("part", "value")
    )
    probes = fingerprints.mapInArrow(
        expand_probes, "fingerprint long, part int, value long"
    )
    entries, probes = _assign_cells(entries, probes, cell_size)
    join_keys = ["part", "value", "cell"]
    cells = entries.groupBy(join_keys).agg(
        F.collect_list("fingerprint").alias("members")
    )
    # Matching is symmetric, so only the larger fingerprint of each pair needs to find the other.
    candidates = probes.join(cells, join_keys).filter(
        "array_min(members) < fingerprint"
    )
    return candidates.select("fingerprint", "members").mapInArrow(
        verify_candidates, LINK_SCHEMA
    )


def _generate_probes(
    plan: Partitioning, fingerprints: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for part_idx, thresholds in enumerate(plan.thresholds(fingerprints)):
        bits = plan.partitions[part_idx]
        for threshold in np.unique(thresholds[thresholds >= 0]):
            flips = np.array(make_flip_masks(bits, threshold), np.int64)
            queries = fingerprints[thresholds == threshold]
            for chunk in np.array_split(
                queries, len(queries) * len(flips) // PROBES_PER_BATCH + 1
            ):
                values = ((chunk & make_bitmask(bits))[:, None] ^ flips).ravel()
                part = np.full(len(values), part_idx, np.int32)
                columns = {
                    "fingerprint": chunk.repeat(len(flips)),
                    "part": part,
                    "value": values,
                }
                yield pa.record_batch(columns)


def _assign_cells(
    entries: DataFrame, probes: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each entry into one cell of its bucket, and replicate each probe to all of its cells."""
    bucket_keys = ["part", "value"]
    cell_counts = entries.groupBy(bucket_keys).agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    skewed_buckets = LookupTable.of(cell_counts.filter("cells > 1")).side
    num_cells = F.coalesce("cells", F.lit(1))
    entry_salt = F.pmod(F.xxhash64("fingerprint"), num_cells)
    probe_salts = F.explode(F.sequence(F.lit(0), num_cells - 1))
    return (
        entries.join(skewed_buckets, bucket_keys, "left").withColumn(
            "cell", entry_salt
        ),
        probes.join(skewed_buckets, bucket_keys, "left").withColumn(
            "cell", probe_salts
        ),
    )
