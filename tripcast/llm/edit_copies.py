"""Detect near-duplicate texts by edit distance using embedding, LSH banding and verification.

The method follows Zhang and Zhang (2017). Every reported link is verified exactly. LSH misses a
true link if the random walks diverge in every band, which becomes likely once the number of edits
exceeds roughly the square root of the text length. The LSH clusters are therefore completed by a
search for exactly matching segments, which has no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripcast.functions.columns import named
from tripcast.llm.batches import map_rows, values_of
from tripcast.llm.components import LINK_SCHEMA, connected_components
from tripcast.llm.edit_distance import edit_distance_within
from tripcast.llm.edit_embedding import EditEmbedding, symbols
from tripcast.llm.edit_pieces import find_candidate_clusters
from tripcast.llm.edit_screen import may_be_within
from tripcast.llm.rows import text_or_empty
from tripcast.operators.skew import LookupTable, join_spread, get_shuffle_partitions
from tripcast.sources.files import checkpoint, materialize_table

CELL_GROWTH = 8
LENGTH_BUCKET_GROWTH = 1.05
BLOCK_CHARACTERS = 2**24
# With at least this many candidates for a text, a batch prefilter is faster than checking each one.
SCREENED_CANDIDATES = 32

_COMPARISON_SCHEMA = (
    "struct<fingerprint: string, others: array<struct<"
    "fingerprint: string, likeness: double, shared_bands: int, edit_distance: int>>>"
)


@dataclass(frozen=True)
class EditSearchSettings:
    """Near-duplicate search settings. ``max_share`` caps edits as a fraction of the longer text."""

    embedding: EditEmbedding = EditEmbedding()
    max_share: float = 0.05

    def __post_init__(self) -> None:
        if not 0 <= self.max_share < 1:
            raise ValueError(
                f"max_share must be from 0 to below 1, not {self.max_share}"
            )

    def limit(self, length: int) -> int:
        """Return the maximum edit distance allowed when the longer text has this length."""
        return int(self.max_share * length)

    def distance(self, first: str, second: str) -> int | None:
        """Return the exact edit distance, or ``None`` if the texts are not near-duplicates."""
        return edit_distance_within(
            first, second, self.limit(max(len(first), len(second)))
        )


def edit_fingerprint(
    text_column: str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Compute a binary fingerprint of each text. Null and empty texts map to all zeros."""

    @F.arrow_udf("binary")
    def embed_texts(texts: pa.Array) -> pa.Array:
        fingerprints = _compute_fingerprints([texts], embedding)[0]
        return pa.array([row.tobytes() for row in fingerprints], pa.binary())

    return embed_texts(text_or_empty(text_column))


def compare_texts(
    text_column: str,
    other_columns: Sequence[str],
    search: EditSearchSettings = EditSearchSettings(),
) -> Column:
    """Compare a text column with other columns of the same row, treating nulls as empty.

    Returns a struct of the text's hex ``fingerprint`` and an ``others`` array. Each entry holds the
    other text's ``fingerprint``, ``likeness`` (the fraction of equal samples), ``shared_bands`` and
    ``edit_distance``, which is null unless the texts share a band and are verified near-duplicates.
    """
    result_type = DataType.fromDDL(_COMPARISON_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def score(
        pairs: Iterable[tuple[str, str]], base: np.ndarray, other: np.ndarray
    ) -> list[tuple]:
        similarities = (base == other).mean(axis=1).tolist()
        shared_bands = search.embedding.shared_bands(base, other).tolist()
        distances = [
            search.distance(*pair) if n else None
            for pair, n in zip(pairs, shared_bands)
        ]
        return list(zip(_to_hex(other), similarities, shared_bands, distances))

    @F.arrow_udf(result_type)
    def compare(*columns: pa.Array) -> pa.Array:
        base, *others = _compute_fingerprints(columns, search.embedding)
        comparisons = [
            score(zip(values_of(columns[0]), values_of(column)), base, other)
            for column, other in zip(columns[1:], others)
        ]
        return pa.array(zip(_to_hex(base), map(list, zip(*comparisons))), arrow_type)

    return compare(*map(text_or_empty, [text_column, *other_columns]))


def cluster_near_duplicates(
    docs: DataFrame,
    search: EditSearchSettings = EditSearchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``class_id``, the smallest id in its near-duplicate cluster.

    Clustering is transitive. Identical texts always share a cluster, as do all null and empty
    texts. Rows with duplicate ids are each clustered by their own text. ``class_id`` is null only
    if every id in the cluster is null.
    """
    texts = docs.select(named(id_column), text_or_empty(text_column)).toDF("id", "text")
    texts = texts.withColumns({"node": F.xxhash64("text"), "length": F.length("text")})
    fingerprint = edit_fingerprint("text", search.embedding).alias("fingerprint")
    rows = checkpoint(texts.select("id", "node", "length", fingerprint))
    band_width = search.embedding.band_samples
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("fingerprint", band * band_width + 1, band_width)
        )
        for band in range(search.embedding.bands)
    ]
    members = (
        rows.drop("id")
        .distinct()
        .select("node", F.explode(F.array(*keys)).alias("band"))
    )
    roots = _link_bands(members, texts.select("node", "text"), search)
    roots = _link_remaining_duplicates(
        roots, texts.drop("id"), rows.select("node", "length"), search
    )
    clustered = join_spread(rows.select("id", "node"), roots, "node", "left")
    clustered = checkpoint(
        clustered.select("id", F.coalesce("root", "node").alias("root"))
    )
    cluster_ids = clustered.groupBy("root").agg(F.min("id").alias("class_id"))
    assignments = join_spread(clustered, cluster_ids, "root", "inner")
    return assignments.select("id", "class_id").toDF(id_column, "class_id")


def _link_bands(
    members: DataFrame, texts: DataFrame, search: EditSearchSettings
) -> DataFrame:
    """Return (node, root) after every pair sharing an LSH band is clustered or ruled out.

    Band members are compared in cells of increasing size, and only across clusters. Groups of
    near-duplicates therefore merge early, without enumerating all of their pairs.
    """
    roots = members.limit(0).toDF("node", "root")
    members = _find_unresolved_bands(members, roots, 1)
    pending = LookupTable.of(members.select("node").distinct()).join_to(
        texts, "node", "left_semi"
    )
    texts = materialize_table(pending.dropDuplicates(["node"]))
    cell_size = CELL_GROWTH
    while not members.isEmpty():
        links = _verify_pairs(
            _generate_candidate_pairs(members, cell_size), texts, search
        )
        roots = connected_components(roots.union(links))
        members = _find_unresolved_bands(members, roots, cell_size)
        cell_size *= CELL_GROWTH
    return roots


def _find_unresolved_bands(
    members: DataFrame, roots: DataFrame, resolved_size: int
) -> DataFrame:
    """Return members of bands larger than ``resolved_size`` that still span multiple clusters."""
    clustered = members.select("node", "band").join(roots, "node", "left")
    clustered = checkpoint(clustered.withColumn("root", F.coalesce("root", "node")))
    bands = (
        clustered.groupBy("band", "root")
        .count()
        .groupBy("band")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .where(f"size > largest.count AND size > {resolved_size}")
    )
    return materialize_table(join_spread(clustered, bands, "band", "inner"))


def _generate_candidate_pairs(members: DataFrame, cell_size: int) -> DataFrame:
    """Generate cross-cluster pairs per cell. One join side excludes the band's largest cluster."""
    n_cells = F.pow(2, F.ceil(F.log2(F.ceil(F.col("size") / cell_size)))).cast("long")
    bucketed = members.withColumn(
        "cell", F.struct("band", F.pmod("node", n_cells).alias("number"))
    )
    non_largest = bucketed.where("root != largest.root").select("cell", "node", "root")
    pairs = join_spread(
        bucketed, non_largest.toDF("cell", "other", "other_root"), "cell", "inner"
    )
    pair_exprs = "greatest(node, other) AS high", "least(node, other) AS low"
    return checkpoint(
        pairs.where("root != other_root").selectExpr(*pair_exprs).distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, search: EditSearchSettings
) -> DataFrame:
    def keep_matches(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (high, low)
            for high, low, *pair in rows
            if search.distance(*pair) is not None
        )

    # Repartition explicitly: the pairs are small but CPU-intensive, so Spark would use one task.
    pairs = pairs.repartition(get_shuffle_partitions(pairs))
    for join_key in ("high", "low"):
        pairs = join_spread(
            pairs, texts.toDF(join_key, f"{join_key}_text"), join_key, "inner"
        )
    return map_rows(
        pairs.select("high", "low", "high_text", "low_text"), keep_matches, LINK_SCHEMA
    )


def _link_remaining_duplicates(
    roots: DataFrame, texts: DataFrame, lengths: DataFrame, search: EditSearchSettings
) -> DataFrame:
    """Return (node, root) after also linking near-duplicates that share no LSH band.

    Texts are bucketed by length. Each bucket is split into blocks of bounded size and every pair
    of its blocks is searched, so the cost is quadratic in the number of blocks.
    """

    def find_links(cell: pa.Table) -> pa.Table:
        links = np.array(list(_find_cell_links(cell, search)), np.int64).reshape(-1, 2)
        return pa.table({"high": links.max(axis=1), "low": links.min(axis=1)})

    n_blocks = F.greatest(F.lit(2), F.ceil(F.sum("length") / BLOCK_CHARACTERS)).alias(
        "blocks"
    )
    buckets = LookupTable.of(
        _assign_length_buckets(lengths.distinct(), search)
        .groupBy("shelf")
        .agg(n_blocks)
    )
    clustered = texts.dropDuplicates(["node"]).join(roots, "node", "left")
    replicated = (
        buckets.join_to(_assign_length_buckets(clustered, search), "shelf", "inner")
        .withColumns(
            {"root": F.coalesce("root", "node"), "block": F.pmod("node", "blocks")}
        )
        .withColumn(
            "other", F.expr("explode(array_remove(sequence(0L, blocks - 1), block))")
        )
    )
    pair_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
    cells = replicated.selectExpr("shelf", *pair_exprs, "root", "at_home", "text")
    links = cells.groupBy("shelf", "low", "high").applyInArrow(find_links, LINK_SCHEMA)
    return connected_components(roots.union(links))


def _assign_length_buckets(texts: DataFrame, search: EditSearchSettings) -> DataFrame:
    """Assign each text to its own length bucket and those of potential longer near-duplicates.

    ``shelf`` is the bucket id, and ``at_home`` flags the text's own (primary) bucket.
    """
    max_length = F.col("length") / (1 - search.max_share) + 1
    primary, last = (
        F.floor(F.log(LENGTH_BUCKET_GROWTH, length))
        for length in ("length", max_length)
    )
    bucketed = texts.where("length > 0").withColumn(
        "shelf", F.explode(F.sequence(primary, last))
    )
    return bucketed.withColumn("at_home", F.col("shelf") == primary)


def _find_cell_links(
    cell: pa.Table, search: EditSearchSettings
) -> Iterator[tuple[int, int]]:
    """Yield root links connecting near-duplicates whose longer text is in its primary bucket."""
    texts = cell["text"].to_pylist()
    roots, clusters = (
        a.tolist() for a in np.unique(cell["root"].to_numpy(), return_inverse=True)
    )
    primary_indices = np.flatnonzero(cell["at_home"].to_numpy()).tolist()
    limits = {
        i: limit for i in primary_indices if (limit := search.limit(len(texts[i])))
    }
    members = defaultdict(list)
    for i, cluster in enumerate(clusters):
        members[cluster].append(i)
    parents = list(range(len(roots)))

    def find_root(cluster: int) -> int:
        while parents[cluster] != cluster:
            parents[cluster] = parents[parents[cluster]]
            cluster = parents[cluster]
        return cluster

    lengths = list(map(len, texts))
    get_symbols = cache(lambda idx: symbols(texts[idx]))
    for i, candidates in find_candidate_clusters(texts, clusters, limits):
        cluster, length, limit = clusters[i], lengths[i], limits[i]
        unmerged = (
            j
            for c in candidates
            if find_root(c) != find_root(cluster)
            for j in members[c]
        )
        shorter = [
            j for j in unmerged if (length - limit, 0) <= (lengths[j], j) < (length, i)
        ]
        if len(shorter) >= SCREENED_CANDIDATES:
            prefilter_mask = may_be_within(
                get_symbols(i), map(get_symbols, shorter), limit
            )
            shorter = compress(shorter, prefilter_mask)
        for j in shorter:
            other = clusters[j]
            if (
                find_root(other) == find_root(cluster)
                or search.distance(texts[i], texts[j]) is None
            ):
                continue
            parents[find_root(other)] = find_root(cluster)
            yield roots[cluster], roots[other]


def _compute_fingerprints(
    columns: Sequence[pa.Array], embedding: EditEmbedding
) -> list[np.ndarray]:
    """Compute the fingerprints of each column, embedding each distinct text only once."""
    text_ids: dict[bytes, int] = {}
    ids_by_column = [
        [
            text_ids.setdefault(symbols(text), len(text_ids))
            for text in values_of(column)
        ]
        for column in columns
    ]
    fingerprints = embedding.fingerprints(list(text_ids))
    return [fingerprints[ids] for ids in ids_by_column]


def _to_hex(fingerprints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in fingerprints]
