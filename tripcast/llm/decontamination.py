"""Detect benchmark contamination in documents using only built-in functions.

1. Index each item by its rarest shingles (anchors), selecting enough that a window with none of
   them cannot reach the similarity threshold (prefix filtering, Chaudhuri et al., 2006).
2. Slide an item-sized window word by word around each anchor and compute its weighted SimHash.
   A document shorter than the item is treated as a single window.
3. Verify each candidate using the exact weighted Jaccard similarity of the shingles.

A window can only reach similarity s if at least that fraction of its shingles occurs in the
benchmark, so other windows are pruned before fingerprinting. This causes no false negatives, and
clean text costs one scan and no shuffle as long as the benchmark's shingles can be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import named
from tripcast.llm.bits import FINGERPRINT_BITS
from tripcast.llm.rows import row_key, anti_join_keys
from tripcast.llm.window_fingerprints import PackedCounters
from tripcast.operators.skew import LookupTable
from tripcast.sources.files import checkpoint

# A shingle's weight drops by 1 from this value each time the number of items containing it doubles,
# to a minimum of 1. This weights template boilerplate lower than the question itself.
FULL_WEIGHT = 4

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_EPSILON = 1e-9


@dataclass(frozen=True)
class LeakSearchSettings:
    """Leak detection settings. A leak is a window with at least ``min_similarity`` to an item.

    Words are lowercased runs of letters and digits. By default every such window is found.
    A lower ``radius`` also limits the Hamming distance between fingerprints. Verbatim passages
    always pass that filter, but reworded ones pass only by chance.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = FINGERPRINT_BITS

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or self.shingle_words < 1
            or self.radius < 0
        ):
            raise ValueError(f"{self} has a setting out of range")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text).

    Each row describes the most similar window, taking the earliest on ties: ``similarity``,
    ``first_word`` (0-based), ``n_words`` and ``bit_distance``. Clean documents, including null and
    empty texts, are omitted. Items shorter than one shingle are too short to indicate a leak and
    never match. Rows with the same id and text are deduplicated; null ids are kept.
    """
    matches = _find_matching_windows(docs, benchmark, search, id_column, text_column)
    sort_key = F.struct(
        "similarity", (-F.col("first_word")).alias("earliness"), "size", "distance"
    )
    best_matches = matches.groupBy("row", "item").agg(F.max(sort_key).alias("best"))
    item_ids = benchmark.select(F.xxhash64("text").alias("item"), "item_id").distinct()
    return best_matches.join(item_ids, "item").select(
        F.col("row.id").alias(id_column),
        "item_id",
        "best.similarity",
        (-F.col("best.earliness")).alias("first_word"),
        (F.col("best.size") + search.shingle_words - 1).alias("n_words"),
        F.col("best.distance").alias("bit_distance"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose text ``find_leaks`` flags. Other rows, including duplicates, are kept."""
    matches = _find_matching_windows(docs, benchmark, search, id_column, text_column)
    return anti_join_keys(
        docs, row_key(id_column, text_column), matches.select("row").distinct()
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A search index over the distinct benchmark texts. Sizes are measured in shingles."""

    sizes: list[int]
    least_weight: int
    lanes: PackedCounters
    vocabulary: LookupTable
    item_shingles: LookupTable
    anchors: LookupTable

    @classmethod
    def of(cls, benchmark: DataFrame, search: LeakSearchSettings) -> _BenchmarkIndex:
        texts = benchmark.select(F.xxhash64("text").alias("item"), "text").distinct()
        shingles = texts.select("item", F.explode(_hash_shingles(search)))
        counts = LookupTable.of(
            shingles.groupBy("item", "col").count().toDF("item", "shingle", "n")
        )
        weight = F.greatest(F.lit(1), FULL_WEIGHT + 1 - F.length(F.bin(F.count("*"))))
        aggregates = weight.alias("weight"), F.count("*").alias("sharers")
        vocabulary = LookupTable.of(counts.table.groupBy("shingle").agg(*aggregates))
        # Safe to collect: there are fewer than sqrt(2 * benchmark word count) distinct sizes.
        distinct_sizes = (
            counts.table.groupBy("item").agg(F.sum("n")).drop("item").distinct()
        )
        sizes = sorted(size for (size,) in distinct_sizes.collect()) or [1]
        counters = PackedCounters.holding(2 * sizes[-1] * FULL_WEIGHT)

        weighted = counts.table.join(vocabulary.side, "shingle")
        terms = {"weight": "weight", **counters.terms()}
        items = weighted.groupBy("item").agg(
            F.sum("n").cast("int").alias("size"),
            *[F.expr(f"sum(n * {term}) AS {name}") for name, term in terms.items()],
        )
        items = items.selectExpr(
            "item",
            "size",
            "weight AS item_weight",
            f"{counters.fingerprint()} AS item_fingerprint",
        )
        anchors = LookupTable.of(_select_anchor_shingles(weighted, items, search))
        min_item_weight = anchors.table.agg(F.min("item_weight")).first()[0] or 1
        return cls(sizes, min_item_weight, counters, vocabulary, counts, anchors)

    @property
    def stride(self) -> int:
        """The tile offset in shingles. Tiles span two strides, so every window fits in a tile."""
        return self.sizes[-1]


def _select_anchor_shingles(
    weighted: DataFrame, items: DataFrame, search: LeakSearchSettings
) -> DataFrame:
    """Join ``items`` to their rarest shingles until the remaining weight is below the threshold."""
    by_frequency = Window.partitionBy("item").orderBy(F.desc("sharers"), "shingle")
    cumulative_weight = (
        F.sum(F.col("n") * F.col("weight")).over(by_frequency).alias("so_far")
    )
    ranked = weighted.select("item", "shingle", cumulative_weight).join(items, "item")
    threshold = search.min_similarity * F.col("item_weight") - _EPSILON
    return ranked.filter(F.col("so_far") >= threshold).drop("so_far")


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    index = _BenchmarkIndex.of(benchmark, search)
    texts = docs.select(row_key(id_column, text_column), named(text_column)).toDF(
        "row", "text"
    )
    tiles = checkpoint(_filter_candidate_tiles(texts, index, search))
    tiles = _add_prefix_sums(tiles, index).join(
        _match_items_by_anchor(tiles, index), ["row", "tile"]
    )
    windows = _generate_candidate_windows(tiles, index, search)
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    )
    windows = windows.withColumn("distance", hamming_distance)
    if search.radius < FINGERPRINT_BITS:
        windows = windows.filter(F.col("distance") <= search.radius)
    return _verify_candidates(windows, index, search)


def _hash_shingles(search: LeakSearchSettings) -> Column:
    """Return 64-bit hashes of the word n-grams of ``text`` in order, or null if there are none."""
    width = search.shingle_words

    def hash_ngrams(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.xxhash64(
                *[F.get(words, start + offset) for offset in range(width)]
            )

        starts = F.when(
            F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
        )
        return F.transform(starts, hash_at)

    # Pass the words as a lambda argument so the text is tokenized once. The optimizer could inline
    # a column and tokenize the text again for every shingle.
    return F.transform(
        F.array(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)),
        hash_ngrams,
    )[0]


def _filter_candidate_tiles(
    texts: DataFrame, index: _BenchmarkIndex, search: LeakSearchSettings
) -> DataFrame:
    """Return (row, tile, shingles) tiles with enough vocabulary hits for the lowest-weight item."""
    shingles = texts.select(
        "row", F.posexplode(_hash_shingles(search)).alias("at", "shingle")
    )
    hits = shingles.join(index.vocabulary.side, "shingle", "left_semi")
    tile_expr = f"int(at div {index.stride})"
    tile_hits = hits.selectExpr(
        "row", f"explode(array({tile_expr} - 1, {tile_expr})) AS tile"
    )
    hit_counts = tile_hits.filter("tile >= 0").groupBy("row", "tile").count()
    # Bound by weight: a short document can lack many low-weight shingles and still match an item.
    min_hits = search.min_similarity * index.least_weight / FULL_WEIGHT
    candidates = hit_counts.filter(F.col("count") >= min_hits - _EPSILON)
    doc_tiles = LookupTable.of(
        candidates.groupBy("row").agg(F.collect_list("tile").alias("tiles"))
    )

    candidate_docs = doc_tiles.join_to(texts, "row", "inner").dropDuplicates(["row"])
    slice_expr = (
        f"slice(shingles, tile * {index.stride} + 1, {2 * index.stride}) AS shingles"
    )
    tiles_expr = f"inline(transform(tiles, tile -> struct(tile AS tile, {slice_expr})))"
    return candidate_docs.withColumn("shingles", _hash_shingles(search)).selectExpr(
        "row", tiles_expr
    )


def _match_items_by_anchor(tiles: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Join each (row, tile) to every item with an anchor shingle in that tile."""
    shingles = tiles.select("row", "tile", F.explode("shingles").alias("shingle"))
    return (
        index.anchors.join_to(shingles, "shingle", "inner").drop("shingle").distinct()
    )


def _add_prefix_sums(tiles: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Add a ``sums`` array to each tile, where entry i totals the first i shingles."""
    shingles = tiles.select(
        "row", "tile", F.posexplode("shingles").alias("at", "shingle")
    )
    weighted = shingles.join(index.vocabulary.side, "shingle", "left").withColumns(
        {
            "known": F.isnotnull("weight").cast("int"),
            "weight": F.nvl("weight", F.lit(FULL_WEIGHT)),
        }
    )
    terms = {"known": "known", "weight": "weight", **index.lanes.terms()}
    over_clause = "OVER (PARTITION BY row, tile ORDER BY at ROWS UNBOUNDED PRECEDING)"
    sum_exprs = [f"sum({term}) {over_clause} AS {name}" for name, term in terms.items()]
    zero_entry = F.struct(
        F.lit(-1).alias("at"), *[F.lit(0).alias(n) for n in ["shingle", *terms]]
    )
    entries = F.sort_array(F.collect_list(F.struct("at", "shingle", *terms)))
    grouped = weighted.selectExpr("row", "tile", "at", "shingle", *sum_exprs).groupBy(
        "row", "tile"
    )
    return grouped.agg(
        F.concat(F.array(zero_entry), entries).alias("sums"),
        entries["shingle"].alias("shingles"),
    )


def _generate_candidate_windows(
    tiles: DataFrame, index: _BenchmarkIndex, search: LeakSearchSettings
) -> DataFrame:
    """Generate item-sized windows that start in a tile's first half and may reach the threshold."""
    min_hits = f"size * {search.min_similarity}D - {_EPSILON}D"
    start_expr = f"explode(sequence(0, least({index.stride} - 1, size(shingles) - size))) AS start"
    # If the first tile is shorter than the item, it contains the entire document.
    window_size = F.expr("if(tile = 0, least(size, size(shingles)), size)")
    windows = (
        tiles.withColumn("size", window_size)
        .filter(
            f"size <= size(shingles) AND get(sums, size(shingles)).known >= {min_hits}"
        )
        .selectExpr("*", start_expr)
        .filter(f"get(sums, start + size).known - get(sums, start).known >= {min_hits}")
    )
    window_sums = [
        f"get(sums, start + size).{name} - get(sums, start).{name} AS {name}"
        for name in ["weight", *index.lanes.terms()]
    ]
    return windows.selectExpr("*", *window_sums).selectExpr(
        "row",
        f"tile * {index.stride} + start AS first_word",
        "item",
        "item_weight",
        "item_fingerprint",
        "size",
        "weight",
        f"{index.lanes.fingerprint()} AS fingerprint",
        "slice(shingles, start + 1, size) AS shingles",
    )


def _verify_candidates(
    candidates: DataFrame, index: _BenchmarkIndex, search: LeakSearchSettings
) -> DataFrame:
    """Filter candidates by the exact weighted Jaccard similarity of their shingle multisets."""
    pair_columns = [
        "row",
        "first_word",
        "item",
        "size",
        "distance",
        "weight",
        "item_weight",
    ]
    shingles = candidates.select(*pair_columns, F.explode("shingles").alias("shingle"))
    grouped = shingles.groupBy(*pair_columns, "shingle")
    shared_shingles = (
        grouped.count()
        .join(index.item_shingles.side, ["item", "shingle"])
        .join(index.vocabulary.side.selectExpr("shingle", "weight AS each"), "shingle")
    )
    intersection = F.sum(F.least("count", "n") * F.col("each"))
    similarity = intersection / (F.col("weight") + F.col("item_weight") - intersection)
    scored = shared_shingles.groupBy(pair_columns).agg(similarity.alias("similarity"))
    return scored.filter(F.col("similarity") >= search.min_similarity)
