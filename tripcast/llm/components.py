"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn each component into a star
rooted at its smallest node. Between rounds, each task contracts its local components, which
deduplicates links and avoids most iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.batches import batch_by_size
from tripcast.operators.skew import HotKeys, hot_key_rows, join_spread
from tripcast.sources.files import materialize_table

LINKS_PER_BATCH = 500_000
LINK_SCHEMA = "high long, low long"


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) rows for a two-column edge list of 64-bit node ids.

    The root is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    links = _contract_local_components(links.toDF("high", "low"))
    while True:
        n_unconverged, max_degree = _compute_convergence_stats(links)
        if not n_unconverged:
            return links.toDF("node", "root")
        hot_keys = None if max_degree > hot_key_rows(links) else HotKeys()
        links = _contract_local_components(
            _small_star(_large_star(links, hot_keys), hot_keys)
        )


def build_spanning_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Build a spanning forest that links each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = indices[: len(src)]
    right = indices[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]})


def _contract_local_components(links: DataFrame) -> DataFrame:
    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batch_by_size(batches, len, LINKS_PER_BATCH):
            table = pa.Table.from_batches(group)
            yield build_spanning_stars(
                table["high"].to_numpy(), table["low"].to_numpy()
            )

    return materialize_table(
        links.hint("rebalance", "high").mapInArrow(contract, LINK_SCHEMA)
    )


def _compute_convergence_stats(links: DataFrame) -> tuple[int, int | None]:
    """Return the number of nodes that are neither star roots nor leaves, and the maximum degree."""
    nodes = links.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    degrees = nodes.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("links")
    )
    return degrees.agg(
        F.count_if(F.expr("down > 0 AND links > 1")), F.max("links")
    ).first()


def _large_star(links: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = join_spread(links, min_neighbours, "low", "left", hot_keys)
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(links: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_spread(links, min_neighbours, "high", "inner", hot_keys)
    return joined.selectExpr("if(low = smallest, high, low)", "smallest").toDF(
        "high", "low"
    )
