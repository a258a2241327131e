"""Extract the main text of web pages by classifying blocks with a conditional random field.

Extraction is a single pass over the pages with no shuffle. The model has a few hundred weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.batches import map_rows, values_of
from tripcast.llm.chain_crf import Chain, ChainCrf
from tripcast.llm.html_blocks import parse_page
from tripcast.llm.html_features import NUM_EDGE_TYPES, extract_page_features
from tripcast.llm.rows import text_or_empty

_EXAMPLE_SCHEMA = (
    "rank long, features array<array<string>>, edges array<int>, labels array<boolean>"
)


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2_000, max_page_blocks: int = 300
) -> ChainCrf:
    """Train an extractor on pages with ``html`` and ``main_text`` (one block per line) columns.

    Samples up to ``max_pages`` pages by hash, then drops those with more than ``max_page_blocks``
    blocks. Pages are parsed on the executors and the weights are fitted on the driver. Rows with a
    null in either column are ignored. With no training rows, the model rejects every block.
    """

    def build_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for rank, html, main_text in rows:
            page = parse_page(html)
            if len(page.blocks) <= max_page_blocks:
                lines = {" ".join(line.split()) for line in main_text.split("\n")}
                yield rank, *extract_page_features(page), [
                    block.text in lines for block in page.blocks
                ]

    pages = labelled_pages.select("html", "main_text").dropna()
    ranked = pages.select(
        F.xxhash64("*").alias("rank"), *map(text_or_empty, pages.columns)
    )
    sample = ranked.orderBy("rank").limit(max_pages).repartition(max_pages // 250 + 1)
    examples = (
        map_rows(sample, build_examples, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("rank")
        .to_pydict()
    )
    chains = list(map(Chain, examples["features"], examples["edges"]))
    return ChainCrf.fit(chains, examples["labels"], NUM_EDGE_TYPES)


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column of whitespace-normalized main content blocks, in order, one per line.

    Scripts, styles, markup and hidden elements are always excluded. Pages that are null, empty or
    have no main content get an empty string.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, model) for html in values_of(htmls)], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty(html_column)))


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Return the main text of a single page."""
    page = parse_page(html)
    is_main = model.decode(extract_page_features(page))
    return "\n".join(block.text for block in compress(page.blocks, is_main))
