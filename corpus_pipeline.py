"""Corpus pipeline: language ID, deduplication, decontamination, source mixing and tokenization.

Each stage reads the full output of the previous one. All but the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tripcast.llm import jobs
from tripcast.llm.batches import limit_arrow_batch_size
from tripcast.llm.decontamination import drop_contaminated
from tripcast.llm.language import drop_unidentified
from tripcast.llm.mixing import mix_sources
from tripcast.llm.simhash import drop_near_duplicates
from tripcast.session import build_session
from tripcast.sources import files
from tripcast.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language.

    The model is trained on the input's ``lang`` column. Unlabelled documents are still classified.
    """
    limit_arrow_batch_size(spark)
    return drop_unidentified(docs, jobs.fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their id."""
    return mix_sources(docs, jobs.SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to the token files and return each row's location and checksum."""
    limit_arrow_batch_size(spark)
    return jobs.write_and_check_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet."""
    stages_dir = files.resolve_output_dir(spark, None, "stages")
    docs = read_table(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, start=1):
        docs = files.publish_table(
            stage(spark, docs, sf_dir), f"{stages_dir}/{stage_no}-{name}"
        )
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run_pipeline(
        build_session(settings={files.OUTPUT_SETTING: output_dir}), data_dir
    ).show()
