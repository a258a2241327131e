"""Jobs that run the corpus operators with default settings on the tables in a data directory."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.chat import expand_conversations
from tripcast.llm.decontamination import find_leaks
from tripcast.llm.edit_copies import cluster_near_duplicates
from tripcast.llm.html_extraction import extract_main_text, fit_extractor
from tripcast.llm.language import LanguageModel, identify_languages
from tripcast.llm.mixing import MixConfig, compute_copy_counts, explode_copies
from tripcast.llm.simhash import find_near_duplicate_groups
from tripcast.llm.token_files import checksum_token_files, write_token_files
from tripcast.llm.tokenizing import Encoder
from tripcast.llm.url_filter import classify_urls, create_rule_table
from tripcast.llm.warc_reader import read_warc, resolve_revisits
from tripcast.llm.warc_writer import ID_FIELD, write_warc
from tripcast.sources.files import resolve_output_dir
from tripcast.sources.tables import read_table

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_MIX = MixConfig(weights=(5, 2, 1), volume=1.0, max_repeats=3.0)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Classify each page's URL using the default rules, or custom rules from a Parquet table."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_rule_table(spark, URL_RULES)
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def page_texts(
    spark: SparkSession, data_dir: str, labelled_table: str = "labelled_pages"
) -> DataFrame:
    """Extract each page's main text with a model trained on a table of (html, main_text)."""
    labelled_pages = read_table(spark, data_dir, labelled_table)
    return learn_and_extract(read_table(spark, data_dir, "pages"), labelled_pages)


def learn_and_extract(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Train on ``labelled_pages`` and return (page_id, url, text, n_chars) for ``pages``."""
    extracted = extract_main_text(pages, fit_extractor(labelled_pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and summarize each page's record.

    Revisit records report the size and digest of the payload their reference resolves to.
    """
    pages = read_table(spark, data_dir, "pages")
    path = f"{resolve_output_dir(spark, output_dir, 'archive')}/warc"
    write_warc(pages, path, captured_at=dt.datetime.now(dt.timezone.utc))
    summary = F.struct(
        F.col("fields")[ID_FIELD.lower()]
        .cast(pages.schema["page_id"].dataType)
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return resolve_revisits(read_warc(spark, path), summary).select(
        "summary.page_id",
        "source.payload_bytes",
        "source.payload_digest",
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("source.page_id")).alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs))
    held_out = _is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the labelled documents that are not held out."""
    return LanguageModel.fit(docs.filter(~_is_held_out()))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of three."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose character edit distance is at most 5% of the longer one's length."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(read_table(spark, data_dir, "documents"), benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights and report the words taken per document.

    Returns one row per input row, derived from its last copy. Duplicate input rows are preserved.
    """
    copy_counts = compute_copy_counts(
        read_table(spark, data_dir, "documents"), SOURCE_MIX
    )
    exploded = explode_copies(copy_counts, keep_skipped=True).fillna(0, "copy")
    return exploded.filter("copy = copies").selectExpr(
        "doc_id", "size", "source_size", "target", "copy * size AS taken", "copies"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one training example per assistant turn in the conversations."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files and report each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return write_and_check_tokens(docs, output_dir, tokenizer_dir)


def write_and_check_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and checksum them; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR")
    encoder = Encoder(os.path.join(resolved_dir, TOKENIZER_FILE), by_word=True)
    path = f"{resolve_output_dir(docs.sparkSession, output_dir, 'corpus')}/tokens"
    write_token_files(docs, path, encoder, EOS_TOKEN_ID)
    return checksum_token_files(docs.sparkSession, path)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
