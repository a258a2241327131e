"""Synthetic text generators and edge-case DataFrames for tests."""

import random

from pyspark.sql import functions as F

from tripcast.sources.tables import create_local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ko ku ma mo mu ta to".split(),
    "bb": "sch ein ich ber lin gen ter ung".split(),
    "cc": "ré oux eau vi è que lé oi".split(),
    "dd": "ña ción ez ll dos ya í ro".split(),
    "ee": "да но ви ж ст ра ли ко".split(),
    "ff": "wh th y pp ff wy dd x".split(),
}
CONFLICTING_COLUMNS = "_key _salt _source _quota row size copies copy fingerprint score key origin".split()


def generate_words(num_words, seed, language="aa"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed, language="aa"):
    return " ".join(generate_words(num_words, seed, language))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    return create_local_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def make_edge_case_rows():
    return [
        (1, generate_text(40, 1), "aa", "x"),
        (1, generate_text(40, 1), "aa", "x"),
        (1, generate_text(40, 2), "aa", "y"),
        (2, None, None, None),
        (3, "", "aa", "x"),
        (4, " \t\n", "bb", ""),
        (None, generate_text(40, 3, "bb"), "bb", None),
        (None, generate_text(40, 1), None, "y"),
        (5, generate_text(30_000, 4, "bb"), "bb", "y"),
        (6, "🙂 É\u00a0\x00", "aa", "x"),
    ]


def with_conflicting_columns(df):
    """Add columns that collide with operators' internal and output columns, plus a dotted name."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
