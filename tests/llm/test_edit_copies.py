import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm import edit_copies, edit_distance
from tripcast.llm.edit_copies import (
    EditSearchSettings,
    compare_texts,
    cluster_near_duplicates,
)
from tripcast.llm.edit_distance import edit_distance_within
from tripcast.llm.edit_embedding import EditEmbedding, symbols
from tripcast.llm.edit_screen import may_be_within
from tripcast.sources.tables import create_local_table


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(text, num_edits, seed):
    """Corrupt the text with random insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def fingerprints(texts):
    return EditEmbedding().fingerprints([symbols(text) for text in texts])


@settings(deadline=None, max_examples=500)
@given(st.text("ab🙂", max_size=14), st.text("ab🙂", max_size=14), st.integers(0, 16))
def test_bounded_distance_matches_levenshtein(first, second, limit):
    expected = levenshtein(first, second)
    assert edit_distance_within(first, second, limit) == (
        expected if expected <= limit else None
    )


@pytest.mark.parametrize("columns", [1, 7, 192])
def test_bounded_distance_is_exact_around_limit(monkeypatch, columns):
    monkeypatch.setattr(edit_distance, "COLUMNS_AT_ONCE", columns)
    monkeypatch.setattr(edit_distance, "_GRAM_TEST_LIMIT", 10)
    for seed in range(40):
        text = samples.generate_text(10 + seed, seed)
        variant = apply_random_edits(text[seed % 9 :] + text[: seed % 13], seed, seed)
        expected = levenshtein(text, variant)
        for pair in ((text, variant), (variant, text)):
            actual = [
                edit_distance_within(*pair, expected + offset)
                for offset in (-1, 0, 1, 500)
            ]
            assert actual == [None, expected, expected, expected]


def test_slide_calls_are_subquadratic_in_edit_count(monkeypatch):
    calls, original_slide = [], edit_distance._slide
    monkeypatch.setattr(
        edit_distance, "_slide", lambda *args: calls.append(1) or original_slide(*args)
    )
    text = samples.generate_text(5000, 0)[:20_000]
    # Synthetic corruption: replace every 20th character.
    variant = "".join(text[pos : pos + 19] + "#" for pos in range(0, len(text), 20))
    assert EditSearchSettings().distance(text, variant) == 1000
    assert len(calls) < 2000


@pytest.mark.parametrize("length", [20, 63, 64, 65, 128, 700])
def test_prefilter_matches_exact_distance_check(length):
    text = "".join(random.Random(length).choices("abde", k=length))
    variants = [
        apply_random_edits(text[n % 5 :] + text[: n % 7], n * length // 150, n)
        for n in range(40)
    ]
    for limit in (0, 1, 2, 7, length // 5):
        candidates = [
            variant for variant in variants if abs(len(variant) - length) <= limit
        ]
        expected = [
            edit_distance_within(text, candidate, limit) is not None
            for candidate in candidates
        ]
        assert (
            list(may_be_within(symbols(text), map(symbols, candidates), limit))
            == expected
        )


def test_avoids_pairwise_verification_for_variants_just_over_limit(monkeypatch):
    texts = [
        apply_random_edits(samples.generate_text(200, 0)[:600], 30, seed)
        for seed in range(150)
    ]
    texts.append(max(texts, key=len) + "##")
    call_counts = Counter()
    original_distance = EditSearchSettings.distance

    def distance_spy(search, first, second):
        call_counts[first] += 1
        return original_distance(search, first, second)

    monkeypatch.setattr(EditSearchSettings, "distance", distance_spy)
    cell = pa.table({"text": texts, "root": range(151), "at_home": [True] * 151})
    assert list(edit_copies._find_cell_links(cell, EditSearchSettings())) == [
        (150, texts.index(texts[-1][:-2]))
    ]
    assert max(call_counts.values()) < 32


def test_fingerprint_is_independent_of_batch():
    texts = [
        "",
        "a",
        "🙂",
        *(samples.generate_text(count, count) for count in range(1, 600)),
    ]
    batched = fingerprints(texts)
    for i in (0, 1, 2, 3, 80, 601):
        assert (fingerprints([texts[i]])[0] == batched[i]).all()
    assert not batched[0].any() and batched[1:].all()


def test_similarity_decreases_with_edits_and_banding_has_high_recall():
    texts = [samples.generate_text(300, seed) for seed in range(200)]
    original = fingerprints(texts)
    edited = [
        fingerprints([apply_random_edits(text, num_edits, text) for text in texts])
        for num_edits in (1, 5, 40)
    ]
    unrelated = np.roll(original, 1, axis=0)
    similarities = [(original == other).mean() for other in [*edited, unrelated]]
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[0] > 0.9 > 0.25 > similarities[-1]
    )
    assert (EditEmbedding().shared_bands(original, edited[1]) > 0).mean() > 0.98
    assert not EditEmbedding().shared_bands(original, unrelated).any()


def test_suffix_edits_change_long_text_fingerprint_proportionally():
    text = samples.generate_text(8000, 0)
    original, edited = fingerprints(
        [text, text[: -len(text) // 4] + "z" * (len(text) // 4)]
    )
    assert 0.65 < (original == edited).mean() < 0.85


def test_compare_texts_verifies_candidates_sharing_a_band(spark):
    text = samples.generate_text(200, 0)
    rows = [(text, text[:500] + "##" + text[500:], text[:-300]), (None, "", "a")]
    df = create_local_table(spark, rows, "a string, b string, c string")
    text_results, null_results = [
        row[0].others for row in df.select(compare_texts("a", ["b", "c"])).collect()
    ]
    assert [result.edit_distance for result in text_results + null_results] == [
        2,
        None,
        0,
        None,
    ]
    assert text_results[1].shared_bands > 0 and [
        result.likeness for result in null_results
    ] == [1, 0]


def test_clusters_match_injected_duplicates(spark):
    rows = [row[:2] for row in samples.make_edge_case_rows()]
    expected = list(
        zip([doc_id for doc_id, _ in rows], [1, 1, 1, 2, 2, 4, None, 1, 5, 6])
    )
    text = samples.generate_text(300, 9)
    for variant_id in range(100, 160):
        rows.append((variant_id, apply_random_edits(text, 2, variant_id)))
        expected.append((variant_id, 100))
    for variant_id in range(200, 210):
        # These suffixes differ pairwise by under 5% of the text; the longer ones below exceed 5%.
        rows.append((variant_id, text + samples.generate_text(20, variant_id)))
        expected.append((variant_id, 200))
    for variant_id in range(300, 310):
        rows.append((variant_id, text + samples.generate_text(60, variant_id)))
        expected.append((variant_id, variant_id))
    docs = samples.with_conflicting_columns(samples.documents(spark, rows))
    assert_same_rows(collect_rows(cluster_near_duplicates(docs)), expected)


def test_limit_scales_with_length_and_duplicates_need_no_shared_band(spark):
    # Synthetic corruption: evenly spaced insertions, at 5% of the new length and one edit over.
    texts = []
    for seed, suffix in [(0, ""), (1, "#")]:
        text = samples.generate_text(2000, seed)[:9500]
        texts += [
            text,
            "".join(text[pos : pos + 19] + "#" for pos in range(0, 9500, 19)) + suffix,
        ]
    assert not EditEmbedding().shared_bands(
        fingerprints(texts[:1]), fingerprints(texts[1:2])
    )[0]
    clusters_df = cluster_near_duplicates(
        samples.documents(spark, list(enumerate(texts)))
    )
    assert_same_rows(collect_rows(clusters_df), [(0, 0), (1, 0), (2, 2), (3, 3)])
    assert EditSearchSettings().distance(*texts[:2]) == 500


@pytest.mark.parametrize("share", [0.05, 0.3])
def test_clusters_match_brute_force_across_blocks(spark, monkeypatch, share):
    monkeypatch.setattr(edit_copies, "BLOCK_CHARACTERS", 100)
    originals = [samples.generate_text(count, count, "ee") for count in range(1, 20)]
    variants = [
        apply_random_edits(t, int(share * len(t)) + n // 2, f"{t}{n}")
        for t in originals
        for n in range(3)
    ]
    rows = list(enumerate(["", "a", "🙂", *originals, *variants]))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(rows, 2)
        if abs(len(a) - len(b)) <= (limit := share * max(len(a), len(b)))
        and levenshtein(a, b) <= limit
    ]
    # With a single wide band, almost no near duplicates share a bucket.
    search = EditSearchSettings(EditEmbedding(1, 1, 200), max_share=share)
    clusters_df = cluster_near_duplicates(samples.documents(spark, rows), search)
    assert edges and dict(
        collect_rows(clusters_df)
    ) == samples.reference_connected_components(range(len(rows)), edges)


def test_empty_input_yields_no_clusters(spark):
    assert cluster_near_duplicates(samples.documents(spark, [])).isEmpty()
