from collections import Counter

import pytest
import regex
import xxhash

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm.decontamination import (
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
)
from tripcast.llm.window_fingerprints import PackedCounters
from tripcast.sources.tables import create_local_table

TEMPLATE = "which of the following statements is true "
BENCHMARK_ITEMS = [
    (1, samples.generate_text(15, "short")),
    (2, samples.generate_text(70, "long")),
    (3, TEMPLATE + samples.generate_text(20, "third")),
    (4, TEMPLATE + samples.generate_text(20, "fourth")),
    (None, samples.generate_text(15, "short")),
    (5, "too few words"),
    (6, None),
    (7, ""),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_table(spark, items, "item_id long, text string")


def make_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def reference_simhash(weights):
    votes = [0] * 64
    for shingle, weight in weights.items():
        digest = 42
        for word in shingle:
            digest = xxhash.xxh64_intdigest(word.encode(), seed=digest)
        votes = [
            vote + (weight if digest >> b & 1 else -weight)
            for b, vote in enumerate(votes)
        ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def find_leaks_brute_force(rows, settings):
    """Compare every window of every document with every benchmark item."""
    item_freq = Counter(
        s
        for text in {text for _, text in BENCHMARK_ITEMS}
        for s in set(make_shingles(text))
    )

    def compute_weights(shingles):
        idf_weights = {
            s: max(1, 5 - max(1, item_freq[s]).bit_length()) for s in shingles
        }
        return Counter({s: n * idf_weights[s] for s, n in Counter(shingles).items()})

    for doc_id, text in set(rows):
        doc_shingles = make_shingles(text)
        for item_id, item in BENCHMARK_ITEMS:
            window_size = min(len(doc_shingles), len(make_shingles(item)))
            item_weights = compute_weights(make_shingles(item))
            matches = []
            for start in range(
                len(doc_shingles) - window_size + 1 if window_size else 0
            ):
                window_weights = compute_weights(
                    doc_shingles[start : start + window_size]
                )
                similarity = (window_weights & item_weights).total() / (
                    window_weights | item_weights
                ).total()
                if similarity >= settings.min_similarity:
                    distance = (
                        reference_simhash(window_weights)
                        ^ reference_simhash(item_weights)
                    ).bit_count()
                    matches += [(similarity, -start, distance)] * (
                        distance <= settings.radius
                    )
            if matches:
                similarity, neg_start, distance = max(matches)
                yield doc_id, item_id, similarity, -neg_start, window_size + 4, distance


@pytest.mark.parametrize(
    "search", [LeakSearchSettings(), LeakSearchSettings(min_similarity=0.6, radius=9)]
)
def test_find_leaks_matches_brute_force(spark, search, python_steps):
    short, long, templated = (text for _, text in BENCHMARK_ITEMS[:3])
    rows = [
        (0, short),
        (0, short),
        (1, None),
        (2, ""),
        (3, TEMPLATE * 9 + "too few words"),
    ]
    rows += [
        (None, f"{templated.upper()}, and {short}".replace(" ", ",\n")),
        (4, long[:250]),
    ]
    for doc_id in range(10, 50):
        passage = long.split()
        for i in range(doc_id % 3):
            passage[(doc_id + 23 * i) % 70] = "other"
        padding = samples.generate_words(3 * doc_id, doc_id)
        rows.append((doc_id, " ".join(padding + passage + padding[: doc_id % 5])))
    leaks_df = find_leaks(
        samples.documents(spark, rows), make_benchmark_df(spark), search
    )
    expected = list(find_leaks_brute_force(rows, search))
    assert any(row[2] < 1 for row in expected) and not {1, 2, 3, 4} & {
        row[0] for row in expected
    }
    assert_same_rows(collect_rows(leaks_df), expected)
    assert python_steps(leaks_df) == []


def test_finds_similar_passage_despite_large_hamming_distance(spark):
    # Each synthetic variant replaces one interior word, preserving 40 of 45 shingles.
    words = samples.generate_words(49, "quoted")
    substitutions = [(pos, n) for pos in range(4, 45) for n in range(30)]
    variants = [
        " ".join([*words[:pos], f"w{n}", *words[pos + 1 :]]) for pos, n in substitutions
    ]
    item_hash = reference_simhash(Counter(make_shingles(" ".join(words))))
    distances = [
        (reference_simhash(Counter(make_shingles(variant))) ^ item_hash).bit_count()
        for variant in variants
    ]
    distant_ids = [doc_id for doc_id, distance in enumerate(distances) if distance > 14]
    docs = samples.documents(
        spark, [(doc_id, variants[doc_id]) for doc_id in distant_ids]
    )
    items = make_benchmark_df(spark, [(1, " ".join(words))])
    assert distant_ids
    expected = [(doc_id, 1, 0.8, 0, 49, distances[doc_id]) for doc_id in distant_ids]
    assert_same_rows(collect_rows(find_leaks(docs, items)), expected)
    assert drop_contaminated(docs, items).isEmpty()


def test_document_shorter_than_item_uses_single_window(spark):
    words = samples.generate_words(50, "cut")
    question = samples.generate_text(14, 0)
    items = [(n, TEMPLATE + TEMPLATE + samples.generate_text(14, n)) for n in range(8)]
    items = make_benchmark_df(spark, [*items, (8, " ".join(words))])
    rows = [(num_words, " ".join(words[:num_words])) for num_words in (49, 41, 40)]
    # The question matches only 14 of the item's 24 shingles, but 56/66 of the total weight.
    rows += [(1, f"following statements is true {question}")]
    # The trailing partial tile of a long document must not count as a window.
    rows += [(2, " ".join(samples.generate_words(46, "before") + words[:41]))]
    leaks_df = find_leaks(samples.documents(spark, rows), items).drop("bit_distance")
    expected = [
        (49, 8, 45 / 46, 0, 49),
        (41, 8, 37 / 46, 0, 41),
        (1, 0, 56 / 66, 0, 18),
    ]
    assert_same_rows(collect_rows(leaks_df), expected)


def test_drops_only_contaminated_rows(spark, as_if_large):
    clean_rows = samples.make_edge_case_rows()
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[0][1]),
        (None, f"{samples.generate_text(30_000, 0)} {BENCHMARK_ITEMS[1][1]}"),
    ]
    contaminated_rows += [(9, BENCHMARK_ITEMS[2][1])] * 80
    docs = samples.with_conflicting_columns(
        samples.documents(spark, clean_rows + contaminated_rows)
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert_same_rows(collect_rows(clean_df), collect_rows(docs)[: len(clean_rows)])


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaks(
        samples.documents(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).isEmpty()


@pytest.mark.parametrize("scale", [1, 10**6])
def test_packed_counters_compute_strict_weighted_majority_at_both_widths(spark, scale):
    rows = [(-1, 3 * scale), (0b0110, 2 * scale), (-(2**63) + 0b1100, scale)]
    counters = PackedCounters.holding(6 * scale)
    terms = {"weight": "weight", **counters.terms()}
    sum_exprs = [f"sum({term}) AS {name}" for name, term in terms.items()]
    totals_df = create_local_table(spark, rows, "shingle long, weight long").selectExpr(
        *sum_exprs
    )
    assert totals_df.selectExpr(counters.fingerprint()).first()[0] == -(2**63) + 0b1110
