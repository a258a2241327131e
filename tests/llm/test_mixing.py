import math
from collections import Counter

import pytest

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm import jobs
from tripcast.llm.mixing import MixConfig, compute_copy_counts, mix_sources
from tripcast.sources.tables import read_table


def reference_targets(sizes, weights, volume=1.0):
    """Allocate target sizes by weight, capping each source at 3x and redistributing the excess."""
    targets, uncapped = {}, set(sizes)
    while True:
        remaining = volume * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining * weights[s] / sum(weights[t] for t in uncapped)
            for s in uncapped
        }
        capped = {s: 3.0 * sizes[s] for s in uncapped if shares[s] > 3 * sizes[s]}
        if not capped:
            return targets | shares
        targets, uncapped = targets | capped, uncapped - capped.keys()


def test_copy_counts_match_reference_targets(spark, python_steps):
    counts = {"B": 30, "a": 9000, "b": 600, "c": 1200, "é": 3000, None: 2000}
    rows = [
        (n, "w " * (n % 9), None, source)
        for source in counts
        for n in range(counts[source])
    ]
    docs = samples.documents(spark, [*rows, (0, None, None, "d")])
    sizes = Counter(d=0)
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = reference_targets(
        sizes, dict(zip(["B", "a", "b", "c", "d", "é", None], [5, 2, 1] * 3))
    )
    copy_counts_df = compute_copy_counts(docs, MixConfig((5, 2, 1)))
    sampled_sizes = Counter()
    for *_, source, size, source_size, target, copies in collect_rows(copy_counts_df):
        assert source_size == sizes[source] and math.isclose(target, targets[source])
        rate = target / source_size if source_size else 0
        assert math.floor(rate) <= copies <= min(3, math.ceil(rate))
        sampled_sizes[source] += size * copies
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert python_steps(copy_counts_df) == []


def test_mix_replicates_whole_rows_regardless_of_partitioning(spark, as_if_large):
    docs = samples.with_conflicting_columns(
        samples.documents(spark, samples.make_edge_case_rows())
    )
    config = MixConfig({"x": 1, None: 1, "y": 1}, volume=0.5)
    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    actual = collect_rows(mixed_df)
    assert set(actual) <= set(collect_rows(docs))
    by_source = Counter(row[3] for row in actual)
    assert (by_source["x"], by_source[None], by_source[""]) == (3 * 4, 3 * 2, 0)
    assert_same_rows(collect_rows(mix_sources(docs.repartition(3), config)), actual)


def test_job_reports_every_document(spark, small_dir):
    report = jobs.source_mix(spark, small_dir).collect()
    texts = dict(
        collect_rows(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    )
    assert {row.doc_id: row.size for row in report} == {
        i: len(t.split()) for i, t in texts.items()
    }
    assert {row.taken / row.size for row in report} == {0, 1, 2, 3}


def test_job_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [(1, "a b", None, "rare")] * 2 + [(None, None, None, "rare")] * 2
    rows += [(2, "c " * 500, None, "usual")]
    samples.documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = jobs.source_mix(spark, str(tmp_path)).filter("source_size = 4")
    expected = [(1, 2, 6)] * 2 + [(None, 0, 0)] * 2
    assert_same_rows(collect_rows(report.select("doc_id", "size", "taken")), expected)


def test_targets_are_deterministic_with_thousands_of_sources(spark):
    sizes = {f"site-{n:04d}": 1 + n * n % 97 for n in range(3000)}
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    docs = samples.documents(spark, rows)
    config = MixConfig((0.7, 0.2, 0.1), volume=1.5)
    first, second = (
        dict(collect_rows(compute_copy_counts(df, config).select("source", "target")))
        for df in (docs, docs.repartition(3))
    )
    assert first == second
    assert first == pytest.approx(
        reference_targets(sizes, dict(zip(sizes, config.weights * 1000)), 1.5)
    )


def test_mix_is_empty_for_zero_weights_or_empty_input(spark):
    docs = samples.documents(spark, [(1, "a b", None, "x"), (2, "c", None, None)])
    assert mix_sources(docs, MixConfig({"x": 0})).isEmpty()
    assert mix_sources(docs.filter("false"), MixConfig((5, 2, 1))).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig({"a": -1})
