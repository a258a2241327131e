from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import samples
from tests.support import collect_rows, session_settings, write_table
from tripcast.sources.files import OUTPUT_SETTING

BENCHMARK_TEXT = samples.generate_text(25, "item")


def run_stages(spark, data_dir, rows):
    """Run the pipeline on ``rows`` and read back each stage's Parquet output."""
    docs = samples.with_conflicting_columns(samples.documents(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    write_table(data_dir, "benchmark", [{"item_id": 1, "text": BENCHMARK_TEXT}])
    with session_settings(spark, {OUTPUT_SETTING: f"{data_dir}/out"}):
        result_df = corpus_pipeline.run_pipeline(spark, str(data_dir))
    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted(data_dir.glob("out/stages-*/[1-5]-*"))
    ]
    assert [df.columns for df in stage_dfs] == [docs.columns] * 4 + [result_df.columns]
    return stage_dfs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = enumerate(["aa", "bb"] * 20, start=10)
    rows = [
        (n, samples.generate_text(400, n, lang), lang, "z") for n, lang in languages
    ]
    rows += [
        (60, rows[0][1].upper(), "aa", "z"),
        (61, f"{samples.generate_text(50, 0)} {BENCHMARK_TEXT}", "aa", "z"),
    ]
    rows += samples.make_edge_case_rows()[:9]
    stage_dfs = run_stages(spark, tmp_path, rows)
    identified, deduped, decontaminated, mixed, written = (
        Counter(collect_rows(df.select("doc_id"))) for df in stage_dfs
    )
    assert Counter(row[:1] for row in rows) - identified == {(2,): 1, (3,): 1, (4,): 1}
    assert identified - deduped == {(1,): 1, (None,): 1, (60,): 1}
    assert deduped - decontaminated == {(61,): 1}
    assert (
        mixed.keys() <= decontaminated.keys()
        and mixed != decontaminated
        and written == mixed
    )
    spans = sorted(collect_rows(stage_dfs[-1].select("start", "n_tokens")))
    assert [start for start, _ in spans] == [0, *map(sum, spans[:-1])]


@pytest.mark.parametrize("chosen, most", [(None, 5 * 2**20), ("1m", 2 * 2**20)])
def test_limits_arrow_batch_size_for_long_documents(spark, chosen, most):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: chosen or "64m"}):
        if chosen is None:
            spark.conf.unset(config_key)
        corpus_pipeline.keep_known_languages(spark, samples.documents(spark, []), "")
        texts_df = spark.range(200, numPartitions=1).selectExpr(
            "rpad(id, 100000, 'a') AS text"
        )
        assert max(collect_rows(texts_df.mapInArrow(get_batch_sizes, "size long"))) < (
            most,
        )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert all(df.isEmpty() for df in run_stages(spark, tmp_path, []))
