import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from tests.support import collect_rows
from tripcast.operators import labels
from tripcast.operators.ranking import (
    compute_ndcg_at_k,
    rank_classes,
    evaluate_ranking,
    explode_ranking,
)
from tripcast.sources.tables import create_local_table


@pytest.fixture
def ranking(spark):
    """Return four identical rankings with true labels at ranks 1, 2, 5 and outside the top 5."""
    scores = [0.1, 0.3, 0.3, 0.2, 0.05, 0.05]
    rows = [(label, scores, scores) for label in "1245"]
    schema = "label string, margins array<double>, probabilities array<double>"
    return rank_classes(create_local_table(spark, rows, schema), list("012345"), 5)


def test_explode_ranking_returns_rows_in_rank_order(ranking):
    rows = collect_rows(
        explode_ranking(ranking.filter("label = '1'"), [], "class", "p")
    )
    assert rows == [
        (1, "1", 0.3),
        (2, "2", 0.3),
        (3, "3", 0.2),
        (4, "0", 0.1),
        (5, "4", 0.05),
    ]


def test_evaluate_ranking_returns_error_rate_and_ndcg(ranking):
    assert collect_rows(evaluate_ranking(ranking, "label")) == [
        (4, 0.75, pytest.approx(0.5044456402))
    ]


def test_ndcg_matches_mllib_for_every_k(ranking):
    predictions_df = ranking.select(
        F.col("top_labels").cast("array<double>").alias("prediction"),
        F.array(F.col("label").cast("double")).alias("label"),
    )
    for k, _, _, ndcg in collect_rows(compute_ndcg_at_k(ranking, "label", 5)):
        assert ndcg == pytest.approx(
            RankingEvaluator(metricName="ndcgAtK", k=k).evaluate(predictions_df)
        )


def test_labels_are_indexed_in_code_point_order(spark, monkeypatch):
    df = create_local_table(
        spark, [("ZZ",), ("other",), (None,), ("AA",), ("ZZ",)], "label string"
    )
    expected = [("AA", 0, 1, 3), ("ZZ", 1, 2, 3), ("other", 2, 1, 3)]
    assert collect_rows(labels.build_label_index(df, "label")) == expected
    monkeypatch.setattr(labels, "MAX_CLASSES", 2)
    with pytest.raises(ValueError, match="too many for a class label"):
        labels.class_counts(df, "label")
