from itertools import combinations

import numpy as np
import pytest

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm import jobs
from tripcast.llm.language import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    make_codewords,
)
from tripcast.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, samples.generate_text(30, n, lang), lang)
        for lang in samples.SYLLABLES
        for n in range(40)
    ]
    rows += [(0, None, "aa"), (0, "123", "bb"), (0, "unlabelled", None)]
    return LanguageModel.fit(samples.documents(spark, rows), rows_per_language=20)


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 20])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count):
    codewords = make_codewords(count)
    assert all(2 * (a != b).sum() >= len(a) for a, b in combinations(codewords, 2))
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decoding_corrects_single_bit_errors(model):
    for language, codeword in enumerate(model.codewords):
        for flip_mask in 1 - 2 * np.eye(len(codeword)):
            assert model.decode(8 * codeword * flip_mask).argmax() == language


def test_prediction_uses_full_text_of_unseen_documents(model):
    for language in samples.SYLLABLES:
        text = (
            samples.generate_text(4000, 0, "aa")
            + " "
            + samples.generate_text(12_000, "unseen", language)
        )
        assert model.predict(text, 0.1)[::2] == (language, False)


def test_flags_mixed_or_unknown_language_as_ambiguous(model):
    mixtures = [
        samples.generate_words(n, 0, "aa") + samples.generate_words(100 - n, 0, "cc")
        for n in range(101)
    ]
    ambiguous = [
        n for n, words in enumerate(mixtures) if model.predict(" ".join(words), 0.1)[2]
    ]
    assert ambiguous and 25 < min(ambiguous) and max(ambiguous) < 75
    assert model.predict("未知の文字です", 0.1)[2]


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [*samples.make_edge_case_rows()[:9], (7, "12 + ½ _ 🙂")]
    docs = samples.with_conflicting_columns(samples.documents(spark, rows))
    predictions = collect_rows(
        identify_languages(docs, model).select("lang_pred", "score")
    )
    assert [
        lang for lang, _ in predictions
    ] == "aa aa aa und und und bb aa bb und".split()
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for lang, score in predictions
    )
    expected = [
        row for row, (lang, _) in zip(collect_rows(docs), predictions) if lang != "und"
    ]
    assert_same_rows(collect_rows(drop_unidentified(docs, model)), expected)


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_model_with_zero_or_one_language_accepts_valid_text(spark, label, expected):
    model = LanguageModel.fit(samples.documents(spark, [(1, "kamo", label)]))
    assert model.predict("anything", 0.1) == (*expected, False, False)


def test_held_out_accuracy(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        jobs.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    count, accuracy, ambiguous_rate = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))", "avg(int(ambiguous))"
    ).first()
    assert 250 < count < 420 and accuracy > 0.98 and ambiguous_rate < 0.02
