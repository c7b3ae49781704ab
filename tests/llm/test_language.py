"""Tests for language identification and mixture proportions on synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F

from seqgrid.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    invalid_rows = [(None, "null text"), ("12 + 3", "no letters"), ("no label", None)]
    return train_language_model(create_df(spark, rows + invalid_rows, LABELLED_SCHEMA))


def test_recovers_languages_and_proportions_from_mixed_text(spark, model):
    rng = random.Random(1)
    mixtures = [
        {"aa": 3},
        {"cc": 400},
        {"bb": 70, "aa": 30},
        {"cc": 500, "aa": 300, "bb": 200},
    ]
    mixtures += [{"aa": 50_000, "bb": 150_000}, {"aa": 980, "cc": 20}]
    texts = [
        ". ".join(
            generate_text(rng, n_words, lang) for lang, n_words in mixture.items()
        )
        for mixture in mixtures
    ]
    actual = sorted(
        identify_languages(create_df(spark, enumerate(texts)), model)
        .drop("text")
        .collect()
    )

    assert model.languages == ["aa", "bb", "cc"]
    for row, mixture in zip(actual, mixtures, strict=True):
        shares = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert dict(row.lang_shares) == pytest.approx(shares, abs=0.01)
        assert row.lang_pred == row.lang_shares[0].lang == max(mixture, key=mixture.get)
        assert row.score == pytest.approx(max(shares.values()), abs=0.01)


def test_penalty_suppresses_language_of_isolated_foreign_words(spark, model):
    docs = create_df(
        spark,
        [
            (
                0,
                f"{generate_text(random.Random(2), 200)} {generate_text(random.Random(2), 2, 'cc')}",
            )
        ],
    )
    assert dict(identify_languages(docs, model).first().lang_shares) == {"aa": 1.0}
    assert "cc" in dict(
        identify_languages(docs, model, penalty=0.1).first().lang_shares
    )


def test_handles_edge_case_rows(spark, model):
    without_letters = [(1, None), (2, ""), (3, "12 + 3 = 15!")]
    unknown_script = (4, "ᚠᚢᚦ ᚨᚱᚲ")
    known_rows = [(None, "SCHUNG VEREIN")] * 2
    docs = with_conflicting_columns(
        create_df(spark, [*without_letters, unknown_script, *known_rows]),
        "row",
        "mixture",
        "score",
    )
    predictions = identify_languages(docs, model)

    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "aa", 0.33),
        *[(None, "bb", 1.0)] * 2,
    ]
    actual = predictions.select("doc_id", "lang_pred", F.round("score", 2), "row")
    assert_same_rows(actual, [(*row, "theirs") for row in expected])
    assert_same_rows(
        filter_by_language_score(docs, model),
        [(*row, *["theirs"] * 3) for row in known_rows],
    )


def test_empty_model_predicts_undetermined(spark):
    docs = create_df(spark, [("some words", None)], LABELLED_SCHEMA)
    assert_same_rows(
        identify_languages(docs, train_language_model(docs)),
        [("some words", None, "und", 0.0, [])],
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            create_df(spark, [("x", lang) for lang in SYLLABLES], LABELLED_SCHEMA),
            max_languages=2,
        )
