"""Tests for the FTRL update against the published algorithm, and for the classifier on unseen text."""

import math
import random

import numpy as np
import pytest

from seqgrid.llm.quality import Ftrl, score_quality, train_quality_model
from tests.llm.corpora import (
    SCHEMAS,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def labelled_texts(n_texts, lang):
    """Yield (text, label) pairs, with label 1 for clean text and 0 for deliberately corrupted text."""
    rng = random.Random(lang)
    corruptions = [
        lambda word: f"{word} |",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 9,
    ]
    for n in range(n_texts):
        text = generate_text(rng, rng.randint(20, 80), lang)
        yield (
            (text, 1)
            if n % 2
            else (" ".join(map(rng.choice(corruptions), text.split())), 0)
        )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*labelled_texts(300, "aa"))
    return create_df(spark, enumerate(texts)), create_df(
        spark, enumerate(labels), SCHEMAS["labels"]
    )


@pytest.fixture(scope="module")
def weights(training):
    return train_quality_model(
        *training, max_examples=200, examples_per_task=70, epochs=2
    )


def test_ftrl_update_matches_per_coordinate_reference():
    ftrl = Ftrl(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    rng = random.Random(0)
    state = np.zeros((2, 12))
    z = [0.0] * 12
    n = [0.0] * 12

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        )
        return -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for _ in range(40):
        features, label = {
            i: rng.random() for i in rng.sample(range(12), 3)
        }, rng.randint(0, 1)
        ftrl.update(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in features.items()))
        )
        for i, x in features.items():
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2

    assert ftrl.weights(state) == pytest.approx([compute_weight(i) for i in range(12)])
    assert 0 < np.count_nonzero(ftrl.weights(state)) < 12


def test_classifier_generalizes_to_unseen_vocabulary(spark, weights):
    unseen_docs = create_df(spark, labelled_texts(200, "bb"), "text string, label int")
    assert all(
        (row.score >= 0.5) == row.label
        for row in score_quality(unseen_docs, weights).collect()
    )


def test_weights_are_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, training, weights
):
    docs, labels = training
    docs = with_conflicting_columns(
        docs.union(docs).union(create_df(spark, [(None, "text"), (-1, None)])),
        "label",
        "id",
        "draw",
    )
    labels = labels.union(labels).union(
        create_df(spark, [(None, 1), (-1, None), (-2, 1)], SCHEMAS["labels"])
    )
    new_weights = train_quality_model(
        docs.repartition(5), labels, max_examples=200, examples_per_task=70, epochs=2
    )
    assert np.array_equal(new_weights, weights)


def test_scores_empty_texts_and_does_not_truncate_long_texts(spark, weights):
    prefix = generate_text(random.Random(0), 20_000)
    texts = [None, "", " \n", prefix, prefix, prefix + " SPAM!!" * 300_000]
    scored = score_quality(
        with_conflicting_columns(create_df(spark, enumerate(texts)), "score"), weights
    )
    scores = [score for _, score in sorted(scored.select("doc_id", "score").collect())]

    assert scores[:3] == pytest.approx([1 / (1 + math.exp(-weights[0]))] * 3)
    assert scores[3] == scores[4] > 0.5 > scores[5]


def test_scores_default_to_one_half_without_labels(spark, training):
    docs, labels = training
    assert {
        row.score
        for row in score_quality(
            docs, train_quality_model(docs, labels.limit(0))
        ).collect()
    } == {0.5}
