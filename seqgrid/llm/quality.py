"""Text quality scoring with logistic regression on hashed word n-grams.

The features are word 1- and 2-grams, plus word-shape 1- to 3-grams, which generalize to
out-of-vocabulary words. Training uses FTRL-Proximal updates (McMahan et al., 2013). Each task
trains on its own shard of the examples, and the optimizer states are averaged after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.batches import text_chunks
from seqgrid.llm.tokens import CodePointBatch, TokenHashes, in_pieces, hash_words
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import register_pickle_by_value, repartition_by_keys

register_pickle_by_value(__name__)

FEATURE_BITS = 18
_INTERCEPT_FEATURE = 0
_REPEATED_WORD_FEATURE = 1


class Ftrl(NamedTuple):
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 regularization.

    The optimizer state has one column per feature and two rows: ``z``, the adjusted gradient sum,
    and ``n``, the sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss. Most are exactly zero."""
        z, n = state
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``state`` in place from one sparse training example."""
        z, n = active_state = state[:, feature_indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[:, feature_indices] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
    examples_per_task: int = 2_000,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> np.ndarray:
    """Train on the full text of labeled documents and return one weight per hashed feature.

    At most ``max_examples`` labeled documents are sampled by a seeded hash of the id. Labels are
    0 or 1; multiple labels for one id are averaged. Null ids, null labels and labels with no matching
    document are ignored, and documents are deduplicated. With no examples, all weights are zero.
    The result does not depend on row order or partitioning.
    """
    require_at_least(
        1, max_examples=max_examples, examples_per_task=examples_per_task, epochs=epochs
    )
    texts_df = docs.select(id_column, text).toDF("id", "text")
    valid_labels_df = labels.select(id_column, label).toDF("id", "label").dropna()
    sampled_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(texts_df.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_examples)
    )
    examples_df = materialize(
        texts_df.join(F.broadcast(materialize(sampled_labels_df)), "id").distinct()
    )
    n_tasks = math.ceil(examples_df.count() / examples_per_task)

    state = np.zeros((2, 1 << FEATURE_BITS))
    for epoch in range(epochs if n_tasks else 0):
        epoch_df = examples_df.withColumn(
            "draw", F.xxhash64(F.lit(seed), F.lit(epoch), "id", "text")
        )
        state = _train_epoch(
            epoch_df.withColumn("task", F.pmod("draw", F.lit(n_tasks))), state, ftrl
        )
    return ftrl.weights(state)


def score_quality(
    docs: DataFrame, weights: np.ndarray, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed only from each row's full text.

    Null text and text without words get the intercept-only score. Duplicate rows get equal scores,
    and empty input returns no rows. Other columns are preserved; an existing ``score`` is overwritten.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        logits = [np.zeros(0)]
        for chunk in text_chunks(texts):
            row_offsets, feature_indices, values = _vectorize_texts(chunk)
            logits.append(
                np.add.reduceat(
                    broadcast_weights.value[feature_indices] * values, row_offsets
                )
            )
        return pa.array(_sigmoid(np.concatenate(logits)))

    return docs.withColumn("score", score_batch(text))


def _train_epoch(examples_df: DataFrame, state: np.ndarray, ftrl: Ftrl) -> np.ndarray:
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        labels = iter(shard["label"].to_pylist())
        for chunk in text_chunks(shard["text"]):
            row_offsets, feature_indices, values = _vectorize_texts(chunk)
            for example in zip(
                np.split(feature_indices, row_offsets[1:]),
                np.split(values, row_offsets[1:]),
                labels,
            ):
                ftrl.update(local_state, *example)
        return pa.table(
            {
                "task": shard["task"][:1],
                "state": [local_state.astype(np.float32).tobytes()],
            }
        )

    states = (
        repartition_by_keys(examples_df, ["task"])
        .groupBy("task")
        .applyInArrow(train_shard, "task bigint, state binary")
        .collect()
    )
    broadcast_state.unpersist()
    state_sum = sum(
        np.frombuffer(row.state, np.float32).astype(float) for row in sorted(states)
    )
    return state_sum.reshape(state.shape) / len(states)


def _vectorize_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix with one row per text, as row offsets, feature indices and values.

    Each value is the square root of the feature's relative frequency among the text's n-grams, so
    every row has unit L2 norm, excluding the intercept.
    """
    words, shapes = map(
        TokenHashes.joined, zip(*map(_words_and_shapes, in_pieces(texts)))
    )
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    shapes.hashes[1:][is_repeat] = _REPEATED_WORD_FEATURE

    ngrams = chain(map(words.ngrams, (1, 2)), map(shapes.ngrams, (1, 2, 3)))
    intercepts = np.arange(len(texts)) << FEATURE_BITS | _INTERCEPT_FEATURE
    entries, counts = np.unique(
        np.concatenate([intercepts, *map(_encode_entries, ngrams)]), return_counts=True
    )
    row_offsets = np.searchsorted(entries, intercepts)
    values = np.sqrt(
        counts
        / np.maximum(np.add.reduceat(counts, row_offsets) - 1, 1)[
            entries >> FEATURE_BITS
        ]
    )
    values[row_offsets] = 1
    return row_offsets, entries & ((1 << FEATURE_BITS) - 1), values


def _words_and_shapes(characters: CodePointBatch) -> tuple[TokenHashes, TokenHashes]:
    words = characters.words(_normalize_word_char)
    char_classes = characters.folded(_normalize_shape_char)
    return words, TokenHashes(
        ~hash_words(
            char_classes[np.append(True, char_classes[1:] != char_classes[:-1])]
        ),
        words.owners,
    )


def _encode_entries(ngrams: TokenHashes) -> np.ndarray:
    """Pack each n-gram's text index and feature index into a single integer."""
    feature_indices = np.maximum(
        (ngrams.hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
        _INTERCEPT_FEATURE + 1,
    )
    return ngrams.owners << FEATURE_BITS | feature_indices


def _normalize_word_char(character: str) -> str:
    return " " if character.isspace() else character.lower()[0]


def _normalize_shape_char(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else _normalize_word_char(character)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
