"""Identify a document's languages and their proportions using a mixture model.

Each word is assumed to come from one language, with a likelihood based on its character n-grams.
Expectation-maximisation estimates a document's proportions over all languages. Languages are then
added greedily in descending order of proportion, and the mixture is refitted for each candidate set.
The set with the highest likelihood after a per-language penalty is selected, similar to Lui, Lau and
Baldwin (2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.batches import text_chunks
from seqgrid.llm.columns import ROW, pack_row, unpack_row
from seqgrid.llm.tokens import GOLDEN_RATIO, CodePointBatch, in_pieces
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.shapes import register_pickle_by_value, with_costly_columns

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_BUCKET_BITS = 17
# Probability mass spread uniformly over all buckets so that unseen n-grams have nonzero probability.
_SMOOTHING = 0.01
# Floor on a word's likelihood relative to its most likely language. Limits the influence of names and codes.
_MIN_WORD_LIKELIHOOD = 1e-4


class LanguageModel(NamedTuple):
    """Log probabilities of hashed character n-grams, with one row per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", max_languages: int = 256
) -> LanguageModel:
    """Train a model from character 1- to 3-gram counts over the full text of all labelled documents.

    Rows with a null language, null text or no letters are ignored, and duplicate rows are counted
    each time. The model uses 0.5 MB per language. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    labelled = (
        docs.select(lang, text).toDF("lang", "text").filter(F.col("lang").isNotNull())
    )
    languages = sorted(
        language
        for (language,) in labelled.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"{lang} has more than {max_languages} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.int64)
        for batch in batches:
            for language, language_counts in zip(languages, counts):
                chunks = text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for code_points in chain.from_iterable(map(in_pieces, chunks)):
                    buckets = np.concatenate(_ngram_buckets(code_points)[0])
                    language_counts += np.bincount(
                        buckets, minlength=len(language_counts)
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = (
        labelled.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.toArrow()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed_indexes = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed_indexes] / counts[observed_indexes].sum(
        axis=1, keepdims=True
    )
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << _BUCKET_BITS)
    return LanguageModel(
        [languages[index] for index in observed_indexes],
        np.log(smoothed).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    penalty: float = 3.0,
    iterations: int = 8,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to each row, based only on that row's full text.

    ``lang_shares`` lists the selected languages and their word shares in descending order of share.
    ``lang_pred`` is the top language, with ties broken alphabetically. ``score`` is its share times
    its posterior probability against the unselected languages. Each additional language must improve
    the log likelihood by ``penalty * log(1 + words)``.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with
    a score of 0 and no shares. Duplicate rows get identical results, and empty input produces an
    empty result. Input columns are preserved unless an output column has the same name.
    """
    require_at_least(1, iterations=iterations)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("score double, shares array<struct<lang: string, share: double>>")
    def mixture_udf(texts: pa.Array) -> pa.Array:
        model = LanguageModel(*broadcast_model.value)
        predictions = [
            row
            for chunk in text_chunks(texts)
            for row in _infer_languages(chunk, model, penalty, iterations)
        ]
        shares_type = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
        return pa.array(
            predictions, pa.struct({"score": pa.float64(), "shares": shares_type})
        )

    return unpack_row(
        with_costly_columns(pack_row(docs), mixture=mixture_udf(F.col(ROW)[text])),
        lang_pred=F.coalesce(F.get("mixture.shares.lang", 0), F.lit(UNDETERMINED)),
        score=F.col("mixture.score"),
        lang_shares=F.col("mixture.shares"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the rows for which ``identify_languages`` detects a language with a score of at least ``min_score``.

    The default accepts an even mixture of two languages. Duplicate rows are kept or dropped together,
    and all columns pass through unchanged regardless of name.
    """
    scored = identify_languages(pack_row(docs, text=F.col(text)), model)
    return unpack_row(
        scored.filter((F.size("lang_shares") > 0) & (F.col("score") >= min_score))
    )


def _normalize_letter(character: str) -> str:
    return character.lower()[0] if character.isalpha() else " "


def _ngram_buckets(
    code_points: CodePointBatch,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the 1-, 2- and 3-gram hash buckets per letter, and each word's starting letter offset and text index."""
    codes = code_points.folded(_normalize_letter)
    letter_indexes = np.flatnonzero(codes)
    previous_codes = codes[letter_indexes - 1]
    buckets, hashes = [], np.uint64(0)
    for context_codes in (
        codes[letter_indexes],
        previous_codes,
        codes[letter_indexes + 1],
    ):
        hashes = (hashes + context_codes) * np.uint64(GOLDEN_RATIO)
        buckets.append((hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64))
    word_starts = np.flatnonzero(previous_codes == 0)
    return buckets, word_starts, code_points.owners(letter_indexes[word_starts])


def _word_likelihoods(
    code_points: CodePointBatch, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's likelihoods relative to its most likely language (one row per language) and its text index."""
    buckets, word_starts, text_indexes = _ngram_buckets(code_points)
    # Average over the three n-gram orders because they cover the same letters.
    log_likelihoods = np.stack(
        [
            np.add.reduceat(sum(map(log_probs.take, buckets)), word_starts)
            for log_probs in model.log_probabilities
        ]
    ) / len(buckets)
    return (
        np.exp(
            np.maximum(
                log_likelihoods - log_likelihoods.max(axis=0),
                np.log(_MIN_WORD_LIKELIHOOD),
            )
        ),
        text_indexes,
    )


def _infer_languages(
    texts: Sequence[str], model: LanguageModel, penalty: float, iterations: int
) -> list[tuple]:
    """Return the score and language shares for each text."""
    results: list[tuple] = [(0.0, [])] * len(texts)
    if not model.languages:
        return results
    likelihoods, text_indexes = map(
        np.hstack,
        zip(
            *(_word_likelihoods(code_points, model) for code_points in in_pieces(texts))
        ),
    )
    if not len(text_indexes):
        return results
    nonempty_indexes, n_words = np.unique(text_indexes, return_counts=True)
    monolingual_loglik = _sum_by_text(np.log(likelihoods), n_words)
    shares = _select_languages(
        likelihoods,
        n_words,
        monolingual_loglik,
        penalty * np.log1p(n_words),
        iterations,
    )

    ranking = np.argsort(-shares, axis=0, kind="stable")
    top = ranking[0], np.arange(len(n_words))
    unselected_loglik = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_loglik), axis=0
    )
    scores = np.minimum(
        1,
        shares[top]
        * np.exp(
            monolingual_loglik[top]
            - np.logaddexp(monolingual_loglik[top], unselected_loglik)
        ),
    )
    for index, score, text_shares, order in zip(
        nonempty_indexes, scores, shares.T, ranking.T
    ):
        results[index] = (
            score,
            [
                (model.languages[lang], text_shares[lang])
                for lang in order[: np.count_nonzero(text_shares)]
            ],
        )
    return results


def _select_languages(
    likelihoods: np.ndarray,
    n_words: np.ndarray,
    monolingual_loglik: np.ndarray,
    penalties: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Return the shares of the language set with the best penalised likelihood, shaped ``(n_languages, n_texts)``."""
    all_shares, loglik_upper_bound = _fit_shares(
        likelihoods, n_words, np.ones_like(monolingual_loglik), iterations
    )
    ranks = np.argsort(np.argsort(-all_shares, axis=0, kind="stable"), axis=0)
    best_shares = np.eye(len(likelihoods))[:, monolingual_loglik.argmax(axis=0)]
    best_loglik = monolingual_loglik.max(axis=0) - penalties
    for set_size in range(2, len(likelihoods) + 1):
        # The full mixture bounds the likelihood of any subset, so most texts need no refit.
        can_improve = loglik_upper_bound - set_size * penalties > best_loglik
        if not can_improve.any():
            break
        initial_shares = np.where(ranks < set_size, all_shares, 0)[:, can_improve]
        shares, loglik = _fit_shares(
            likelihoods[:, np.repeat(can_improve, n_words)],
            n_words[can_improve],
            initial_shares,
            iterations,
        )
        loglik -= set_size * penalties[can_improve]
        is_better = loglik > best_loglik[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_shares[:, improved], best_loglik[improved] = (
            shares[:, is_better],
            loglik[is_better],
        )
    return best_shares


def _fit_shares(
    likelihoods: np.ndarray, n_words: np.ndarray, shares: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``shares`` by expectation-maximisation and also return each text's log likelihood. Zero shares stay zero."""
    for _ in range(iterations):
        joint = likelihoods * np.repeat(shares, n_words, axis=1)
        shares = _sum_by_text(joint / joint.sum(axis=0), n_words) / n_words
    return shares, _sum_by_text(
        np.log((likelihoods * np.repeat(shares, n_words, axis=1)).sum(axis=0)), n_words
    )


def _sum_by_text(word_values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(word_values, np.cumsum(n_words) - n_words, axis=-1)
