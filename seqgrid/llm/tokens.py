"""Tokenize batches of texts into arrays of 64-bit word and word n-gram hashes."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from seqgrid.plans.shapes import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_PIECE_CHARS = 1 << 17
_WHITESPACE_PATTERN = re.compile(r"\s")

# Maps a character to its normalized form, or to a space if it is a word delimiter. Whitespace must map to a space.
Normalizer = Callable[[str], str]


class TokenHashes(NamedTuple):
    """Token hashes in text order, with the index of each token's source text in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[TokenHashes]) -> TokenHashes:
        """Concatenate the tokens of all parts in order."""
        return cls(*map(np.concatenate, zip(*parts)))

    def ngrams(self, length: int) -> TokenHashes:
        """Hash every n-gram of ``length`` tokens that does not cross a text boundary."""
        count = max(0, len(self.hashes) - length + 1)
        hashes = np.zeros(count, np.uint64)
        for offset in range(length):
            hashes = (
                hashes * np.uint64(GOLDEN_RATIO) + self.hashes[offset : offset + count]
            )
        is_same_text = self.owners[:count] == self.owners[length - 1 :]
        return TokenHashes(
            mix64(hashes[is_same_text]), self.owners[:count][is_same_text]
        )


class CodePointBatch:
    """The code points of several texts in one array, with a space before and after each text."""

    def __init__(self, texts: Sequence[str], first_text_index: int = 0) -> None:
        self._first_owner = first_text_index
        joined = " ".join(["", *texts, ""])
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._points))
        self._bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def folded(self, fold: Normalizer) -> np.ndarray:
        """Return one normalized code per character, with zero for word delimiters."""
        codes = np.zeros(self._alphabet[-1] + 1, np.uint64)
        codes[self._alphabet] = [
            ord(fold(chr(code_point))) ^ ord(" ") for code_point in self._alphabet
        ]
        return codes[self._points]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the source text index for each position. ``positions`` must be sorted ascending."""
        counts = np.diff(np.searchsorted(positions, self._bounds))
        return np.repeat(self._first_owner + np.arange(len(counts)), counts)

    def words(self, fold: Normalizer) -> TokenHashes:
        """Tokenize all texts in the batch into word hashes."""
        codes = self.folded(fold)
        return TokenHashes(hash_words(codes), self.owners(_word_starts(codes)))


def in_pieces(texts: Sequence[str]) -> Iterator[CodePointBatch]:
    """Yield the texts in batches, splitting long texts at whitespace because per-character memory use is high."""
    batch, first_text_index = [], 0
    for text_index, text in enumerate(texts):
        start = 0
        while boundary := _WHITESPACE_PATTERN.search(text, start + _PIECE_CHARS):
            yield CodePointBatch(
                [*batch, text[start : boundary.start()]], first_text_index
            )
            batch = []
            first_text_index = text_index
            start = boundary.end()
        batch.append(text[start:])
    yield CodePointBatch(batch, first_text_index)


def words_of(texts: Sequence[str], fold: Normalizer) -> TokenHashes:
    """Tokenize texts of any length into word hashes."""
    return TokenHashes.joined(batch.words(fold) for batch in in_pieces(texts))


def hash_words(codes: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each run of non-zero codes."""
    starts = _word_starts(codes)
    powers = np.cumprod(np.full(len(codes), GOLDEN_RATIO, np.uint64))
    # Rescale each sum to start at the same power, so the hash is independent of the word's position.
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(GOLDEN_RATIO, -len(codes), 1 << 64)
    )
    return mix64(np.add.reduceat(codes * powers, starts) * inverse_powers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on all input bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def fold_alphanumeric(character: str) -> str:
    """Lowercase Unicode letters, marks and numbers, and map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def _word_starts(codes: np.ndarray) -> np.ndarray:
    is_word_char = codes != 0
    return np.flatnonzero(is_word_char[1:] & ~is_word_char[:-1]) + 1
