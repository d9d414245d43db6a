"""Tokenization and word-shape features for each token and its context window.

A token is a run of letters, a run of digits, or a single other character. Its shape encodes a
word's case, a number's length and range, the type of punctuation, and whether a space precedes it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from landfall.llm.batches import RaggedArray

# Number of context tokens on each side that contribute to a token's features.
CONTEXT_RADIUS = 4

# Punctuation characters and short cue words that each get a dedicated shape.
PUNCTUATION = ".-+@():/[]_,=#\n"
CUE_WORDS = ("at", "dot", "com", "org", "net", "edu", "tel", "fax", "ip", "no", "v")

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_MAX_NUMBER_LENGTH = 20

# Shape ids in order: padding between texts, three word casings, cue words, punctuation, numbers.
_GAP, _LOWER, _CAPITALISED, _UPPER = range(4)
_FIRST_CUE_SHAPE = 4
_OTHER_PUNCTUATION_SHAPE = _FIRST_CUE_SHAPE + len(CUE_WORDS)
_FIRST_NUMBER_SHAPE = _OTHER_PUNCTUATION_SHAPE + 1 + len(PUNCTUATION)
_N_SHAPES = 2 * (_FIRST_NUMBER_SHAPE + 3 * _MAX_NUMBER_LENGTH)

# A feature template is a shape unigram or bigram starting at a given relative offset.
_SINGLES = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
_PAIRS = range(-2, 2)
N_FEATURES = len(_SINGLES) * _N_SHAPES + len(_PAIRS) * _N_SHAPES**2


def _build_byte_lookup(
    default: int, *entries: tuple[bytes | range, int | range]
) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for byte_values, value in entries:
        table[list(byte_values)] = value
    return table


_BYTE_CLASSES = _build_byte_lookup(
    _MARK,
    (b" \t\v\f\r", _SPACE),
    (string.ascii_letters.encode(), _LETTER),
    (range(0x80, 0x100), _LETTER),
    (string.digits.encode(), _DIGIT),
)
_SHAPE_BY_FIRST_BYTE = _build_byte_lookup(
    _OTHER_PUNCTUATION_SHAPE,
    (string.ascii_lowercase.encode(), _LOWER),
    (range(0x80, 0x100), _LOWER),
    (string.ascii_uppercase.encode(), _CAPITALISED),
    (string.digits.encode(), _FIRST_NUMBER_SHAPE),
    (PUNCTUATION.encode(), range(_OTHER_PUNCTUATION_SHAPE + 1, _FIRST_NUMBER_SHAPE)),
)


@dataclass(frozen=True)
class TokenSequence:
    """The tokens of a batch of texts in one sequence, with padding (gap) tokens between texts.

    ``starts`` and ``ends`` are the byte offsets of the non-padding tokens, and ``places`` holds
    their indices in ``shapes``.
    """

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> TokenSequence:
        """Tokenize texts given as rows of UTF-8 bytes."""
        classes = _BYTE_CLASSES[texts.values]
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _MARK)
        is_boundary[texts.offsets] = True
        is_non_space = classes != _SPACE
        starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
        ends = np.flatnonzero(is_boundary[1:] & is_non_space) + 1
        starts_by_text = RaggedArray(starts, np.searchsorted(starts, texts.offsets))
        is_adjacent = np.append(starts == np.roll(ends, 1), False)
        is_adjacent[starts_by_text.offsets] = False
        positions = np.arange(len(starts)) + CONTEXT_RADIUS * starts_by_text.owners
        shapes = np.full(len(starts) + CONTEXT_RADIUS * len(texts), _GAP, np.int32)
        shapes[positions] = (
            2 * _compute_shapes(texts.values, starts, ends) + is_adjacent[:-1]
        )
        return cls(starts, ends, positions, shapes)

    @property
    def is_gap(self) -> np.ndarray:
        """A boolean mask of the padding positions between texts."""
        return self.shapes == _GAP

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per template, holding the feature index of each sequence position."""
        padded = np.pad(self.shapes, CONTEXT_RADIUS, constant_values=_GAP)
        base_index = 0

        def get_shapes_at(offset: int) -> np.ndarray:
            return padded[CONTEXT_RADIUS + offset :][: len(self.shapes)]

        for offset in _SINGLES:
            yield base_index + get_shapes_at(offset)
            base_index += _N_SHAPES
        for offset in _PAIRS:
            yield base_index + get_shapes_at(offset) * _N_SHAPES + get_shapes_at(
                offset + 1
            )
            base_index += _N_SHAPES**2


def _compute_shapes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    shapes = _SHAPE_BY_FIRST_BYTE[data[starts]].astype(np.int32)
    lengths = ends - starts

    def encode_prefixes(token_indices: np.ndarray) -> np.ndarray:
        """Pack up to three leading bytes of each token into an integer, lowercasing letters."""
        offsets = starts[token_indices, None] + np.arange(3)
        prefix_bytes = (data.take(offsets, mode="clip") | 0x20) * (
            offsets < ends[token_indices, None]
        )
        return prefix_bytes @ [1 << 16, 1 << 8, 1]

    def encode(word: str) -> int:
        return int.from_bytes(word.encode().ljust(3, b"\0"))

    capitalised = np.flatnonzero((shapes == _CAPITALISED) & (lengths > 1))
    shapes[
        capitalised[_SHAPE_BY_FIRST_BYTE[data[ends[capitalised] - 1]] == _CAPITALISED]
    ] = _UPPER
    short_words = np.flatnonzero((shapes <= _UPPER) & (lengths <= 3))
    prefixes = encode_prefixes(short_words)
    for index, word in enumerate(CUE_WORDS):
        shapes[short_words[prefixes == encode(word)]] = _FIRST_CUE_SHAPE + index

    numbers = np.flatnonzero(shapes == _FIRST_NUMBER_SHAPE)
    prefixes = encode_prefixes(numbers)
    n_digits = np.minimum(lengths[numbers], _MAX_NUMBER_LENGTH)
    exceeds_byte_range = (n_digits == 3) & (prefixes > encode("255"))
    is_year = (n_digits == 4) & (prefixes >= encode("190")) & (prefixes < encode("210"))
    range_classes = np.select(
        [prefixes < encode("1"), exceeds_byte_range | is_year], [1, 2]
    )
    shapes[numbers] += 3 * (n_digits - 1) + range_classes
    return shapes
