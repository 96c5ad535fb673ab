r"""Vectorized pre-tokenization for byte-level BPE. Splits texts into the same words as this regex:

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartmill.llm.arrays import split_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the words in concatenated, valid UTF-8 texts. Words never cross text boundaries."""
    char_offsets = _character_offsets(data)
    code_points = np.frombuffer(
        (str(data, "utf-8") + "\0").encode("utf-32-le"), np.uint32
    )
    categories = _code_point_categories()[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    is_word_start = is_text_start | (categories != np.roll(categories, 1))

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next word.
    last_spaces = np.flatnonzero(
        (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_text_start[1:]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return char_offsets[is_word_start]


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


@cache
def _code_point_categories() -> np.ndarray:
    """Return the category of every code point, based on Arrow's Unicode tables."""
    all_chars = str(np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "replace")
    data = np.frombuffer(all_chars.encode(), np.uint8)
    chars = split_bytes(data, _character_offsets(data)).cast(pa.string())
    categories = np.full(len(chars), _OTHER, np.uint8)
    categories[np.array(pc.utf8_is_alpha(chars))] = _LETTER
    categories[np.array(pc.utf8_is_numeric(chars))] = _NUMBER
    categories[_WHITESPACE_CODE_POINTS] = _SPACE
    return categories
