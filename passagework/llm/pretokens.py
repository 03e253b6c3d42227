"""Vectorised pre-tokenisation for byte-level BPE. Merges never cross pre-token boundaries."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.llm.arrays import as_lists, get_utf8_buffers

# The published pre-tokeniser regex for the 50k byte-level vocabularies, and its contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_PLANE = 1 << 16


class Pretokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` by comparing the categories of adjacent characters.

    Categories come from Arrow's Unicode tables and are serialised with this object, so all
    executors split identically regardless of the Unicode version their own libraries support.
    """

    def __init__(self):
        self._kinds = np.concatenate(
            list(map(_classify_unicode_plane, range(0, sys.maxunicode, _PLANE)))
        )
        # Arrow treats the four ASCII separators as whitespace, but the pattern does not.
        self._kinds[0x1C:0x20] = _OTHER

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text losslessly into pre-tokens. A null text yields an empty list."""
        data, byte_offsets = get_utf8_buffers(texts)
        char_offsets = _character_offsets(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[char_offsets.searchsorted(byte_offsets)] = True
        bounds = char_offsets[self._boundaries(code_points, is_text_boundary)]
        return as_lists(
            _to_string_array(data, bounds), bounds.searchsorted(byte_offsets)
        )

    def _boundaries(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the starting character index of each pre-token, followed by the end index."""
        categories = self._kinds.take(code_points)
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= categories[1:] != categories[:-1]

        # Split off the last character of a whitespace run. A space prefixes the next pre-token.
        last_whitespace = np.flatnonzero(
            (categories == _WHITE) & is_boundary[1:] & ~is_text_boundary[1:]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_boundary)


def _classify_unicode_plane(first: int) -> np.ndarray:
    """Return the category of each code point in the Unicode plane starting at ``first``."""
    code_points = np.arange(first, first + _PLANE, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    characters = _to_string_array(data, _character_offsets(data))
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    masks = [np.asarray(predicate(characters)) for predicate in predicates]
    return np.select(masks, [_LETTER, _NUMBER, _WHITE], _OTHER).astype(np.uint8)


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
