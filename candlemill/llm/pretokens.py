"""Split batches of texts into pre-tokens, the units within which byte-level BPE applies merges."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import WordBatch, to_binary_array, distinct, to_byte_buffer

# The split pattern used by common byte-level vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, LETTER, NUMBER, SPACE, OTHER = range(5)
_NUM_CODE_POINTS = 0x110000


class PreTokenizer:
    """Vectorized implementation of ``SPLIT_PATTERN`` that avoids allocating an object per match.

    Regex engines follow different Unicode versions, so ``classify`` decides whether a character is a ``LETTER``, a
    ``NUMBER``, a ``SPACE`` or ``OTHER``. It is called once per distinct character, and the result is cached.
    """

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._classes = np.full(_NUM_CODE_POINTS, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> WordBatch:
        """Split valid UTF-8 texts into pre-tokens, returned as bytes."""
        data, offsets = to_byte_buffer(texts)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_starts = np.zeros(len(byte_offsets), bool)
        text_starts[np.searchsorted(byte_offsets, offsets)] = True
        token_offsets = byte_offsets[self._starts(code_points, text_starts)]
        return WordBatch.encode(
            to_binary_array(data, token_offsets),
            np.searchsorted(token_offsets, offsets),
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        unseen = distinct(code_points[classes == _UNSEEN])
        self._classes[unseen] = [self._classify(chr(code)) for code in unseen]
        return self._classes.take(code_points) if len(unseen) else classes

    def _starts(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts. Both masks have an extra element for the end of the last text."""
        classes = self._classes_of(code_points)
        # Split off the last character of a whitespace run. If it is a space, attach it to the next pre-token.
        is_last_whitespace = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~text_starts[1:-1]
        )
        is_prefix_space = is_last_whitespace & (code_points[:-1] == ord(" "))
        token_starts = text_starts.copy()
        token_starts[1:-1] |= (classes[1:] != classes[:-1]) & ~is_prefix_space
        token_starts[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero(token_starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~text_starts[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            token_starts[matches + 1] = False
            token_starts[matches + 1 + len(suffix)] = True
        return token_starts
