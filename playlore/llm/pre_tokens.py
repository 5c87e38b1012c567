"""Vectorised byte-level pre-tokenization for a batch of texts.

A pre-token is a run of letters, numbers or other symbols (each including the preceding space), a
run of whitespace, or an English contraction.
"""

import sys

import numpy as np
import pyarrow as pa

from playlore.llm.arrays import binary_array, flatten_bytes

UNSEEN, LETTER, NUMBER, SIGN, BLANK = range(5)
# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Splits text the same way as the library's ``ByteLevel`` pre-tokenizer.

    Each character is classified by calling the library the first time it is seen, so both
    implementations use the same Unicode version.
    """

    def __init__(self, library_pre_tokenizer):
        self._library = library_pre_tokenizer
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the offsets of each text within it."""
        data, offsets = flatten_bytes(texts)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_text_boundary = np.zeros(len(chars) + 1, bool)
        is_text_boundary[np.searchsorted(char_starts, offsets)] = True
        token_offsets = char_starts[self._cuts(chars, is_text_boundary)]
        return binary_array(data, token_offsets), np.searchsorted(
            token_offsets, offsets
        )

    def _cuts(self, chars: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts, given a mask of where texts start or end."""
        classes = self._kinds_of(chars)
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
        # Split off the last character of a whitespace run when more of the same text follows.
        is_start[:-2] |= (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_text_boundary[1:-1]
        )

        apostrophes = np.flatnonzero(is_start[:-1] & (chars == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for shift, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + shift]]
                matches = matches[chars[matches + shift] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        classes = self._kinds[chars]
        unseen = np.unique(chars[classes == UNSEEN])
        for code_point in unseen.tolist():
            matching_classes = (
                char_class
                for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!"))
                if len(self._library.pre_tokenize_str(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, BLANK)
        return self._kinds[chars] if len(unseen) else classes
