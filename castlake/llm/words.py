"""Vectorised word tokenisation for batches of UTF-8 encoded texts."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from castlake.llm.batches import lengths_to_offsets, cut

SPACE = 0x20


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lower-cases A-Z and replaces the separators with spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Words are delimited by ASCII whitespace.
WHITESPACE_RULE = _build_translation_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_RULE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class WordBuffer:
    """The words of a batch of texts in one contiguous buffer, each prefixed with a single space.

    Word `i`, including its leading space, is `data[offsets[i]:offsets[i + 1]]`. Text `t` contains the
    words from index `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words. Return the distinct words, with leading spaces, and each word's index."""
        encoded_words = cut(self.data, self.offsets).dictionary_encode()
        return encoded_words.dictionary, encoded_words.indices.to_numpy()


def split_words(texts: pa.Array, rule: bytes) -> WordBuffer:
    """Split non-null binary texts into words using `WHITESPACE_RULE` or `ALPHANUMERIC_RULE`."""
    raw_texts = texts.to_pylist()
    data = np.frombuffer(b" ".join([b"", *raw_texts]).translate(rule), np.uint8)
    keep_mask = data != SPACE
    leading_spaces = np.flatnonzero(keep_mask[1:] > keep_mask[:-1])
    bounds = np.searchsorted(
        leading_spaces,
        lengths_to_offsets(np.array([len(text) + 1 for text in raw_texts])),
    )
    keep_mask[leading_spaces] = True
    data = data[keep_mask]
    return WordBuffer(data, word_offsets(data), bounds)


def word_offsets(data: np.ndarray) -> np.ndarray:
    """Return the offset of each word's leading space, followed by the end offset of the last word."""
    return np.append(np.flatnonzero(data == SPACE), len(data))
