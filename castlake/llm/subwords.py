"""Batched byte-level BPE tokenization. Words are deduplicated so that each distinct word is tokenized only once."""

import os
import re
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from castlake.llm.batches import lengths_to_offsets, cut, joined
from castlake.llm.words import SPACE

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 40

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REMAPPED_BYTES = {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
_BYTE_TO_UNICODE = [chr(_REMAPPED_BYTES.get(byte, byte)) for byte in range(256)]

# Latin and Cyrillic words, which the pre-tokenizer passes to the BPE model without splitting.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Bytes that may start a whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenizer_path(folder: str | None = None) -> str:
    """Return the default vocabulary's path in `folder` or else TOKENIZER_DIR. The path must also be valid on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SubwordTokenizer:
    """A byte-level BPE tokenizer with a bounded cache of frequent words. Special tokens are encoded as ordinary text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self.size = self._tokenizer.get_vocab_size()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int32)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids and update the cache. Words are distinct, binary and include any leading space."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        all_words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        use_counts = np.pad(self._uses, (0, len(new_words)))
        use_counts[indices] += 1
        cacheable = np.flatnonzero(
            pc.binary_length(all_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        retained = cacheable[
            np.argsort(use_counts[cacheable], kind="stable")[-_MAX_CACHED_WORDS:]
        ]
        self._words, self._ids, self._uses = (
            all_words.take(retained),
            ids.take(retained),
            use_counts[retained],
        )
        return ids.take(indices)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts into a flat token id array and per-text offsets. Equivalent to encoding each text whole."""
        data = joined(texts)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[_find_safe_split_points(data)] = is_split_point[text_offsets] = (
            True
        )
        split_points = np.flatnonzero(is_split_point)
        words = cut(data, split_points).dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        bpe_tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            text = word.decode(errors="replace")
            if _PLAIN_WORD.fullmatch(text):
                ids += [
                    token.id
                    for token in bpe_tokenize(
                        word.decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


@cache
def subwords(path: str) -> SubwordTokenizer:
    """Return the cached tokenizer for a vocabulary file. Tasks in the same process reuse it sequentially."""
    return SubwordTokenizer(path)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer would also split and both sides can be tokenized independently.

    These occur between a letter and a following punctuation mark, digit or whitespace character, before a space
    that precedes a word, and on both sides of a single newline.
    """
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data[candidates - 1]
    current_byte = data[candidates]
    next_byte = data[candidates + 1]
    word_follows = ~_MAY_BE_WHITESPACE[next_byte]
    is_single_newline = (
        (current_byte == ord("\n"))
        & (prev_byte > SPACE)
        & (prev_byte < 0x7F)
        & word_follows
    )
    split_before = (
        _IS_LETTER[prev_byte]
        | (current_byte == SPACE) & word_follows
        | is_single_newline
    )
    return np.concatenate([candidates[split_before], candidates[is_single_newline] + 1])
