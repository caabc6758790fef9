"""Encode texts with a pretrained tokenizer, caching token ids per word when the tokenizer allows it."""

import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starcast.llm.texts import (
    Words,
    as_bytes,
    as_strings,
    binary_array,
    lengths_to_offsets,
    split_words,
)

WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256
# Splitting this punctuation off the end of words greatly reduces the number of distinct words.
TRAILING_PUNCTUATION = '.,:;!?)"#$%&*'
# Delimiter between words batched into one tokenizer call, used to split the resulting ids by word.
MARKER = "^"
ID_TYPE = np.dtype("I")


def _split_trailing_punctuation(words: Words) -> Words:
    """Split words before each ``TRAILING_PUNCTUATION`` character that follows an ASCII letter."""
    _, offsets, data = words.values.buffers()
    is_punct = np.frombuffer(
        data.to_pybytes().translate(
            bytes(chr(code) in TRAILING_PUNCTUATION for code in range(256))
        ),
        bool,
    )
    offsets = np.frombuffer(offsets, np.int64)
    data = np.frombuffer(data, np.uint8)
    punct_positions = np.flatnonzero(is_punct[1:]) + 1
    prev_chars = data[punct_positions - 1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        punct_positions[(prev_chars >= ord("a")) & (prev_chars <= ord("z"))]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        binary_array(data, boundaries),
        np.searchsorted(boundaries, offsets[words.bounds]),
    )


class TextEncoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer drops whitespace and splits words from punctuation, a word's ids do not depend on its context.
    In that case the encoder caches the first ``WORD_CACHE_SIZE`` distinct words, which in practice include all the
    frequent ones. This is many times faster than encoding each text in full.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marker = self._ids(MARKER)
        self.word_wise = len(self.marker) == ID_TYPE.itemsize and self._splits_words()
        # The cache is sorted by hash. Its last entry is an empty-word sentinel that keeps binary searches in bounds.
        self.known_words = self.known_ids = pa.array([b""], pa.large_binary())
        self.known_hashes = np.array([np.iinfo(np.int64).max])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets into them."""
        if self.word_wise:
            words, text_offsets = _split_trailing_punctuation(
                split_words(texts, lower=False)
            )
            encoded = self._look_up(words)
        else:
            encoded = pa.array(map(self._ids, as_strings(texts)), pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        token_offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        )
        return (
            np.frombuffer(encoded.buffers()[2], ID_TYPE, token_offsets[-1]),
            token_offsets[text_offsets],
        )

    def _splits_words(self) -> bool:
        """Check that lowercase words and punctuation reach the model unchanged and that no added token interferes."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalizer = self.tokenizer.normalizer
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or any(
            token.isalpha() or re.search(rf"[\s{TRAILING_PUNCTUATION}]", token)
            for token in added_tokens
        ):
            return False
        probe = " \n\t".join(
            string.ascii_lowercase + punct for punct in TRAILING_PUNCTUATION
        )
        pieces = pre_tokenizer.pre_tokenize_str(
            probe if normalizer is None else normalizer.normalize_str(probe)
        )
        return [piece for piece, _ in pieces] == [
            part
            for punct in TRAILING_PUNCTUATION
            for part in (string.ascii_lowercase, punct)
        ]

    def _ids(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array(ID_TYPE.char, encoding.ids).tobytes()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up each word's ids, encoding cache misses. Lookup time and memory scale with input, not cache size."""
        dict_encoded = words.dictionary_encode()
        distinct = as_bytes(dict_encoded.dictionary)
        hashes = np.fromiter(map(hash, distinct), np.int64, len(distinct))
        order = np.argsort(hashes)
        cache_indices = np.empty(len(distinct), np.int64)
        cache_indices[order] = np.searchsorted(self.known_hashes, hashes[order])
        misses = np.flatnonzero(
            pc.not_equal(self.known_words.take(cache_indices), dict_encoded.dictionary)
        )
        new_ids = self._encode_words(distinct[misses].tolist())
        take_indices = np.arange(len(distinct))
        take_indices[misses] = len(distinct) + np.arange(len(misses))
        ids = pa.concat_arrays([self.known_ids.take(cache_indices), new_ids]).take(
            take_indices
        )
        self._remember(hashes[misses], dict_encoded.dictionary.take(misses), new_ids)
        return ids.take(dict_encoded.indices)

    def _remember(self, hashes: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        if (free_slots := WORD_CACHE_SIZE - len(self.known_hashes)) > 0 and len(hashes):
            hashes = np.concatenate([hashes[:free_slots], self.known_hashes])
            order = np.argsort(hashes, kind="stable")
            self.known_hashes, self.known_words, self.known_ids = (
                hashes[order],
                pa.concat_arrays([words[:free_slots], self.known_words]).take(order),
                pa.concat_arrays([ids[:free_slots], self.known_ids]).take(order),
            )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        encoded = [b""] * len(words)
        slow_path_indices = []
        tokenize = self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            if word.isalpha() and word.islower():
                encoded[i] = array(
                    ID_TYPE.char, [token.id for token in tokenize(word.decode())]
                ).tobytes()
            else:
                slow_path_indices.append(i)
        for start in range(0, len(slow_path_indices), WORDS_PER_CALL):
            batch = slow_path_indices[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                batch,
                self._encode_apart([words[i].decode(errors="replace") for i in batch]),
                strict=True,
            ):
                encoded[i] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Encode all words in one call, falling back to one call per word if their ids collide with the marker's."""
        parts = self._ids(f" {MARKER} ".join(words)).split(self.marker)
        if len(parts) == len(words) and not any(
            len(part) % ID_TYPE.itemsize for part in parts
        ):
            return parts
        return [self._ids(word) for word in words]
