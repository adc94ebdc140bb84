"""Corpus-scale tokenization using a `tokenizers` file.

Token ids are packed into binary values as little-endian uint32, so Spark can move them without per-id overhead.
"""

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemill.llm.kernels import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 600_000
_LONGEST_CACHED_WORD = 48
_WORDS_PER_CALL = 4096

_CONTROL, _LETTER, _PUNCTUATION, _SPACE, _OTHER = range(5)
# Non-ASCII whitespace characters, encoded as UTF-8.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
# Covers every type of boundary that `_find_word_boundaries` detects.
_PROBE_TEXT = "".join(
    [
        f"{last_char}{separator}Word"
        for last_char in "a7.é"
        for separator in (*string.whitespace, "  ", " \n\n")
    ]
    + [f" it{mark}s it{mark}{mark}" for mark in string.punctuation]
)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag the offsets where whitespace follows a visible character, or ASCII punctuation follows an ASCII letter."""
    class_lookup = np.where(np.arange(256) < 0x20, _CONTROL, _OTHER).astype(np.uint8)
    class_lookup[list(string.ascii_letters.encode())] = _LETTER
    class_lookup[list(string.punctuation.encode())] = _PUNCTUATION
    class_lookup[list(string.whitespace.encode())] = _SPACE
    byte_classes = np.pad(class_lookup[data], 1, constant_values=_CONTROL)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = (
        (next_class == _SPACE) & (prev_class != _SPACE) & (prev_class != _CONTROL)
    )
    is_boundary[[space.end() for space in _WIDE_SPACE.finditer(data)]] = False
    return is_boundary | (next_class == _PUNCTUATION) & (prev_class == _LETTER)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits wherever `_find_word_boundaries` does, so words can be encoded separately."""
    if tokenizer.pre_tokenizer is None or any(
        not t.special for t in tokenizer.get_added_tokens_decoder().values()
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    data, offsets = flatten_bytes(pa.array([_PROBE_TEXT]))
    words = unflatten_bytes(
        data, np.union1d(offsets, np.flatnonzero(_find_word_boundaries(data)))
    ).to_pylist()
    return [
        piece for word in words for piece in pre_tokenize(word.decode())
    ] == pre_tokenize(_PROBE_TEXT)


class TokenEncoder:
    """Encodes texts as the tokenizer would without adding special tokens, and appends `end_id` to each.

    Special-token strings in the input are encoded as ordinary text. If the tokenizer allows it, texts are split
    into words, and each worker encodes a distinct word once and keeps the results in a bounded cache.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self.by_word = _splits_at_words(tokenizer)
        # Each worker deserializes a broadcast once, so the empty dict becomes its cache across tasks.
        self._per_worker = spark.sparkContext.broadcast((tokenizer, {}))

    def _encode_distinct(self, words: list[bytes]) -> pa.Array:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, cache = self._per_worker.value
        tokenizer.encode_special_tokens = True
        encoded = list(map(cache.get, words))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[start : start + _WORDS_PER_CALL]
            results = tokenizer.encode_batch_fast(
                [words[i].decode() for i in indices], add_special_tokens=False
            )
            for index, result in zip(indices, results, strict=True):
                encoded[index] = np.array(result.ids, ID_TYPE).tobytes()
        cache.update(
            (words[index], encoded[index])
            for index in misses
            if len(words[index]) <= _LONGEST_CACHED_WORD
        )
        if len(cache) > _CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(cache) - _CACHED_WORDS * 3 // 4):
                cache.popitem()
        return pa.array(encoded, pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts, returning one binary value of packed token ids per text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_distinct(words.dictionary.to_pylist()).take(words.indices)
        )
        ids_per_text = unflatten_bytes(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )
        return pc.binary_join_element_wise(
            ids_per_text, np.array(self.end_id, ID_TYPE).tobytes(), b""
        )
