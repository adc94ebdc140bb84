"""Exact word, symbol and repetition counts over full texts, used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quotemill.llm.kernels import flatten_bytes, map_texts

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 3


def _count_bytes(texts: pa.Array, byte_values: bytes) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_match = np.isin(np.arange(256), list(byte_values))
    return np.diff(np.searchsorted(np.flatnonzero(is_match[data]), offsets))


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Return each value's dictionary code. Equal values share a code, and all codes are less than `len(values)`."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _encode_nonblank_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and dictionary code of each part that is not empty or all whitespace."""
    values = parts.flatten()
    is_blank = pc.or_(pc.equal(values, ""), pc.ascii_is_space(values)).to_numpy(
        zero_copy_only=False
    )
    return (
        parts.value_parent_indices().to_numpy()[~is_blank],
        _dictionary_encode(values)[~is_blank],
    )


def _in_repeated_window(row_ids: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(
        row_ids[: 1 - _WINDOW_WORDS] == row_ids[_WINDOW_WORDS - 1 :]
    )
    ngram_codes = row_ids[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_codes = _dictionary_encode(
            ngram_codes * len(word_codes) + word_codes[starts + offset]
        )
    is_covered = np.zeros(len(word_codes), bool)
    is_covered[
        starts[np.bincount(ngram_codes)[ngram_codes] > 1, None]
        + np.arange(_WINDOW_WORDS)
    ] = True
    return is_covered


def _compute_measures(texts: pa.Array) -> pa.Array:
    def count_per_text(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=len(texts))

    word_row_ids, word_codes = _encode_nonblank_parts(pc.ascii_split_whitespace(texts))
    line_row_ids, line_codes = _encode_nonblank_parts(pc.split_pattern(texts, "\n"))
    _, first_seen = np.unique(
        line_row_ids * (line_codes.max(initial=0) + 1) + line_codes, return_index=True
    )
    counts = {
        "n_words": count_per_text(word_row_ids),
        "word_chars": pc.binary_length(texts).to_numpy()
        - _count_bytes(texts, _WHITE_SPACE + _UTF8_CONTINUATIONS),
        "n_symbols": _count_bytes(texts, _SYMBOLS),
        "n_dup_lines": count_per_text(np.delete(line_row_ids, first_seen)),
        "n_repeat_words": count_per_text(
            word_row_ids[
                _in_repeated_window(word_row_ids, _dictionary_encode(word_codes))
            ]
        ),
        "n_lines": count_per_text(line_row_ids),
    }
    return pa.record_batch(counts).to_struct_array()


def text_measures(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for a null or empty text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: words, and the code points they contain
    - `n_symbols`: occurrences of the characters `# * $ % & | < >`
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated word trigram, including its first occurrence
    """
    return map_texts(
        _compute_measures,
        f"struct<{', '.join(f'{name}: long' for name in MEASURES)}>",
        text,
    )
