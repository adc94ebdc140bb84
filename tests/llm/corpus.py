"""Small synthetic text corpora for tests."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from quotemill.llm.queries import vocabulary_file
from quotemill.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "12 + 34 = 46",
    "nul\x00byte and\x1cseparator \x1f \x85",
    "ÀÉ İstanbul ΟΔΟΣ 株式 \U0001f4c8 é ́x",
    "no break    　\n wide  gaps  \n\n  end ",
    "it's we'll'll 'S <|endoftext|> <|startoftext|>!'s",
    "line\nline\r\n\nline\n \n \na b c a b c | # *",
    "x" * 70_000,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row key id count size shard slot fingerprint group content score guess kept stratum measures n_words ids piece "
    "length offset position part chunk node cell high low first copy rank payload sha1 digest page _key a.b"
).split() + ["two words"]


def generate_text(
    seed: int, num_words: int = 120, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate sentences of random words, one sentence per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 150_000), generate_text(2)], start=1000
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3)),
        (None, generate_text(4)),
        (None, None),
        (-5, generate_text(5)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples, adding conflicting columns."""
    full_rows = [
        (*row, *("xx", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)
    )


def get_reference_token_ids(
    vocabulary: str, texts: list[str | None], eos_token_id: int
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def find_connected_components(
    adjacency: np.ndarray, ids: list[int | None]
) -> list[int | None]:
    """Return the smallest non-null ID in each node's connected component, given an adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while (
        (next_reachable := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = next_reachable
    return [
        min((ids[j] for j in np.flatnonzero(row) if ids[j] is not None), default=None)
        for row in reachable
    ]
