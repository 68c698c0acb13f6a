"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql.functions import lit

from tablecensus.llm.frames import BROADCAST_BYTES, TEXT_BYTES_PER_TASK
from tests.support import LARGE_SCALE_CONF

# Simulate a large corpus: use many small tasks and buffers, disable broadcasts, and treat nearly every key as hot.
LARGE_CORPUS_CONF = {
    **LARGE_SCALE_CONF,
    TEXT_BYTES_PER_TASK: "20000",
    BROADCAST_BYTES: "0",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "One two",
    "a b c d e",
    "\x00 nul\x00 \x00\x00",
    "ÉCOLE École İß 中文字 😀😀 no break here\x85 \x1c",
    "it's  <|endoftext|>\n\n  we'll 12.5% 　  \n",
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "kept",
    "position",
    "bucket",
    "copies",
    "quality",
    "count",
    "salt",
    "ids",
    "a.b c",
]

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, letters="etaoinshrdlué"):
    """Sample words from a fixed synthetic vocabulary with a Zipf-like distribution."""
    vocabulary_rng = random.Random(letters)
    rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(letters, k=vocabulary_rng.randint(1, 11)))
        for _ in range(1500)
    ]
    return " ".join(
        rng.choices(vocabulary, [1 / (rank + 5) for rank in range(1500)], k=n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES})


def assert_clashing_columns_preserved(df):
    assert {
        tuple(row[name] for name in COLLIDING_COLUMN_NAMES) for row in df.collect()
    } == {tuple(f"own {name}" for name in COLLIDING_COLUMN_NAMES)}
