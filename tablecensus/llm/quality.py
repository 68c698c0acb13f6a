"""Quality rules: how much likelier a text is under trusted documents than under the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, after Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). Only bucket counts are shuffled, and trusted texts if there are very many.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from tablecensus.llm.arrays import splitmix64, segment_ids, concat_ranges, segment_sums
from tablecensus.llm.frames import filter_by_keys
from tablecensus.llm.texts import (
    SPACES,
    WORD_BYTES,
    Spans,
    Texts,
    ngram_hashes,
    find_byte_runs,
    iter_text_slices,
    span_hashes,
    translate_bytes,
)

BUCKET_BITS = 16

# Added to every bucket of both multinomials. A few trusted texts miss many good n-grams by chance, so only a
# bucket that they should have hit dozens of times may count against a document.
PSEUDO_COUNT = 32.0

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

# A token is a run of letters and digits (1) or of punctuation (2). Case is kept, as shouting tells on a text.
TOKEN_BYTES = bytes(
    0 if byte in SPACES else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))
SYMBOL_BYTES = bytes(byte in SYMBOLS for byte in range(256))
FIRST_BYTES_IN_WORDS = bytes(
    byte not in SPACES and byte >> 6 != 0b10 for byte in range(256)
)

METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    """The limits that a kept document stays within.

    ``min_log_ratio`` is in nats per n-gram. Ordinary text scores near 0. A good text that the corpus repeats very
    often scores somewhat below, unless it is trusted as often, and the default leaves room for that.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def _ngram_buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens = find_byte_runs(texts, TOKEN_BYTES)
    hashes = span_hashes(texts, tokens)
    for width in (1, 2):
        grams, offsets = ngram_hashes(hashes, tokens.offsets, width)
        yield (grams >> (64 - BUCKET_BITS)).view(np.int64), offsets


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            for buckets, _ in _ngram_buckets(texts):
                counts += np.bincount(buckets, minlength=len(counts))
    hit = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": hit, "hits": counts[hit]})


def _multinomial(documents: DataFrame) -> np.ndarray:
    partial = documents.select("text").mapInArrow(
        _count_buckets, "bucket long, hits long"
    )
    total = partial.groupBy("bucket").agg(F.sum("hits").alias("hits")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[total["bucket"].to_numpy()] = total["hits"].to_numpy()
    return counts


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that some label calls good (``quality`` 1) without calling them ``toxic``."""
    good = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
    return filter_by_keys(documents, good)


def fit_log_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """For each bucket, the log of its probability in the ``trusted`` texts over that in the whole ``corpus``.

    The corpus is scaled to the size of the trusted texts before smoothing, so both have one normaliser. Without
    trusted text, all ratios are 0.
    """
    target = _multinomial(trusted)
    raw = _multinomial(corpus)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = find_byte_runs(texts, LINE_BYTES)
    seen_before = pd.Index(
        span_hashes(texts, lines) ^ splitmix64(segment_ids(lines.offsets))
    ).duplicated()
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    return segment_sums(seen_before & has_word, lines.offsets)


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    windows, offsets = ngram_hashes(
        span_hashes(texts, words), words.offsets, REPEAT_WIDTH
    )
    recurs = pd.Index(windows ^ splitmix64(segment_ids(offsets))).duplicated(keep=False)
    first_words = concat_ranges(words.offsets[:-1], np.diff(offsets))[recurs]
    covered = np.zeros(len(words.starts), bool)
    for step in range(REPEAT_WIDTH):
        covered[first_words + step] = True
    return segment_sums(covered, words.offsets)


def _compute_metrics(texts: Texts, log_ratios: np.ndarray) -> pa.StructArray:
    words = find_byte_runs(texts, WORD_BYTES)
    evidence, n_grams = 0, 0
    for buckets, offsets in _ngram_buckets(texts):
        evidence += segment_sums(log_ratios[buckets], offsets)
        n_grams += np.diff(offsets)
    measures = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(
            translate_bytes(texts.data, FIRST_BYTES_IN_WORDS), texts.offsets
        ),
        "n_symbols": segment_sums(
            translate_bytes(texts.data, SYMBOL_BYTES), texts.offsets
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
        "log_ratio": evidence / np.maximum(n_grams, 1),
    }
    return pa.record_batch(measures).to_struct_array()


def _with_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules
) -> DataFrame:
    """Each document as ``row``, with its measures and the verdict in ``quality``."""
    shared = documents.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf(METRICS_SCHEMA)
    def measure(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts, shared.value)
                for _, texts in iter_text_slices(column)
            ]
        )

    def with_verdict(found: Column) -> Column:
        repetitive = (
            100 * found.n_repeat_words > rules.max_repeat_percent * found.n_words
        )
        failed = (found.n_words < rules.min_words) | repetitive
        kept = ~failed & (found.log_ratio >= rules.min_log_ratio)
        return found.withField("base_failed", failed).withField("kept", kept)

    # Marked as non-deterministic, the function isn't run a second time for a filter on its result.
    measured = documents.select(
        struct("*").alias("row"), measure.asNondeterministic()("text").alias("quality")
    )
    return measured.withColumn("quality", with_verdict(col("quality")))


def evaluate_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per document: its ``doc_id``, what was measured, and whether it is ``kept``.

    - ``n_words``, and ``word_chars``, the code points in them; ``n_symbols``, the characters of ``SYMBOLS``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words within a run of three that the text holds more than once.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    - ``base_failed``: too short or too repetitive, whatever the ratio.

    A null or empty text measures 0 throughout and fails. Texts of any length are read whole. A ratio exactly at
    the limit passes. Repeated rows each get the same verdict, ids are only passed on, other columns are ignored,
    and no documents give no rows.
    """
    return _with_quality(documents.select("doc_id", "text"), log_ratios, rules).select(
        "row.doc_id", "quality.*"
    )


def filter_by_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns unchanged."""
    return (
        _with_quality(documents, log_ratios, rules)
        .where("quality.kept")
        .select("row.*")
    )
