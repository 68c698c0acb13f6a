"""Smoothed word unigram baseline. Unlike a byte-level model, it incurs no loss for whitespace or spelling."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablecensus.llm.arrays import lookup_sorted
from tablecensus.llm.scoring import CountModel, count_events
from tablecensus.llm.texts import (
    WORD_BYTES,
    Texts,
    ascii_lower,
    find_byte_runs,
    span_hashes,
)

END_OF_TEXT = 0


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    texts = ascii_lower(texts)
    words = find_byte_runs(texts, WORD_BYTES)
    tokens = np.insert(
        span_hashes(texts, words).view(np.int64), words.offsets[1:], END_OF_TEXT
    )
    return tokens, words.offsets + np.arange(len(words.offsets))


def training_size(model: CountModel) -> int:
    """Return the total number of events the model was trained on."""
    return model.counts.agg(F.sum("count")).first()[0] or 0


def train_unigrams(documents: DataFrame, smoothing: float = 0.5) -> CountModel:
    """Train a unigram model on 64-bit hashes of ASCII-lowercased words, plus one end-of-text token per document.

    Uses additive smoothing: ``smoothing`` is added to each count and to one extra entry for out-of-vocabulary words.
    """
    counts_df = count_events(documents, _words)
    total_count, vocab_size = counts_df.agg(F.sum("count"), count("*")).first()
    smoothed_total = (total_count or 0) + smoothing * (vocab_size + 1)

    def compute_log10_probs(
        vocab: np.ndarray, counts: np.ndarray, query_tokens: np.ndarray
    ) -> np.ndarray:
        return np.log10(
            (lookup_sorted(vocab, counts, query_tokens) + smoothing) / smoothed_total
        )

    return CountModel(counts_df, _words, compute_log10_probs)
