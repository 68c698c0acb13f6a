"""Byte-level prediction by partial matching (PPM), pretrained on a corpus, using escape method C with full exclusion.

A symbol is encoded in the longest context in which it was observed. Each longer context that contains other symbols
emits an escape, weighted by its distinct symbol count, and those symbols are excluded from all shorter contexts
(Cleary and Witten, 1984; Moffat, 1990).

The context trie is stored as sorted integers. Each n-gram is packed at nine bits per symbol: the context bytes, most
recent first, followed by the predicted symbol. A subtree is therefore a contiguous range of n-grams, and the trie is
sharded by its upper branches. Only the levels above those branches are broadcast.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablecensus.llm.arrays import (
    lookup_sorted,
    concat_ranges,
    run_offsets,
    segment_sums,
    count_values,
)
from tablecensus.llm.scoring import CountModel, count_events
from tablecensus.llm.texts import Texts, ascii_lower

# The 257th symbol marks the end of a text and pads the context before its first byte.
BOUNDARY = 256
ALPHABET_SIZE = 257
SYMBOL_BITS = 9
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1

# Up to this order, neither the broadcast levels nor any single branch can exceed 257**3 n-grams.
MAX_ORDER = 5


class TrieLevel(NamedTuple):
    """All trie nodes at one depth.

    For each entry in ``contexts``, ``total`` is the sum of its counts, ``symbols`` is its distinct symbol count, and
    ``excludes`` is the total count of those symbols in the parent context, which is excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    symbols: np.ndarray
    excludes: np.ndarray


def _extract_ngrams(
    texts: Texts, order: int, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ascii_lower(texts) if fold_case else texts
    symbols = np.insert(data.astype(np.int16), np.repeat(offsets, order), BOUNDARY)
    ngrams = np.zeros(len(symbols) - order, np.int64)
    for lag in (*range(1, order + 1), 0):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[order - lag : len(symbols) - lag]
    text_indices = np.arange(len(offsets))
    # Only the first boundary symbol between two texts is encoded; the rest are padding.
    padding_indices = concat_ranges(
        (offsets + order * text_indices)[1:] - order + 1,
        np.full(len(offsets) - 1, order - 1),
    )
    return np.delete(ngrams, padding_indices), offsets + text_indices


def _shorten_contexts(ngrams: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each n-gram."""
    return ngrams >> 2 * SYMBOL_BITS << SYMBOL_BITS | ngrams & SYMBOL_MASK


def _build_level(
    ngrams: np.ndarray, counts: np.ndarray, parent: tuple[np.ndarray, np.ndarray]
) -> TrieLevel:
    node_offsets = run_offsets(ngrams >> SYMBOL_BITS)
    exclusion_counts = segment_sums(
        lookup_sorted(*parent, _shorten_contexts(ngrams)), node_offsets
    )
    return TrieLevel(
        ngrams,
        counts,
        ngrams[node_offsets[:-1]] >> SYMBOL_BITS,
        segment_sums(counts, node_offsets),
        np.diff(node_offsets),
        exclusion_counts,
    )


def _build_trie(
    branches: tuple[np.ndarray, ...],
    order: int,
    top_level: tuple[np.ndarray, ...],
    top_order: int,
) -> list[TrieLevel]:
    """Build the trie levels, deepest first, from the n-grams and counts in ``branches`` and ``top_level``."""
    levels, table = [], branches
    for depth in range(order, -1, -1):
        parent = (
            top_level
            if depth - 1 == top_order
            else count_values(_shorten_contexts(table[0]), table[1])
        )
        levels.append(_build_level(*table, parent))
        table = parent
    return levels


def _log10_probabilities(levels: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_total = excluded_symbols = np.zeros(len(ngrams), np.int64)
    for level in levels:
        total, num_symbols, exclusion_counts = (
            lookup_sorted(level.contexts, column, ngrams >> SYMBOL_BITS)
            for column in (level.total, level.symbols, level.excludes)
        )
        count = lookup_sorted(level.grams, level.counts, ngrams)
        escape_count = num_symbols - excluded_symbols
        # Escaping has no cost if the context is unseen or contains only excluded symbols.
        has_symbols = escape_count > 0
        weight = np.where(count > 0, count, escape_count)
        log_probs[pending[has_symbols]] += np.log10(
            weight[has_symbols] / (total - excluded_total + escape_count)[has_symbols]
        )
        escaped = count == 0
        pending, ngrams = pending[escaped], _shorten_contexts(ngrams[escaped])
        excluded_total = exclusion_counts[escaped]
        excluded_symbols = num_symbols[escaped]
    log_probs[pending] -= np.log10(ALPHABET_SIZE - excluded_symbols)
    return log_probs


def train_ppm(
    documents: DataFrame, order: int = 4, fold_case: bool = False
) -> CountModel:
    """Train an unpruned PPM model by counting bytes and end-of-text symbols in contexts of up to ``order`` bytes.

    ``fold_case`` lowercases ASCII letters during both training and scoring. Null texts are treated as empty, and
    duplicate rows are counted each time. An empty corpus gives a uniform distribution over all 257 symbols. Apply
    the model with ``score_documents``; a text's code length in bits is its ``log10`` divided by -log10(2).
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    extract_events = partial(_extract_ngrams, order=order, fold_case=fold_case)
    counts = count_events(documents, extract_events)
    top_order = max(order - 3, 0)
    dropped_bits = SYMBOL_BITS * (order - top_order)
    top_ngram = expr(
        f"event >> {dropped_bits + SYMBOL_BITS} << {SYMBOL_BITS} | event & {SYMBOL_MASK}"
    ).alias("gram")
    top_counts = (
        counts.groupBy(top_ngram)
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("gram")
    )
    top_level_bc = documents.sparkSession.sparkContext.broadcast(
        (top_counts["gram"].to_numpy(), top_counts["count"].to_numpy())
    )

    def log10_probabilities(
        shard_events: np.ndarray, shard_counts: np.ndarray, requested_events: np.ndarray
    ) -> np.ndarray:
        return _log10_probabilities(
            _build_trie(
                (shard_events, shard_counts), order, top_level_bc.value, top_order
            ),
            requested_events,
        )

    return CountModel(
        counts, extract_events, log10_probabilities, shard_shift=dropped_bits
    )
