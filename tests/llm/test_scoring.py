"""Tests for language model scoring, compared with a reference PPM that tracks excluded symbols in a set."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablecensus.llm.jobs import ppm_scores, read_table
from tablecensus.llm.ppm import train_ppm
from tablecensus.llm.scoring import score_documents
from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def count_context_ngrams(text, order):
    symbols = (256,) * order + (*(text or "").encode(), 256)
    return Counter(
        (symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))
    )


def train_reference_ppm(training_texts, order):
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for (context, symbol), count in count_context_ngrams(text, order).items():
            for backoff in range(order + 1):
                context_counts[context[backoff:]][symbol] += count

    def compute_probability(context, symbol):
        probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            candidates = {
                sym: count
                for sym, count in context_counts[context[backoff:]].items()
                if sym not in excluded
            }
            if candidates:
                probability *= candidates.get(symbol, len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
            if symbol in candidates:
                return probability
            excluded |= candidates.keys()
        return probability / (257 - len(excluded))

    return lambda text: sum(
        count * math.log10(compute_probability(*ngram))
        for ngram, count in count_context_ngrams(text, order).items()
    )


def assert_scores_match_reference(spark, training_texts, rows, order):
    model = train_ppm(create_documents_df(spark, enumerate(training_texts)), order)
    scores_df = score_documents(
        with_clashing_columns(create_documents_df(spark, rows)), ppm=model
    ).select("doc_id", "ppm.log10")
    reference_ppm = train_reference_ppm(training_texts, order)
    assert_same_rows(
        collect_rows(scores_df),
        [(doc_id, reference_ppm(text)) for doc_id, text in rows],
    )


def test_scores_match_reference_for_edge_cases_and_long_document(spark, any_scale):
    training_texts = [
        *EDGE_CASE_TEXTS[:7],
        *(generate_text(seed, 200) for seed in range(20)),
        "abracadabra",
        "abracadabra",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(50, 90_000), "abracadabrax abrac"]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    assert_scores_match_reference(spark, training_texts, rows, order=4)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_across_model_orders(spark, order):
    assert_scores_match_reference(
        spark,
        [generate_text(1, 300), ""],
        [*enumerate([*EDGE_CASE_TEXTS, generate_text(2, 100)])],
        order,
    )


def test_single_escape_matches_hand_computed_score(spark):
    model = train_ppm(create_documents_df(spark, [(1, "ab")]), order=1)
    (row,) = score_documents(
        create_documents_df(spark, [(1, "b")]), ppm=model
    ).collect()
    # Only "a" follows the start context, so P(escape) = 1/2. Excluding "a", order-0 P("b") = 1/4. Then P(end) = 1/2.
    assert tuple(row.ppm) == (2, 1, pytest.approx(math.log10(1 / 16)))


@pytest.mark.parametrize("context", [b"ab", b"zb", b"zz"])
def test_symbol_probabilities_sum_to_one_per_context(spark, context):
    model = train_ppm(create_documents_df(spark, [(1, "abracadabra cab bob")]), order=2)
    table = model.counts.toArrow().sort_by("event")
    ngrams = (context[1] << 18 | context[0] << 9) + np.arange(257)
    log10_probs = model.log10_probabilities(
        table["event"].to_numpy(), table["count"].to_numpy(), ngrams
    )
    assert (10**log10_probs).sum() == pytest.approx(1)


def test_job_scores_held_out_documents_with_both_models(spark, small_dir):
    texts = {
        row.doc_id: row.text.translate(ASCII_LOWERCASE_MAP)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    ppm = train_reference_ppm(training_texts, 4)
    total = counts.total()
    expected = []
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*split_words(text), None]]
        unigram_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                unigram_score,
                ppm(text),
            )
        )
    assert_same_rows(
        collect_rows(ppm_scores(spark, small_dir).drop("bits_per_symbol")), expected
    )


def test_handles_empty_input(spark, empty_dir):
    assert ppm_scores(spark, empty_dir).collect() == []
    assert_scores_match_reference(spark, [], [(1, "ab"), (2, None)], order=4)
