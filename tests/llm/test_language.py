"""Test language identification against naive Bayes without feature hashing and on held-out documents."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tablecensus.llm import language
from tablecensus.llm.jobs import language_id, read_table
from tablecensus.llm.language import (
    BUCKET_BITS,
    SMOOTHING,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


def trained(spark, *examples):
    return train_language_model(
        spark.createDataFrame(list(examples), "lang string, text string")
    )


def ngrams(text):
    return [
        text.lower()[start : start + width]
        for width in range(1, 5)
        for start in range(len(text) - width + 1)
    ]


def test_score_matches_naive_bayes_posterior(spark):
    model = trained(
        spark,
        ("aa", "abé"),
        ("aa", "ba"),
        ("bb", "Béa"),
        (None, "abc"),
        ("bb", None),
        ("bb", "12"),
    )

    def joint_probability(prior, *texts):
        counts = Counter(ngram for text in texts for ngram in ngrams(text))
        smoothed_total = counts.total() + SMOOTHING * 2**BUCKET_BITS
        return prior * math.prod(
            (counts[ngram] + SMOOTHING) / smoothed_total for ngram in ngrams("ÉA")
        )

    joint_aa = joint_probability(2 / 3, "abé", "ba")
    joint_bb = joint_probability(1 / 3, "Béa")
    (row,) = identify_languages(
        create_documents_df(spark, [(1, "ÉA")]), model
    ).collect()
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(joint_bb / (joint_aa + joint_bb), rel=1e-4),
    )


def test_handles_edge_cases_and_scores_full_text(spark):
    model = trained(
        spark,
        ("la", generate_text(1, 500, "abcde")),
        ("ky", generate_text(1, 500, "абвгд")),
    )
    mixed_language_text = (
        f"{generate_text(2, 40_000, 'abcde')} {generate_text(3, 90_000, 'абвгд')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "ab"),
        (5, "Вг"),
        (5, "Вг"),
        (6, mixed_language_text),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows)).withColumn(
        "score", lit("replaced")
    )
    predictions_df = identify_languages(documents_df, model)
    assert [row.lang_pred for row in predictions_df.collect()] == [
        "und",
        "und",
        "und",
        "la",
        "ky",
        "ky",
        "ky",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert_clashing_columns_preserved(predictions_df)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    documents_df = create_documents_df(spark, [(1, "same")])
    assert collect_rows(
        identify_languages(documents_df, trained(spark, ("b", "same"), ("a", "same")))
    )[0][2:] == ("a", 0.5)
    assert collect_rows(identify_languages(documents_df, trained(spark)))[0][2:] == (
        "und",
        0.0,
    )


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="2 different values of lang"):
        trained(spark, ("a", "x"), ("b", "y"))


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        language_id(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.97 * len(is_correct)


def test_empty_input(spark, empty_dir):
    assert language_id(spark, empty_dir).collect() == []
