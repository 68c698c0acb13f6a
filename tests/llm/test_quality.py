"""Test quality rules against a pure-Python reference and held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tablecensus.llm.jobs import quality_rules, read_table
from tablecensus.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
    trusted_documents,
)
from tests.llm.corpus import (
    LARGE_CORPUS_CONF,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    session_settings,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def make_numbered_words(n_words):
    return " ".join(f"w{i}" for i in range(n_words))


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\na b\n\n\n \n \na b\r\na b",
        "a a a a",
        "#1 <b>&</b> 5% | $*",
        make_numbered_words(49),
        make_numbered_words(50),
        f"{make_numbered_words(45)} {make_numbered_words(15)}",
        f"{make_numbered_words(44)} {make_numbered_words(15)}",
        generate_text(1, 150_000),
        "long" * 300_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "the same id")]
    documents_df = create_documents_df(spark, rows)
    scored_df = evaluate_quality(
        with_clashing_columns(documents_df), fit_log_ratios(documents_df, documents_df)
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_rows(scored_df.drop("log_ratio")),
        [(*row, not row[-1]) for row in expected],
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    documents_df = create_documents_df(spark, [(1, "a b"), (2, "a c")])
    log_ratios = fit_log_ratios(documents_df.filter("doc_id = 1"), documents_df)
    scores = dict(
        evaluate_quality(documents_df, log_ratios)
        .select("doc_id", "log_ratio")
        .collect()
    )
    # After scaling to the size of the trusted text, the corpus count is 1 for "a" and 0.5 for every other n-gram.
    assert scores == pytest.approx(
        {1: 2 * math.log(33 / 32.5) / 3, 2: 2 * math.log(32 / 32.5) / 3}
    )
    boundary_rules = QualityRules(min_words=1, min_log_ratio=scores[1])
    assert collect_rows(
        filter_by_quality(documents_df, log_ratios, boundary_rules)
    ) == [(1, "a b")]


def test_trusts_only_high_quality_non_toxic_documents(spark, any_scale):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    documents_df = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (None, 1, 2, 3, 4, 5, 6)]
    )
    assert sorted(
        row.doc_id for row in trusted_documents(documents_df, labels_df).collect()
    ) == [1, 2]


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    documents_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        trusted_documents(documents_df, labels_df.filter("doc_id % 2 = 0")),
        documents_df,
    )
    held_out_df = (
        evaluate_quality(documents_df, log_ratios)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("not base_failed")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert confusion_matrix[1, False] == 0 and confusion_matrix[1, True] > 100
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_filter_preserves_columns_and_evaluates_udf_once(spark, capsys):
    documents_df = with_clashing_columns(
        create_documents_df(spark, [(1, generate_text(1, 80)), (2, None)])
    )
    filtered_df = filter_by_quality(
        documents_df, fit_log_ratios(documents_df, documents_df)
    )
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == 1
    assert_clashing_columns_preserved(filtered_df)
    assert get_query_plan(filtered_df, capsys).count(") ArrowEvalPython") == 1


def test_empty_input(spark, empty_dir):
    assert quality_rules(spark, empty_dir).collect() == []
    assert not np.any(
        fit_log_ratios(
            create_documents_df(spark, []), create_documents_df(spark, [(1, "a b")])
        )
    )


def test_prefilters_documents_before_shuffle_for_large_label_table(spark, capsys):
    documents_df = spark.range(-500, 500).selectExpr(
        "nullif(id, 0) as doc_id", "'x' as text", "1 as block", "2 as bits"
    )
    labels_df = spark.range(-600, 600, 3).selectExpr(
        "int(nullif(id, 3)) as doc_id", "1 as quality", "0 as toxic"
    )
    with session_settings(spark, LARGE_CORPUS_CONF):
        trusted_df = trusted_documents(documents_df, labels_df.union(labels_df))
        plan = get_query_plan(trusted_df, capsys)
        assert sorted(collect_rows(trusted_df)) == [
            (n, "x", 1, 2) for n in range(-498, 500, 3) if n not in (0, 3)
        ]
    # The plan tree lists the documents branch first, from its final operator down to the scan.
    operators = re.findall(r"\b(?:Exchange|BroadcastHashJoin|Range)\b", plan)
    assert operators[:3] == ["Exchange", "BroadcastHashJoin", "Range"]
