"""Test source mixing against hand-computed targets and expected sampling probabilities."""

from collections import Counter

import pytest

from tablecensus.llm.jobs import source_mix
from tablecensus.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def create_corpus_df(spark, sizes_by_source):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, source string"
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark, any_scale):
    # In code point order the weights are 5, 2, 1, 5 and 2. "B" exceeds its cap immediately, "a" only after redistribution.
    sizes = {"B": [10], "a": [25, 25], "z": [100] * 4, "é": [20] * 15, None: [1] * 240}
    plan_rows = plan_mix(
        create_corpus_df(spark, sizes), cyclic_weights(5, 2, 1)
    ).collect()
    expected_targets = {"B": 30, "a": 150, "z": 102.5, "é": 512.5, None: 205}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        expected_targets
    )
    sampled_words = Counter()
    for row in plan_rows:
        sampled_words[row.source] += row.size * row.copies
        assert (
            row.source_size == sum(sizes[row.source])
            and abs(row.copies - row.target / row.source_size) < 1
        )
    assert sampled_words == {"B": 30, "a": 150, "z": 100, "é": 520, None: 205}


def test_sample_size_is_fixed_and_odds_are_proportional_to_document_size(spark):
    documents_df = create_corpus_df(spark, {"web": [16, 31] * 3000})
    counts = []
    for seed in 1, 2:
        plan_df = plan_mix(
            documents_df, named_weights({"web": 1}), share=0.4, seed=seed
        )
        counts.append(
            Counter(row.size for row in plan_df.where("copies = 1").collect())
        )
    assert counts[0].total() == counts[1].total() and counts[0] != counts[1]
    short_rate, long_rate = ((counts[0] + counts[1])[size] / 6000 for size in (16, 31))
    assert long_rate / (1 - long_rate) / (
        short_rate / (1 - short_rate)
    ) == pytest.approx(31 / 16, rel=0.12)
    assert 16 * short_rate + 31 * long_rate == pytest.approx(0.4 * 47, rel=0.02)


@pytest.mark.parametrize(
    ("share", "sizes", "copies_of_longest"),
    [(0.26, [1000, 1000, *[1] * 900], 0), (0.74, [1000, 1000, *[1] * 900], 2)],
    ids=["rounded_down", "rounded_up"],
)
def test_rounds_long_document_counts_so_short_documents_can_offset_error(
    spark, share, sizes, copies_of_longest
):
    plan_rows = plan_mix(
        create_corpus_df(spark, {"web": sizes}), named_weights({"web": 1}), share=share
    ).collect()
    assert sum(row.copies for row in plan_rows if row.size == 1000) == copies_of_longest
    assert sum(row.size * row.copies for row in plan_rows) == round(share * sum(sizes))


def test_short_documents_offset_sampling_error_of_long_documents(spark):
    sizes = [*[512, 1023] * 20, *[1] * 9300]
    plan_rows = plan_mix(
        create_corpus_df(spark, {"web": sizes}), named_weights({"web": 1}), share=0.5
    ).collect()
    assert sum(row.size * row.copies for row in plan_rows) == sum(sizes) / 2


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, text, [None, "", "web"][doc_id % 3])
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "w " * 200_000])
    ]
    rows += [
        (None, "no id", "web"),
        *[(50, "a repeated row", "")] * 40,
        (60, None, "silent"),
    ]
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    plan_rows = plan_mix(documents_df, cyclic_weights(5, 2, 1)).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan_rows],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    assert all(0 <= row.copies <= 3 * bool(row.size) for row in plan_rows)
    mixed_df = mix_documents(documents_df.repartition(3), cyclic_weights(5, 2, 1))
    assert_same_rows(
        collect_rows(mixed_df.select("doc_id")),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )
    assert_clashing_columns_preserved(mixed_df)


def test_unweighted_source_is_not_sampled_even_if_budget_is_unmet(spark):
    plan_df = plan_mix(
        create_corpus_df(spark, {"books": [5], "spam": [100]}),
        named_weights({"books": 1}),
    )
    assert sorted(collect_rows(plan_df.select("source", "target", "copies"))) == [
        ("books", 15, 3),
        ("spam", 0, 0),
    ]


def test_job_meets_source_targets_within_tolerance(spark, medium_dir):
    plan_pdf = source_mix(spark, medium_dir).toPandas()
    source_totals = plan_pdf.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert source_totals.target.sum() == pytest.approx(plan_pdf["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.02
    )


def test_empty_input(spark, empty_dir):
    assert source_mix(spark, empty_dir).collect() == []
