"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablecensus.llm import jaccard
from tablecensus.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from tablecensus.llm.jobs import jaccard_join
from tablecensus.llm.prefixes import (
    candidate_pairs,
    choose_prefixes,
    members_from_arrow,
)
from tablecensus.llm.shingles import SHARED_GROUP_DTYPE
from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sql_path,
)


def reference_jaccard_clusters(rows, width=5, min_percent=75):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    neighbors = [[] for _ in rows]
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingles & shingle_sets[j])
            if overlap and 100 * overlap >= min_percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                neighbors[i].append(j)
                neighbors[j].append(i)
    components = {}
    for root in sorted(
        range(len(rows)), key=lambda node: (rows[node][0] is None, rows[node][0] or 0)
    ):
        frontier = {root} - components.keys()
        while frontier:
            components[node := frontier.pop()] = rows[root][0]
            frontier |= set(neighbors[node]) - components.keys()
    return [
        (rows[node][0], len(shingle_sets[node]), components[node], len(neighbors[node]))
        for node in range(len(rows))
    ]


def make_near_duplicate_corpus():
    """Generate duplicates, borderline near duplicates, a chain of small edits, and texts that share only one passage."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE  TWO", "one two three"]
    for seed, length in enumerate((6, 12, 40, 80, 200, 600)):
        base_text = generate_text(seed, length)
        texts += [base_text, base_text.translate(str.maketrans("eta ", "ETA\n"))]
        texts += [
            apply_random_edits(base_text, variant, 1 + variant * length // 400)
            for variant in range(14)
        ]
    edit_chain = [generate_text(10, 100)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts += [
        *edit_chain,
        *(
            f"{generate_text(11, 30)} {generate_text(100 + seed, seed % 25)}"
            for seed in range(60)
        ),
    ]
    random.Random(1).shuffle(texts)
    return [(7 * i - 300, text) for i, text in enumerate(texts)]


def test_clusters_and_link_counts_match_reference(spark, any_scale, monkeypatch):
    monkeypatch.setattr(jaccard, "PANEL_SETS", 4)
    rows = make_near_duplicate_corpus()
    rows += [
        rows[20],
        rows[20],
        (rows[21][0], "the same id"),
        (None, rows[22][1]),
        (None, "no id"),
        (None, "no id"),
    ]
    clusters_df = near_duplicate_groups(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(collect_rows(clusters_df), reference_jaccard_clusters(rows))


def test_clusters_match_reference_without_link_counts(spark, any_scale, monkeypatch):
    monkeypatch.setattr(jaccard, "PANEL_SETS", 2)
    clusters_df = near_duplicate_groups(
        create_documents_df(spark, make_near_duplicate_corpus()), count_links=False
    )
    assert_same_rows(
        collect_rows(clusters_df),
        [row[:3] for row in reference_jaccard_clusters(make_near_duplicate_corpus())],
    )


def test_block_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    block_pair_counts = []
    original_links = jaccard._links

    def links_spy(block_pairs_df, min_percent):
        block_pair_counts.append(block_pairs_df.count())
        return original_links(block_pairs_df, min_percent)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    base_text = generate_text(1, 40)
    documents_df = create_documents_df(
        spark,
        [
            (doc_id, f"{base_text} own{doc_id}")
            for doc_id in range(40 * jaccard.PANEL_SETS)
        ],
    )
    assert [row.doc_id for row in drop_near_duplicates(documents_df).collect()] == [0]
    assert block_pair_counts == [40 + 39, 0]


@pytest.mark.parametrize(("width", "min_percent"), [(1, 30), (3, 100)])
def test_custom_shingle_width_and_threshold(spark, width, min_percent):
    rows = make_near_duplicate_corpus()
    clusters_df = near_duplicate_groups(
        create_documents_df(spark, rows), width, min_percent
    )
    assert_same_rows(
        collect_rows(clusters_df), reference_jaccard_clusters(rows, width, min_percent)
    )


def test_many_near_duplicates_with_skewed_shingles(spark):
    base_text = generate_text(1, 24)
    rows = [
        (
            doc_id,
            f"{apply_random_edits(base_text, doc_id, doc_id % 3 == 0)} own{doc_id % 1200}",
        )
        for doc_id in range(1500)
    ]
    assert_same_rows(
        collect_rows(near_duplicate_groups(create_documents_df(spark, rows))),
        reference_jaccard_clusters(rows),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    shared_prefix = generate_text(1, 20_000)
    long_text = generate_text(2, 120_000)
    texts = ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    texts += [
        f"{shared_prefix} {long_text}",
        f"{shared_prefix} {generate_text(3, 120_000)}",
        long_text,
    ]
    actual = (
        near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5, 4]


def members(shingle_sets):
    """Compute prefixes for sets of eight shingles, with each shingle given as (group, frequency)."""
    shared_groups = np.array(
        [
            (key, group, 1, frequency, 0)
            for key, shingles in enumerate(shingle_sets)
            for group, frequency in shingles
        ],
        SHARED_GROUP_DTYPE,
    )
    sizes = pa.table(
        {
            "key": range(len(shingle_sets)),
            "n_shingles": [8] * len(shingle_sets),
            "copies": [1] * len(shingle_sets),
        }
    )
    return choose_prefixes(shared_groups, sizes, 75).drop_columns("leader")


def test_prefix_extends_only_over_low_frequency_shingles():
    mostly_frequent = [(group, 2 if group < 3 else 1000) for group in range(8)]
    mostly_rare = [(10 + group, 2 if group < 5 else 1000) for group in range(8)]
    assert members([mostly_frequent, mostly_rare]).select(
        ["prefix", "matches"]
    ).to_pydict() == {"prefix": [3, 5], "matches": [1, 3]}


@pytest.mark.parametrize(("common", "is_candidate"), [(2, False), (3, True)])
def test_longer_prefix_requires_more_matches(common, is_candidate):
    left = [(group, 2 if group < 5 else 1000) for group in range(8)]
    right = [
        (group if group < common else group + 10, frequency)
        for group, frequency in left
    ]
    prefixes = members_from_arrow(members([left, right]).to_struct_array().chunk(0))
    assert candidate_pairs(prefixes, prefixes)[0, 1] == is_candidate


def test_deduplication_keeps_one_row_per_cluster(spark, any_scale):
    base_text = generate_text(1, 200)
    rows = [
        (5, base_text),
        (3, apply_random_edits(base_text, 1, 1)),
        (None, base_text),
        (8, "twice"),
        (8, "twice"),
        (9, None),
        (10, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9, 10]
    assert_clashing_columns_preserved(deduplicated_df)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jaccard_join(spark, medium_dir), medium_dir, get_sql_path(jaccard_join)
    )


def test_empty_input(spark, empty_dir):
    assert jaccard_join(spark, empty_dir).collect() == []
