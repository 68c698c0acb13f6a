"""Exact Jaccard self-join on word shingles that groups near duplicates without materializing all matching pairs.

1. Identical shingle sets are deduplicated into one representative with a copy count.
2. Each set's shared shingles are identified (``shingles``) and its prefix is selected by cost (``prefixes``).
3. Sets whose prefixes map to the same leader are grouped into panels (blocks of bounded size). Two panels are
   compared only if their prefixes overlap enough; a task then filters and verifies their candidate pairs.
4. Each comparison emits, per set, a link count and one edge to the smallest reachable key. The connected
   components of this sparse graph are the duplicate groups.

Counting all links among m distinct near duplicates of one text takes about (m / 128)**2 panel comparisons,
distributed across the cluster. Grouping without counting takes about m / 64.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tablecensus.llm.blocks import bucket_column, group_by_bucket, unpack_blocks
from tablecensus.llm.frames import (
    skew_join,
    broadcast_if_small,
    with_row_key,
    materialize,
    estimate_num_tasks,
)
from tablecensus.llm.prefixes import (
    MEMBER_SCHEMA,
    Members,
    choose_prefixes,
    members_from_arrow,
    verified_pairs,
)
from tablecensus.llm.shingles import SHARED_GROUP_DTYPE, describe_sets, shared_groups
from tablecensus.operators.graphs import connected_components

# Target number of sets per panel. A panel holds fewer if their total group count exceeds PANEL_GROUPS.
PANEL_SETS = 128
PANEL_GROUPS = 1 << 17

TEXT_BYTES_PER_SHINGLE = 8


def _build_members(
    texts: DataFrame,
    sets: DataFrame,
    different: DataFrame,
    width: int,
    min_percent: int,
) -> DataFrame:
    """Return the distinct sets that may have a match, each with its shared groups and prefix."""
    n_postings = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = estimate_num_tasks(
        texts.sparkSession, n_postings * TEXT_BYTES_PER_SHINGLE
    )
    groups = shared_groups(texts, sets, width, n_postings, n_buckets)
    bucketed_sets = different.select(
        "key",
        "n_shingles",
        "copies",
        bucket_column(col("key"), n_buckets).alias("bucket"),
    )

    def choose_bucket_prefixes(blocks: pa.Table, sets_in_bucket: pa.Table) -> pa.Table:
        return choose_prefixes(
            unpack_blocks(blocks, SHARED_GROUP_DTYPE), sets_in_bucket, min_percent
        )

    cogrouped = group_by_bucket(groups, n_buckets).cogroup(
        group_by_bucket(bucketed_sets, n_buckets)
    )
    return cogrouped.applyInArrow(
        choose_bucket_prefixes, f"{MEMBER_SCHEMA}, leader long"
    )


def _build_panels(members: DataFrame) -> DataFrame:
    """Return one row per ``panel`` with its ``members``, splitting oversized leader groups into numbered ``part``s.

    Panels whose members are known to be ``connected`` to each other share a ``family``; any other panel has its own.
    """
    load = greatest(size("groups") / PANEL_GROUPS, lit(1 / PANEL_SETS))
    leaders = members.groupBy("leader").agg(
        ceil(F.sum(load)).alias("parts"), count("*").alias("rows")
    )
    panel_id = xxhash64("leader", "part", "connected")
    return materialize(
        skew_join(
            members, leaders.filter("parts > 1"), ["leader"], size="rows", how="left"
        )
        .groupBy("leader", "connected", pmod(xxhash64("key"), "parts").alias("part"))
        .agg(
            collect_list(struct(*members.drop("leader", "connected").columns)).alias(
                "members"
            )
        )
        .withColumns(
            {
                "panel": panel_id,
                "family": when(col("connected"), xxhash64("leader")).otherwise(
                    panel_id
                ),
            }
        )
    )


def _candidate_panel_pairs(panels: DataFrame) -> DataFrame:
    """Return the panel pairs from different families with enough prefix overlap to contain a candidate pair."""
    prefix = F.slice(arrays_zip("groups", "weights"), 1, col("prefix"))
    prefix_index = (
        panels.select("family", "panel", inline("members"))
        .select("family", "panel", "matches", inline(prefix))
        .groupBy(col("groups").alias("group"), "family", "panel")
        .agg(F.max("weights").alias("weight"), F.min("matches").alias("matches"))
    )
    right_index = prefix_index.selectExpr(
        "group", "family as other", "panel as right_panel", "matches as other_matches"
    )
    # Join on families first so that pairs within a family are never generated.
    return (
        prefix_index.join(right_index.select("group", "other").distinct(), "group")
        .filter("family < other")
        .join(right_index, ["group", "other"])
        .groupBy(col("panel").alias("left_panel"), "right_panel")
        .agg(expr("sum(weight) >= min(least(matches, other_matches)) as enough"))
        .filter("enough")
    )


def _join_panel_pairs(panels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` members of each panel pair, plus self-comparisons with a null ``right``."""
    for side in "left", "right":
        pairs = pairs.join(
            panels.selectExpr(f"panel as {side}_panel", f"members as {side}"),
            f"{side}_panel",
        )
    self_pairs = panels.filter("size(members) > 1 and not connected").selectExpr(
        "members as left"
    )
    return pairs.select("left", "right").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _min_reachable_keys(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest key reachable from each row and each column of the adjacency matrix."""
    while True:
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        next_right = np.minimum(
            right, np.where(adjacency, next_left[:, None], right).min(axis=0)
        )
        if np.array_equal(next_right, right):
            return next_left, right
        left, right = next_left, next_right


def _compare_panels(left: Members, right: Members, min_percent: int) -> np.ndarray:
    """Return a 3-row array with a column per linked set: its key, smallest reachable key and linked document count."""
    adjacency = verified_pairs(left, right, min_percent)
    left_links = adjacency @ right.copies
    right_links = left.copies @ adjacency
    if left is right:
        np.fill_diagonal(adjacency, True)
        right_links[:] = 0
    left_roots, right_roots = _min_reachable_keys(adjacency, left.keys, right.keys)
    results = np.hstack(
        [[left.keys, left_roots, left_links], [right.keys, right_roots, right_links]]
    )
    return results[:, results[2] > 0]


def _links(meetings: DataFrame, min_percent: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for left, right in zip(batch["left"], batch["right"]):
                left_members = members_from_arrow(left.values)
                results.append(
                    _compare_panels(
                        left_members,
                        (
                            members_from_arrow(right.values)
                            if right.is_valid
                            else left_members
                        ),
                        min_percent,
                    )
                )
            yield pa.record_batch(
                dict(zip(("key", "root", "links"), np.hstack(results)))
            )

    return materialize(
        meetings.mapInArrow(verify_batches, "key long, root long, links long")
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``key`` with its number of ``links`` and the smallest key in its ``component``.

    Each set is assigned to its smallest root, with edges from its other roots, so the iteration runs only on roots.
    """
    linked = materialize(
        links.groupBy("key").agg(
            F.min("root").alias("node"), F.sum("links").alias("links")
        )
    )
    components = connected_components(
        links.join(linked, "key").selectExpr("root as left", "node as right")
    )
    labelled = skew_join(
        linked,
        components.join(linked.groupBy("node").count(), "node"),
        ["node"],
        size="count",
        how="left",
    )
    return labelled.selectExpr("key", "links", "nvl(component, node) as component")


def _find_links(members: DataFrame, min_percent: int, count_links: bool) -> DataFrame:
    """Return the links found by all panel comparisons.

    If link counts aren't needed, the panels of each oversized leader group are first compared along a binary tree.
    Sets connected in that pass form a family, whose internal pairs are skipped because they can't change the groups.
    """
    panels = _build_panels(members.withColumn("connected", lit(False)))
    split_panels = panels.filter(isnotnull("part"))
    if count_links or split_panels.isEmpty():
        return _links(
            _join_panel_pairs(panels, _candidate_panel_pairs(panels)), min_percent
        )
    tree_pairs = split_panels.filter("part > 0").selectExpr(
        "panel left_panel", "xxhash64(leader, part div 2, false) right_panel"
    )
    tree_links = _links(_join_panel_pairs(split_panels, tree_pairs), min_percent)
    regrouped = members.join(
        _connected_components(tree_links).drop("links"), "key", "left"
    ).withColumns(
        {"leader": coalesce("component", "leader"), "connected": isnotnull("component")}
    )
    panels = _build_panels(regrouped.drop("component"))
    return tree_links.union(
        _links(_join_panel_pairs(panels, _candidate_panel_pairs(panels)), min_percent)
    )


def _assign_components(
    rows: DataFrame, width: int, min_percent: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word or more, and the similarity must be above 0 and at most 100 percent"
        )
    texts = rows.select(
        "key", col("row.doc_id").cast("long").alias("doc_id"), "row.text"
    )
    sets = materialize(describe_sets(texts, width))
    distinct_sets = materialize(
        sets.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
    )
    members = materialize(
        _build_members(texts, sets, distinct_sets, width, min_percent)
    )
    linked = (
        distinct_sets.join(
            _connected_components(_find_links(members, min_percent, count_links)),
            "key",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "copies",
            "nvl(links, 0) + copies - 1 as n_links",
            "nvl(component, key) as first",
        )
        .filter("n_links > 0")
        .join(sets.selectExpr("key as first", "doc_id as first_id"), "first")
    )
    return skew_join(
        sets, linked, ["fingerprint"], size="copies", how="left"
    ).selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "nvl(first_id, doc_id) as component_id",
        "nvl(n_links, 0) as n_links",
        "nvl(first, key) = key as is_first",
    )


def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct runs of ``width`` words, with A-Z lowercased; a shorter text yields one
    shingle. Two documents are linked if their Jaccard similarity is at least ``min_percent``. ``n_links`` counts a
    document's direct matches, and ``component_id`` is the smallest id in its connected component. Results are exact
    apart from 64-bit shingle hash collisions. With ``count_links=False``, ``n_links`` is omitted and the same groups
    are found with far fewer comparisons when a group contains many distinct texts.

    A text that is null or has no words has no shingles and no links. Long texts are not truncated. Duplicate rows are
    linked like any other copies. Null ids are included, but ``component_id`` is null only if the component has no
    other id. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_components(
        with_row_key(documents.select("doc_id", "text")),
        width,
        min_percent,
        count_links,
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, with all its columns."""
    rows = with_row_key(documents)
    duplicate_keys = materialize(
        _assign_components(rows, width, min_percent, count_links=False)
        .filter("not is_first")
        .select("key")
    )
    return rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti").select(
        "row.*"
    )
