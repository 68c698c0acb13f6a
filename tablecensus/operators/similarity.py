"""Find tables with identical or similar columns without an all-pairs comparison.

Tables with equal column name sets are first deduplicated into one *variant*, so replicas add no cost. Variants
are then matched by prefix filtering, which is exact (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012):
with names sorted by ascending frequency, the first few names that two similar sets share fall within a short
prefix of both. Each such combination of names is a signature, and only sets that share a signature are compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tablecensus.functions.shares import min_count_for_share
from tablecensus.functions.text import fingerprint
from tablecensus.model import TABLE
from tablecensus.operators.declarations import column_entries, declared_tables
from tablecensus.operators.graphs import connected_components
from tablecensus.operators.skew import spread_join, top_per_group, with_group_totals
from tablecensus.sources.storage import materialize

DEFAULT_SIMILARITY = Fraction(4, 5)

# Names per signature, keyed by the maximum number of names a match may lack. Longer signatures are more selective,
# but their count grows quickly with the number of skippable names. Above the largest key, the length is 1.
SIGNATURE_LENGTHS = {3: 4, 6: 3, 16: 2}

# Number of candidates per signature that a variant is compared with in the first clustering pass.
FIRST_PARTNERS = 16


def table_layouts(declared: DataFrame) -> DataFrame:
    """Return each table's ``column_count`` and ``layout``, a fingerprint of its ordered column names and types."""
    return declared_tables(declared).select(
        *TABLE,
        fingerprint(column_entries()).alias("layout"),
        F.size("declarations").alias("column_count"),
    )


def identical_layouts(declared: DataFrame) -> DataFrame:
    """Find tables with identical ordered column names and types, with each group's size and representative table."""
    tables = table_layouts(declared)
    groups = tables.groupBy("layout").agg(
        F.min(struct(TABLE)).alias("leader"),
        count("*").alias("group_size"),
        count_distinct("database_name").alias("database_count"),
    )
    return with_group_totals(
        tables, groups.filter(col("group_size") > 1), ["layout"], "group_size", TABLE
    ).select(
        *TABLE,
        col("leader.database_name").alias("leader_database"),
        col("leader.table_name").alias("leader_table"),
        "group_size",
        "database_count",
        "column_count",
    )


class _Variants:
    """The distinct column name sets of the declared tables, prepared for matching at a Jaccard threshold."""

    def __init__(self, declared: DataFrame, threshold: Fraction) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                "The similarity threshold must lie above 0 and at most at 1"
            )
        self.threshold = threshold
        tables = declared.groupBy(TABLE).agg(
            sort_array(collect_set("column_name")).alias("names")
        )
        self.tables = materialize(tables.withColumn("variant", fingerprint("names")))

        variants = self.tables.select("variant", "names").distinct()
        names = variants.select(
            "variant", F.size("names").alias("size"), explode("names").alias("name")
        )
        # A name unique to one variant can't be shared. It is dropped, but still counts towards the set size.
        name_counts = (
            names.groupBy("name").agg(count("*").alias("uses")).filter(col("uses") > 1)
        )
        names_by_frequency = sort_array(collect_list(struct("uses", "name")))["name"]
        with_counts = with_group_totals(
            names, name_counts, ["name"], "uses", spread_by=["variant"]
        )
        self.sets = materialize(
            with_counts.groupBy("variant", "size").agg(
                names_by_frequency.alias("names")
            )
        )

    def _signature_length(self, smaller_size: Column) -> Column:
        max_missing = min_count_for_share(1 / self.threshold - 1, smaller_size)
        length_cases = [
            when(max_missing <= limit, length)
            for limit, length in SIGNATURE_LENGTHS.items()
        ]
        return least(
            coalesce(*length_cases, lit(1)),
            min_count_for_share(self.threshold, smaller_size).cast("int"),
        )

    def _signatures(self, side: str, min_overlap: Column, lengths: Column) -> DataFrame:
        """Hash every in-order combination of ``length`` names that skips no more names than a match can lack."""

        def extend_prefixes(prefixes: Column, step: Column) -> Column:
            def extend_prefix(prefix: Column) -> Column:
                def append_name(pos: Column) -> Column:
                    return struct(
                        xxhash64(prefix.hash, element_at("names", pos)).alias("hash"),
                        pos.alias("last"),
                    )

                return transform(
                    sequence(prefix.last + 1, step + col("skips")), append_name
                )

            return flatten(transform(prefixes, extend_prefix))

        initial_prefixes = array(
            struct(lit(0).cast("long").alias("hash"), lit(0).alias("last"))
        )
        signatures = aggregate(
            sequence(lit(1), "length"), initial_prefixes, extend_prefixes
        )
        return (
            self.sets.withColumn("skips", (F.size("names") - min_overlap).cast("int"))
            .filter(col("skips") >= 0)
            .withColumn("length", explode(lengths))
            .select(
                col("variant").alias(side),
                col("size").alias(f"{side}_size"),
                explode(signatures).alias("pick"),
            )
            .select(side, f"{side}_size", col("pick.hash").alias("signature"))
        )

    def as_smaller(self) -> DataFrame:
        """Generate signatures for each variant as ``left``, the smaller set of a pair."""
        size = col("size")
        min_overlap = min_count_for_share(
            2 * self.threshold / (1 + self.threshold), size
        )
        return self._signatures(
            "left", min_overlap, array(self._signature_length(size))
        )

    def as_larger(self) -> DataFrame:
        """Generate signatures for each variant as ``right``, in every length that a smaller match may use."""
        min_overlap = min_count_for_share(self.threshold, col("size"))
        lengths = transform(sequence(min_overlap, "size"), self._signature_length)
        return self._signatures("right", min_overlap, array_distinct(lengths))

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact intersection and union sizes."""
        left_size = col("left_size")
        right_size = col("right_size")
        is_ordered = (left_size < right_size) | (
            (left_size == right_size) & (col("left") < col("right"))
        )
        pairs = candidates.filter(
            is_ordered & (left_size >= min_count_for_share(self.threshold, right_size))
        )
        pairs = pairs.select(
            "left", "right", (left_size + right_size).alias("sizes")
        ).distinct()
        for side in ("left", "right"):
            names = self.sets.select(
                col("variant").alias(side), col("names").alias(f"{side}_names")
            )
            pairs = pairs.join(names, side)
        return (
            pairs.withColumn(
                "shared_columns", F.size(array_intersect("left_names", "right_names"))
            )
            .withColumn("all_columns", col("sizes") - col("shared_columns"))
            .filter(
                col("shared_columns")
                >= min_count_for_share(self.threshold, col("all_columns"))
            )
            .select("left", "right", "shared_columns", "all_columns")
        )

    def matches(self, left_signatures: DataFrame) -> DataFrame:
        """Return all similar pairs whose smaller variant is matched by the given signatures."""
        return self.verified(
            spread_join(
                self.as_larger(), left_signatures, ["signature"], spread_by=["right"]
            )
        )


def similar_pairs(
    declared: DataFrame, threshold: Fraction = DEFAULT_SIMILARITY
) -> DataFrame:
    """Find all pairs of tables whose column name sets are similar but not equal, with no false negatives."""
    variants = _Variants(declared, threshold)
    pairs = materialize(variants.matches(variants.as_smaller()))
    table_counts = variants.tables.groupBy("variant").count()
    for side in ("left", "right"):
        members = variants.tables.select(
            "variant", struct(TABLE).alias(f"{side}_member")
        )
        keyed_pairs = pairs.withColumnRenamed(side, "variant")
        pairs = spread_join(
            members, keyed_pairs, ["variant"], [f"{side}_member"], sizes=table_counts
        ).drop("variant")
    left = least("left_member", "right_member")
    right = greatest("left_member", "right_member")
    return pairs.select(
        left.database_name.alias("left_database"),
        left.table_name.alias("left_table"),
        right.database_name.alias("right_database"),
        right.table_name.alias("right_table"),
        "shared_columns",
        "all_columns",
    )


def _with_family(
    rows: DataFrame, components: DataFrame, variant_col: str, name: str
) -> DataFrame:
    """Add each variant's family ID as column ``name``. The join is unsalted, so it assumes few rows per variant."""
    labelled = rows.join(
        components.withColumnRenamed("node", variant_col), variant_col, "left"
    )
    return labelled.withColumn(name, coalesce("component", variant_col)).drop(
        "component"
    )


def _find_variant_components(variants: _Variants) -> DataFrame:
    """Find the variants' connected components without enumerating every edge in large near-duplicate clusters.

    A few candidates per signature are enough to connect such a cluster. If a signature has more, the rest are
    compared only with variants in other components, since an edge within a component is redundant.
    """
    ranked = top_per_group(
        variants.as_smaller(),
        ["signature"],
        ["left_size", "left"],
        FIRST_PARTNERS + 1,
        "place",
    )
    exceeds_limit = col("place") > FIRST_PARTNERS
    ranked = materialize(ranked)
    frequent_signatures = ranked.filter(exceeds_limit).select("signature")
    components = connected_components(variants.matches(ranked.filter(~exceeds_limit)))
    if frequent_signatures.isEmpty():
        return components

    def label_frequent(signatures: DataFrame, side: str) -> DataFrame:
        members = spread_join(signatures, frequent_signatures, ["signature"], [side])
        return materialize(_with_family(members, components, side, f"{side}_family"))

    smaller = label_frequent(variants.as_smaller(), "left")
    larger = label_frequent(variants.as_larger(), "right")
    join_keys = ["signature", "left_family"]
    candidates = spread_join(
        larger, smaller.select(join_keys).distinct(), ["signature"], ["right"]
    )
    candidates = candidates.filter(col("left_family") != col("right_family"))
    cross_component_edges = variants.verified(
        spread_join(smaller, candidates, join_keys, ["left"])
    )
    return connected_components(
        cross_component_edges.select("left", "right").union(components)
    )


def cluster_table_families(
    declared: DataFrame, threshold: Fraction = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each table to a family: the tables transitively connected to it by similar column name sets."""
    variants = _Variants(declared, threshold)
    variant_stats = variants.tables.groupBy("variant").agg(
        F.min(struct(TABLE)).alias("least"), count("*").alias("copies")
    )
    members = materialize(
        _with_family(
            variant_stats, _find_variant_components(variants), "variant", "family"
        )
    )
    totals = members.groupBy("family").agg(
        F.min("least").alias("leader"),
        F.sum("copies").alias("family_size"),
        count("*").alias("variant_count"),
    )
    with_totals = with_group_totals(
        members, totals, ["family"], "variant_count", spread_by=["variant"]
    )
    sizes = members.select("variant", col("copies").alias("count"))
    return spread_join(
        variants.tables, with_totals, ["variant"], spread_by=TABLE, sizes=sizes
    ).select(
        *TABLE,
        col("leader.database_name").alias("family_database"),
        col("leader.table_name").alias("family_table"),
        "family_size",
        "variant_count",
    )
