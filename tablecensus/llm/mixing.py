"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

A source with a target of 2.4 epochs contributes two guaranteed copies of every document. The remaining 0.4 is a
fixed-size sample: documents are ranked by random odds divided by inclusion odds, and the lowest values are selected.
Sampling is stratified by length so that a document count closely approximates a word count. A stratum's sample size
compensates for the words sampled from strata of longer documents and never depends on its own random numbers.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tablecensus.llm.frames import (
    skew_join,
    broadcast_if_small,
    with_row_key,
    materialize,
)
from tablecensus.llm.texts import WORD_PATTERN
from tablecensus.operators.sequences import with_positions

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

STRATUM = ["source_key", "size_class"]

# Decimal sums are deterministic regardless of task completion order.
DECIMAL_TYPE = "decimal(38, 15)"

# Number of passes that count the sampled words and adjust the shorter strata's sample sizes. No pass reads the text.
CORRECTION_PASSES = 3


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    names = array(*map(lit, weights)).cast("array<string>")
    values = array(*map(lit, weights.values())).cast("array<double>")
    weight = coalesce(
        try_element_at(map_from_arrays(names, values), col("source")), lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = with_positions(
            sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
        )
        weight_index = (col("position") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([*map(float, weights)]), weight_index)
        ).drop("unnamed", "position")

    return assign_weights


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight. Each pass caps sources at ``max_epochs`` and redistributes the excess."""
    limit = col("source_size").cast("double") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = limit <= words_per_weight * col("weight")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast(DECIMAL_TYPE))),
        ).first()
        next_words_per_weight = (
            (share * total_size - max_epochs * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(limit, words_per_weight * col("weight"))
            )
        words_per_weight = next_words_per_weight


def _pareto_order(documents: DataFrame, seed: int) -> DataFrame:
    """Return the documents eligible for an extra copy, with a ``position`` ordered by stratum and rank.

    Within a stratum, sizes differ by less than a factor of two and inclusion odds are proportional to size.
    """
    size_class = length(F.bin("size"))
    inclusion_odds = (
        col("fraction")
        / (1 - col("fraction"))
        * col("size")
        / (0.75 * F.pow(2, size_class))
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2**52
    candidates = documents.filter((col("fraction") > 0) & (col("size") > 0)).select(
        "key",
        "source_key",
        "size",
        "fraction",
        size_class.alias("size_class"),
        (inclusion_odds / (1 + inclusion_odds)).alias("inclusion"),
        (uniform / (1 - uniform) / inclusion_odds).alias("rank"),
    )
    return with_positions(candidates, [*STRATUM, "rank", "key"])[0]


def _sample_sizes(strata: DataFrame) -> DataFrame:
    """Compute each stratum's ``cutoff``, the first position excluded from the sample.

    In descending length order, each stratum gets its source's remaining word budget minus a reserve for the shorter
    strata. The reserve is clamped half a document away from both zero and their total word count, so that they can
    absorb the rounding error.
    """

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        remaining_words = acc.unvisited - stratum.words
        margin = least(stratum.drawn_size, remaining_words) / 2
        reserved = least(
            greatest(stratum.fraction * remaining_words, margin),
            remaining_words - margin,
        )
        target_count = F.round((acc.owed - reserved) / stratum.drawn_size).cast("long")
        sample_size = least(greatest(target_count, lit(0)), stratum.members)
        remaining_budget = acc.owed - sample_size * stratum.drawn_size - stratum.surplus
        quota = struct(
            stratum.size_class,
            stratum.members,
            (stratum["first"] + sample_size).alias("cutoff"),
        )
        quotas = array_append(acc.quotas, quota)
        return struct(
            remaining_budget.alias("owed"),
            remaining_words.alias("unvisited"),
            quotas.alias("quotas"),
        )

    # The collected list stays small: a source has at most one stratum per bit length of ``size``.
    stratum = struct("size_class", *strata.drop(*STRATUM).columns)
    by_source = strata.groupBy("source_key").agg(
        sort_array(collect_list(stratum), asc=False).alias("strata"),
        (F.max("fraction") * F.sum("words")).alias("owed"),
        F.sum("words").alias("unvisited"),
    )
    empty_quotas = array().cast(
        "array<struct<size_class int, members long, cutoff long>>"
    )
    initial_state = struct("owed", "unvisited", empty_quotas.alias("quotas"))
    return by_source.select(
        "source_key", inline(aggregate("strata", initial_state, allocate_quota).quotas)
    )


def _sample(ranked: DataFrame) -> DataFrame:
    """Select each stratum's top-ranked documents to bring its source's word count closest to the target.

    Sample sizes are based on ``drawn_size``, the expected size of a document sampled from the stratum. The difference
    between actual and expected words (``surplus``) is then deducted from the shorter strata's budget.
    """
    probability = greatest(col("inclusion"), lit(1e-12))
    expected_size = F.sum((probability * col("size")).cast(DECIMAL_TYPE)).cast(
        "double"
    ) / F.sum(probability.cast(DECIMAL_TYPE))
    strata = materialize(
        ranked.groupBy(STRATUM).agg(
            F.min("position").alias("first"),
            count("*").alias("members"),
            F.sum("size").alias("words"),
            F.max("fraction").alias("fraction"),
            expected_size.alias("drawn_size"),
        )
    )

    def draw_sample(strata_with_surplus: DataFrame) -> DataFrame:
        return skew_join(
            ranked, _sample_sizes(strata_with_surplus), STRATUM, size="members"
        ).filter("position < cutoff")

    sampled = draw_sample(strata.withColumn("surplus", lit(0.0)))
    for _ in range(CORRECTION_PASSES):
        sample_stats = sampled.groupBy(STRATUM).agg(
            count("*").alias("n_drawn"), F.sum("size").alias("words_drawn")
        )
        surplus = expr("nvl(words_drawn - n_drawn * drawn_size, 0)").alias("surplus")
        sampled = draw_sample(
            strata.join(sample_stats, STRATUM, "left").select(*strata.columns, surplus)
        )
    return sampled


def _plan_copies(
    rows: DataFrame, weighting: Weighting, share: float, max_epochs: int, seed: int
) -> DataFrame:
    doc_sizes = materialize(
        rows.select(
            "key",
            "row.doc_id",
            "row.source",
            coalesce(concat(lit("="), "row.source"), lit("")).alias("source_key"),
            coalesce(regexp_count("row.text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    targets = _with_targets(weighting(materialize(sources)), share, max_epochs)
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    documents = skew_join(
        doc_sizes, targets.drop("source", "weight"), ["source_key"], size="rows"
    ).withColumns({"certain": floor(epochs), "fraction": epochs - floor(epochs)})

    sampled = _sample(_pareto_order(documents, seed))
    copies = when(
        col("size") > 0, col("certain") + coalesce("extra", lit(0))
    ).otherwise(0)
    return documents.join(
        sampled.select("key", lit(1).alias("extra")), "key", "left"
    ).withColumn("copies", copies)


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``share`` times the corpus word count.

    Also returns ``doc_id``, ``source``, ``size`` in words, and the source's ``source_size`` and ``target``. Targets
    are capped at ``max_epochs`` times the source size, and documents at ``max_epochs`` copies; the excess is
    redistributed to other sources by weight. The same input and seed give the same plan regardless of partitioning.

    A null source is treated as its own source. Null or empty texts have size 0 and no copies, and long texts are never
    truncated. Duplicate rows are sampled independently, and rank ties go to the smaller id. Other columns are
    ignored, and empty input returns no rows.
    """
    plan = _plan_copies(
        with_row_key(documents, content=["text", "source"]),
        weighting,
        share,
        max_epochs,
        seed,
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving all columns unchanged."""
    rows = with_row_key(documents, content=["text", "source"])
    copy_counts = materialize(
        _plan_copies(rows, weighting, share, max_epochs, seed)
        .filter("copies > 0")
        .select("key", "copies")
    )
    replicated = rows.join(broadcast_if_small(copy_counts), "key").select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return replicated.select("row.*")
