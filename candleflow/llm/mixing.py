"""Mix sources to target weights using Pareto order sampling.

Each source's target is met in two steps. Every document first receives its guaranteed copies. The
remaining words are then sampled without replacement and with unequal probabilities: each document
is ranked by the odds of a uniform variate divided by its inclusion odds, and the lowest ranks are
selected. The sample size is fixed in words, so a source deviates from its target by at most half
a document. The uniform variates are hashes of the document ids, so reruns are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.llm.rows import pack_rows, null_safe_key, unpack_rows, text_or_empty
from candleflow.operators.skew import join_lookup, with_group_rank
from candleflow.operators.timeline import preceding_frame, unbounded_frame
from candleflow.runtime import checkpoint, scratch_table


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling parameters for a mix.

    ``total_share`` is the mix size as a fraction of the total word count. No document is sampled
    more than ``max_copies`` times. Inclusion probabilities are proportional to document size raised
    to ``size_power``: 0 gives uniform sampling and 1 gives sampling proportional to size.
    """

    total_share: float = 1.0
    max_copies: int = 3
    size_power: float = 0.5
    seed: int = 0


def word_count() -> Column:
    """Count the words in the ``text`` column, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in sort order (null last)."""
    sources = with_group_rank(
        docs.select(null_safe_key("source").alias("key")).distinct(), [], ["key"]
    )
    weights = F.lit([float(weight) for weight in cycle])
    weight = weights[((F.col("place") - 1) % len(cycle)).cast("int")]
    return sources.select(F.col("key.value").alias("source"), weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``size``, its source's size and target, and the words and copies sampled.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Weights
    for the same source are summed, and sources without a positive weight are not sampled. Targets
    are capped at ``max_copies``, and the excess is redistributed across the other sources.

    Documents without words are never sampled. Duplicate rows count separately towards the sizes,
    but tie in rank and get the same number of copies. ``inclusion`` is the probability of one
    extra copy beyond those that every document in the source receives.
    """
    sizes = scratch_table(docs.select("doc_id", *_source_and_size_columns()), "sizes")
    return _with_copy_counts(
        sizes, _build_sampling_design(sizes, weights, config), config
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.col("source.value").alias("source"),
        "copies",
        "inclusion",
    )


def sample_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by its :func:`plan_mix` copy count, preserving all columns."""
    source, size = _source_and_size_columns()
    packed_docs = pack_rows(docs, doc_id=F.col("doc_id"), source=source, size=size)
    design = _build_sampling_design(
        scratch_table(packed_docs.drop("row"), "sizes"), weights, config
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return unpack_rows(
        _with_copy_counts(packed_docs, design, config).select("row", copies)
    )


def _source_and_size_columns() -> tuple[Column, Column]:
    return null_safe_key("source").alias("source"), word_count().alias("size")


def _build_sampling_design(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with the parameters that determine its documents' copy counts."""
    size_totals = checkpoint(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = checkpoint(
        _with_inclusion_scale(
            _allocate_source_targets(size_totals, weights, config), size_totals, config
        )
    )
    return sources.join(
        _compute_sample_cutoffs(_with_sampling_ranks(sizes, sources, config)),
        "source",
        "left",
    )


def _allocate_source_targets(
    size_totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate word targets by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the remaining total.
    """
    weights = weights.groupBy(null_safe_key("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        size_totals.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
    )
    max_words = F.col("source_size") * float(config.max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (
            config.total_share * total_words - config.max_copies * capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped

    target = F.least(F.col("weight") * words_per_weight, max_words)
    passes = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources.select(
        "source", "source_size", target.alias("target"), passes.alias("passes")
    )


def _with_inclusion_scale(
    sources: DataFrame, size_totals: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``scale`` at which probabilities, capped at 1, fill the remainder in expectation.

    A candidate scale is computed for each document size, assuming all longer documents have
    probability 1. A wrong assumption overestimates their contribution, so the largest candidate is
    the correct one.
    """
    source_window = Window.partitionBy("source")
    longer_doc_words = F.zeroifnull(
        F.sum("words").over(preceding_frame(source_window.orderBy(F.desc("size"))))
    )
    weighted_words = F.sum(F.col("words") * F.pow("size", config.size_power)).over(
        source_window.orderBy("size")
    )
    remainder = F.col("target") - F.col("passes") * F.col("source_size")
    return (
        size_totals.join(sources, "source")
        .withColumn("scale", F.try_divide(remainder - longer_doc_words, weighted_words))
        .groupBy(*sources.columns)
        .agg(F.greatest(F.max("scale"), F.lit(0.0)).alias("scale"))
    )


def _with_sampling_ranks(
    df: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the guaranteed (``certain``) copy count, plus the log ``rank`` and its ``bin``.

    The rank is set only where an extra copy is subject to sampling. Bin width shrinks with the
    square root of the source size, which keeps both the bin count and the rows per bin small.
    """
    size = F.col("size")
    inclusion = F.col("inclusion")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    rank = F.log(uniform / (1 - uniform)) - F.log(inclusion / (1 - inclusion))
    probability = F.least(F.col("scale") * F.pow(size, config.size_power), F.lit(1.0))
    return (
        join_lookup(df, sources, ["source"], spread_by=["doc_id"])
        .withColumn("inclusion", F.when(size > 0, probability).otherwise(0.0))
        .withColumn(
            "certain",
            F.when(size > 0, F.col("passes") + F.floor(inclusion)).otherwise(0),
        )
        .withColumn("rank", F.when((inclusion > 0) & (inclusion < 1), rank))
        .withColumn("bin", F.floor(F.col("rank") * F.sqrt("source_size") / 64))
    )


def _compute_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff rank from per-bin totals, sorting only the rows in the last bin."""
    bins = ranked.groupBy("source", "target", "bin").agg(
        F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("words"),
        F.sum(F.col("size") * F.col("certain")).alias("certain_words"),
    )
    source_window = Window.partitionBy("source")
    preceding_words = F.zeroifnull(
        F.sum("words").over(preceding_frame(source_window.orderBy("bin")))
    )
    missing_words = F.col("target") - (
        F.sum("certain_words").over(unbounded_frame(source_window)) + preceding_words
    )
    last_bins = checkpoint(
        bins.withColumn("missing", missing_words)
        .filter(F.col("bin").isNotNull() & (F.col("missing") > 0))
        .groupBy("source")
        .agg(F.max("bin").alias("bin"), F.min("missing").alias("missing"))
    )

    midpoint = F.sum("words").over(source_window.orderBy("rank")) - F.col("words") / 2
    candidates = ranked.select("source", "bin", "rank", "size")
    return (
        join_lookup(candidates, last_bins, ["source", "bin"], spread_by=["rank"])
        .groupBy("source", "bin", "missing", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn("taken_rank", F.when(midpoint <= F.col("missing"), F.col("rank")))
        .groupBy("source", F.col("bin").alias("last_bin"))
        .agg(F.max("taken_rank").alias("last_rank"))
    )


def _with_copy_counts(df: DataFrame, design: DataFrame, config: MixConfig) -> DataFrame:
    is_sampled = (F.col("bin") < F.col("last_bin")) | (
        F.col("rank") <= F.col("last_rank")
    )
    copies = F.col("certain") + F.when(is_sampled, 1).otherwise(0)
    return _with_sampling_ranks(df, design, config).withColumn(
        "copies", copies.cast("int")
    )
