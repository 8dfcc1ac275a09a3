"""Mix sources to target weights by weighted sampling without replacement.

Each source's target is filled with full epochs first. The remainder is sampled following
Efraimidis and Spirakis (2006): each document gets an exponential key divided by its quality, and
documents are selected in key order up to the word budget. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    row_key,
    text_or_empty,
    join_on_row_key,
    deduplicate_by_row_key,
    word_count,
)
from tallyweir.llm.skew import skew_join, with_exclusive_prefix_sum
from tallyweir.workspace import materialize

MIN_QUALITY = 0.01
SYMBOL_RUN_PATTERN = r"[#*$%&|<>!]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` either maps sources to weights (unlisted sources get 0) or is a sequence assigned
    round-robin to the sources in code-point order, nulls last. The total target is ``volume``
    times the corpus word count, with each source capped at ``max_epochs`` times its own count.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: ``doc_id``, the row key, ``size`` (word count),
    ``source_size``, ``target`` (per source), ``quality``, ``copies`` and ``taken`` (sampled words).
    Each source is within half a document of its target. The result depends only on the rows and
    the seed, not on row order or partitioning.

    ``quality`` is an expression over ``docs`` and defaults to 1 minus the symbol runs per word.
    Nulls and values below ``MIN_QUALITY`` are set to ``MIN_QUALITY``. Null sources are grouped
    together, null text has no words, and a source with no words gets no copies. Duplicate rows are
    separate documents with tied keys, null ids are treated normally, and other columns are ignored.
    """
    quality_cols = [] if quality is None else [quality]
    symbol_runs = F.regexp_count(text_or_empty(), F.lit(SYMBOL_RUN_PATTERN))
    doc_stats = docs.select(
        "doc_id",
        *row_key("source", *quality_cols),
        _source_key(F.col("source")).alias("source_key"),
        word_count(text_or_empty()).alias("size"),
        (symbol_runs if quality is None else quality).cast("double").alias("quality"),
    )
    weight = (
        1 - F.try_divide("quality", "size") if quality is None else F.col("quality")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(recipe.seed), *ROW_KEY), 12) + 0.5
    ) / 2**52
    keyed = materialize(
        doc_stats.withColumn(
            "quality", F.greatest(weight, F.lit(MIN_QUALITY))
        ).withColumn("draw", -F.ln(uniform) / F.col("quality"))
    )
    sources = keyed.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(
        materialize(_with_source_weights(sources, recipe.weights)), recipe
    )
    ranked = with_exclusive_prefix_sum(
        keyed, ["source_key"], ["draw", *ROW_KEY], F.col("size"), "before"
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (F.col("before") + F.col("size") / 2 < remainder).cast("long")
    return skew_join(materialize(ranked), targets, "source_key").select(
        "doc_id",
        *ROW_KEY,
        "size",
        "source_size",
        "target",
        "quality",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies.

    Rows with the same id, text, source and quality are all copied from one representative row.
    """
    plan = plan_mix(docs, recipe, quality)
    copies = plan.groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    unique_docs = deduplicate_by_row_key(
        wrap_with_row_key(docs, "source", *([] if quality is None else [quality])), plan
    )
    return (
        join_on_row_key(unique_docs, copies.filter("copies > 0"), "inner")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _source_key(source: Column) -> Column:
    """Build a non-null key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("~"))


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(_source_key(F.lit(name).cast("string")) for name in weights)
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source_key")], F.lit(0.0))
        )
    ranked = with_exclusive_prefix_sum(
        materialize(sources), [], ["source_key"], F.lit(1), "rank"
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _allocate_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    limit = F.col("source_size") * recipe.max_epochs
    weight = F.col("weight")
    target, prev_num_capped = F.lit(-1.0), None
    while True:
        is_capped = target >= limit
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            break
        target = weight * (recipe.volume * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
    clamped_target = F.least(F.greatest(target, F.lit(0.0)), limit.cast("double"))
    return sources.select("source_key", "source_size", clamped_target.alias("target"))
