"""Mix data sources to target weights, with exact word counts.

Each source gets a word budget, which is filled with as many full epochs as fit. For the remainder,
its documents are sorted by a pseudorandom hash key, and the cumulative sum of their sizes gives
the cutoff: documents before it are included once more, and the one at the cutoff is truncated to fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.llm.corpus import (
    TEXT_JOIN_BROADCAST_BYTES,
    WHITESPACE_CHARS,
    WORD_PATTERN,
    text_or_empty,
    wrap_row_in_struct,
)
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.numbering import with_row_number, with_sorted_prefix_sum
from tabsheaf.plans.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """The mix targets `scale` times the corpus word count, with each source capped at `max_epochs` epochs."""

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if min(self.scale, self.max_epochs) < 0:
            raise ValueError("scale and max_epochs must not be negative")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `pattern` round-robin to the sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(),
        "place",
        [F.asc_nulls_last("source")],
        after=-1,
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("place") % len(pattern)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each `(doc_id, source, text)` row, given `(source, weight)`.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's `target`
    and full `epochs`, the sort `key`, the `extra` words sampled after those epochs, and the total words
    `taken`. Per source, `taken` sums to the rounded target. The plan is deterministic for given rows
    and seed, regardless of row order or partitioning.

    A null text has size 0, and null is treated as a regular source. A source without a positive weight
    is not sampled. Duplicate rows count separately. Other columns are ignored; empty input yields no rows.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _sort_key(config).alias("key")
        )
    )
    budgets = _compute_source_budgets(doc_sizes, weights, config)
    doc_offsets = with_sorted_prefix_sum(
        doc_sizes, "before", weight="size", group="source", order=["key"]
    )
    plan = lookup_join(
        doc_offsets.withColumn("origin", _source_join_key()),
        budgets,
        ["origin"],
        spread_by=["key"],
    )
    return (
        plan.withColumn("extra", F.expr("least(greatest(rest - before, 0), size)"))
        .withColumn("taken", F.expr("epochs * size + extra"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "epochs",
            "key",
            "extra",
            "taken",
        )
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample `docs` according to `plan_mix`, emitting each row with all its columns once per time it is sampled.

    At most one row per source is truncated, after the last word that fits. Rows without words are repeated
    with their source's epochs. Only the per-source cutoffs are joined to the texts, not the whole plan.
    """
    plan = materialize(
        plan_mix(docs, weights, config).withColumn("origin", _source_join_key())
    )
    cutoffs = materialize(
        plan.groupBy("origin").agg(
            F.max("epochs").alias("epochs"),
            F.expr("max(if(extra > 0, key, null)) as cut"),
        )
    )

    def join_cutoffs(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows,
            cutoffs,
            ["origin"],
            spread_by=["key"],
            max_broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
        )

    rows = join_cutoffs(
        wrap_row_in_struct(docs, origin=_source_join_key(), key=_sort_key(config))
    )
    full_rows = rows.select(
        "row", F.explode(F.expr("array_repeat(0, int(epochs) + if(key < cut, 1, 0))"))
    )
    cutoff_sizes = (
        join_cutoffs(plan.where("extra > 0").drop("epochs"))
        .where("key = cut")
        .select("origin", "size", "extra")
    )
    cutoff_rows = (
        rows.where("key = cut").dropDuplicates(["origin"]).join(cutoff_sizes, "origin")
    )
    text = F.when(
        F.col("extra") < F.col("size"),
        _truncate_to_words(F.col("row.text"), F.col("extra").cast("int")),
    )
    truncated_rows = cutoff_rows.select(
        F.col("row").withField("text", text.otherwise(F.col("row.text"))).alias("row")
    )
    return full_rows.select("row").union(truncated_rows).select("row.*")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source")


def _sort_key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    return F.array_join(
        F.slice(
            F.split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"),
            1,
            n_words,
        ),
        "",
    )


def _compute_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count, split into full `epochs` and a remainder (`rest`)."""
    source_sizes = doc_sizes.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    max_words = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, max_words, config.scale),
        max_words,
    )
    return sources.withColumn("target", target).selectExpr(
        "origin",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) as epochs",
        "bigint(round(target)) % greatest(source_size, 1) as rest",
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, scale: float
) -> float:
    """Find the words per unit of weight, redistributing capped sources' excess budget until none exceeds `max_words`."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (scale * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = next_rate
