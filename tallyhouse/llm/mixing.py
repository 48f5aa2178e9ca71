"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet each source's target word count, entropy balancing selects those
with the lowest relative entropy from sampling every document once. The rates have the form ``exp(tilt * size)``,
capped at the repeat limit, with one ``tilt`` per source. The tilts minimise a convex dual whose gradient is the
sampled word count minus the target. The dual is solved with Newton's method: each iteration is one aggregation over
the size histogram, and the Hessian is diagonal because each document has a single source. No per-source or
per-document data is collected to the driver, so this scales to millions of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    Materializer,
    join_on_key,
    keep,
    to_keyed_rows,
    from_keyed_rows,
    words,
    workspace,
)
from tallyhouse.operators.ordering import SlicedWindows, with_position

MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-6

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and a ``source_size`` column.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values())).cast("array<double>")
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(default))
        )

    return add_weights


def cycled_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit(list(cycle))[((F.col("position") - 1) % len(cycle)).cast("int")]
        return with_position(sources, [F.asc_nulls_last("source")]).withColumn(
            "weight", weight.cast("double")
        )

    return add_weights


@dataclass(frozen=True)
class Mix:
    """Mixture settings: ``volume`` times the corpus word count is split across sources according to ``weights``.

    Each document is sampled at most ``max_repeats`` times; a source's shortfall is redistributed by weight.
    Rates are exponentially tilted by ``size ** size_power``. At 1, long documents absorb most of the adjustment,
    which minimises the number of documents dropped or repeated. At 0, the rate is uniform within each source.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 3
    size_power: float = 1.0
    seed: int = 0

    def leverage(self) -> Column:
        return F.pow("size", F.lit(self.size_power))

    def rate(self) -> Column:
        capped_rate = F.least(
            F.exp(F.col("tilt") * self.leverage()), F.lit(self.max_repeats)
        )
        return (
            F.when(F.col("size") == 0, 1.0)
            .when(F.col("target") > 0, capped_rate)
            .otherwise(0.0)
        )


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken``, ``copies`` and
    ``rate``. Sizes are word counts, and ``taken`` is ``size * copies``. Each source is within half a document of
    its target, and sampling is deterministic. Null is treated as a regular source. Texts that are null or have no
    words are sampled once and contribute no words. Duplicate rows and rows with a null ``doc_id`` count as separate
    documents. Other columns are ignored.
    """
    return _build_mix_plan(to_keyed_rows(docs), mix).drop("key")


def mix_sources(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` count from ``plan_mix``, preserving all columns."""
    keyed_df = to_keyed_rows(docs)
    sampled_df = join_on_key(
        keyed_df, _build_mix_plan(keyed_df, mix).filter("copies > 0")
    )
    return from_keyed_rows(
        sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _build_mix_plan(keyed_df: DataFrame, mix: Mix) -> DataFrame:
    with workspace() as materialize:
        # Wrap the source in a struct to make the join key null-safe.
        source_key = F.struct(F.col("row.source").cast("string").alias("source")).alias(
            "origin"
        )
        doc_sizes = materialize(
            keyed_df.select(
                "key",
                "row.doc_id",
                source_key,
                F.size(words("text")).cast("long").alias("size"),
            )
        )
        histogram = materialize(
            doc_sizes.groupBy("origin", "size").agg(F.sum("size").alias("words"))
        )
        sources = histogram.groupBy("origin").agg(
            F.sum("words").alias("source_size"),
            F.min(F.when(F.col("size") > 0, mix.leverage())).alias("least_leverage"),
            F.try_divide(F.sum(F.col("words") * mix.leverage()), F.sum("words")).alias(
                "mean_leverage"
            ),
            F.max(mix.leverage()).alias("most_leverage"),
        )
        targets = _with_targets(
            materialize(
                mix.weights(sources.withColumn("source", F.col("origin.source")))
            ),
            mix,
        )
        rates_df = doc_sizes.join(
            _solve_tilts(histogram, targets, mix, materialize), "origin"
        ).withColumn("rate", mix.rate())
        plan_df = _round_rates(rates_df, mix.seed).withColumn(
            "taken", F.col("size") * F.col("copies")
        )
        return keep(
            plan_df.select(
                "key",
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "rate",
            )
        )


def _with_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    capacity = F.col("source_size") * mix.max_repeats
    words_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (mix.volume * total_words - capped_words) / uncapped_weight,
        )
        prev_capped_count = capped_count


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, mix: Mix, materialize: Materializer
) -> DataFrame:
    """Solve the dual with Newton's method on the log word count, which is nearly linear in the tilt.

    The repeat cap makes the gradient non-smooth, so each source maintains a bracket around its solution and falls
    back to the geometric mean of the bounds when a Newton step would leave the bracket.
    """
    log_ratio = F.log(F.try_divide("target", "source_size"))
    inner_bound = log_ratio / F.nullifzero("most_leverage")
    outer_bound = log_ratio / F.col("least_leverage")
    is_capped = F.col("target") == F.col("source_size") * mix.max_repeats
    state = targets.select(
        "origin",
        "source_size",
        "target",
        _round_significant_digits(
            F.when(is_capped, outer_bound * 2).otherwise(
                log_ratio / F.col("mean_leverage")
            )
        ).alias("tilt"),
        F.least(inner_bound, outer_bound).alias("low"),
        F.greatest(inner_bound, outer_bound).alias("high"),
    )
    state_columns = state.columns
    expected_words = F.col("words") * mix.rate()
    for _ in range(MAX_NEWTON_STEPS):
        derivatives_df = (
            histogram.join(state, "origin")
            .groupBy(*state_columns)
            .agg(
                F.sum(expected_words).alias("taken"),
                F.sum(
                    F.when(
                        mix.rate() < mix.max_repeats, expected_words * mix.leverage()
                    )
                ).alias("hessian"),
            )
        )
        bracketed_df = derivatives_df.withColumns(
            {
                "solved": F.expr(f"abs(taken - target) <= {TOLERANCE} * target"),
                "newton": F.expr(
                    "tilt - try_divide(ln(try_divide(taken, target)) * taken, hessian)"
                ),
                "low": F.expr("if(taken < target, tilt, low)"),
                "high": F.expr("if(taken > target, tilt, high)"),
            }
        )
        next_tilt = F.expr(
            "if(solved, tilt, if(newton > low AND newton < high, newton, sign(low) * sqrt(low * high)))"
        )
        state = materialize(
            bracketed_df.withColumn(
                "tilt", _round_significant_digits(next_tilt)
            ).select(*state_columns, "solved")
        )
        if state.filter("NOT solved").isEmpty():
            return state.select("origin", "source_size", "target", "tilt")
    raise RuntimeError(
        f"The rates did not reach their targets in {MAX_NEWTON_STEPS} steps."
    )


def _round_significant_digits(value: Column) -> Column:
    """Round to nine significant digits, since further digits depend on floating-point summation order."""
    return F.format_string("%.8e", value).try_cast("double")


def _round_rates(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round each rate to an integer number of copies using Pareto sampling (Rosén, 1997).

    Documents are ranked by a random number weighted by the fractional part of their rate. Rates are rounded up in
    that order as long as doing so brings the source closer to its target.
    """
    uniform = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(2**40)) + 0.5) / 2**40
    fraction = F.col("rate") % 1
    priority_df = rates_df.withColumn(
        "turn", F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    )
    sum_exprs = {"certain": F.floor("rate") * F.col("size"), "extra": F.col("size")}
    totals_df = SlicedWindows(["origin"]).with_running_totals(
        priority_df, [F.asc_nulls_last("turn"), "key"], sum_exprs
    )
    should_round_up = F.expr(
        "turn IS NOT NULL AND certain_overall + extra - size / 2 < target"
    )
    return totals_df.withColumn(
        "copies", (F.floor("rate") + should_round_up.cast("int")).cast("int")
    )
