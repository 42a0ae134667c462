"""Upsample and downsample sources so that each gets its share of a token budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.llm.words import WORD_PATTERN
from peerrank.operators.groups import Grouping, with_constants
from peerrank.operators.running import running_totals
from peerrank.runtime import materialize

WORD_COUNT = f"bigint(regexp_count(coalesce(text, ''), {literal(WORD_PATTERN)}))"


def source_sizes(docs: DataFrame, size_expr: str = WORD_COUNT) -> DataFrame:
    """Sum `size_expr` per `source`, including the null source, and materialize the result."""
    sizes = aggregate(docs, ["source"], source_size=f"coalesce(sum({size_expr}), 0)")
    return materialize(sizes, "sources")


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    with_sort_keys = with_columns(sources, unnamed="source IS NULL", place="1")
    numbered = running_totals(with_sort_keys, ["place"], ["unnamed", "source"])
    weight = f"get({literal(list(weights))}, int((place_so_far - 1) % {len(weights)}))"
    return numbered.selectExpr("source", "source_size", f"{weight} AS weight")


def plan_mix(
    sources: DataFrame, budget_share: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Return the `source_size`, `target` size and sampling `rate` of each source.

    `sources` has one row per `source` with its `source_size` and `weight`. A budget of
    `budget_share` times the total size is allocated by weight. Each target is capped at
    `max_repeats` times its source's size; the excess is redistributed, and is left unallocated
    only if all sources are capped. Sources with zero size or no positive weight get a zero target.
    """
    weighted = sources.selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0) AS weight",
        f"{literal(float(max_repeats))} * source_size AS cap",
    )
    weighted = materialize(
        with_columns(weighted, full_at="try_divide(cap, weight)"), "sources"
    )
    totals = running_totals(
        weighted.filter("weight > 0"), ["weight", "cap"], ["full_at", "source"]
    )
    budget = aggregate(
        weighted, budget=f"{literal(float(budget_share))} * sum(source_size)"
    )
    # Water-filling: each row assumes that exactly the preceding sources are capped. A wrong
    # assumption underestimates the allocation per unit of weight, so the maximum is correct.
    level = (
        "max((budget - (cap_so_far - cap)) / (weight_total - weight_so_far + weight))"
    )
    with_level = with_constants(
        weighted, aggregate(with_constants(totals, budget), level=level)
    )
    targets = with_columns(with_level, target="least(cap, coalesce(level, 0) * weight)")
    rate = "coalesce(try_divide(target, source_size), 0)"
    return targets.selectExpr("source", "source_size", "target", f"{rate} AS rate")


def resample_by_plan(docs: DataFrame, plan: DataFrame, seed: int = 42) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    Sampling hashes `doc_id` and `seed`, so it is deterministic across reruns and task retries,
    and rows with the same id (including null) get the same draw. A null source is treated like any
    other; sources missing from the plan are dropped. Text is not inspected, and the columns are
    unchanged.
    """
    rows = docs.selectExpr("doc_id", "source", "struct(*) AS row")
    draw = f"shiftrightunsigned(xxhash64(doc_id, {seed}), 11) / {literal(2.0**53)}"
    n_copies = f"int(floor(rate)) + int({draw} < rate - floor(rate))"
    with_rate = with_plan(rows, plan.select("source", "rate"))
    return with_rate.selectExpr("row", f"explode(array_repeat(0, {n_copies}))").select(
        "row.*"
    )


def with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join `plan` to `df` on `source`, shuffling `df` only if there are many sources."""
    return Grouping.of(plan, ["source"]).attach(df, plan)
