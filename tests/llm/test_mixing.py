"""Test mixing sources to target weights."""

import random
from collections import Counter

import pytest

from peerrank.llm.mixing import (
    resample_by_plan,
    plan_mix,
    source_sizes,
    with_cycled_weights,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import get_physical_plan, make_text, with_conflicting_columns

SOURCED_DOCS_SCHEMA = "doc_id bigint, source string, text string"
SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def expected_source_targets(sources, budget, max_repeats):
    """Cap over-allocated sources and redistribute the remaining budget until no cap is exceeded."""
    targets = {}
    while uncapped := [source for source in sources if source[0] not in targets]:
        per_weight = (budget - sum(targets.values())) / sum(
            weight for *_, weight in uncapped
        )
        capped = {
            n: max_repeats * size
            for n, size, w in uncapped
            if per_weight * w > max_repeats * size
        }
        targets |= capped or {name: per_weight * weight for name, _, weight in uncapped}
    return targets


def test_targets_match_iterative_redistribution(table, either_plan):
    rng = random.Random(1)
    sources = [
        (f"s{n}", rng.choice([0, 10, 500, 9000]), rng.choice([5, 2, 1]))
        for n in range(30)
    ]
    sources.append((None, 70, 1))
    plan = plan_mix(with_conflicting_columns(table(sources, SOURCES_SCHEMA)), 1.5, 2)
    expected = expected_source_targets(
        sources, 1.5 * sum(size for _, size, _ in sources), 2
    )
    assert dict(collect_sorted_rows(plan, "source", "target")) == pytest.approx(
        expected
    )


def test_excess_budget_is_unallocated_and_unweighted_sources_get_zero_rate(table):
    sources = table(
        [("a", 10, 1), ("b", 30, 0), ("c", 30, None), ("d", 0, 9)], SOURCES_SCHEMA
    )
    plan = plan_mix(sources, budget_share=5, max_repeats=2)
    assert collect_sorted_rows(plan, "source", "rate") == [
        ("a", 2),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_sizes_count_full_texts_and_weights_cycle_in_code_point_order(table):
    rows = [
        (1, "b", "x\ty\u00a0z"),
        (2, None, None),
        (3, "B", ""),
        (4, "é", make_text(0, 90_000)),
    ]
    weighted_df = with_cycled_weights(
        source_sizes(table([*rows, rows[0]], SOURCED_DOCS_SCHEMA)), [5, 2, 1]
    )
    assert collect_sorted_rows(weighted_df) == [
        (None, 0, 5),
        ("B", 0, 5),
        ("b", 4, 2),
        ("é", 90_000, 1),
    ]


def test_resampling_follows_rates_deterministically_without_shuffle(table):
    rates = {"a": 0.25, None: 1.5, "c": 2.0}
    rows = [(n, [*rates, "unplanned"][n % 4], None) for n in range(8000)]
    docs = with_conflicting_columns(
        table([*rows, (None, "c", ""), (None, "c", "")], SOURCED_DOCS_SCHEMA)
    )
    plan = table(list(rates.items()), "source string, rate double")
    resampled_df = resample_by_plan(docs, plan)
    assert resampled_df.columns == docs.columns
    assert "hashpartitioning" not in get_physical_plan(resampled_df)

    copy_counts = Counter(collect_sorted_rows(resampled_df, "doc_id", "source"))
    assert copy_counts == Counter(
        collect_sorted_rows(
            resample_by_plan(docs.repartition(3), plan), "doc_id", "source"
        )
    )
    assert copy_counts.pop((None, "c")) == 4
    for source, rate in (rates | {"unplanned": 0}).items():
        counts = [copy_counts[n, name] for n, name, _ in rows if name == source]
        assert all(abs(count - rate) < 1 for count in counts)
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.04)
