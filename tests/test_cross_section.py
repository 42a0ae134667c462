import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from peerrank.operators import cross_section, groups, profile, selection
from peerrank.operators.groups import Grouping
from peerrank.operators.joins import salted_join
from peerrank.operators.quantiles import median, quantiles_of, with_quantiles
from peerrank.operators.running import percentile_rank, running_totals
from peerrank.runtime import MAX_GROUP_ROWS_SETTING
from tests.helpers import assert_same_rows, collect_sorted_rows

INF = math.inf


@pytest.fixture
def values(table):
    return lambda *numbers: table(list(enumerate(numbers)), "id int, x double")


def column(df, name="x"):
    return [value for _, value in collect_sorted_rows(df, "id", name)]


@pytest.fixture(scope="module")
def skewed():
    """Return data with a hot key, a null key, a single-row group, many ties, heavy tails and an all-null group."""
    rng = np.random.default_rng(7)
    n = 60_000
    pdf = pd.DataFrame(
        {
            "id": np.arange(n),
            "g": rng.choice(
                ["hot", "warm", "cold", None], n, p=[0.7, 0.25, 0.04, 0.01]
            ),
            "x": rng.standard_cauchy(n),
            "tied": np.where(rng.random(n) < 0.4, 0.0, rng.integers(-50, 50, n)),
        }
    )
    pdf.loc[0, "g"] = "lone"
    pdf.loc[rng.random(n) < 0.1, "x"] = np.nan
    pdf.loc[pdf.g == "cold", "tied"] = np.nan
    return pdf


def to_sorted_pandas(df):
    return df.toPandas().sort_values("id", ignore_index=True)


def to_spark_df(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


@pytest.mark.parametrize("by", [(), ("g",)])
def test_quantiles_are_exact(spark, skewed, either_plan, by):
    probabilities = [0.0, 0.01, 0.5, 0.99, 1.0]
    result_df = with_quantiles(
        to_spark_df(spark, skewed), ["x", "tied"], probabilities, by
    )
    assert result_df.count() == len(skewed)
    for row in result_df.drop("id", "x", "tied").distinct().collect():
        group_pdf = skewed[skewed.g.fillna("") == (row.g or "")] if by else skewed
        for name in ("x", "tied"):
            quantiles = np.array(row[quantiles_of(name)] or [None] * 5, dtype=float)
            np.testing.assert_allclose(
                quantiles, group_pdf[name].quantile(probabilities), rtol=1e-9
            )


def test_percentile_ranks_match_pandas(spark, skewed, either_plan):
    ranked_df = percentile_rank(
        to_spark_df(spark, skewed), "tied", "r", ["g"], descending=True
    )
    expected = skewed.groupby("g", dropna=False).tied.rank(pct=True, ascending=False)
    np.testing.assert_allclose(to_sorted_pandas(ranked_df).r, expected)


def test_running_totals_match_pandas(spark, skewed, either_plan):
    input_pdf = skewed.assign(n=skewed.id % 3)
    totals_pdf = to_sorted_pandas(
        running_totals(to_spark_df(spark, input_pdf), ["n"], ["id"], ["g"])
    )
    by_group = input_pdf.groupby("g", dropna=False).n
    assert totals_pdf.n_so_far.tolist() == by_group.cumsum().tolist()
    assert totals_pdf.n_total.tolist() == by_group.transform("sum").tolist()


def test_large_group_is_split_across_partitions(spark, skewed, configure):
    configure(MAX_GROUP_ROWS_SETTING, "1000")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = running_totals(
        to_spark_df(spark, skewed.assign(n=1)), ["n"], ["id"], ["g"]
    )
    partition_sizes = (
        totals_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < len(skewed) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, table, skewed, configure, how
):
    configure(MAX_GROUP_ROWS_SETTING, "1000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = to_spark_df(spark, skewed)
    lookup_df = table(
        [("hot", 1), ("hot", 2), ("lone", 3), (None, 4), ("no", 5)], "g string, v int"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["g"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "g", how))
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < partition_sizes.sum() / 3


def test_zscores_match_pandas(spark, skewed, either_plan, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 0)
    zscores_df = cross_section.zscores(to_spark_df(spark, skewed), ["x"], "_z", ["g"])
    by_group = skewed.groupby("g", dropna=False).x
    expected = (skewed.x - by_group.transform("mean")) / (
        by_group.transform("std") + 1e-8
    )
    np.testing.assert_allclose(to_sorted_pandas(zscores_df).x_z, expected, atol=1e-9)


def test_zscores_of_constant_values_are_exactly_zero(values, either_plan):
    constant_df = values(*[20.1] * 7, None).selectExpr("*", "'all' AS g").repartition(3)
    assert column(cross_section.zscores(constant_df, ["x"], "_z", ["g"]), "x_z") == [
        0.0
    ] * 7 + [None]


def test_winsorize_interpolates_and_preserves_nulls(values, either_plan):
    clipped_df = cross_section.winsorize(values(1, 2, 3, 4, 100, None), ["x"])
    assert column(clipped_df) == approx([1.04, 2, 3, 4, 96.16, None])


def test_winsorize_clips_infinity_only_when_bound_is_finite(values, either_plan):
    assert column(cross_section.winsorize(values(*range(300), INF), ["x"]))[
        -1
    ] == approx(297)
    assert column(cross_section.winsorize(values(1, 2, 3, INF), ["x"])) == approx(
        [1.03, 2, 3, INF]
    )


def test_impute_median_leaves_all_null_group_unchanged(table, either_plan):
    rows = [(0, "a", 1.0), (1, "a", 4.0), (2, "a", None), (3, "b", None)]
    imputed_df = cross_section.impute_median(
        table(rows, "id int, g string, x double"), ["x"], ["g"]
    )
    assert column(imputed_df) == [1, 4, 2.5, None]


@pytest.mark.parametrize("numbers", [(1, 9, None), (-INF, 1, 2, 50, None), (None,)])
def test_winsorize_and_impute_matches_sequential_steps(values, numbers):
    expected_df = cross_section.impute_median(
        cross_section.winsorize(values(*numbers), ["x"]), ["x"]
    )
    actual_df = cross_section.winsorize_and_impute(values(*numbers), ["x"])
    assert column(actual_df) == approx(column(expected_df))


def test_median_handles_nulls_and_empty_input(values, either_plan):
    assert median(values(1, 2, 10, 20, None), "x") == 6
    assert median(values(None), "x") is None
    assert median(values(), "x") is None


def test_grouping_reports_group_count_and_max_size(spark, skewed):
    hot_key_count = int((skewed.g == "hot").sum())
    assert Grouping.of(to_spark_df(spark, skewed), ["g"]) == Grouping(
        ("g",), 5, hot_key_count
    )


def test_estimated_clip_bounds_are_within_rank_error(spark, skewed):
    df = to_spark_df(spark, skewed.assign(nothing=np.nan))
    estimates = profile.estimate_clip_bounds(df, ["x", "tied", "nothing"]).collect()
    assert tuple(estimates.pop()) == ("nothing", 0, None, None, None, 0)
    for name, n, p01, p50, p99, n_clipped in estimates:
        non_null = skewed[name].dropna()
        assert (n, n_clipped) == (len(non_null), (~non_null.between(p01, p99)).sum())
        for p, estimate in ((0.01, p01), (0.5, p50), (0.99, p99)):
            assert (
                (non_null < estimate).mean() - 0.001
                <= p
                <= (non_null <= estimate).mean() + 0.001
            )


def test_date_selection_applies_min_row_counts_and_split_bounds(table):
    days = [date(2020, month, 1) for month in (1, 1, 1, 2, 2, 3)]
    dates_df = table([(day,) for day in (*days, None)], "date date")
    assert selection.drop_sparse_dates(dates_df, 2).count() == 5
    assert collect_sorted_rows(selection.latest_snapshot(dates_df)) == [(days[-1],)]
    assert (
        collect_sorted_rows(selection.latest_snapshot(dates_df, 2)) == [(days[3],)] * 2
    )
    assert selection.latest_snapshot(dates_df, 4).count() == 0
    assert [
        split_df.count()
        for split_df in selection.split_by_date(dates_df, days[0], days[-1])
    ] == [3, 1]
    with pytest.raises(ValueError, match="both sides"):
        selection.split_by_date(dates_df, days[0], days[0])


def test_alias_applies_only_when_target_column_is_missing(table):
    legacy_df = table([(1, 2, 3)], "a int, old int, b int")
    conformed_df = selection.conform_columns(
        legacy_df, ["b", "no", "new", "b"], {"old": "new"}
    )
    assert (conformed_df.columns, collect_sorted_rows(conformed_df)) == (
        ["b", "new"],
        [(3, 2)],
    )
    both_names_df = legacy_df.toDF("Sector", "sector", "b")
    assert collect_sorted_rows(
        selection.conform_columns(both_names_df, ["sector"], {"Sector": "sector"})
    ) == [(2,)]


def test_null_rates_are_flagged_strictly_above_threshold(values):
    assert collect_sorted_rows(
        profile.null_rates(values(1, None), ["id", "x"], 0.5)
    ) == [
        ("id", 0, 0, False),
        ("x", 1, 0.5, False),
    ]
    assert collect_sorted_rows(profile.null_rates(values(1, None), ["x"])) == [
        ("x", 1, 0.5, True)
    ]
    assert collect_sorted_rows(profile.null_rates(values(), ["x"])) == [
        ("x", 0, None, False)
    ]
