from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from peerrank.operators import timeseries
from peerrank.operators.asof import asof_join
from tests.helpers import collect_sorted_rows

SERIES_SCHEMA = "ticker string, date int, x double"


def test_asof_join_matches_pandas(table):
    rng = np.random.default_rng(3)
    left_pdf = pd.DataFrame(
        {"k": rng.integers(0, 6, 300), "t": rng.integers(0, 60, 300)}
    )
    right_pdf = pd.DataFrame(
        {"k": rng.integers(1, 8, 200), "at": rng.integers(5, 60, 200)}
    )
    right_pdf["v"] = np.arange(200)
    expected_pdf = pd.merge_asof(
        left_pdf.sort_values("t"),
        right_pdf.sort_values(["at", "v"]),
        by="k",
        left_on="t",
        right_on="at",
    )
    joined_df = asof_join(
        table(left_pdf.values.tolist(), "k int, t int"),
        table(right_pdf.values.tolist(), "k int, at int, v int"),
        by=["k"],
        left_on="t",
        right_on="at",
        tie_break="v",
    )
    assert collect_sorted_rows(joined_df.fillna(-1)) == sorted(
        map(tuple, expected_pdf.fillna(-1).values)
    )


def test_asof_join_preserves_nulls_in_matched_row(table):
    left_df = table(
        [("A", t) for t in (None, 0, 1, 3)] + [(None, 3)], "ticker string, date int"
    )
    right_df = table(
        [("A", 1, 10), ("A", 3, None), ("A", None, 99), (None, 1, 99)],
        "ticker string, date int, v int",
    )
    assert [row[-1] for row in collect_sorted_rows(asof_join(left_df, right_df))] == [
        None,
        None,
        None,
        10,
        None,
    ]
    with pytest.raises(ValueError, match="both sides"):
        asof_join(right_df, right_df)


def test_resample_takes_last_non_null_per_column_and_adds_missing_months(table):
    rows = [
        ("A", date(2019, 11, 10), 1, 7),
        ("A", date(2019, 11, 30), 2, None),
        ("A", date(2020, 3, 2), 3, 9),
        ("B", date(2021, 2, 1), 4, None),
        ("B", date(2021, 3, 1), 5, None),
    ]
    daily_df = table(rows, "ticker string, date date, a int, b int")
    monthly_df = timeseries.resample_month_end(daily_df, ["a", "b"])
    assert collect_sorted_rows(monthly_df) == [
        ("A", date(2019, 11, 30), 2, 7),
        ("A", date(2019, 12, 31), None, None),
        ("A", date(2020, 1, 31), None, None),
        ("A", date(2020, 2, 29), None, None),
        ("A", date(2020, 3, 31), 3, 9),
        ("B", date(2021, 2, 28), 4, None),
        ("B", date(2021, 3, 31), 5, None),
    ]


@pytest.mark.parametrize("frame", [2, 7, 126])
def test_rolling_std_matches_numpy_for_every_window(table, frame):
    rng = np.random.default_rng(frame)
    series = [None if rng.random() < 0.2 else rng.normal() for _ in range(300)]
    series += [1e9] + [0.0] * 130
    df = table([("A", day, x) for day, x in enumerate(series)], SERIES_SCHEMA)
    result_df = timeseries.rolling_std(df, "x", "deviation", "n", frame, min_values=2)
    for day, n, stddev in collect_sorted_rows(result_df, "date", "n", "deviation"):
        non_null_values = [
            x for x in series[max(0, day + 1 - frame) : day + 1] if x is not None
        ]
        assert n == len(non_null_values)
        assert stddev == (
            approx(np.std(non_null_values, ddof=1), rel=1e-10, abs=0) if n > 1 else None
        )


def test_forward_change_is_null_for_zero_base_and_at_series_end(table):
    df = table([("A", t, x) for t, x in enumerate([2, 0, 3, 1])], SERIES_SCHEMA)
    result_df = timeseries.forward_change(df, "x", "ahead", 2)
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        0.5,
        None,
        None,
        None,
    ]


def test_compound_returns_handles_nulls_and_negative_factors(table):
    returns = [1.0, None, -1.5, -1.0, 3.0]
    rows = [(date(2020, 1, 1) + timedelta(day), r) for day, r in enumerate(returns)]
    curve_df = timeseries.compound_returns(
        table(rows, "date date, r double"), {"curve": "r"}
    )
    assert [row[-1] for row in collect_sorted_rows(curve_df)] == [2, 2, -1, 0, 0]
