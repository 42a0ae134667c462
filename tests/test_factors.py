import math
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from peerrank.columns import COMPOSITES, LEVEL_RATIOS, PRICE_FACTORS
from peerrank.factors import dataset, fundamentals, panel, prices
from peerrank.factors.price_history import VOLATILITY_FLOOR
from peerrank.functions.numeric import divide_to_infinity, floored_log
from peerrank.functions.sql import with_columns
from peerrank.operators.cross_section import impute_median, winsorize
from peerrank.settings import Settings
from peerrank.sources.facts import AMOUNT_COLUMNS, build_first_filed_reports
from tests.helpers import assert_same_rows, collect_sorted_rows

FACTS_SCHEMA = (
    "cik string, field string, pos int, report_date date, val double, filed date"
)
PRICES_SCHEMA = "ticker string, date date, close double, volume bigint"


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


@pytest.fixture
def financials(table):
    """Return a factory that builds one ticker's reports from lists of amounts. Omitted amounts are null."""

    def build(**series):
        n_reports = len(next(iter(series.values())))
        amounts = [series.get(name, [None] * n_reports) for name in AMOUNT_COLUMNS]
        schema = ", ".join(
            [
                "ticker string, report_date date",
                *(f"{a} double" for a in AMOUNT_COLUMNS),
            ]
        )
        return table(
            [("A", day(i), *row) for i, row in enumerate(zip(*amounts))], schema
        )

    return build


@pytest.fixture(scope="module")
def odd_prices(table):
    random_walk = 50 * np.cumprod(1 + np.random.default_rng(5).normal(0, 0.02, 600))
    closes_by_ticker = {
        "WALK": random_walk,
        "ZERO_AND_SPIKE": np.concatenate(
            [random_walk[:100], [0.0], random_walk[100:200], [9e5], random_walk[200:]]
        ),
        "FLAT_AFTER_SPIKE": [10.0] * 30 + [1000.0] + [10.0] * 300,
        "STEADY_GROWTH": 1.5 ** np.arange(200),
        "JUST_ENOUGH": random_walk[:21],
        "TOO_SHORT": random_walk[:20],
        "ONE_DAY": [3.0],
        "ALL_ZERO": [0.0] * 40,
    }
    rows = [
        (ticker, day(2 * i), float(close), None if i % 7 == 0 else 2**60 + i)
        for ticker, closes in closes_by_ticker.items()
        for i, close in enumerate(closes)
    ]
    return table(rows[::-1], PRICES_SCHEMA)


def collect_series(df, name):
    return [value for _, value in collect_sorted_rows(df, "report_date", name)]


def test_growth_rates_forward_fill_missing_amounts(financials):
    reports_df = financials(net_income=[10, None, 20, 0, 5, -5, -10])

    def compute_growth(**options):
        return collect_series(
            fundamentals.growth_rates(reports_df, 1, **options), "income_yoy"
        )

    assert compute_growth() == [None, 0, 1, -1, None, -2, 1]
    assert compute_growth(quotient=divide_to_infinity) == [
        None,
        0,
        1,
        -1,
        math.inf,
        -2,
        1,
    ]
    assert compute_growth(fill=False) == [None, None, None, -1, None, -2, 1]


def test_infinite_ratios_are_clipped_if_rare_and_null_if_frequent(
    financials, either_plan
):
    reports_df = financials(
        net_income=[*range(300), 1, None],
        total_assets=[1] * 300 + [0, 1],
        total_equity=[1] * 200 + [0] * 101 + [1],
    )
    factors_df = fundamentals.fundamental_factors(reports_df)
    rows = collect_sorted_rows(factors_df, "report_date", "roa", "roe", "current_ratio")
    assert rows[-2][1:] == (approx(297), None, None)
    assert rows[-1][1:] == (150, 150, None)


def test_filed_figures_are_joined_as_of_month_end(table):
    q1, q2 = date(2020, 3, 31), date(2020, 6, 30)
    facts = [
        ("1", "revenue", 0, q1, 10.0, date(2020, 5, 31)),
        ("1", "revenue", 1, q2, 20.0, date(2020, 8, 5)),
        ("1", "revenue", 2, q1, 11.0, date(2020, 6, 15)),
        ("1", "revenue", 3, q1, 12.0, date(2020, 9, 1)),
        ("1", "revenue", 4, date(2020, 7, 31), 99.0, None),
        ("1", "total_debt", 0, q1, 5.0, date(2020, 4, 30)),
        ("1", "total_debt", 1, q2, None, date(2020, 9, 30)),
    ]
    month_ends = [
        date(2020, 4, 30),
        date(2020, 5, 31),
        q2,
        date(2020, 8, 31),
        date(2020, 9, 30),
    ]
    monthly_rows = [(ticker, end) for ticker in ("A", "UNLISTED") for end in month_ends]
    joined_df = fundamentals.attach_filed_figures(
        table(monthly_rows, "ticker string, date date"),
        table([("A", "1")], "ticker string, cik string"),
        table(facts, FACTS_SCHEMA),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            joined_df, "date", "report_date", "revenue", "total_debt"
        )
    ] == [
        (None, None, 5),
        (q1, 10, 5),
        (q1, 11, 5),
        (q2, 20, 5),
        (q2, 20, None),
    ]


def test_ratios_market_cap_and_composites_match_worked_example(financials, table):
    amounts = [200, 90, 50, 20, 400, 60, 40, 100, 150, 28, 10]
    report_df = financials(
        **{name: [amount] for name, amount in zip(AMOUNT_COLUMNS, amounts)}
    )
    monthly_df = with_columns(
        table([("A", day(30), 3.0, 1)], PRICES_SCHEMA), sector="'x'"
    )
    joined_df = fundamentals.attach_reports(
        monthly_df, fundamentals.accounting_ratios(report_df)
    )
    factor_exprs = {
        "mom_3m": "0.1D",
        "mom_6m": "0.2D",
        "mom_12m": "0.6D",
        "asset_growth": "0.2D",
    }
    row = panel.engineer_factors(
        with_columns(joined_df, **factor_exprs, vol_6m="0D")
    ).first()
    assert [row[name] for name in LEVEL_RATIOS] == approx(
        [0.05, 0.2, 0.25, 1.5, 0.375, 1.5, -0.02]
    )
    assert (row.market_cap, row.log_market_cap) == approx((30, math.log(30)))
    assert [row[name] for name in COMPOSITES] == approx(
        [-0.5, 0.15, 0.02, 0.3, 0.3, 0.25]
    )


def test_late_filings_and_restatements_cause_no_lookahead_bias(table):
    q1 = date(2020, 3, 31)
    q2 = date(2020, 6, 30)
    q3 = date(2020, 9, 30)
    facts = [
        ("1", "revenue", 0, q1, 10.0, date(2020, 7, 1)),
        ("1", "revenue", 1, q1, 11.0, date(2021, 5, 1)),
        ("1", "total_debt", 0, q1, 5.0, date(2021, 5, 1)),
        ("1", "revenue", 2, q2, 20.0, date(2021, 1, 5)),
        ("1", "revenue", 3, q3, 30.0, date(2020, 11, 1)),
    ]
    reports_df = with_columns(
        build_first_filed_reports(table(facts, FACTS_SCHEMA)), ticker="'A'"
    )
    month_ends = [q2, q3, date(2020, 11, 30), date(2021, 1, 31)]
    monthly_df = table(
        [("A", end, 1.0) for end in month_ends],
        "ticker string, date date, close double",
    )
    joined_df = fundamentals.attach_reports(monthly_df, reports_df, "filed")
    assert collect_sorted_rows(joined_df, "date", "revenue", "total_debt") == [
        (end, revenue, None) for end, revenue in zip(month_ends, [None, 10, 30, 30])
    ]


@pytest.mark.parametrize(
    "chosen", [{}, {"momentum_rows": (5, 21, 63), "volatility_rows": 40}]
)
def test_price_factors_match_chained_generic_operators(odd_prices, chosen):
    windows = prices.windows_from_settings(Settings(**chosen))
    raw_df = prices.momentum(prices.rolling_volatility(odd_prices, windows), windows)
    filled_df = with_columns(
        raw_df.fillna(0.0, list(prices.RETURNS)), vol_6m="volatility"
    )
    clipped_df = winsorize(
        impute_median(filled_df, ["vol_6m"], ["ticker"]), PRICE_FACTORS, ["ticker"]
    )
    expected_df = with_columns(
        clipped_df, vol_6m=floored_log("vol_6m", VOLATILITY_FLOOR)
    )
    factors_df = prices.price_factors(odd_prices, windows=windows)
    assert_same_rows(factors_df, expected_df.select(factors_df.columns))
    null_volatility_df = factors_df.filter("vol_6m IS NULL").select("ticker").distinct()
    assert collect_sorted_rows(null_volatility_df) == [
        ("ALL_ZERO",),
        ("ONE_DAY",),
        ("TOO_SHORT",),
    ]


def test_month_end_filter_does_not_change_monthly_factors(odd_prices):
    monthly_dfs = [
        dataset.monthly_factors(
            prices.price_factors(odd_prices, month_ends_only), Settings()
        )
        for month_ends_only in (True, False)
    ]
    assert_same_rows(*monthly_dfs)


def test_current_momentum_matches_latest_row_of_full_history(odd_prices):
    history_df = prices.momentum(prices.rolling_volatility(odd_prices))
    current_df = prices.current_momentum(odd_prices)
    latest_df = history_df.join(current_df.select("ticker", "date"), ["ticker", "date"])
    assert_same_rows(current_df, latest_df.select(current_df.columns))


def test_sentiment_is_effective_from_quarter_start_or_quarter_end(table):
    month_ends = [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 3, 31),
        date(2024, 1, 31),
    ]
    monthly_df = table([("A", end) for end in month_ends], "ticker string, date date")
    quarter_df = table([("A", date(2020, 1, 1))], "ticker string, date date")
    sentiment_df = with_columns(
        quarter_df, **dict.fromkeys(dataset.default_text_features(), "0.9D")
    )

    def collect_bullish_shares(df):
        return [
            share for _, share in collect_sorted_rows(df, "date", "sentiment_bullish")
        ]

    assert collect_bullish_shares(
        dataset.attach_sentiment(monthly_df, sentiment_df)
    ) == [0.5, 0.9, 0.9, 0.9]
    assert collect_bullish_shares(
        dataset.attach_completed_quarters(monthly_df, sentiment_df)
    ) == [0.5, 0.5, 0.9, 0.9]
    assert collect_bullish_shares(dataset.attach_sentiment(monthly_df, None)) == [
        0,
        0,
        0,
        0,
    ]


def test_only_returns_strictly_above_sector_median_outperform(table, either_plan):
    returns = {"A": 0.1, "B": 0.2, "C": 0.3, "D": None}
    rows = [(ticker, day(0), "x", r) for ticker, r in returns.items()] + [
        ("E", day(0), "X", 9.0)
    ]
    stocks_df = table(
        rows, "ticker string, date date, sector string, fwd_6m_return double"
    )
    labels = collect_sorted_rows(
        panel.label_outperformance(stocks_df), "ticker", "outperforms"
    )
    assert dict(labels) == {"A": 0, "B": 0, "C": 1, "D": None, "E": 0}


def test_legacy_column_names_require_explicit_alias(table):
    rows = [("A", day(0), 0.1), ("A", day(1), 0.2), ("B", day(0), 0.3)]
    legacy_df = table(rows, "ticker string, date date, fwd_3m_return double")
    sector_rows = [("A", "x"), ("A", "x"), ("A", "y"), ("B", None), (None, "x")]
    sectors_df = table(sector_rows, "ticker string, Sector string")
    columns = ["ticker", "date", "roa", "fwd_6m_return"]
    aliases = {"fwd_3m_return": "fwd_6m_return", "Sector": "sector"}
    panel_df = panel.load_panel(legacy_df, sectors_df, columns, aliases, cutoff=day(0))
    assert panel_df.columns == ["ticker", "date", "fwd_6m_return", "sector"]
    assert collect_sorted_rows(panel_df) == [
        ("A", day(0), 0.1, "x"),
        ("A", day(0), 0.1, "y"),
    ]
    with pytest.raises(ValueError, match="no label column"):
        panel.load_panel(legacy_df, sectors_df, columns)


def test_top_k_by_sector_breaks_ties_by_ticker_and_sorts_nulls_last(table):
    scores = [
        ("x", "a", 1.0),
        ("x", "B", 1.0),
        ("x", "A", None),
        ("x", "C", 2.0),
        ("y", "D", None),
    ]
    stocks_df = table(scores, "sector string, ticker string, score double")
    top_k_df = panel.top_k_by_sector(stocks_df, "score", k=3)
    assert [
        row[-1]
        for row in collect_sorted_rows(top_k_df, "sector", "sector_rank", "ticker")
    ] == list("CBaD")
