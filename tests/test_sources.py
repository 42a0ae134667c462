"""Tests for source parsing, using synthetic pages, payloads and sheets, some deliberately malformed."""

import json
import math
from datetime import date, datetime

import pytest

from peerrank.sources import facts, filings, quotes, sheets, universe
from peerrank.sources.landed import SCHEMAS, LandedTables
from peerrank.sources.payloads import parse_payloads, get_rejected_payloads
from tests.helpers import collect_sorted_rows


@pytest.fixture
def payloads(table):
    """Return a factory for (cik, payload) DataFrames from dicts or raw strings, numbered from 0."""

    def build(*documents):
        texts = [json.dumps(doc) if isinstance(doc, dict) else doc for doc in documents]
        return table(
            [(str(i), text) for i, text in enumerate(texts)], SCHEMAS["company_facts"]
        )

    return build


def make_fact(val, end="2020-03-31", **overrides):
    return {"end": end, "val": val, "fy": 2020, "form": "10-Q", **overrides}


def make_company_facts(**units_by_tag):
    return {
        "facts": {
            "us-gaap": {tag: {"units": units} for tag, units in units_by_tag.items()}
        }
    }


def make_submission(**arrays):
    return {"filings": {"recent": arrays}}


def test_truncated_payloads_are_rejected_and_produce_no_rows(payloads):
    full_payload = json.dumps(
        make_company_facts(Revenues={"USD": [make_fact(1), make_fact(2)]})
    )
    payloads_df = payloads(
        *(full_payload[:length] for length in range(1, len(full_payload) + 1))
    )
    assert (
        collect_sorted_rows(facts.flatten_facts(payloads_df), "cik")
        == [(str(len(full_payload) - 1),)] * 2
    )
    assert (
        get_rejected_payloads(payloads_df, "company_facts", "cik").count()
        == len(full_payload) - 1
    )


def test_each_payload_is_either_parsed_or_rejected(payloads):
    expected_reasons = {
        "{}": None,
        ' {"n": 1, "extra": [1, {}]}\n': None,
        '{"n": "of another type", "m": 2}': None,
        '{"n": {"nested": [1]}}': None,
        None: "missing",
        "": "missing",
        " \t\n": "missing",
        '{"n": 1} trailing': "malformed",
        '{"n": 1}{"n": 2}': "malformed",
        '{"n": 1},{"n": 2}': "malformed",
        '{"n": 1}}': "malformed",
        '{"n": 1,}': "malformed",
        '{"other": {"a": 1,}, "n": 1}': "malformed",
        "{'n': 1}": "malformed",
        '[{"n": 1}]': "malformed",
        '{"val":1}],"shares":[{"val":2}': "malformed",
        '{"n": 1}],"x":[1': "malformed",
        '{"n": 1}],"content":[{"n": 2}': "malformed",
        "null": "malformed",
        "7": "malformed",
        '""': "malformed",
        "<html>é😀</html>": "malformed",
    }
    payloads_df = payloads(*expected_reasons)
    rejected = {
        row.record_key: row
        for row in get_rejected_payloads(payloads_df, "t", "cik").collect()
    }
    parsed = dict(parse_payloads(payloads_df, "struct<n: int, m: int>").collect())
    for key, (payload, reason) in zip(
        map(str, range(len(expected_reasons))), expected_reasons.items()
    ):
        assert (key in parsed) == (reason is None) == (key not in rejected), payload
        if reason:
            assert (rejected[key].reason, rejected[key].n_chars) == (
                reason,
                len(payload or ""),
            )
    assert tuple(parsed["2"]) == (None, 2)


def test_universe_reads_symbol_column_of_first_table(table):
    pages = [
        """<!-- <table><tr><th>Symbol<tr><td>HIDDEN</table> -->
           <TABLE title="a > b">
           <thead><TR><TH>Name</TH><th><a href="x">Symbol</a>\n</th></TR></thead>
           <tr><td>One</td><td> <b>AB</b>C&nbsp;</td></tr>
           <tr><td>Two</td><td>DEF&#46;B</td></tr>
           <tr><td>Repeat</td><td>ABC</td></tr>
           <tr><td>Empty</td><td>&nbsp;</td></tr>
           <tr><td>Short</td></tr></TABLE>
           <table><tr><th>Symbol</th></tr><tr><td>FORMER</td></tr></table>""",
        "<table><tr><td>Symbol<td>Symbol<tr><td>ABC<td>SECOND<tr><td>abc<tr><td>&lt;X&gt;</table>",
        "<table><tr><th>symbol</th></tr><tr><td>NO</td></tr></table>",
        "<table></table>",
        "<p>no table</p>",
        None,
    ]
    tickers_df = universe.get_universe_tickers(
        table(list(enumerate(pages)), SCHEMAS["universe_pages"])
    )
    assert collect_sorted_rows(tickers_df) == [
        ("<X>", 1),
        ("ABC", 2),
        ("DEF-B", 1),
        ("abc", 1),
    ]


def test_cik_lookup_keeps_latest_valid_entry_per_ticker(table):
    cik_maps = [
        (
            1,
            '{"0": {"ticker": "A", "cik_str": 1}, "1": {"ticker": "B", "cik_str": 123456789012}}',
        ),
        (2, '{"9": {"ticker": "A", "cik_str": 2}, "0": {"ticker": "A", "cik_str": 3}}'),
        (3, '{"0": {"ticker": "A", "cik_str": null}, "1": {"cik_str": 5}, "2": null}'),
        (4, '{"0": {"ticker": "A", "cik_str": 6}, "1": {"tick'),
        (
            5,
            '{"n": 2, "0": {"ticker": "C", "cik_str": 7}, "0": {"ticker": "D", "cik_str": 8}}',
        ),
    ]
    lookup_df = universe.cik_lookup(table(cik_maps, SCHEMAS["cik_maps"]))
    assert collect_sorted_rows(lookup_df) == [
        ("A", "0000000003"),
        ("B", "123456789012"),
        ("C", "0000000007"),
        ("D", "0000000008"),
    ]


def test_cik_lookup_accepts_only_non_negative_integers(table):
    raw_ciks = {
        "A": 320193.0,
        "B": "n/a",
        "C": "",
        "D": 1.5,
        "E": "42",
        "F": -7,
        "G": 10**22,
    }
    payload = json.dumps(
        {ticker: {"ticker": ticker, "cik_str": cik} for ticker, cik in raw_ciks.items()}
    )
    lookup_df = universe.cik_lookup(table([(1, payload)], SCHEMAS["cik_maps"]))
    assert collect_sorted_rows(lookup_df) == [
        ("A", "0000320193"),
        ("E", "0000000042"),
        ("G", str(10**22)),
    ]


def test_universe_ignores_nested_tables(table):
    nested_table = "<table><tr><td>inner<table><tr><td>deeper</table></td></tr></table>"
    page = f"</table><table><tr><th>Symbol<th>Note<tr><td>AAA<td>{nested_table}<tr><td>BBB<tr><td>CCC"
    tickers_df = universe.get_universe_tickers(
        table([(1, page)], SCHEMAS["universe_pages"])
    )
    assert collect_sorted_rows(tickers_df, "ticker") == [("AAA",), ("BBB",), ("CCC",)]


def test_type_mismatch_does_not_affect_sibling_values(payloads):
    tags_with_note = {"note": "text", "Revenues": {"units": {"USD": [make_fact(1)]}}}
    payloads_df = payloads(
        {"facts": {"us-gaap": tags_with_note}},
        make_company_facts(Revenues={"note": "text", "USD": [make_fact(2)]}),
        make_company_facts(
            Revenues={"USD": [make_fact(3), 7, make_fact("n/a"), make_fact(4)]}
        ),
    )
    expected_rows = [("0", 0, 1), ("1", 0, 2), ("2", 0, 3), ("2", 2, None), ("2", 3, 4)]
    assert (
        collect_sorted_rows(facts.quarterly_facts(payloads_df), "cik", "pos", "val")
        == expected_rows
    )
    flattened_rows = collect_sorted_rows(
        facts.flatten_facts(payloads_df), "cik", "pos", "val"
    )
    assert flattened_rows == [*expected_rows[:3], ("2", 1, None), *expected_rows[3:]]


def test_flatten_facts_preserves_positions_including_empty_units(payloads):
    document = make_company_facts(
        Odd={"EUR": [], "USD": [make_fact(1), make_fact(1), {"end": ""}]}
    )
    flattened_df = facts.flatten_facts(payloads(document, {"facts": {}}))
    assert collect_sorted_rows(
        flattened_df, "unit", "unit_pos", "pos", "period_end", "val"
    ) == [
        ("USD", 1, 0, "2020-03-31", 1),
        ("USD", 1, 1, "2020-03-31", 1),
        ("USD", 1, 2, "", None),
    ]


def test_first_present_tag_takes_precedence_even_without_quarterly_facts(payloads):
    fallback_tags = {"SalesRevenueNet": {"USD": [make_fact(2)]}}
    payloads_df = payloads(
        make_company_facts(
            Revenues={"USD": [make_fact(1, form="10-K")]}, **fallback_tags
        ),
        make_company_facts(Revenues={}, **fallback_tags),
        make_company_facts(revenues={"USD": [make_fact(1)]}, **fallback_tags),
    )
    assert collect_sorted_rows(facts.quarterly_facts(payloads_df), "cik", "val") == [
        ("2", 2)
    ]


def test_units_are_selected_in_priority_order(payloads):
    payloads_df = payloads(
        make_company_facts(
            Assets={
                "EUR": [make_fact(1)],
                "shares": [make_fact(2)],
                "USD": [make_fact(3)],
            }
        ),
        make_company_facts(
            Assets={"EUR": [make_fact(1)], "shares": [make_fact(2)], "USD": []}
        ),
        make_company_facts(Assets={"JPY": [make_fact(4)], "EUR": [make_fact(1)]}),
        make_company_facts(Assets={"JPY": [], "EUR": [make_fact(1)]}),
    )
    assert collect_sorted_rows(facts.quarterly_facts(payloads_df), "cik", "val") == [
        ("0", 3),
        ("1", 2),
        ("2", 4),
    ]


def test_quarterly_facts_are_filtered_by_form_year_and_date(payloads):
    valid = [
        make_fact(1, fy=2010),
        make_fact(2, fy=0),
        make_fact(3, fy=None, filed="soon"),
    ]
    invalid = [
        make_fact(4, fy=2009),
        make_fact(5, form="10-Q/A"),
        make_fact(6, end=""),
        make_fact(7, end="2020-02-30"),
    ]
    facts_df = facts.quarterly_facts(
        payloads(make_company_facts(Assets={"USD": invalid + valid}))
    )
    assert collect_sorted_rows(facts_df, "pos", "val", "filed") == [
        (4, 1, None),
        (5, 2, None),
        (6, 3, None),
    ]


def test_financials_use_last_listed_value_even_if_null(payloads, table):
    document = make_company_facts(
        Revenues={
            "USD": [
                make_fact(100),
                make_fact(0),
                make_fact(5, "2020-06-30"),
                make_fact(None, "2020-06-30"),
            ]
        },
        Assets={"USD": [make_fact(7), make_fact(None)]},
    )
    companies_df = table(
        [("A", "0"), ("A-B", "0"), ("NONE", "9")], "ticker string, cik string"
    )
    reports_df = facts.company_reports(facts.quarterly_facts(payloads(document)))
    financials_df = facts.build_financials(companies_df, reports_df)
    assert collect_sorted_rows(
        financials_df, "ticker", "report_date", "revenue", "total_assets"
    ) == [
        ("A", date(2020, 3, 31), 0, None),
        ("A-B", date(2020, 3, 31), 0, None),
    ]


def test_filing_arrays_are_truncated_and_padded(payloads):
    payloads_df = payloads(
        make_submission(
            form=["8-K", None, "4"], filingDate=["n/a", ""], accessionNumber=["a"]
        ),
        make_submission(
            form=["8-K"], filingDate=["x"], items=[None, "2.02"], primaryDocument=None
        ),
        make_submission(form=["8-K"]),
        {},
    )
    assert collect_sorted_rows(filings.filing_index(payloads_df)) == [
        ("0", 0, "8-K", "n/a", "", "a", ""),
        ("0", 1, None, "", "", "", ""),
        ("1", 0, "8-K", "x", "", "", ""),
    ]


def test_filings_are_selected_in_list_order(payloads, table):
    filing_dates = ["2009-12-31", "n/a", "2010-01-01", "2011-01-01", "2024-01-01"]
    submission = make_submission(
        form=["8-K/A", "8-k"] + ["8-K"] * 5,
        filingDate=["2020-01-01"] * 2 + filing_dates,
    )
    index_df = filings.filing_index(payloads(submission))
    companies_df = table([("A", "0")], "ticker string, cik string")
    assert collect_sorted_rows(
        filings.select_filings(companies_df, index_df, max_filings=2), "pos"
    ) == [(4,), (5,)]
    assert filings.select_filings(companies_df, index_df, max_filings=None).count() == 3


def test_quote_with_invalid_close_does_not_overwrite_earlier_quote(table):
    trade_date = date(2020, 1, 2)
    fetch_times = [datetime(2020, 1, 3, hour) for hour in range(5)]
    values = [(1.0, 5), (0.0, None), (None, 7), (math.nan, 8), (math.inf, 9)]
    rows = [
        ("A", trade_date, close, volume, fetched_at)
        for (close, volume), fetched_at in zip(values, fetch_times)
    ]
    archive_df = table(
        rows * 2 + [("B", trade_date, None, 1, fetch_times[0])], SCHEMAS["daily_quotes"]
    )
    assert collect_sorted_rows(quotes.summarize_price_revisions(archive_df)) == [
        ("A", trade_date, 0.0, None, 2, True)
    ]


def test_monthly_close_uses_latest_fetch_of_last_trade_date(table):
    rows = [
        ("A", date(2020, 1, 1), 1.0, 0, datetime.max),
        ("A", date(2020, 1, 30), 2.0, 0, datetime.max),
        ("A", date(2020, 1, 31), 3.0, 0, datetime.min),
        ("A", date(2020, 1, 31), 4.0, 0, datetime.min.replace(microsecond=1)),
        ("A", date(2020, 3, 1), 5.0, 0, datetime.min),
        ("A", date(2020, 3, 31), None, 0, datetime.max),
        ("B", date(2020, 3, 31), 6.0, 0, datetime.max),
    ]
    closes_df = quotes.get_monthly_closes(table(rows, SCHEMAS["daily_quotes"]))
    january = date(2020, 1, 31)
    march = date(2020, 3, 31)
    assert collect_sorted_rows(closes_df) == [
        ("A", january, 4),
        ("A", march, 5),
        ("B", march, 6),
    ]


def test_prices_end_before_run_date(table):
    dates = [date(2009, 12, 31), date(2010, 1, 1), date(2020, 1, 1), date(2020, 1, 2)]
    rows = [
        (ticker, trade_date, 1.0, 1, datetime(2021, 1, 1))
        for ticker in ("A", "a")
        for trade_date in dates
    ]
    prices_df = quotes.build_prices(
        table(rows, SCHEMAS["daily_quotes"]),
        table([("A",), ("A",)], "ticker string"),
        dates[-1],
    )
    assert collect_sorted_rows(prices_df, "ticker", "date") == [
        ("A", dates[1]),
        ("A", dates[2]),
    ]


@pytest.fixture
def wide_sheets(table):
    multi_ticker_csv = (
        "date,B_Close,B_Volume,C_Close,A_Close,A_Volume\r\n"
        "2021-03-12 20:00:00-08:00,2.5,10.0,9,1.5,7.5\r\n"
        "soon,1,1,1,1,1\r\n"
        "2021-03-15,,1,9,inf,1\r\n"
        "2021-03-16,3"
    )
    rows = [
        (1, ["A", "B", "C", "D", "A", None], multi_ticker_csv),
        (2, ["A", "A"], "date,Open,Close,Volume\n2021-03-12,0,4,1\n2021-03-12,0,5,\n"),
        (3, ["A"], "date,Close,Volume"),
        (4, ["A"], None),
        (5, [], "date"),
    ]
    return table(rows, SCHEMAS["quote_sheets"])


def test_sheets_are_unpivoted(wide_sheets):
    march = {day: date(2021, 3, day) for day in (12, 13, 16)}
    assert collect_sorted_rows(sheets.unpivot_sheets(wide_sheets)) == [
        (1, 1, "A", march[12], march[13], 1.5, None),
        (1, 1, "B", march[12], march[13], 2.5, 10),
        (1, 4, "B", march[16], march[16], 3, None),
        (2, 1, "A", march[12], march[12], 4, 1),
        (2, 2, "A", march[12], march[12], 5, None),
    ]
    assert collect_sorted_rows(sheets.get_latest_sheet_prices(wide_sheets))[0] == (
        "A",
        march[12],
        5,
        None,
    )


def test_skipped_tickers_are_listed_with_reason(wide_sheets):
    assert collect_sorted_rows(sheets.find_skipped_tickers(wide_sheets)) == [
        (1, "C", "no volume column"),
        (1, "D", "no close column"),
        (4, "A", "no sheet"),
    ]


def test_missing_text_cache_reads_as_empty(spark, tmp_path):
    cache_df = LandedTables(spark, str(tmp_path))["filing_text_cache"]
    assert (cache_df.columns, cache_df.count()) == (
        ["seq", "accession", "cached_text"],
        0,
    )
