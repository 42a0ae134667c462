import html
import math
import random
from datetime import date, datetime
from html.entities import html5

import pytest

from peerrank.functions import dates, markup, numeric, strings
from peerrank.functions.sql import with_columns_once, is_in, literal, lookup

INF, NAN = math.inf, math.nan


@pytest.fixture
def evaluate(table):
    """Return a function that evaluates a SQL expression over column `x` for each value, in order."""

    def evaluate_expr(expr, values, data_type="string"):
        input_df = table([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in input_df.selectExpr(expr).collect()]

    return evaluate_expr


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -7,
        1e-300,
        -INF,
        "it's a \\ and ${a variable}\n",
        date(2024, 2, 29),
        datetime(2024, 2, 29, 23, 59),
        [0.5, None],
    ],
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(literal(value), ["row"]) == [value]


def test_is_in_and_lookup_handle_empty_collections(evaluate):
    assert evaluate(is_in("x", []), ["a"]) == [False]
    assert evaluate(lookup("x", {}), ["a"]) == [None]
    special_chars = 'it\'s "é"'
    assert evaluate(lookup("x", {"a": special_chars}), ["a", "b", None]) == [
        special_chars,
        None,
        None,
    ]


def test_filter_does_not_duplicate_with_columns_once_expression(spark):
    derived_df = with_columns_once(spark.range(3), costly="sha1(string(id))").filter(
        "costly <> ''"
    )
    assert (
        derived_df._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1
    )


def test_division_by_zero_is_null_or_signed_infinity(evaluate):
    numerators = [2.0, -2.0, 0.0, None]
    assert evaluate(numeric.divide("x", "0D"), numerators, "double") == [None] * 4
    quotients = evaluate(numeric.divide_to_infinity("x", "0D"), numerators, "double")
    assert quotients == [INF, -INF, None, None]
    assert evaluate(numeric.divide_to_infinity("x", "-4D"), numerators, "double") == [
        -0.5,
        0.5,
        0,
        None,
    ]


def test_clip_preserves_nulls_and_ignores_null_bound(evaluate):
    values = [-5.0, 0.5, 5.0, None]
    assert evaluate(numeric.clip("x", "0D", "1D"), values, "double") == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(numeric.clip("x", "NULL", "1D"), values, "double") == [
        -5,
        0.5,
        1,
        None,
    ]


def test_non_finite_values_become_null(evaluate):
    values = [0.0, NAN, INF, -INF, None]
    assert evaluate(numeric.finite_or_null("x"), values, "double") == [
        0,
        None,
        None,
        None,
        None,
    ]


def test_floored_log(evaluate):
    assert evaluate(numeric.floored_log("x", 1.0), [-3.0, math.e, None], "double") == [
        0,
        1,
        None,
    ]


def test_strict_date_accepts_only_exact_format(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-09 ",
        "2024-02-09\n",
        "n/a",
        "",
        None,
    ]
    assert evaluate(dates.strict_date("x"), ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29),
        *[None] * len(invalid_dates),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_date_parsing_is_independent_of_session_time_zone(evaluate, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        "2021-03-12",
        "2021-03-12 23:00:00",
        "2021-03-12 20:00:00-08:00",
        "2021-03-12 00:00:00+09:00",
        "2021-03-12T23:59:59Z",
    ]
    assert evaluate(dates.wall_clock_date("x"), timestamps) == [date(2021, 3, 12)] * 5
    assert [parsed.day for parsed in evaluate(dates.utc_date("x"), timestamps)] == [
        12,
        12,
        13,
        11,
        12,
    ]
    assert (
        evaluate(dates.utc_date("x"), ["date", "2021-13-01", "2021-03-123", None])
        == [None] * 4
    )


def test_utc_date_applies_offset_when_seconds_are_omitted(evaluate):
    timestamps = ["2021-03-12T20:00-08:00", "2021-03-12 01:00 +09:00"]
    assert [parsed.day for parsed in evaluate(dates.utc_date("x"), timestamps)] == [
        13,
        11,
    ]


def test_quarter_bounds(evaluate):
    days = [date(2024, 2, 29), date(2024, 12, 31)]
    assert evaluate(dates.quarter_start("x"), days, "date") == [
        date(2024, 1, 1),
        date(2024, 10, 1),
    ]
    assert evaluate(dates.quarter_end("x"), days, "date") == [
        date(2024, 3, 31),
        date(2024, 12, 31),
    ]


def test_strip_matches_python(evaluate):
    texts = [" a b ", "\t\na\r\n", "\xa0a ", "\x0b\x1fa", "   ", ""]
    assert evaluate(strings.strip("x"), texts) == [text.strip() for text in texts]


def test_numeric_string_parsing(evaluate):
    texts = ["12", "12.0", "12.5", "1e3", "9007199254740993", "12d", "NaN", "", None]
    assert evaluate(strings.to_number("x"), texts)[:4] == [12, 12, 12.5, 1000]
    assert evaluate(strings.to_number("x"), texts)[5:] == [None] * 4
    integers = evaluate(strings.to_bigint("x"), texts)
    assert integers == [12, 12, None, 1000, 2**53 + 1, None, None, None, None]


def test_cik_padding_and_archive_paths(evaluate):
    assert evaluate(strings.pad_cik("x"), ["42", "123456789012"]) == [
        "0000000042",
        "123456789012",
    ]
    assert evaluate(
        strings.document_path("x", "'01-02'", "'a.htm'"), ["0000000420", "000"]
    ) == [
        "420/0102/a.htm",
        "0/0102/a.htm",
    ]
    assert evaluate(strings.index_path("x", "'01-02'"), ["042"]) == [
        "42/0102/0102-index.json"
    ]


def test_unescape_matches_python_for_named_and_numeric_entities(evaluate):
    code_points = [
        *range(0x200),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x10FFFF,
    ]
    code_points += [0x110000, 1 << 70]
    texts = [
        " ".join(f"a&{name}z" for name in html5),
        " ".join(f"&#{code};&#x{code:x} &#X000000{code:X};" for code in code_points),
    ]
    assert evaluate(markup.unescape("x"), texts) == [
        html.unescape(text) for text in texts
    ]


def test_unescape_matches_python_for_random_malformed_entities(evaluate):
    # Join synthetic fragments at random to generate mostly malformed HTML entities.
    fragments = [*"&&#x; é\n", "amp", "AMP", "lt", "not", "in", "65", "4a"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    assert evaluate(markup.unescape("x"), [*texts, None]) == [
        *map(html.unescape, texts),
        None,
    ]
