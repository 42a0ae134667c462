"""Expanding-window validation folds over a panel ordered by date, ticker and sector."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, quoted
from peerrank.operators.groups import Grouping, rows_per_date
from peerrank.operators.joins import MAX_BROADCAST_KEYS, MAX_FILTER_WORDS
from peerrank.operators.running import running_totals
from peerrank.runtime import materialize, max_group_rows, small_table
from peerrank.settings import Settings

_FOLD_SCHEMA = (
    "fold int, n_train bigint, n_purged bigint, n_test bigint, "
    "train_end date, test_start date, test_end date"
)


@dataclass(frozen=True)
class Fold:
    """A fold trains on the first `n_train` rows, skips `n_purged` and tests the next `n_test`."""

    number: int
    n_train: int
    n_purged: int
    n_test: int
    train_end: date | None
    test_start: date
    test_end: date

    @property
    def trains_on(self) -> str:
        """SQL predicate on `row_index` that selects the training rows."""
        return f"row_index < {self.n_train}"

    @property
    def tests_on(self) -> str:
        """SQL predicate on `row_index` that selects the test rows."""
        test_offset = self.n_train + self.n_purged
        return f"row_index BETWEEN {test_offset} AND {test_offset + self.n_test - 1}"


def plan_folds(
    date_counts: Mapping[date, int], k: int, gap_months: int = 0
) -> list[Fold]:
    """Build `k` folds with equal-sized test sets from per-date row counts, given in date order.

    The last fold ends at the last row, and a fold boundary may fall within a date. Without a gap,
    labels from the final training months overlap the test period; a gap equal to the label horizon
    prevents this leakage. Returns no folds if there are fewer than `k + 1` rows.
    """
    dates = list(date_counts)
    end_offsets = list(accumulate(date_counts.values()))
    n_rows = sum(date_counts.values())
    n_test = n_rows // (k + 1)

    def get_date(row_index: int) -> date:
        return dates[bisect_right(end_offsets, row_index)]

    def build_fold(number: int) -> Fold:
        test_offset = n_rows - (k + 1 - number) * n_test
        last_month = _month_index(get_date(test_offset)) - gap_months
        n_train = min(
            test_offset,
            sum(n for day, n in date_counts.items() if _month_index(day) <= last_month),
        )
        train_end = get_date(n_train - 1) if n_train else None
        test_dates = get_date(test_offset), get_date(test_offset + n_test - 1)
        return Fold(
            number, n_train, test_offset - n_train, n_test, train_end, *test_dates
        )

    return [build_fold(number) for number in range(1, k + 1)] if n_test else []


def number_rows(panel: DataFrame, date_counts: Mapping[date, int]) -> DataFrame:
    """Add a zero-based `row_index`: the row count of earlier dates plus the offset in the date."""
    by_date = Grouping(
        ("date",), len(date_counts), max(date_counts.values(), default=0)
    )
    offset_rows = list(zip(date_counts, accumulate(date_counts.values(), initial=0)))
    offsets = small_table(panel.sparkSession, offset_rows, "date date, _earlier bigint")
    is_large = sum(date_counts.values()) > max_group_rows(panel.sparkSession)
    ranked = _rank_within_date_by_bitmap(panel, len(date_counts)) if is_large else None
    if ranked is None:
        ranked = running_totals(
            with_columns(panel, _row="1"), ["_row"], ["ticker", "sector"], by_date
        )
    numbered = with_columns(
        by_date.attach(ranked, offsets), row_index="_earlier + _row_so_far - 1"
    )
    return numbered.drop("_row", "_row_so_far", "_row_total", "_earlier")


def assign_folds(panel: DataFrame, k: int = Settings.validation_folds) -> DataFrame:
    """Add `row_index` and `test_fold`, which is null for the leading rows in no test set."""
    date_counts = rows_per_date(panel)
    fold_cases = "".join(
        f"IF({fold.tests_on}, {fold.number}, NULL), "
        for fold in plan_folds(date_counts, k)
    )
    return with_columns(
        number_rows(panel, date_counts), test_fold=f"coalesce({fold_cases}int(NULL))"
    )


def describe_folds(
    panel: DataFrame, k: int = Settings.validation_folds, gap_months: int = 0
) -> DataFrame:
    """Return one row per fold with its sizes and dates, using only the per-date row counts."""
    folds = plan_folds(rows_per_date(panel), k, gap_months)
    return small_table(
        panel.sparkSession, [astuple(fold) for fold in folds], _FOLD_SCHEMA
    )


def _rank_within_date_by_bitmap(panel: DataFrame, n_dates: int) -> DataFrame | None:
    """Add `_row_so_far`, the row's rank within its date, without shuffling the panel.

    Each date has a bitmap with one bit per (ticker, sector) pair in sort order, so a row's rank is
    the number of set bits up to and including its own. Returns None if there are duplicate keys
    or the lookup tables are too large to broadcast.
    """
    keyed = with_columns(panel, _member="struct(ticker, sector)")
    members = materialize(keyed.select("_member").distinct(), "members")
    global_group = Grouping.of(members)
    if global_group.largest > MAX_BROADCAST_KEYS:
        return None
    ranked = running_totals(
        with_columns(members, _n="1"), ["_n"], ["_member"], global_group
    )
    bit_positions = ranked.selectExpr(
        "_member", "_n_so_far div 64 AS _word", "int(_n_so_far % 64) AS _bit"
    )
    indexed = keyed.join(F.broadcast(bit_positions), "_member")
    word_keys = ["date", "_word"]
    words = aggregate(
        indexed, word_keys, _bits="bit_or(shiftleft(1L, _bit))", _n="count(*)"
    )
    words = materialize(words, "words")
    n_words, has_duplicates = aggregate(
        words, n="count(*)", repeats="any(bit_count(_bits) < _n)"
    ).first()
    if has_duplicates or n_words > MAX_FILTER_WORDS:
        return None
    by_date = Grouping(("date",), n_dates, 1 + global_group.largest // 64)
    totals = running_totals(words, ["_n"], ["_word"], by_date)
    with_totals = indexed.join(F.broadcast(totals), word_keys, "left")
    rank_expr = "_n_so_far - _n + bit_count(shiftleft(_bits, 63 - _bit))"
    return with_totals.selectExpr(
        *map(quoted, panel.columns), f"{rank_expr} AS _row_so_far"
    )


def _month_index(day: date) -> int:
    return 12 * day.year + day.month
