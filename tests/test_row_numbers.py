"""Tests for row numbering on a large panel, using synthetic keys."""

import pytest

from peerrank.model.folds import number_rows
from peerrank.operators.groups import rows_per_date
from peerrank.runtime import MAX_GROUP_ROWS_SETTING
from tests.helpers import collect_sorted_rows
from tests.test_shuffled_rows import shuffled


@pytest.fixture
def panel(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, "1000")
    sparse_ids_df = spark.range(12_000, numPartitions=4).filter("hash(id) % 5 != 0")
    return sparse_ids_df.selectExpr(
        "DATE '2020-01-01' + int(id div 300) AS date",
        "concat('T', id % 150) AS ticker",
        "IF(id % 300 < 150, 'x', NULL) AS sector",
    )


def test_large_panel_is_numbered_without_full_shuffle(spark, panel):
    keys = collect_sorted_rows(panel)
    date_counts = rows_per_date(panel)
    with shuffled(spark) as shuffle_metrics:
        numbered_rows = collect_sorted_rows(number_rows(panel, date_counts))
    assert numbered_rows == [(*key, index) for index, key in enumerate(keys)]
    assert shuffle_metrics.rows < len(keys) / 2


def test_duplicate_keys_get_unique_row_numbers(panel):
    duplicated_df = panel.union(panel.filter("ticker = 'T7'"))
    numbered_rows = collect_sorted_rows(
        number_rows(duplicated_df, rows_per_date(duplicated_df))
    )
    assert numbered_rows == [
        (*key, index) for index, key in enumerate(collect_sorted_rows(duplicated_df))
    ]
