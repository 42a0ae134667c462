"""Tests for shuffle behavior between the panel and the training set, using a synthetic panel."""

import pytest

from peerrank.factors.panel import attach_sectors
from peerrank.model import training
from tests.helpers import collect_sorted_rows
from tests.test_shuffled_rows import shuffled

FEATURES = ("third", "gappy", "huge")


@pytest.fixture
def panel(spark):
    return spark.range(600).selectExpr(
        "concat('T', id % 10) AS ticker",
        "DATE '2020-01-01' + int(id div 10) AS date",
        "id / 3 AS third",
        "IF(id % 7 = 0, NULL, id) AS gappy",
        "IF(id % 5 = 0, 1e300D, id) AS huge",
        "int(id % 2) AS outperforms",
    )


def test_attach_sectors_does_not_shuffle_panel(spark, panel, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sectors_df = table(
        [(f"T{n}", "x") for n in range(10)], "ticker string, sector string"
    )
    with shuffled(spark) as shuffle_metrics:
        rows = attach_sectors(panel, sectors_df).collect()
    assert len(rows) == 600 and shuffle_metrics.rows < 60


def test_features_are_shuffled_in_single_precision(panel, monkeypatch):
    original_number_rows = training.number_rows
    feature_dtypes = []

    def number_rows_spy(df, date_counts):
        feature_dtypes.append(dict(df.dtypes)["features"])
        return original_number_rows(df, date_counts)

    monkeypatch.setattr(training, "number_rows", number_rows_spy)
    input_df = panel.selectExpr("*", "'x' AS sector")
    training_set = training.TrainingSet.prepare(input_df, features=FEATURES)
    vectors = dict(collect_sorted_rows(training_set.rows, "row_index", "features"))
    assert feature_dtypes == ["array<float>"] and len(vectors) == 600
    assert list(vectors[0]) == [
        0,
        training.MISSING_SENTINEL,
        training.MISSING_SENTINEL,
        1,
    ]
    assert list(vectors[1]) == [0.3333333432674408, 1, 1, 0]
