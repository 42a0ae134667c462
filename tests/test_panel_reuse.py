"""Tests for training panel caching and invalidation within a run, using synthetic data."""

from peerrank.factors import panel
from peerrank.plans import stages, tables
from tests.helpers import collect_sorted_rows

SECTORS_SCHEMA = "ticker string, sector string"
DATASET_SCHEMA = "ticker string, fwd_6m_return double"


def test_panel_is_rebuilt_only_when_dataset_or_sectors_change(
    store, table, monkeypatch
):
    monkeypatch.setattr(panel, "feature_panel", panel.attach_sectors)
    source_tables = {"ticker_sectors": table([("A", "x")], SECTORS_SCHEMA)}
    run = stages.Run(source_tables, store)
    store.replace(tables.MODEL_DATASET, table([("A", 0.1)], DATASET_SCHEMA))
    assert stages.load_training_panel(run) is stages.load_training_panel(run)
    store.replace(tables.MODEL_DATASET, table([("A", 0.2)], DATASET_SCHEMA))
    assert collect_sorted_rows(stages.load_training_panel(run)) == [("A", 0.2, "x")]
    source_tables["ticker_sectors"] = table([("A", "y")], SECTORS_SCHEMA)
    assert collect_sorted_rows(stages.load_training_panel(run)) == [("A", 0.2, "y")]
