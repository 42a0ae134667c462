"""Default settings and scratch stores for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from peerrank.plans.research import Research
from peerrank.plans.stages import Run
from peerrank.runtime import new_scratch_dir
from peerrank.settings import Settings
from peerrank.sources.landed import LandedTables
from peerrank.sources.store import TableStore

# Default query settings. A fixed run date makes results reproducible, and a small model budget
# keeps training on all rows fast. `Settings()` runs through today with the full budget.
QUERY_SETTINGS = Settings(
    run_date=date(2024, 12, 31), trials=2, max_trees=5, split_bins=64
)


def create_research(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> Research:
    """Create a `Research` instance over the landed inputs in `data_dir`."""
    return Research(LandedTables(spark, data_dir), settings)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty temporary store that lasts until the application exits."""
    return TableStore(spark, new_scratch_dir(spark, "store"))


def create_run(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> Run:
    """Create a run that reads the landed inputs in `data_dir` and writes to a new scratch store."""
    return Run(LandedTables(spark, data_dir), create_scratch_store(spark), settings)
