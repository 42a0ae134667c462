"""Data quality checks that fail a run on empty or mis-scaled inputs, and invalid payload quarantine."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerrank.functions.sql import with_columns
from peerrank.operators.quantiles import median
from peerrank.operators.selection import union_all
from peerrank.runtime import run_concurrently, materialize, small_table, spread
from peerrank.sources.facts import build_facts_schema
from peerrank.sources.filings import SUBMISSION_SCHEMA
from peerrank.sources.landed import LandedTables
from peerrank.sources.payloads import (
    parse_payloads,
    read_payloads,
    get_rejected_payloads,
)
from peerrank.sources.store import TableStore
from peerrank.sources.universe import CIK_MAP_SCHEMA

log = logging.getLogger(__name__)

# Median assets are far above this unless they were rescaled or log-transformed during ingestion.
MIN_MEDIAN_ASSETS = 1000

# Key column and payload schema for each landed JSON table.
PAYLOAD_SPECS = {
    "cik_maps": ("map_id", CIK_MAP_SCHEMA),
    "company_facts": ("cik", build_facts_schema()),
    "company_submissions": ("cik", SUBMISSION_SCHEMA),
}
JSON_TABLES = tuple(PAYLOAD_SPECS)


class InputCheckError(RuntimeError):
    """Raised when the inputs fail a data quality check."""


@dataclass(frozen=True)
class Check:
    """A data quality check that requires an observed value to be strictly above a threshold."""

    name: str
    observed: float | None
    threshold: float = 0.0

    @property
    def passed(self) -> bool:
        """Whether the observed value is present and exceeds the threshold."""
        return self.observed is not None and self.observed > self.threshold

    def require(self) -> None:
        """Raise `InputCheckError` if the check failed."""
        if not self.passed:
            raise InputCheckError(
                f"check {self.name} failed: {self.observed} is not above {self.threshold}"
            )


def check_financials_not_empty(financials: DataFrame) -> Check:
    """Check that there is at least one quarterly report."""
    return Check("financials_not_empty", float(financials.count()))


def assets_scale(financials: DataFrame) -> Check:
    """Check that amounts are in unscaled currency units, based on median total assets."""
    return Check("assets_scale", median(financials, "total_assets"), MIN_MEDIAN_ASSETS)


def filings_not_empty(filings: DataFrame) -> Check:
    """Check that at least one filing was selected."""
    return Check("filings_not_empty", float(filings.count()))


def build_check_table(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check, recording failures without raising."""
    rows = [(check.name, check.observed, check.passed) for check in checks]
    return small_table(
        spark, rows, "check_name string, observed double, passed boolean"
    )


@dataclass(frozen=True)
class QuarantineResult:
    """Landed JSON tables, split into rejected and valid records.

    Attributes:
        rejected: The stored quarantine table, with each payload and its rejection reason.
        n_rejected: The number of rejected rows.
        readable: The valid rows of each table, parsed and materialized to avoid reparsing.
    """

    rejected: DataFrame
    n_rejected: int
    readable: dict[str, DataFrame]


def quarantine_invalid_payloads(
    landed: LandedTables,
    store: TableStore,
    quarantine_table: str,
    sources: Sequence[str] = JSON_TABLES,
) -> QuarantineResult:
    """Overwrite `quarantine_table` with invalid payloads and return the rejected and valid rows."""

    def split_payloads(name: str) -> tuple[DataFrame, DataFrame]:
        key, schema = PAYLOAD_SPECS[name]
        payloads = read_payloads(spread(landed[name], key), schema)
        payloads = materialize(
            with_columns(payloads, payload="IF(document IS NULL, payload, NULL)"), name
        )
        return parse_payloads(payloads, schema), get_rejected_payloads(
            payloads, name, key
        )

    valid_dfs, rejected_dfs = zip(
        *run_concurrently(
            store.spark, *(partial(split_payloads, name) for name in sources)
        )
    )
    rejected = store.replace(quarantine_table, union_all(rejected_dfs))
    if n_rejected := rejected.count():
        log.warning(
            "skipped %d unreadable payloads; see table %s", n_rejected, quarantine_table
        )
    return QuarantineResult(rejected, n_rejected, dict(zip(sources, valid_dfs)))
