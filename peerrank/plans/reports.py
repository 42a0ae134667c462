"""Job reports: summary metrics that are logged and saved as JSON alongside the job's tables."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import DataFrame

from peerrank.operators.profile import panel_summary
from peerrank.runtime import collect_bounded
from peerrank.sources.store import TableStore

log = logging.getLogger(__name__)

Report = dict[str, Any]

# Limit on rows collected to the driver. Summaries only have one row per sector, year or feature.
MAX_SUMMARY_ROWS = 100_000


def collect_summary(summary: DataFrame) -> list[Report]:
    """Collect a summary table as a list of dicts for a report."""
    return [
        row.asDict()
        for row in collect_bounded(summary, MAX_SUMMARY_ROWS, "summary rows")
    ]


def summarize_table(df: DataFrame, time: str = "date") -> Report:
    """Return a table's row count, ticker count and date range."""
    return panel_summary(df, time=time).first().asDict()


def write_report(store: TableStore, job: str, report: Report) -> None:
    """Log a job's report and write it to the store as JSON."""
    log.info("%s: %s", job, json.dumps(report, default=str))
    store.write_text(_report_filename(job), json.dumps(report, default=str, indent=2))


def read_report(store: TableStore, job: str) -> Report:
    """Read the report from the job's latest completed run."""
    return json.loads(store.read_text(_report_filename(job)))


def _report_filename(job: str) -> str:
    return f"report_of_{job}.json"
