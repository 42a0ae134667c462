"""Run pipeline stages in order: all stages, from a given stage onward, or a single stage."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerrank.functions.sql import literal
from peerrank.operators.profile import panel_summary
from peerrank.operators.selection import union_all
from peerrank.plans import stages, tables
from peerrank.plans.reports import Report, write_report
from peerrank.plans.stages import Run
from peerrank.sources.database import Database
from peerrank.sources.store import MissingTableError, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A stage's build function and its primary output table."""

    stage: int
    build: Callable[[Run], Report]
    table: str
    time_column: str = "date"

    @property
    def name(self) -> str:
        """The job name used in logs, reports and summaries."""
        return self.build.__name__

    def run(self, run: Run) -> DataFrame:
        """Build the output table, write the report and return the stored table."""
        log.info("stage %d: %s", self.stage, self.name)
        try:
            report = self.build(run)
        except MissingTableError as exc:
            raise MissingTableError(
                f"stage {self.stage} ({self.name}) needs an earlier stage's result: {exc}"
            ) from None
        write_report(run.store, self.name, report)
        return run.store.read(self.table)


BUILD_FINANCIALS = Job(1, stages.build_financials, tables.FINANCIALS, "report_date")
BUILD_PRICES = Job(2, stages.build_prices, tables.PRICES)
FUNDAMENTAL_FACTORS = Job(
    3, stages.fundamental_factors, tables.FUNDAMENTAL_FACTORS, "report_date"
)
PRICE_FACTORS = Job(4, stages.price_factors, tables.PRICE_FACTORS)
FILING_SENTIMENT = Job(5, stages.filing_sentiment, tables.FILING_SENTIMENT)
SENTIMENT_FEATURES = Job(5, stages.sentiment_features, tables.SENTIMENT_FEATURES)
MODEL_DATASET = Job(6, stages.model_dataset, tables.MODEL_DATASET)
TRAIN_AND_RANK = Job(7, stages.train_and_rank, tables.PREDICTIONS)
BACKTEST = Job(8, stages.backtest, tables.BACKTEST_RESULTS)

JOBS = (
    BUILD_FINANCIALS,
    BUILD_PRICES,
    FUNDAMENTAL_FACTORS,
    PRICE_FACTORS,
    FILING_SENTIMENT,
    SENTIMENT_FEATURES,
    MODEL_DATASET,
    TRAIN_AND_RANK,
    BACKTEST,
)
FIRST_STAGE = JOBS[0].stage
LAST_STAGE = JOBS[-1].stage


def select_jobs(
    start: int | None = None, only: int | None = None, through: int = LAST_STAGE
) -> list[Job]:
    """Return the jobs for stage `only`, or for stages `start` to `through` (all by default)."""
    if start is not None and only is not None:
        raise ValueError(
            "choose either a single stage or a stage to start from, not both"
        )
    requested_stage = start if only is None else only
    if requested_stage is not None and not FIRST_STAGE <= requested_stage <= LAST_STAGE:
        log.warning("there is no stage %d; skipping it", requested_stage)
    if only is not None:
        return [job for job in JOBS if job.stage == only]
    return [job for job in JOBS if (start or FIRST_STAGE) <= job.stage <= through]


def run_stages(
    run: Run,
    start: int | None = None,
    only: int | None = None,
    through: int = LAST_STAGE,
) -> list[Job]:
    """Run the selected jobs sequentially and return them. Stop at the first failure."""
    jobs = select_jobs(start, only, through)
    for job in jobs:
        job.run(run)
    return jobs


def refresh_stages(run: Run) -> None:
    """Propagate upserted prices and streamed texts to the model dataset, reusing the financials."""
    for job in (
        BUILD_PRICES,
        PRICE_FACTORS,
        FILING_SENTIMENT,
        SENTIMENT_FEATURES,
        MODEL_DATASET,
    ):
        job.run(run)


def get_completed_jobs(store: TableStore) -> list[Job]:
    """Return the jobs whose output tables exist. Raise `MissingTableError` if there are none."""
    completed_jobs = [job for job in JOBS if store.has(job.table)]
    if not completed_jobs:
        raise MissingTableError(f"no stage has finished under {store.root}")
    return completed_jobs


def export_stage_tables(store: TableStore, database: Database) -> None:
    """Export every completed stage table to the database, overwriting any existing copy."""
    for job in get_completed_jobs(store):
        database.replace(job.table, store.read(job.table), keys=["ticker", "sector"])
        log.info("exported %s", job.table)


def summarize_store(store: TableStore) -> DataFrame:
    """Read each completed stage table and return its row count, ticker count and date range."""
    return union_all(
        panel_summary(store.read(job.table), time=job.time_column).selectExpr(
            f"{job.stage} AS stage", f"{literal(job.name)} AS job", "*"
        )
        for job in get_completed_jobs(store)
    )
