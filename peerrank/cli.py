"""The command line: one subcommand for each job that a team would schedule."""

from __future__ import annotations

import logging
import re
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerrank.factors.prices import windows_from_settings
from peerrank.plans import runner, stages, tables, upkeep
from peerrank.plans.checks import InputCheckError
from peerrank.plans.dashboard import publish_dashboard
from peerrank.plans.reports import summarize_table
from peerrank.plans.research import Research
from peerrank.plans.runner import (
    JOBS,
    LAST_STAGE,
    export_stage_tables,
    run_stages,
    summarize_store,
)
from peerrank.queries.catalog import all_queries
from peerrank.runtime import get_session, small_splits
from peerrank.settings import Settings
from peerrank.sources.database import Database
from peerrank.sources.landed import LandedTables
from peerrank.sources.store import MissingTableError, TableStore
from peerrank.streaming import calls, filings, prices
from peerrank.streaming.base import read_landing_stream

log = logging.getLogger(__name__)

SHOWN_ROWS = 100
# The landed table that each streaming job follows.
STREAM_INPUT_TABLES = {
    "prices": "daily_quotes",
    "month-ends": "daily_quotes",
    "momentum": "daily_quotes",
    "texts": "filing_documents",
    "sentiment": "company_submissions",
    "hit-rates": "scored_calls",
}
# How the option for a setting of each type is read.
_OPTION_KWARGS_BY_TYPE = {
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "bool": {"action": "store_true"},
    "int | None": {
        "type": lambda n: None if n.lower() == "none" else int(n),
        "metavar": "N|none",
    },
    "tuple[int, int, int]": {
        "type": lambda n: tuple(map(int, n.split(","))),
        "metavar": "N,N,N",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A failed input check or a missing table ends it with a message."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peerrank").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (InputCheckError, MissingTableError) as problem:
        raise SystemExit(f"peerrank: {problem}") from None


def build_parser() -> ArgumentParser:
    """The subcommands and their options."""
    parser = ArgumentParser(
        prog="peerrank", description="Rank stocks against their sector peers."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "--inputs": "folder of the landed Parquet tables",
        "--store": "folder for tables, models and reports",
    }

    def add(command: Callable[[Namespace], None], *needed: str) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for option in needed:
            added.add_argument(
                option, required=True, metavar="FOLDER", help=folders[option]
            )
        if "--inputs" in needed:
            _add_settings_options(added)
        return added

    run = add(_run, "--inputs", "--store")
    run.epilog = "stages: " + ", ".join(f"{job.stage} {job.name}" for job in JOBS)
    which = run.add_mutually_exclusive_group()
    which.add_argument(
        "--from", dest="start", type=int, metavar="N", help="start at stage N"
    )
    which.add_argument("--only", type=int, metavar="N", help="run stage N alone")
    run.add_argument(
        "--through", type=int, default=LAST_STAGE, metavar="N", help="stop after N"
    )

    add(_refresh, "--inputs", "--store")
    add(_forecast, "--inputs", "--store")
    add(_dashboard, "--store")
    add(_export, "--store").add_argument(
        "--url", required=True, help="the JDBC address"
    )
    add(_merge_quotes, "--inputs", "--store")
    add(_backfill, "--inputs", "--store")

    stream = add(_stream, "--inputs", "--store")
    stream.add_argument("job", choices=STREAM_INPUT_TABLES)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )

    query = add(_query, "--inputs")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see `list-queries`"
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="new folder for the result as Parquet"
    )
    add(_list_queries)
    return parser


def settings_from_args(arguments: Namespace) -> Settings:
    """The settings that the options name; all others keep their defaults."""
    names = [setting.name for setting in fields(Settings) if setting.name in arguments]
    settings = Settings(**{name: getattr(arguments, name) for name in names})
    return settings.with_publication_lags() if arguments.lags else settings


def _add_settings_options(command: ArgumentParser) -> None:
    """One option for each setting, explained as in the documentation of `Settings`."""
    _, *entries = re.split(r"\n +(\w+): ", Settings.__doc__)
    explained = dict(zip(entries[::2], entries[1::2]))
    options = command.add_argument_group("settings")
    for setting in fields(Settings):
        option = "--" + setting.name.replace("_", "-")
        form = _OPTION_KWARGS_BY_TYPE[setting.type]
        options.add_argument(
            option, default=SUPPRESS, help=explained[setting.name], **form
        )
    options.add_argument(
        "--lags", action="store_true", help="use inputs only once published"
    )


def _run(arguments: Namespace) -> None:
    """Run the stages, from landed inputs to rankings and their backtest."""
    run = _create_run(arguments)
    if run_stages(run, arguments.start, arguments.only, arguments.through):
        _show(summarize_store(run.store))


def _forecast(arguments: Namespace) -> None:
    """Score the newest month with the stored model and show each sector's picks."""
    run = _create_run(arguments)
    stages.forecast(run)
    _show_picks(run.store)


def _refresh(arguments: Namespace) -> None:
    """Carry merged prices and streamed texts into the dataset, refit, and show the new picks."""
    run = _create_run(arguments)
    runner.refresh_stages(run)
    stages.refit_forecast(run)
    _show_picks(run.store)


def _dashboard(arguments: Namespace) -> None:
    """Publish the dashboard's tables from the results of stages 7 and 8."""
    _show(
        publish_dashboard(TableStore(get_session(), arguments.store)).drop(
            "column_names"
        )
    )


def _export(arguments: Namespace) -> None:
    """Copy the finished stage tables into a relational database."""
    spark = get_session()
    export_stage_tables(
        TableStore(spark, arguments.store), Database(spark, arguments.url)
    )


def _merge_quotes(arguments: Namespace) -> None:
    """Merge a batch of daily quotes into the live prices and refresh their factors."""
    run = _create_run(arguments)
    quotes = run.landed["daily_quotes"]
    factors = upkeep.refresh_price_factors(
        run.store, quotes, windows_from_settings(run.settings)
    )
    log.info("live price factors: %s", summarize_table(factors))


def _backfill(arguments: Namespace) -> None:
    """Fill gaps in the live prices from wide quote sheets, and refresh their factors."""
    run = _create_run(arguments)
    filled = upkeep.backfill_from_sheets(run.store, run.landed["quote_sheets"])
    asked = run.landed["quote_sheets"].selectExpr(
        "explode(array_compact(tickers)) AS ticker"
    )
    upkeep.recompute_factors(
        run.store, asked.distinct(), windows_from_settings(run.settings)
    )
    log.info("live prices: %s", summarize_table(filled))


def _stream(arguments: Namespace) -> None:
    """Keep a live table current from the files that land in one input table's folder."""
    run = _create_run(arguments)
    table = STREAM_INPUT_TABLES[arguments.job]
    arrivals = read_landing_stream(run.store.spark, table, run.landed.path(table))
    with small_splits(run.store.spark) if table == "daily_quotes" else nullcontext():
        _start_stream(arguments.job, arrivals, run, arguments.every).awaitTermination()


def _query(arguments: Namespace) -> None:
    """Run one ready-made query and show its first rows, or write all of them."""
    query = all_queries()[arguments.name]
    result = query(
        get_session(), arguments.inputs, settings=settings_from_args(arguments)
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result)


def _list_queries(_arguments: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:31}{query.__doc__.splitlines()[0]}")


def _start_stream(
    job: str, arrivals: DataFrame, run: stages.Run, every: str
) -> StreamingQuery:
    static = Research(run.landed, run.settings)
    if job == "texts":
        uncached = static.uncached_filings
        max_chars = run.settings.max_text_chars
        return filings.start_text_upsert_stream(
            arrivals, uncached, run.store, max_chars, every
        )
    if job == "sentiment":
        scorer = filings.QuarterlySentimentStream.over(
            run.landed, static.reporting_companies, run.store, run.settings
        )
        return scorer.start(arrivals, every)
    if job == "momentum":
        return prices.keep_momentum(
            arrivals, run.store, every, windows_from_settings(run.settings)
        )
    keepers = {
        "prices": prices.keep_prices,
        "month-ends": prices.keep_month_ends,
        "hit-rates": calls.keep_hit_rates,
    }
    return keepers[job](arrivals, run.store, every)


def _create_run(arguments: Namespace) -> stages.Run:
    spark = get_session()
    landed = LandedTables(spark, arguments.inputs)
    store = TableStore(spark, arguments.store)
    return stages.Run(landed, store, settings_from_args(arguments))


def _show_picks(store: TableStore) -> None:
    _show(store.read(tables.FORECAST_PICKS).orderBy("sector", "sector_rank"))
    log.info("all picks are in table %s", tables.FORECAST_PICKS)


def _show(rows: DataFrame) -> None:
    rows.show(SHOWN_ROWS, truncate=60)
