"""Tests for physical plans: scans, shuffles and Python evaluation."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from peerrank.plans import stages
from peerrank.queries.catalog import all_queries
from peerrank.sources import quotes
from peerrank.sources.landed import LandedTables
from peerrank.text import documents
from tests.helpers import assert_same_rows, data_dir

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture(scope="module")
def landed(spark):
    return LandedTables(spark, data_dir("sf0.001"))


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Plan queries as if the inputs were too large to broadcast or to benefit from repartitioning."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr("peerrank.runtime._SMALLEST_SPLIT_BYTES", 1)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitionings(plan):
    """Return the partitioning of each shuffle, in reverse execution order."""
    return re.findall(r"- Exchange (\w+(?:\(.*?\))?)", re.sub(r"#\d+L?", "", plan))


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("flatten_company_facts", 0),
        ("quarterly_facts", 0),
        ("filing_index", 0),
        ("unpivot_quote_sheets", 0),
        ("cik_lookup", 1),
        ("approx_quote_summary", 1),
        ("clean_documents", 1),
        ("filing_terms", 1),
        ("document_sentiment", 1),
        ("document_sentiment_full_rules", 1),
        ("price_momentum", 2),
        ("rolling_volatility", 2),
        ("month_end_returns", 2),
    ],
)
def test_queries_avoid_forbidden_operators_and_extra_shuffles(
    landed, as_if_large, name, most_shuffles
):
    plan = get_physical_plan(all_queries()[name](landed.spark, landed.folder))
    assert not [
        operator
        for operator in (*FORBIDDEN_OPERATORS, "SinglePartition")
        if operator in plan
    ]
    assert len(get_shuffle_partitionings(plan)) <= most_shuffles


def test_quotes_are_deduplicated_before_partitioning_by_ticker(landed, as_if_large):
    plan = get_physical_plan(
        all_queries()["price_momentum"](landed.spark, landed.folder)
    )
    assert get_shuffle_partitionings(plan) == [
        "hashpartitioning(ticker, 8)",
        "hashpartitioning(ticker, date, 8)",
    ]
    assert "partial_max_by" in plan and "volume" not in plan


def test_price_date_filter_is_pushed_down_to_scan(landed, table, as_if_large):
    tickers_df = table([("A",)], "ticker string")
    plan = get_physical_plan(
        quotes.build_prices(landed["daily_quotes"], tickers_df, date(2020, 1, 1))
    )
    assert (
        "GreaterThanOrEqual(trade_date,2010-01-01), LessThan(trade_date,2020-01-01)"
        in plan
    )


def test_filter_on_cleaned_text_evaluates_cleaning_once(landed, as_if_large):
    plan = get_physical_plan(all_queries()["filing_terms"](landed.spark, landed.folder))
    assert plan.count("safe harbor") == 1


def test_document_bodies_are_never_broadcast(landed, either_plan, monkeypatch):
    documents_df = landed["filing_documents"]
    uncached_df = documents_df.selectExpr(
        "accession", "'x' AS primary_document"
    ).distinct()
    broadcast_join_df = documents.find_document_candidates(uncached_df, documents_df)
    monkeypatch.setattr(documents, "MAX_BROADCAST_FILINGS", 0)
    sort_merge_df = documents.find_document_candidates(uncached_df, documents_df)
    assert "BuildRight" in get_physical_plan(
        broadcast_join_df
    ) and "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert "BuildLeft" not in get_physical_plan(broadcast_join_df) + get_physical_plan(
        sort_merge_df
    )
    assert_same_rows(broadcast_join_df, sort_merge_df)


@pytest.mark.parametrize(("filter_words", "most_rows"), [(1 << 22, 1100), (1, 10_000)])
def test_exhibits_and_cached_filings_are_filtered_before_shuffle(
    spark, as_if_large, monkeypatch, filter_words, most_rows
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_FILINGS", 0)
    monkeypatch.setattr("peerrank.operators.joins.MAX_FILTER_WORDS", filter_words)
    documents_df = spark.range(10_000).selectExpr(
        "string(id div 10) AS accession",
        "int(id % 10) AS pos",
        "concat('file', id % 10) AS doc_name",
        "CASE id % 10 WHEN 0 THEN '8-K' WHEN 3 THEN NULL ELSE 'EX-99.1' END AS doc_type",
        "string(NULL) AS doc_sequence",
        "string(id) AS body",
    )
    uncached_df = spark.range(500).selectExpr(
        "string(id) AS accession", "'file3' AS primary_document"
    )
    candidates_df = documents.find_document_candidates(uncached_df, documents_df)
    assert dict(candidates_df.groupBy("pos").count().collect()) == {0: 500, 3: 500}
    assert re.search(
        "SortMergeJoin.*Exchange.*BroadcastHashJoin",
        get_physical_plan(candidates_df),
        re.DOTALL,
    )
    assert (
        documents.prefilter_candidates(uncached_df, 500, documents_df).count()
        <= most_rows
    )


def test_raw_markup_and_daily_rows_are_not_shuffled_unnecessarily(landed, as_if_large):
    cleaning_plan = get_physical_plan(
        all_queries()["clean_documents"](landed.spark, landed.folder)
    )
    assert "first(clean_text" in cleaning_plan and "first(body" not in cleaning_plan
    asof_plan = get_physical_plan(
        all_queries()["asof_fundamentals"](landed.spark, landed.folder)
    )
    assert "recency" in asof_plan and "volume" not in asof_plan


def test_build_financials_scans_company_facts_once(landed, store, monkeypatch):
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        scanned_files.extend(writer._df.inputFiles())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert stages.build_financials(stages.Run(landed, store))["n_rows"] > 0
    assert {
        scanned_files.count(file) for file in landed["company_facts"].inputFiles()
    } == {1}
