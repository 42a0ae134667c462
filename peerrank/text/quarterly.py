"""Aggregate scored filings into text features per ticker and calendar quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.columns import SENTIMENT
from peerrank.functions.dates import quarter_start
from peerrank.functions.numeric import fraction_where
from peerrank.functions.sql import aggregate, with_columns
from peerrank.operators.cross_section import winsorize
from peerrank.operators.selection import union_all
from peerrank.runtime import materialize
from peerrank.text.sentiment import score_sentiment

FILING_KEY = ("ticker", "pos", "date")

_SENTIMENT_AGGS = {
    "n_filings": "count(sentiment_score)",
    # Scores have four decimals; sum them as scaled integers so row order cannot affect the mean.
    "sentiment_avg": "sum(bigint(rint(sentiment_score * 1e4))) / count(sentiment_score) / 1e4",
    "sentiment_bullish": fraction_where("sentiment_label = 'positive'"),
    "sentiment_bearish": fraction_where("sentiment_label = 'negative'"),
    "sentiment_vol": "coalesce(stddev_samp(sentiment_score), 0D)",
    "sentiment_count": "log1p(count(sentiment_score))",
    "text_coverage": fraction_where("score_source = 'text'"),
}


def score_filings(filings: DataFrame, traits: DataFrame) -> DataFrame:
    """Score the sentiment of `score_text`, returning one row per filing."""
    metadata_columns = (*FILING_KEY, "items", "accession")
    texts = filings.select(*metadata_columns, "score_source", "score_text")
    return score_sentiment(texts, traits, "score_text").select(
        *metadata_columns, "sentiment_label", "sentiment_score", "score_source"
    )


def select_topic_documents(filings: DataFrame) -> DataFrame:
    """Select the topic model's input: only the filings that have actual text."""
    return filings.filter("score_source = 'text'").select(*FILING_KEY, "score_text")


def aggregate_quarterly_sentiment(scored_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute sentiment statistics and `extra_aggs` per ticker and quarter start date."""
    with_quarter_df = with_columns(scored_df, date=quarter_start("date"))
    return aggregate(
        with_quarter_df, ["ticker", "date"], **_SENTIMENT_AGGS, **extra_aggs
    )


def sentiment_features(scored_df: DataFrame, filing_topics: DataFrame) -> DataFrame:
    """Build quarterly sentiment features and mean topic weights.

    The sentiment mean and standard deviation are winsorized across all rows. Filings without text
    count as zero topic weights, so scores and weights are unioned and aggregated without a join.
    """
    topics = [name for name in filing_topics.columns if name.startswith("topic_")]
    topic_aggs = {
        name: f"coalesce(sum({name}), 0D) / count(sentiment_score)" for name in topics
    }
    quarterly_df = aggregate_quarterly_sentiment(
        union_all([scored_df, filing_topics]), **topic_aggs
    )
    features = quarterly_df.select(
        "ticker", "date", *SENTIMENT, "text_coverage", *topics
    )
    return winsorize(
        materialize(features, "quarters"), ["sentiment_avg", "sentiment_vol"]
    )
