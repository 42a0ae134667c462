"""Queries over filing text: source documents, sentiment and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerrank.functions.sql import literal
from peerrank.plans import tables
from peerrank.queries.context import (
    QUERY_SETTINGS,
    create_research,
    create_scratch_store,
)
from peerrank.runtime import materialize
from peerrank.settings import Settings
from peerrank.sources.landed import LandedTables
from peerrank.text import documents, lexicon, terms
from peerrank.text.cleaning import (
    DOCUMENT_KEY,
    extract_document_texts,
    extract_readable_text,
)
from peerrank.text.full_rules import score_with_full_rules
from peerrank.text.quarterly import select_topic_documents
from peerrank.text.sentiment import score_sentiment
from peerrank.text.topics import TopicModel, fit_topics, get_topic_options


def current_text_cache(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the latest text and the write count for each cached filing."""
    cache = LandedTables(spark, data_dir)["filing_text_cache"]
    return documents.get_latest_texts(cache, n_writes="count(*)")


def filing_fetch_list(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the selected filings that are not cached yet, with their archive paths."""
    return create_research(spark, data_dir, settings).uncached_filings


def resolve_documents(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Match each uncached filing to a landed document and report the match method."""
    research = create_research(spark, data_dir, settings)
    return documents.resolve_documents(
        research.uncached_filings, research.landed["filing_documents"]
    )


def clean_documents(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Normalise every landed document to lower-case plain text."""
    return create_research(spark, data_dir, settings).clean_documents


def filing_score_text(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the text used to score each selected filing, falling back to its item-code text."""
    texts = create_research(spark, data_dir, settings).filing_texts
    return texts.select(
        "ticker", "pos", "date", "accession", "score_source", "score_text"
    )


def text_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Report how many filings are scored on their own text rather than the fallback."""
    return documents.text_coverage(
        create_research(spark, data_dir, settings).filing_texts
    )


def merged_lexicon(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the base sentiment lexicon adapted to company news."""
    return lexicon.merge_lexicon(LandedTables(spark, data_dir)["lexicon_terms"])


def document_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the sentiment score and label of every cleaned document."""
    research = create_research(spark, data_dir, settings)
    return score_sentiment(research.clean_documents, research.word_traits, "clean_text")


def document_sentiment_full_rules(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Score each full document's sentiment, applying capitalisation, punctuation and idiom rules."""
    landed = LandedTables(spark, data_dir)
    texts = extract_document_texts(
        landed["filing_documents"], text=extract_readable_text("body")
    )
    word_traits = lexicon.word_traits(landed["lexicon_terms"])
    return score_with_full_rules(texts, word_traits, "text")


def filing_terms(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Count the occurrences of each unigram and bigram per document."""
    return terms.explode_terms(_count_corpus_terms(spark, data_dir, settings))


def filing_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the topic model's vocabulary with each term's inverse document frequency."""
    term_counts = materialize(
        _count_corpus_terms(spark, data_dir, settings), "term-counts"
    )
    return _build_vocabulary(term_counts, settings)


def filing_tfidf(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term per document."""
    term_counts = materialize(
        _count_corpus_terms(spark, data_dir, settings), "term-counts"
    )
    vocabulary = _build_vocabulary(term_counts, settings)
    return terms.compute_tfidf(term_counts, vocabulary).select(
        *DOCUMENT_KEY, "term", "weight"
    )


def filing_topics(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return fifteen L2-normalised topic weights for each document."""
    return (
        create_research(spark, data_dir, settings)
        .corpus_fit.document_topics()
        .drop("known_terms")
    )


def topic_variance(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return each topic's strength and the total term variance explained by the topics."""
    return create_research(spark, data_dir, settings).corpus_fit.explained_variance()


def top_topic_terms(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the top eight terms for each of the first five topics."""
    return create_research(spark, data_dir, settings).corpus_fit.model.leading_terms()


def frozen_topics(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute topic weights for later filings with a saved model fitted on the training window."""
    research = create_research(spark, data_dir, settings)
    corpus = select_topic_documents(research.filing_texts)
    train_filter = f"date <= {literal(research.settings.train_end)}"
    options = get_topic_options(settings)
    fit = fit_topics(
        corpus.filter(train_filter), "score_text", research.stop_words, **options
    )
    model_path = create_scratch_store(spark).publish(tables.TOPIC_MODEL, fit.model.save)
    return TopicModel.load(spark, model_path).transform(
        corpus.filter(f"NOT {train_filter}"), "score_text"
    )


def _count_corpus_terms(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    research = create_research(spark, data_dir, settings)
    return terms.count_terms(
        research.document_corpus, "clean_text", research.stop_words
    )


def _build_vocabulary(term_counts: DataFrame, settings: Settings) -> DataFrame:
    limits = (
        settings.vocabulary_size,
        settings.min_term_documents,
        settings.max_term_share,
    )
    return terms.build_vocabulary(term_counts, term_counts.count(), *limits)
