"""Term counting, vocabulary selection and TF-IDF weighting."""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame

from peerrank.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    is_in,
    over,
    quoted,
)
from peerrank.settings import Settings

# Sublinear TF-IDF weight, before per-document L2 normalization.
RAW_TFIDF_EXPR = "(1 + ln(tf)) * idf"


def count_terms(
    documents: DataFrame, column: str, stop_words: Iterable[str]
) -> DataFrame:
    """Replace the text column with `terms`, an array of (term, tf) for its unigrams and bigrams.

    Stop words are removed first, so a bigram may span them. Terms are counted within each row by
    run-length encoding a sorted array, which avoids shuffling every word.
    """
    word_filter = f"word -> length(word) > 1 AND NOT {is_in('word', stop_words)}"
    tokenized_df = with_columns_once(
        documents, _words=f"filter(split({quoted(column)}, ' '), {word_filter})"
    )
    bigrams_expr = "transform(slice(_words, 2, size(_words)), (word, i) -> concat(_words[i], ' ', word))"
    sorted_terms_df = with_columns_once(
        tokenized_df, _sorted=f"sort_array(concat(_words, {bigrams_expr}))"
    )
    run_ends_expr = (
        "transform(_sorted, (term, i) -> IF(term = get(_sorted, i + 1), NULL, i))"
    )
    runs_df = with_columns_once(
        sorted_terms_df, _ends=f"array_compact({run_ends_expr})"
    )
    term_counts = with_columns_once(
        runs_df,
        terms="""transform(_ends, (last, i) -> struct(
            _sorted[last] AS term, bigint(last - coalesce(get(_ends, i - 1), -1)) AS tf))""",
    )
    return term_counts.drop(column, "_words", "_sorted", "_ends")


def get_document_keys(term_counts: DataFrame) -> list[str]:
    """Return the document key columns of a `count_terms` result."""
    return [column for column in term_counts.columns if column != "terms"]


def explode_terms(term_counts: DataFrame) -> DataFrame:
    """Explode `terms` into one row per document and distinct term, with its frequency `tf`."""
    return term_counts.selectExpr("* EXCEPT (terms)", "inline(terms)")


def build_vocabulary(
    term_counts: DataFrame,
    n_documents: int,
    size: int = Settings.vocabulary_size,
    min_documents: int = Settings.min_term_documents,
    max_share: float = Settings.max_term_share,
) -> DataFrame:
    """Return the `size` most frequent terms within the document frequency bounds, with IDF."""
    max_documents = math.floor(Fraction(str(max_share)) * n_documents)
    term_stats = aggregate(
        explode_terms(term_counts), ["term"], df="count(*)", total_count="sum(tf)"
    )
    top_terms = (
        term_stats.filter(f"df BETWEEN {min_documents} AND {max_documents}")
        .orderBy("total_count", "term", ascending=[False, True])
        .limit(size)
    )
    return with_columns(top_terms, idf=f"ln({1 + n_documents} / (1 + df)) + 1")


def compute_tfidf(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one TF-IDF weight per document and vocabulary term, L2-normalized per document."""
    norm_expr = f"sqrt(sum(weight * weight) {over(get_document_keys(term_counts))})"
    return with_columns(
        _compute_raw_weights(term_counts, vocabulary), weight=f"weight / {norm_expr}"
    )


def build_tfidf_matrix(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF as one sparse row (`term_ids`, `weights`) per document.

    Each row is assembled in the task that reads the document, so single terms are never shuffled.
    """
    sparse_rows = aggregate(
        _compute_raw_weights(term_counts, vocabulary),
        get_document_keys(term_counts),
        cells="collect_list(struct(term_id, weight))",
        length="sqrt(sum(weight * weight))",
    )
    return sparse_rows.selectExpr(
        "cells.term_id AS term_ids",
        "transform(cells.weight, weight -> weight / length) AS weights",
    )


def _compute_raw_weights(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute raw TF-IDF. The vocabulary size bounds the broadcast and the rows per document."""
    matched_df = explode_terms(term_counts).join(vocabulary.hint("broadcast"), "term")
    return with_columns(matched_df, weight=RAW_TFIDF_EXPR)
