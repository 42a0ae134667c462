"""Topic modelling with latent semantic analysis (Deerwester et al., 1990)."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank.columns import N_TOPICS, topic_names
from peerrank.files import HadoopPath
from peerrank.functions.sql import aggregate, with_columns, literal, quoted
from peerrank.operators.selection import top_per_group
from peerrank.runtime import materialize
from peerrank.settings import Settings
from peerrank.text.svd import truncated_svd
from peerrank.text.terms import (
    RAW_TFIDF_EXPR,
    build_vocabulary,
    count_terms,
    get_document_keys,
    build_tfidf_matrix,
)

log = logging.getLogger(__name__)

MIN_DOCUMENTS = 50

# Each SVD task returns one row per term, an overhead that small partitions do not justify.
# For the same reason there is at most one task per core.
_FEWEST_ROWS_PER_TASK = 5000
# A projection norm below this fraction of the document norm is numerical error and treated as zero.
_ZERO_TOLERANCE = 1e-7


@dataclass(frozen=True)
class TopicModel:
    """A fitted vocabulary and its topic loadings.

    Attributes:
        terms: (term_id, term, idf, loadings), with a row count bounded by the vocabulary size.
        stop_words: Words excluded from term counting.
        n_documents: Number of training documents. If there are too few, all loadings are 0.
        n_topics: Number of topics, and therefore of loadings per term.
    """

    terms: DataFrame
    stop_words: tuple[str, ...]
    n_documents: int
    n_topics: int

    @property
    def has_topics(self) -> bool:
        """Whether there were enough documents to fit topics."""
        return self.n_documents >= min_documents_required(self.n_topics)

    def transform(self, documents: DataFrame, column: str) -> DataFrame:
        """Replace the text column with `known_terms` and the L2-normalized topic weights."""
        return self.project(count_terms(documents, column, self.stop_words))

    def project(self, term_counts: DataFrame) -> DataFrame:
        """Project term counts onto the topics, as in `transform`. Shuffles one row per document."""
        keys = get_document_keys(term_counts)
        topics = topic_names(self.n_topics)
        terms = term_counts.selectExpr("* EXCEPT (terms)", "inline_outer(terms)")
        weighted_df = with_columns(
            terms.join(F.broadcast(self.terms), "term", "left"), weight=RAW_TFIDF_EXPR
        )
        projections = aggregate(
            weighted_df,
            keys,
            known_terms="count(weight)",
            _document_length="sqrt(sum(weight * weight))",
            **{topic: f"sum(weight * loadings[{i}])" for i, topic in enumerate(topics)},
        )
        norm_expr = f"sqrt({' + '.join(f'{topic} * {topic}' for topic in topics)})"
        is_nonzero = f"_length > {literal(_ZERO_TOLERANCE)} * _document_length"
        return with_columns(projections, _length=norm_expr).selectExpr(
            *map(quoted, keys),
            "known_terms",
            *(
                f"IF({is_nonzero}, {topic} / _length, 0D) AS {topic}"
                for topic in topics
            ),
        )

    def leading_terms(self, n_topics: int = 5, terms_per_topic: int = 8) -> DataFrame:
        """Return the top terms by signed loading for each of the first `n_topics` topics."""
        loadings = self.terms.filter(literal(self.has_topics)).selectExpr(
            "term", f"posexplode(slice(loadings, 1, {n_topics})) AS (topic, loading)"
        )
        top_terms = top_per_group(
            loadings, ["topic"], "loading DESC, term", terms_per_topic, "term_rank"
        )
        return top_terms.select("topic", "term_rank", "term", "loading")

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.terms.write.parquet(f"{path}/terms")
        metadata = {
            name: getattr(self, name)
            for name in ("stop_words", "n_documents", "n_topics")
        }
        HadoopPath(self.terms.sparkSession, f"{path}/about.json").create_text(
            json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Read a model written by `save`."""
        metadata = json.loads(HadoopPath(spark, f"{path}/about.json").read_text())
        terms = spark.read.parquet(f"{path}/terms")
        return cls(
            terms,
            tuple(metadata["stop_words"]),
            metadata["n_documents"],
            metadata["n_topics"],
        )


@dataclass(frozen=True)
class TopicFit:
    """A fitted topic model and its training data.

    Attributes:
        counted: The training documents with their term counts.
        matrix: Their non-empty TF-IDF rows, as the arrays `term_ids` and `weights`.
        singular_values: The norm of the matrix's projection onto each topic.
    """

    model: TopicModel
    counted: DataFrame
    matrix: DataFrame
    singular_values: tuple[float, ...]

    def document_topics(self) -> DataFrame:
        """Return the topic weights of the training documents."""
        return self.model.project(self.counted)

    def explained_variance(self) -> DataFrame:
        """Return each topic's singular value and cumulative explained variance ratio.

        Topic and total variances are derived from each term's mean and mean square, so absent
        terms count as zeros without being materialized as rows.
        """
        n = max(1, self.model.n_documents)
        entries = self.matrix.selectExpr(
            "inline(arrays_zip(term_ids, weights)) AS (term_id, weight)"
        )
        moments = aggregate(
            entries,
            ["term_id"],
            mean=f"sum(weight) / {n}",
            square=f"sum(weight * weight) / {n}",
        )
        topic_means = ", ".join(
            f"sum(mean * loadings[{i}])" for i in range(self.model.n_topics)
        )
        totals = aggregate(
            moments.join(F.broadcast(self.model.terms), "term_id"),
            total="sum(square - mean * mean)",
            means=f"array({topic_means})",
        )
        singular_values = literal(self.singular_values)
        variances_expr = f"zip_with({singular_values}, means, (s, m) -> greatest(s * s / {n} - m * m, 0D))"
        cumulative_expr = "aggregate(slice(variances, 1, topic + 1), 0D, (so_far, next) -> so_far + next)"
        return (
            with_columns(
                totals.filter(literal(self.model.has_topics)), variances=variances_expr
            )
            .selectExpr(
                "*", f"posexplode({singular_values}) AS (topic, singular_value)"
            )
            .selectExpr(
                "topic",
                "singular_value",
                f"IF(total > 0, least({cumulative_expr} / total, 1D), NULL) AS explained_so_far",
            )
        )


def min_documents_required(n_topics: int = N_TOPICS) -> int:
    """Return the minimum number of documents needed to fit `n_topics` topics."""
    return max(MIN_DOCUMENTS, 3 * n_topics)


def fit_topics(
    documents: DataFrame,
    column: str,
    stop_words: Sequence[str],
    seed: int = Settings.seed,
    n_topics: int = N_TOPICS,
    **vocabulary_limits: float,
) -> TopicFit:
    """Fit the vocabulary, IDF and topics. The other columns of `documents` must form a unique key.

    `vocabulary_limits` are forwarded to `build_vocabulary`.
    """
    spark = documents.sparkSession
    term_counts = materialize(
        count_terms(documents, column, stop_words), "term-counts", "zstd"
    )
    n_documents = term_counts.count()
    vocabulary_df = build_vocabulary(term_counts, n_documents, **vocabulary_limits)
    vocabulary = vocabulary_df.toArrow().select(["term", "idf"])
    n_terms = vocabulary.num_rows
    term_ids = pa.array(np.arange(n_terms, dtype=np.int32))
    vocabulary = vocabulary.sort_by("term").add_column(0, "term_id", term_ids)
    matrix = build_tfidf_matrix(term_counts, spark.createDataFrame(vocabulary))

    if n_documents >= min_documents_required(n_topics):
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = min(2 + n_documents // _FEWEST_ROWS_PER_TASK, n_cores)
        matrix = materialize(matrix, "tfidf", "zstd").coalesce(n_partitions)
        singular_values, loadings = truncated_svd(matrix, n_terms, n_topics, seed)
    else:
        log.warning(
            "%d documents are too few for topics: all weights are 0", n_documents
        )
        singular_values = np.zeros(n_topics)
        loadings = np.zeros((n_terms, n_topics))

    terms = vocabulary.append_column(
        "loadings", pa.array(list(loadings), pa.list_(pa.float64()))
    )
    model = TopicModel(
        spark.createDataFrame(terms), tuple(stop_words), n_documents, n_topics
    )
    return TopicFit(model, term_counts, matrix, tuple(singular_values.tolist()))


def get_topic_options(settings: Settings) -> dict[str, float]:
    """Map run settings to keyword arguments for `fit_topics`."""
    return {
        "seed": settings.seed,
        "n_topics": settings.n_topics,
        "size": settings.vocabulary_size,
        "min_documents": settings.min_term_documents,
        "max_share": settings.max_term_share,
    }
