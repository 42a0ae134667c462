"""Tests for the parallelism of the term matrix decomposition, using synthetic documents."""

from peerrank.text import topics

WORDS = ("profit", "merger", "lawsuit", "dividend", "officer", "auditor", "lease")


def test_matrix_partitions_are_capped_at_default_parallelism(spark, table, monkeypatch):
    monkeypatch.setattr(topics, "_FEWEST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    rows = [(n, f"{WORDS[n % 7]} {WORDS[n % 5]} {WORDS[n % 3]}") for n in range(60)]
    documents_df = table(rows, "id int, text string").repartition(6)
    fit = topics.fit_topics(documents_df, "text", ["the"], n_topics=2)
    assert fit.matrix.rdd.getNumPartitions() == 1 and min(fit.singular_values) > 0
