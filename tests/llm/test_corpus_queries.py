"""Tests for the predefined corpus queries and the pipeline, run on the sample tables."""

import zlib
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from peerrank.llm import queries
from peerrank.llm.tables import read_table
from peerrank.runtime import materialize
from tests.helpers import assert_same_rows, data_dir, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_decontamination import expected_containment_pairs
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    reference_simhash,
    find_component_roots,
)
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, reference_token_ids

SMALL = data_dir("sf0.001")
LARGER = data_dir("sf0.01")


@cache
def column(folder, table_name, key_column, value_column):
    rows = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key_column)
    return dict(zip(rows[key_column].to_pylist(), rows[value_column].to_pylist()))


def load_texts(folder):
    return column(folder, "documents", "doc_id", "text")


def expected_token_digests(rows):
    offset = 0
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(BYTE_BPE, text), 2], "<u4")
        yield doc_id, offset, len(token_ids), zlib.crc32(token_ids)
        offset += len(token_ids)


def test_simhash_groups(spark):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in load_texts(SMALL).items()
    }
    roots = find_component_roots(fingerprints, find_near_duplicate_pairs(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, SMALL)) == expected


def test_source_mix(spark):
    mix_pdf = queries.source_mix(spark, LARGER).toPandas().sort_values("doc_id")
    assert list(mix_pdf["size"]) == [
        len(text.encode().split()) for text in load_texts(LARGER).values()
    ]
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source")
    assert by_source["target"].first().sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    for _, rows in by_source:
        assert abs(rows["taken"].sum() - rows["target"].max()) < 2 * np.linalg.norm(
            rows["size"]
        )


def test_url_verdicts(spark):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{LARGER}/pages.parquet'")
        expected = pa.table(connection.sql(queries.URL_VERDICTS_SQL))
    assert_same_rows(queries.url_verdicts(spark, LARGER), expected)


def test_similar_embeddings(spark):
    vectors = np.array(
        list(column(LARGER, "embeddings", "vec_id", "embedding").values())
    )
    actual = collect_sorted_rows(queries.similar_embeddings(spark, LARGER))
    assert compute_recall(actual, vectors, range(0, len(vectors), 50)) >= 0.9


def test_token_counts(spark):
    counts = {
        n: len(reference_token_ids(WORD_BPE, text))
        for n, text in load_texts(SMALL).items()
    }
    actual = collect_sorted_rows(
        queries.token_counts(spark, SMALL), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == [(doc_id, count, count > 2048) for doc_id, count in counts.items()]


def test_benchmark_contamination(spark):
    items = column(LARGER, "benchmark", "item_id", "text")
    expected = expected_containment_pairs(load_texts(LARGER).items(), items.items())
    assert expected
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, LARGER).drop("containment")
        )
        == expected
    )


def test_toxicity_scores_are_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    labels = column(LARGER, "labels", "doc_id", "toxic")
    held_out_ids = {
        n for n in load_texts(LARGER) if zlib.crc32(str(n).encode()) % 5 == 0
    }
    scores = collect_sorted_rows(
        queries.toxicity_scores(spark, LARGER), "doc_id", "held_out", "score"
    )
    assert {doc_id for doc_id, is_held_out, _ in scores if is_held_out} == held_out_ids
    is_correct = [
        labels[n] == (score >= 0.5)
        for n, _, score in scores
        if n in held_out_ids & labels.keys()
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in labels.items()
    ]
    relabelled = pa.table({"doc_id": list(labels), "toxic": flipped_labels})
    pq.write_table(relabelled, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{LARGER}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_sorted_rows(rescored_df, "doc_id", "held_out", "score") == scores


def test_shared_passages_flag_every_document_sharing_a_50_gram_with_an_earlier_one(
    spark,
):
    texts = load_texts(LARGER)
    first_doc_by_hash = {}
    overlapping_ids = set()
    for doc_id, text in texts.items():
        words = text.split()
        for ngram in zip(*(words[shift:] for shift in range(50))):
            if first_doc_by_hash.setdefault(hash(ngram), doc_id) != doc_id:
                overlapping_ids.add(doc_id)
    passages = queries.shared_passages(spark, LARGER).collect()
    assert overlapping_ids and overlapping_ids <= {row.doc_id for row in passages}
    for row in passages:
        words = Counter(texts[row.doc_id][row.start : row.end].split())
        source_words = Counter(
            texts[row.source_doc_id][row.source_start : row.source_end].split()
        )
        assert words.total() == row.n_words >= 50
        assert (words & source_words).total() >= 0.8 * row.n_words


def test_token_digests(spark):
    actual = collect_sorted_rows(
        queries.token_digests(spark, SMALL), "doc_id", "start", "n_tokens", "ids_crc32"
    )
    assert actual == list(expected_token_digests(load_texts(SMALL).items()))


def test_each_stage_processes_previous_stage_output(spark, table, configure, tmp_path):
    configure(corpus_pipeline.TOKEN_FOLDER_SETTING, str(tmp_path))
    sample_df = read_table(spark, LARGER, "documents").where("doc_id < 300")
    edge_cases_df = table(
        [(None,) * 5, (-1, "", None, None, 0), (-1, "", None, None, 0)],
        sample_df.schema,
    )
    docs = with_conflicting_columns(sample_df.union(edge_cases_df))
    snapshots = [collect_sorted_rows(docs, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, LARGER))
        assert output_df.columns == docs.columns
        docs = output_df
        snapshots.append(collect_sorted_rows(docs, "doc_id", "text"))
    raw, non_toxic, deduplicated, decontaminated, mixed = snapshots

    labels = column(LARGER, "labels", "doc_id", "toxic")
    predicted_toxic = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, LARGER), "doc_id", "predicted"
        )
    )
    assert non_toxic == [row for row in raw if not predicted_toxic.get(row[0])]
    assert {labels.get(n) for n, _ in set(raw) - set(non_toxic)} == {None, 1}
    fingerprints = {
        n: reference_simhash(text) for n, text in non_toxic if n is not None
    }
    roots = sorted(
        set(
            find_component_roots(
                fingerprints, find_near_duplicate_pairs(fingerprints)
            ).values()
        )
    )
    assert [n for n, _ in deduplicated] == [None, *roots]
    items = column(LARGER, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id
        for doc_id, *_ in expected_containment_pairs(deduplicated[1:], items.items())
    }
    assert contaminated_ids and decontaminated == [
        row for row in deduplicated if row[0] not in contaminated_ids
    ]
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2

    digests = corpus_pipeline.write_tokens(spark, docs, LARGER)
    assert collect_sorted_rows(digests, *digests.columns[:4]) == list(
        expected_token_digests(mixed)
    )
    assert len(list(tmp_path.glob("tokens-*/manifest.json"))) == 1


def test_pipeline_handles_empty_tables(spark, configure, tmp_path):
    configure(corpus_pipeline.TOKEN_FOLDER_SETTING, str(tmp_path))
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{SMALL}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
