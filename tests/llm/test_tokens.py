"""Test prefix token counts, token shards and the shard index against the `tokenizers` library."""

import io
import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerrank.llm.chunks import ChunkCache, read_tokenizer
from peerrank.llm.perfect_hash import PerfectHash
from peerrank.llm.prefix_bpe import ChunkPrefixes
from peerrank.llm.token_counts import (
    count_tokens,
    longest_prefix_expr,
    prefix_token_counts,
    prefix_tokens_expr,
)
from peerrank.llm.token_files import TokenCorpusReader
from peerrank.llm.token_shards import Encoder, read_token_shards, write_token_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import DOCS_SCHEMA, make_text, with_conflicting_columns

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_str(read_tokenizer(name)) for name in (WORD_BPE, BYTE_BPE)
}

# Synthetic edge cases that compose, expand, contract or split during normalization and tokenization.
TEXT_FRAGMENTS = [
    *"abelrstvA19'.,!<|>ßéİΣ中😀\x00 \n\t\x0b\x1c\x85\u00a0\u2003\u3000\u200b\u212b",
    *"\u0301\u0323\u0338\u0344\u0958\u0f73\u1100\u1161\u11a8\uac00",
    *(
        "  ",
        "'re",
        "'ll",
        "the",
        "tion",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ),
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=10)


def reference_token_ids(tokenizer_name, text):
    return (
        REFERENCE_TOKENIZERS[tokenizer_name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_prefix_token_counts(text):
    return [
        len(reference_token_ids(WORD_BPE, text[:end])) for end in range(len(text) + 1)
    ]


@pytest.fixture(scope="module")
def prefix_counts():
    get_count_deltas = ChunkCache(ChunkPrefixes(read_tokenizer(WORD_BPE)).steps)
    return lambda text: [
        0,
        *np.cumsum(get_count_deltas(pa.array([text]))[0].view(np.int16)).tolist(),
    ]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoder(request):
    return request.param, Encoder(read_tokenizer(request.param), "<u2", 2)


@settings(max_examples=1500, deadline=None, database=None)
@given(text=TEXT_STRATEGY)
def test_prefix_counts_match_encoding_each_prefix_separately(prefix_counts, text):
    assert prefix_counts(text) == reference_prefix_token_counts(text)


def test_prefix_counts_of_vocabulary_words_match_reference(prefix_counts):
    words = sorted(
        token.removesuffix("</w>")
        for token in REFERENCE_TOKENIZERS[WORD_BPE].get_vocab()
    )
    for word in map("".join, zip(words[::25], words[::-25])):
        assert prefix_counts(word) == reference_prefix_token_counts(word)


def test_token_counts_and_budget_cutoffs_for_edge_case_rows(table):
    short_text = make_text(1, 30)
    rows = [(1, None), (2, ""), (3, short_text), (3, short_text)]
    rows += [(None, "x" * 50_000), (4, make_text(2, 9000))]
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    counts_df = count_tokens(docs, WORD_BPE, budget=20)
    expected = [
        (n, len((t or "").encode()), len(reference_token_ids(WORD_BPE, t)))
        for n, t in rows
    ]
    assert sorted(
        collect_sorted_rows(counts_df, *counts_df.columns[:3]), key=str
    ) == sorted(expected, key=str)

    expected_counts = reference_prefix_token_counts(short_text)
    fit_chars = max(chars for chars, count in enumerate(expected_counts) if count <= 20)
    assert (
        collect_sorted_rows(counts_df.filter("doc_id = 3"), "fit_chars")
        == [(fit_chars,)] * 2
    )
    result_df = prefix_token_counts(
        docs.filter("doc_id IN (1, 3)"), WORD_BPE
    ).selectExpr(
        "prefix_tokens",
        prefix_tokens_expr("prefix_tokens", "40"),
        longest_prefix_expr("prefix_tokens", "20"),
    )
    assert collect_sorted_rows(result_df) == [
        ([0], 0, 0),
        *[(expected_counts, expected_counts[40], fit_chars)] * 2,
    ]


def test_count_tokens_accepts_empty_input_and_rejects_unsupported_tokenizer(table):
    assert count_tokens(table([], DOCS_SCHEMA), WORD_BPE, 5).isEmpty()
    with pytest.raises(ValueError, match="prefix counts need"):
        count_tokens(table([], DOCS_SCHEMA), BYTE_BPE, 5)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    tokenizer_name, encode = encoder
    ids, lengths = encode(pa.array(texts))
    ids_per_text = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert ids_per_text == [
        [*reference_token_ids(tokenizer_name, text), 2] for text in texts
    ]


def test_tokenization_of_common_script_characters_matches_reference(encoder):
    tokenizer_name, encode = encoder
    texts = [f"{c} a{c}s{c}!?\n{c}e; the{c}\n" for c in map(chr, range(0x600))]
    expected = [
        token
        for text in texts
        for token in (*reference_token_ids(tokenizer_name, text), 2)
    ]
    assert encode(pa.array(texts))[0].tolist() == expected


def test_encodes_correctly_when_vocabulary_merges_chunk_separator():
    tokenizer_config = json.loads(read_tokenizer(BYTE_BPE))
    tokenizer_config["model"]["vocab"]["eÿ"] = 50_257
    tokenizer_config["model"]["merges"].insert(0, ["e", "ÿ"])
    ids, _ = Encoder(json.dumps(tokenizer_config), "<u4", 2)(pa.array(["the same one"]))
    assert ids.tolist() == [*reference_token_ids(BYTE_BPE, "the same one"), 2]


def test_chunk_cache_handles_slot_collisions(monkeypatch):
    monkeypatch.setattr("peerrank.llm.chunks.CACHE_SLOTS", 16)
    cached_upper = ChunkCache(
        lambda chunks: [chunk.upper().encode() for chunk in chunks], result_bytes=9
    )
    for seed in range(30):
        text = f"{make_text(seed % 3, 20)} a a\x00 {'long' * 6}{seed}"
        assert cached_upper(pa.array([text]))[0].tobytes().decode() == text.upper()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50_000])
def test_hash_is_perfect_minimal_and_compact(n_keys):
    keys = np.random.default_rng(1).integers(2**64, size=(n_keys, 2), dtype=np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(n_keys)
    )
    assert 8 * len(serialized) < 3.5 * n_keys + 500


def test_shards_store_all_rows_in_id_order_and_support_key_lookup(
    spark, table, tmp_path
):
    rows = [(None, "nameless")] * 2 + [(-5, None), (0, ""), (1, make_text(0, 60_000))]
    rows += [(7, "hot <|endoftext|>")] * 150 + [
        (n, make_text(n, n % 9)) for n in range(10, 110)
    ]
    output_dir = tmp_path / "token files"
    docs = with_conflicting_columns(table(rows[::-1], DOCS_SCHEMA)).repartition(6)
    write_token_shards(docs, str(output_dir), BYTE_BPE, end_id=2, shards=8)

    expected_ids = [[*reference_token_ids(BYTE_BPE, text), 2] for _, text in rows]
    shards = list(
        filter(None, json.loads((output_dir / "manifest.json").read_text())["shards"])
    )
    stored_ids = np.concatenate(
        [np.fromfile(output_dir / shard["file"], "<u2") for shard in shards]
    )
    assert stored_ids.tolist() == [
        token for doc_tokens in expected_ids for token in doc_tokens
    ]
    assert sum(shard["carried"] > 0 for shard in shards) > 1

    copy_indices = [
        [prev_id for prev_id, _ in rows[:i]].count(n) for i, (n, _) in enumerate(rows)
    ]
    loaded_rows = read_token_shards(spark, str(output_dir)).sort("start").collect()
    assert [(row.doc_id, row.copy) for row in loaded_rows] == [
        (n, c) for (n, _), c in zip(rows, copy_indices)
    ]
    assert [row.start for row in loaded_rows] == [
        0,
        *accumulate(map(len, expected_ids[:-1])),
    ]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in loaded_rows
    ] == expected_ids

    keys_df = table(
        [(7, 149), (7, 150), (999, 0), (None, 1), (7, None)], "doc_id bigint, copy int"
    )
    fetched_df = read_token_shards(spark, str(output_dir), keys_df)
    assert collect_sorted_rows(fetched_df, *keys_df.columns) == [(None, 1), (7, 149)]
    reader = TokenCorpusReader(str(output_dir))
    assert (
        reader.get(109).tolist() == expected_ids[-1]
        and reader.get(None, 1).tolist() == expected_ids[0]
    )
    assert all(reader.get(missing_id) is None for missing_id in range(200, 400))
    with pytest.raises(FileExistsError):
        write_token_shards(table([], DOCS_SCHEMA), str(output_dir), BYTE_BPE, 2)
