"""Tag toxic spans with a conditional random field (CRF) and use them to score documents."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns
from peerrank.llm import crf
from peerrank.llm.batches import (
    SAFE_TEXT,
    build_struct_lists,
    lengths_to_offsets,
    text_column,
)
from peerrank.llm.words import TokenizedTexts
from peerrank.runtime import collect_bounded, materialize

log = logging.getLogger(__name__)

# Word features as slice bounds: the whole word, its prefixes and a suffix. Prefixes generalize
# what is learned about a stem to its other forms.
WORD_SLICES = ((0, None), (0, 3), (0, 4), (0, 5), (0, 6), (0, 7), (-4, None))
# A cue feature must be at least this many times as frequent in toxic text as in clean text.
MIN_CUE_LIFT = 12
# Maximum expected number of false-positive cues among features with the same support.
MAX_EXPECTED_FALSE_CUES = 0.01
# Maximum number of distinct words per text that count towards a feature's support.
MAX_VOTES = 3
# Marginals below this are noise from ordinary words and must not accumulate in long texts.
BACKGROUND_RATE = 0.02

_NEGLIGIBLE_THRESHOLD = 1e-3
_SKETCH_SIZE = 8
_TYPICAL_WORD_COUNT = 100
_ASSESSMENT_SCHEMA = (
    "struct<score: double, spans: array<struct<start: int, end: int, score: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights, stored as one (`feature`, `weight`) table per word slice, and a logistic
    `calibration` that maps a text's evidence and length to its score."""

    tables: list[pa.Table]
    bias: float
    coupling: float
    calibration: tuple[float, float, float] = (1.0, 0.0, 0.0)

    @classmethod
    def from_tokens(
        cls, words: TokenizedTexts, tags: np.ndarray, penalty: float = 0.5
    ) -> ToxicityModel:
        """Fit the CRF on per-word toxicity `tags`. With no toxic tags, the model flags nothing."""
        if not tags.any():
            log.warning("no toxic tokens to learn from, so every text will pass")
            return cls([], -np.inf, 0.0)
        feature_names, feature_ids = _extract_features(words)
        weights, bias, coupling = crf.fit(
            feature_ids, words.codes, tags, _has_next_word(words), penalty
        )
        weights_by_slice = np.split(
            weights, lengths_to_offsets(list(map(len, feature_names)))[1:-1]
        )
        tables = [
            pa.table({"feature": feature, "weight": weight}).filter(
                abs(weight) > _NEGLIGIBLE_THRESHOLD
            )
            for feature, weight in zip(feature_names, weights_by_slice)
        ]
        return cls(tables, bias, coupling)

    def calibrated(self, words: TokenizedTexts, is_toxic: np.ndarray) -> ToxicityModel:
        """Return a copy of the model with its calibration fitted to the document labels."""
        has_evidence, features = _calibration_features(words, self.marginals(words))
        weights = crf.fit_logistic(
            features, is_toxic[has_evidence], np.array(self.calibration)
        )
        return replace(self, calibration=tuple(weights.tolist()))

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being in a toxic span."""
        scores = np.full(len(words.vocabulary), self.bias)
        for bounds, table in zip(WORD_SLICES, self.tables):
            indices = pc.index_in(
                pc.utf8_slice_codeunits(words.vocabulary, *bounds), table["feature"]
            )
            scores += table["weight"].take(indices).fill_null(0).to_numpy()
        return crf.Posterior.of(
            scores[words.codes], self.coupling, _has_next_word(words)
        ).marginals()

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity `score` and toxic `spans`."""
        words = TokenizedTexts.normalized(texts)
        marginals = self.marginals(words)
        text_indices = words.owners()
        has_evidence, features = _calibration_features(words, marginals)
        scores = np.zeros(len(texts))
        scores[has_evidence] = crf.sigmoid((features * self.calibration).sum(axis=1))

        in_span = marginals >= 0.5
        span_continues = in_span & np.roll(in_span, -1) & _has_next_word(words)
        first_words = np.flatnonzero(in_span & ~np.roll(span_continues, 1))
        last_words = np.flatnonzero(in_span & ~span_continues)
        spans = build_struct_lists(
            np.searchsorted(first_words, words.bounds),
            start=words.char_offsets(
                text_indices[first_words], words.starts[first_words]
            ),
            end=words.char_offsets(text_indices[last_words], words.ends[last_words]),
            score=np.maximum.reduceat(marginals, first_words),
        )
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chars: int = 6_000_000,
) -> ToxicityModel:
    """Fit a model on a sample of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The sample contains whole documents, capped at `max_documents` and `max_chars` in total, with a
    quarter of each budget reserved for toxic ones. Sampling is deterministic by id. Labels are
    document-level, so token labels are inferred: a word in a toxic document is labelled toxic if
    it has a cue, meaning a feature that almost never occurs in clean text.

    Null labels and ids are ignored, conflicting labels resolve to toxic, and duplicates count once.
    """
    sample = _drop_near_duplicates(
        _sample_training_data(docs, labels, max_documents, max_chars)
    )
    words = TokenizedTexts.normalized(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    model = ToxicityModel.from_tokens(words, label_tokens(words, is_toxic))
    return model.calibrated(words, is_toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and toxic `spans`.

    A span is a run of words with marginals of at least 0.5. Its `start` and `end` are zero-based
    code point offsets, and its `score` is its highest marginal. The document score aggregates the
    marginals of distinct words, so one high-confidence word weighs as much as several uncertain ones.

    Scores depend only on the text. Null texts and texts with no words score 0, duplicate rows are
    each scored, and empty input returns no rows.
    """
    return docs.select("doc_id", _assessment_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only the rows with a toxicity score below `threshold`."""
    return docs.filter(_assessment_column(model)["score"] < threshold)


def label_tokens(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Infer per-word toxicity labels from the document-level `is_toxic` labels."""
    text_indices = words.owners()
    vocab_size = len(words.vocabulary)
    if len(np.unique(is_toxic[text_indices])) < 2:
        return np.zeros(len(text_indices), bool)
    word_texts, word_ids = np.divmod(
        _sorted_unique(text_indices * vocab_size + words.codes), vocab_size
    )
    has_cue = np.zeros(vocab_size, bool)
    for feature_ids in _extract_features(words)[1]:
        n_features = feature_ids.max() + 1
        pairs, n_words = np.unique(
            word_texts * n_features + feature_ids[word_ids], return_counts=True
        )
        (pair_texts, pair_features), votes = np.divmod(pairs, n_features), np.minimum(
            n_words, MAX_VOTES
        )
        n_toxic, n_clean = (
            np.bincount(pair_features, votes * mask[pair_texts])
            for mask in (is_toxic, ~is_toxic)
        )
        has_cue |= _is_cue(n_toxic, n_clean)[feature_ids]
    return has_cue[words.codes] & is_toxic[text_indices]


def _is_cue(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Return a mask of the features with high, statistically significant lift in toxic texts."""
    support = (n_toxic + n_clean).astype(np.int64)
    toxic_rate = n_toxic.sum() / support.sum()
    # The Chernoff bound on the probability of a split this skewed is exp(-log_likelihood_ratio).
    log_likelihood_ratio = sum(
        observed
        * np.log(np.maximum(observed, 1) / (np.maximum(support, 1) * expected_rate))
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_clean, 1 - toxic_rate),
        )
    )
    is_significant = log_likelihood_ratio > np.log(
        np.bincount(support)[support] / MAX_EXPECTED_FALSE_CUES
    )
    return is_significant & (
        n_toxic / toxic_rate >= MIN_CUE_LIFT * n_clean / (1 - toxic_rate)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> pa.Table:
    labels_df = labels.selectExpr("doc_id", "int(toxic) = 1 AS toxic").dropna()
    labels_df = with_columns(
        aggregate(labels_df, ["doc_id"], toxic="max(toxic)"), draw="xxhash64(doc_id)"
    )
    toxic_df = labels_df.filter("toxic").orderBy("draw").limit(max_documents // 4)
    clean_df = (
        labels_df.filter("NOT toxic")
        .orderBy("draw")
        .limit(max_documents - max_documents // 4)
    )
    sampled_df = with_columns(
        toxic_df.union(clean_df), room=f"{max_chars} * IF(toxic, 0.25, 0.75)"
    )
    texts = docs.selectExpr("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    texts = aggregate(
        texts.filter("length(text) <= room"),
        sampled_df.columns,
        text=f"max({SAFE_TEXT})",
    )
    texts = materialize(texts, "sample")

    sizes_df = texts.selectExpr("draw", "toxic", "length(text) / room")
    budget_used = {True: 0, False: 0}
    hash_cutoff = {True: "NULL", False: "NULL"}
    for id_hash, is_toxic, fraction in sorted(
        collect_bounded(sizes_df, max_documents, "sampled documents")
    ):
        budget_used[is_toxic] += fraction
        if budget_used[is_toxic] <= 1:
            hash_cutoff[is_toxic] = id_hash
    within_budget_df = texts.filter(
        f"draw <= IF(toxic, {hash_cutoff[True]}, {hash_cutoff[False]})"
    )
    return within_budget_df.select("draw", "toxic", "text").toArrow().sort_by("draw")


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates of earlier texts, whose rare words would otherwise become false cues."""
    hashes, text_indices = TokenizedTexts.normalized(
        sample["text"].combine_chunks()
    ).shingles(5)
    bounds = np.searchsorted(text_indices, np.arange(len(sample) + 1))
    seen, is_new = set(), np.ones(len(sample), bool)
    for i, is_toxic in enumerate(sample["toxic"].to_pylist()):
        min_hashes = _sorted_unique(hashes[bounds[i] : bounds[i + 1]])[:_SKETCH_SIZE]
        sketch = {(is_toxic, value) for value in min_hashes.tolist()}
        is_new[i] = 2 * len(sketch & seen) <= len(sketch)
        seen |= sketch
    return sample.filter(is_new)


def _calibration_features(
    words: TokenizedTexts, marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of texts with evidence, and their log evidence, log length and intercept term.

    Evidence is the negative log probability that all of a text's distinct words are non-toxic.
    """
    candidates = np.flatnonzero(marginals >= BACKGROUND_RATE)
    vocab_size = len(words.vocabulary)
    text_word_keys = words.owners()[candidates] * vocab_size + words.codes[candidates]
    unique_keys, inverse = np.unique(text_word_keys, return_inverse=True)
    clean_probs = np.ones(len(unique_keys))
    np.minimum.at(clean_probs, inverse, np.maximum(1 - marginals[candidates], 1e-9))
    lengths = np.diff(words.bounds)
    evidence = np.bincount(
        unique_keys // max(vocab_size, 1), -np.log(clean_probs), len(lengths)
    )
    has_evidence = evidence > 0
    log_features = np.log(
        [evidence[has_evidence], lengths[has_evidence] / _TYPICAL_WORD_COUNT]
    )
    return has_evidence, np.column_stack([*log_features, np.ones(has_evidence.sum())])


def _assessment_column(model: ToxicityModel) -> Column:
    return text_column(lambda: model.assess, _ASSESSMENT_SCHEMA)


def _extract_features(words: TokenizedTexts) -> tuple[list[pa.Array], np.ndarray]:
    """Return, per word slice, the feature names and each vocabulary word's global feature id."""
    encoded = [
        pc.utf8_slice_codeunits(words.vocabulary, *bounds).dictionary_encode()
        for bounds in WORD_SLICES
    ]
    feature_names = [features.dictionary for features in encoded]
    local_ids = np.stack([features.indices.to_numpy() for features in encoded])
    return (
        feature_names,
        local_ids + lengths_to_offsets(list(map(len, feature_names)))[:-1, None],
    )


def _has_next_word(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that are followed by another word in the same text."""
    return np.diff(words.owners(), append=-1) == 0


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )
