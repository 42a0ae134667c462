"""VADER-style lexicon sentiment (Hutto and Gilbert, 2014) using joins and a single aggregation.

Each word is exploded with its context words, joined to the lexicon and summed per text within
the same task. Words are never shuffled: each task outputs only one row per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from peerrank.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    literal,
    quoted,
)
from peerrank.functions.strings import split_words

# Published VADER constants.
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
NORMALIZATION_ALPHA = 15

NEUTRAL_BAND = 0.05
MIN_CHARS = 5

# Weight of the word at position `_at`, given the position `_but_at` of the text's first 'but'.
CONTRAST_WEIGHT_EXPR = f"""
    CASE WHEN _but_at < 0 OR _at = _but_at THEN 1D
         WHEN _at < _but_at THEN {literal(BEFORE_CONTRAST)}
         ELSE {literal(AFTER_CONTRAST)} END"""

_MIN_LENGTH_PATTERN = literal(rf"(?sU)\S.{{{MIN_CHARS - 2},}}?\S")


def score_sentiment(texts: DataFrame, traits: DataFrame, column: str) -> DataFrame:
    """Replace the text column with `sentiment_score` in [-1, 1] and `sentiment_label`.

    Boosters amplify and negators flip a word's valence from up to three words earlier, unless they
    have a valence of their own. Words after 'but' are weighted higher than words before it.
    `traits` is the output of `word_traits`. The other columns of `texts` must form a unique key.
    """
    keys = [name for name in texts.columns if name != column]
    tokenized_df = with_columns_once(
        texts, _words=split_words(f"lower({scorable_text_expr(column)})")
    )
    with_contrast_df = with_columns(
        tokenized_df, _but_at="array_position(_words, 'but') - 1"
    )
    words_df = explode_words_with_context(
        with_contrast_df, [*keys, "_but_at"], range(-3, 1)
    )

    valences = traits.filter("valence IS NOT NULL AND boost IS NULL")
    words_df = words_df.join(
        valences.selectExpr("term AS _word", "valence AS _value"), "_word", "left"
    )
    # Keep the first row of each text so that texts with no valence matches still score zero.
    words_df = words_df.filter("_value IS NOT NULL OR _at = 0")

    modifiers = traits.filter("valence IS NULL AND (boost IS NOT NULL OR negates)")
    for distance, damping in BOOST_BY_DISTANCE.items():
        join_key = neighbour(-distance)
        lookup_df = modifiers.selectExpr(
            f"term AS {join_key}", "boost AS _boost", "negates AS _negates"
        )
        boost_expr = (
            f"IF(_value < 0, -1, 1) * coalesce(_boost, 0D) * {literal(damping)}"
        )
        words_df = with_columns(
            words_df.join(lookup_df, join_key, "left"),
            _value=f"(_value + {boost_expr}) * IF(_negates, {literal(NEGATION_FACTOR)}, 1D)",
        ).drop("_boost", "_negates")

    sums_df = aggregate(
        words_df, keys, _sum=f"coalesce(sum(_value * {CONTRAST_WEIGHT_EXPR}), 0D)"
    )
    return with_score_and_label(sums_df, "_sum").drop("_sum")


def scorable_text_expr(column: str) -> str:
    """Return SQL yielding the text, or '' if it is null or under five characters after trimming."""
    return f"IF({quoted(column)} RLIKE {_MIN_LENGTH_PATTERN}, {quoted(column)}, '')"


def neighbour(offset: int) -> str:
    """Return the `explode_words_with_context` column name for the word at relative `offset`."""
    return (
        "_word"
        if offset == 0
        else f"_{'back' if offset < 0 else 'ahead'}_{abs(offset)}"
    )


def explode_words_with_context(
    texts: DataFrame, keep_columns: Sequence[str], offsets: Iterable[int]
) -> DataFrame:
    """Explode `_words` into one row per position `_at`, with the words at the given offsets.

    Zipping shifted copies of the array avoids a window and a sort. Negative offsets add trailing
    rows whose current word is null, so an empty text still has a row at position 0.
    """

    def shift_expr(offset: int) -> str:
        if offset < 0:
            return f"concat(array_repeat(string(NULL), {-offset}), _words)"
        return f"slice(_words, {offset + 1}, size(_words))"

    shifted_arrays = {neighbour(offset): shift_expr(offset) for offset in offsets}
    explode_expr = (
        f"posexplode(arrays_zip({', '.join(shifted_arrays)})) AS (_at, _context)"
    )
    exploded_df = with_columns(texts, **shifted_arrays).selectExpr(
        *map(quoted, keep_columns), explode_expr
    )
    return exploded_df.selectExpr("* EXCEPT (_context)", "_context.*")


def with_score_and_label(df: DataFrame, sum_column: str) -> DataFrame:
    """Add `sentiment_score`, the valence sum normalized to [-1, 1], and `sentiment_label`."""
    score_expr = f"bround({sum_column} / sqrt({sum_column} * {sum_column} + {NORMALIZATION_ALPHA}), 4)"
    return with_columns(
        with_columns(df, sentiment_score=score_expr),
        sentiment_label=sentiment_label_expr("sentiment_score"),
    )


def sentiment_label_expr(score: str, threshold: float = NEUTRAL_BAND) -> str:
    """Return SQL yielding 'positive' or 'negative' if abs(score) > `threshold`, else 'neutral'."""
    return f"""CASE WHEN {score} > {literal(threshold)} THEN 'positive'
                    WHEN {score} < {literal(-threshold)} THEN 'negative'
                    ELSE 'neutral' END"""
