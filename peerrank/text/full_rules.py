"""Sentiment scoring with the full VADER rule set, for text that retains case and punctuation.

In addition to boosters, negation and contrast, the rules cover all-caps emphasis, exclamation and
question marks, emoticons, negative contractions, "never so", "least", two-word hedges and idioms
(Hutto and Gilbert, 2014). Each occurrence of a word is scored in its own context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    is_in,
    literal,
    lookup,
)
from peerrank.functions.strings import split_words
from peerrank.text.sentiment import (
    BOOST_BY_DISTANCE,
    CONTRAST_WEIGHT_EXPR,
    NEGATION_FACTOR,
    neighbour,
    scorable_text_expr,
    with_score_and_label,
    explode_words_with_context,
)

# Constants and phrases from the published VADER method.
ALL_CAPS_INCREMENT = 0.733
HEDGE_ADJUSTMENT = -0.293
HEDGE_PHRASES = ("just enough", "kind of", "sort of")
IDIOM_VALENCES = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
_PUNCTUATION_EMPHASIS = """
    least(_exclamations, 4) * 0.292D
    + CASE WHEN _questions > 3 THEN 0.96D WHEN _questions > 1 THEN _questions * 0.18D ELSE 0D END"""

# Candidate idiom spans as (start, end) offsets from a sentiment word, in order of precedence.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_CONTEXT_OFFSETS = range(-3, 3)
# Leading and trailing punctuation is stripped from words. Tokens without two consecutive
# alphanumeric characters, such as emoticons, are left intact.
_WORD_PATTERN = literal(r"[\p{L}\p{N}]{2}")
_OUTER_PUNCTUATION_PATTERN = literal(r"^\p{P}++|(?<!\p{P})\p{P}++$")
_ALL_CAPS_PATTERN = literal(r"^[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+$")
_NEGATIVE_CONTRACTION_PATTERN = literal("n['’]t")


def score_with_full_rules(
    texts: DataFrame, lexicon_df: DataFrame, text_col: str
) -> DataFrame:
    """Replace `text_col` with a sentiment score, label and positive/neutral/negative proportions.

    The remaining columns of `texts` must uniquely identify each row.
    """
    key_cols = [name for name in texts.columns if name != text_col]
    text_level_cols = ["_n_words", "_emphasis", "_mixed_case", "_but_at"]
    tokens_df = explode_words_with_context(
        _tokenize(texts, text_col), [*key_cols, *text_level_cols], _CONTEXT_OFFSETS
    )
    tokens_df = _assign_valences(tokens_df, lexicon_df)
    for distance in BOOST_BY_DISTANCE:
        tokens_df = _apply_preceding_modifier(tokens_df, lexicon_df, distance)
    tokens_df = with_columns(
        _apply_phrase_rules(tokens_df), _value=f"_value * {CONTRAST_WEIGHT_EXPR}"
    )
    totals_df = aggregate(
        tokens_df,
        key_cols,
        _sum="coalesce(sum(_value), 0D)",
        _positive="coalesce(sum(_value + 1) FILTER (WHERE _value > 0), 0D)",
        _negative="coalesce(sum(1 - _value) FILTER (WHERE _value < 0), 0D)",
        _neutral="max(_n_words) - count_if(_value <> 0)",
        _emphasis="max(_emphasis)",
    )
    adjusted_df = with_columns(
        totals_df,
        _sum="_sum + sign(round(_sum, 9)) * _emphasis",
        _positive="_positive + IF(round(_positive - _negative, 9) > 0, _emphasis, 0D)",
        _negative="_negative + IF(round(_positive - _negative, 9) < 0, _emphasis, 0D)",
    )
    share_exprs = (
        f"coalesce(bround(try_divide(_{polarity}, _positive + _negative + _neutral), 3), 0D)"
        f" AS {polarity}_share"
        for polarity in ("positive", "neutral", "negative")
    )
    scored_df = with_score_and_label(adjusted_df, "_sum")
    return scored_df.selectExpr(
        "* EXCEPT (_sum, _positive, _negative, _neutral, _emphasis)", *share_exprs
    )


def _tokenize(texts: DataFrame, text_col: str) -> DataFrame:
    """Add case-preserving tokens and the text-level features used to score them."""
    stripped_expr = f"IF(token RLIKE {_WORD_PATTERN}, regexp_replace(token, {_OUTER_PUNCTUATION_PATTERN}, ''), token)"
    tokenized_df = with_columns_once(
        with_columns_once(texts, _text=scorable_text_expr(text_col)),
        _words=f"transform({split_words('_text')}, token -> {stripped_expr})",
        _exclamations="regexp_count(_text, '!')",
        _questions="regexp_count(_text, '[?]')",
    )
    all_caps_count_expr = (
        f"size(filter(_words, word -> word RLIKE {_ALL_CAPS_PATTERN}))"
    )
    return with_columns(
        tokenized_df,
        _n_words="size(_words)",
        _emphasis=_PUNCTUATION_EMPHASIS,
        _mixed_case=f"{all_caps_count_expr} BETWEEN 1 AND size(_words) - 1",
        _but_at="array_position(transform(_words, word -> lower(word)), 'but') - 1",
    )


def _assign_valences(tokens_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Look up valences, apply all-caps emphasis and lowercase the tokens.

    Only sentiment words and the first row of each text are retained.
    """
    valences_df = lexicon_df.filter("valence IS NOT NULL AND boost IS NULL")
    tokens_df = with_columns(tokens_df, _term="lower(_word)").join(
        valences_df.selectExpr("term AS _term", "valence AS _value"), "_term", "left"
    )
    context_cols = [neighbour(offset) for offset in _CONTEXT_OFFSETS]
    tokens_df = with_columns(
        tokens_df.filter("_value IS NOT NULL OR _at = 0"),
        **{
            f"{name}_shouted": f"_mixed_case AND {name} RLIKE {_ALL_CAPS_PATTERN}"
            for name in context_cols
        },
        **{name: f"lower({name})" for name in context_cols},
    )
    valence_expr = f"_value + {_all_caps_adjustment('_word_shouted')}"
    return with_columns(
        tokens_df,
        _value=f"IF({_phrase_between(0, 1)} = 'kind of', NULL, {valence_expr})",
    )


def _apply_preceding_modifier(
    tokens_df: DataFrame, lexicon_df: DataFrame, distance: int
) -> DataFrame:
    """Apply the booster or negation `distance` tokens back, unless it has its own valence."""
    modifier_col = neighbour(-distance)
    modifiers_df = lexicon_df.selectExpr(
        f"term AS {modifier_col}",
        "valence AS _own",
        "boost AS _boost",
        "negates AS _negates",
    )
    boost_expr = f"IF(_value < 0, -_boost, _boost) + {_all_caps_adjustment(f'{modifier_col}_shouted')}"
    valence_expr = f"(_value + coalesce({boost_expr}, 0D) * {literal(BOOST_BY_DISTANCE[distance])})"
    intensifier_cases = {
        2: "WHEN _back_2 = 'never' AND _back_1 IN ('so', 'this') THEN 1.5D",
        3: """WHEN _back_3 = 'never' AND _back_2 IN ('so', 'this') THEN 1.25D
              WHEN _back_1 IN ('so', 'this') THEN 1.25D""",
    }
    factor_expr = f"""CASE {intensifier_cases.get(distance, "")}
        WHEN _negates OR {modifier_col} RLIKE {_NEGATIVE_CONTRACTION_PATTERN} THEN {literal(NEGATION_FACTOR)} ELSE 1D END"""
    has_no_valence = f"{modifier_col} IS NOT NULL AND _own IS NULL"
    return with_columns(
        tokens_df.join(modifiers_df, modifier_col, "left"),
        _value=f"IF({has_no_valence}, {valence_expr} * {factor_expr}, _value)",
        **{f"{modifier_col}_unrated": has_no_valence},
    ).drop("_own", "_boost", "_negates")


def _apply_phrase_rules(tokens_df: DataFrame) -> DataFrame:
    """Override valence for idioms, lower it for hedges and negate it after a standalone 'least'.

    As in VADER, idioms and hedges apply only if the third preceding word exists and has no valence.
    """
    idiom_lookups = ", ".join(
        lookup(_phrase_between(*span), IDIOM_VALENCES, "double")
        for span in _IDIOM_SPANS
    )
    is_hedged = f"{is_in(_phrase_between(-3, -2), HEDGE_PHRASES)} OR {is_in(_phrase_between(-2, -1), HEDGE_PHRASES)}"
    valence_expr = f"coalesce({idiom_lookups}, _value) + IF({is_hedged}, {literal(HEDGE_ADJUSTMENT)}, 0D)"
    is_eligible = "_back_3_unrated AND _value IS NOT NULL"
    tokens_df = with_columns(
        tokens_df, _value=f"IF({is_eligible}, {valence_expr}, _value)"
    )
    is_negated = "_back_1 = 'least' AND _back_1_unrated AND coalesce(_back_2, '') NOT IN ('at', 'very')"
    return with_columns(
        tokens_df, _value=f"_value * IF({is_negated}, {literal(NEGATION_FACTOR)}, 1D)"
    )


def _all_caps_adjustment(is_all_caps: str) -> str:
    return (
        f"IF({is_all_caps}, IF(_value > 0, 1, -1) * {literal(ALL_CAPS_INCREMENT)}, 0D)"
    )


def _phrase_between(start: int, end: int) -> str:
    """Build SQL concatenating the tokens at offsets `start` through `end`; null if out of bounds."""
    return "(" + " || ' ' || ".join(map(neighbour, range(start, end + 1))) + ")"
