"""Lexicons for sentiment scoring and topic modelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.numeric import finite_or_null, is_finite
from peerrank.functions.sql import aggregate, is_in
from peerrank.operators.selection import union_all
from peerrank.runtime import collect_bounded, small_table

# Words whose sentiment in financial news differs from general usage, grouped by valence.
FINANCE_WORDS = {
    3.0: ("beat", "beats", "bullish"),
    2.5: ("exceeded", "surpassed", "outperformed", "upgrade", "upgraded"),
    2.0: ("record", "raised", "profitable", "profitability", "upside"),
    1.5: ("growth", "buyback", "dividend"),
    -1.5: ("below", "uncertainty", "restructuring"),
    -2.0: (
        "loss",
        "losses",
        "declined",
        "lowered",
        "weak",
        "headwinds",
        "lawsuit",
        "layoffs",
    ),
    -2.5: (
        "downgrade",
        "downgraded",
        "disappointing",
        "recall",
        "investigation",
        "shortfall",
    ),
    -3.0: ("miss", "missed", "bearish", "restatement", "default"),
    -3.5: ("bankruptcy", "fraud"),
}
FINANCE_VALENCES = {
    word: valence for valence, words in FINANCE_WORDS.items() for word in words
}

# Lexicons up to this size are broadcast; larger ones use a regular join.
MAX_BROADCAST_WORDS = 1_000_000
MAX_STOP_WORDS = 100_000


def merge_lexicon(
    lexicon_terms: DataFrame, overrides: Mapping[str, float] = FINANCE_VALENCES
) -> DataFrame:
    """Upsert `overrides` into the base lexicon and return (term, valence, origin)."""
    base_df = (
        lexicon_terms.filter(f"kind = 'valence' AND {is_finite('weight')}")
        .filter(f"NOT {is_in('term', overrides)}")
        .selectExpr("term", "weight AS valence", "'base' AS origin")
    )
    override_rows = [
        (term, float(valence), "finance") for term, valence in overrides.items()
    ]
    return base_df.unionByName(
        small_table(base_df.sparkSession, override_rows, base_df.schema)
    )


def word_traits(
    lexicon_terms: DataFrame, overrides: Mapping[str, float] = FINANCE_VALENCES
) -> DataFrame:
    """Return one row per `term` with `valence` and `boost` (each null if absent) and `negates`.

    A result within the broadcast limit is computed once here and broadcast by each scoring job.
    """
    modifiers = lexicon_terms.filter("kind IN ('booster', 'negator')")
    traits = aggregate(
        union_all([modifiers, merge_lexicon(lexicon_terms, overrides)]),
        ["term"],
        valence="max(valence)",
        boost=f"max(coalesce({finite_or_null('weight')}, 0D)) FILTER (WHERE kind = 'booster')",
        negates="count_if(kind = 'negator') > 0",
    )
    arrow_table = traits.limit(MAX_BROADCAST_WORDS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_WORDS:
        return traits
    return F.broadcast(traits.sparkSession.createDataFrame(arrow_table))


def stop_words(lexicon_terms: DataFrame) -> list[str]:
    """Return the sorted, distinct stop words for the topic model."""
    stop_df = lexicon_terms.filter("kind = 'stop'").select("term")
    return sorted(
        {term for (term,) in collect_bounded(stop_df, MAX_STOP_WORDS, "stop words")}
    )
