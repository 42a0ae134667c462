"""Convert raw filing HTML to normalized plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.functions.markup import unescape
from peerrank.functions.sql import with_columns_once, literal
from peerrank.runtime import spread
from peerrank.settings import Settings

# Legal boilerplate common to all filings, with no sentiment or topic signal.
BOILERPLATE_PATTERNS = (
    "pursuant to",
    "in accordance with",
    r"section \p{Nd}+",
    r"exhibit \p{Nd}+",
    r"form \p{Nd}+[-\p{L}\p{N}_]*",
    "securities exchange act",
    "herein by reference",
    "registrant",
    "signatur",
    "officer's certificate",
    "underwriting agreement",
    r"forward[^\n]looking statement",
    "safe harbor",
    "risk factor",
)

DOCUMENT_KEY = ("accession", "pos")

# A three-character lookahead rejects most positions before the full alternation is tried.
_LEADING_LETTERS = [
    "".join(sorted({pattern[i] for pattern in BOILERPLATE_PATTERNS})) for i in range(3)
]
_BOILERPLATE_PREFIX_PATTERN = "".join(
    rf"[{letters}{letters.upper()}\P{{ASCII}}]" for letters in _LEADING_LETTERS
)
_COMBINED_BOILERPLATE_PATTERN = literal(
    f"(?={_BOILERPLATE_PREFIX_PATTERN})(?iu:{'|'.join(BOILERPLATE_PATTERNS)})"
)


def extract_readable_text(body_expr: str) -> str:
    """Build SQL that strips markup and boilerplate, preserving case and punctuation.

    HTML entities are decoded first, so escaped tags are stripped too. Script and style text is kept.
    """
    stripped_expr = (
        f"transform(array({unescape(body_expr)}), text -> {_strip_tags('text')})[0]"
    )
    return f"regexp_replace({stripped_expr}, {_COMBINED_BOILERPLATE_PATTERN}, ' ')"


def clean_text(body_expr: str, max_chars: int | None = Settings.max_text_chars) -> str:
    """Build SQL that normalizes a body to lowercase ASCII words, then truncates to `max_chars`."""
    cleaned_expr = f"lower(trim(regexp_replace({extract_readable_text(body_expr)}, '[^A-Za-z]+', ' ')))"
    return (
        cleaned_expr
        if max_chars is None
        else f"substring({cleaned_expr}, 1, {max_chars})"
    )


def extract_document_texts(documents: DataFrame, /, **text_exprs: str) -> DataFrame:
    """Evaluate `text_exprs` on each non-null `body` and deduplicate by (accession, pos).

    The expressions run before deduplication so that its shuffle does not include raw markup.
    """
    bodies_df = documents.filter("body IS NOT NULL").select(*DOCUMENT_KEY, "body")
    texts_df = with_columns_once(spread(bodies_df, *DOCUMENT_KEY), **text_exprs).drop(
        "body"
    )
    return texts_df.dropDuplicates(list(DOCUMENT_KEY))


def clean_documents(
    documents: DataFrame, max_chars: int | None = Settings.max_text_chars
) -> DataFrame:
    """Return (accession, pos, clean_text) for every document with a non-null body."""
    return extract_document_texts(documents, clean_text=clean_text("body", max_chars))


def _strip_tags(text_expr: str) -> str:
    """Build SQL that strips tags up to the last '>', avoiding quadratic scans of unclosed '<'."""
    tail = f"substring_index({text_expr}, '>', -1)"
    head = f"substring({text_expr}, 1, length({text_expr}) - length({tail}))"
    stripped_text, stripped_head = (
        f"regexp_replace({part}, '<[^>]+>', ' ')" for part in (text_expr, head)
    )
    return f"IF(contains({tail}, '<'), {stripped_head} || {tail}, {stripped_text})"
