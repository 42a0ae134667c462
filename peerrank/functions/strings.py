"""White space, numbers written as text, and the identifiers of companies and filings."""

from __future__ import annotations

from peerrank.functions.sql import literal

CIK_DIGITS = 10

# Unicode white space, which takes in the no-break space, and the four ASCII separators.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_SPACE_RUN = literal(f"{_SPACE}+")
_OUTER_SPACE = literal(rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z")
_DIGITS = literal(r"^\d+\z")
_NUMBER = literal(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,4})?\s*\z")


def strip(text: str) -> str:
    """The text without white space of any kind at either end; `trim` only removes blanks."""
    return f"regexp_replace({text}, {_OUTER_SPACE}, '')"


def split_words(text: str) -> str:
    """The pieces between white space that are longer than one character."""
    return f"filter(split({text}, {_SPACE_RUN}), word -> length(word) > 1)"


def to_number(text: str) -> str:
    """The double that the text spells in decimal notation, else null."""
    return f"IF({text} RLIKE {_NUMBER}, try_cast({text} AS DOUBLE), NULL)"


def to_bigint(text: str) -> str:
    """The bigint that the text spells, such as '1200' or '1200.0', else null."""
    exact = f"try_cast({text} AS DECIMAL(38, 18))"
    is_whole = f"{text} RLIKE {_NUMBER} AND {exact} = floor({exact})"
    return f"IF({is_whole}, try_cast({exact} AS BIGINT), NULL)"


def to_digits(text: str) -> str:
    """The digits of the natural number that the text spells, however long, else null."""
    spelled = f"IF({text} RLIKE {_DIGITS}, {text}, string({to_bigint(text)}))"
    return f"nullif(regexp_extract({spelled}, {_DIGITS}, 0), '')"


def normalize_ticker(symbol: str) -> str:
    """An index page's share class notation (BRK.B) in the form other sources use (BRK-B)."""
    return f"replace({symbol}, '.', '-')"


def pad_cik(digits: str) -> str:
    """A company number padded with zeros to ten digits; a longer one is not cut."""
    return f"lpad({digits}, greatest(length({digits}), {CIK_DIGITS}), '0')"


def document_path(cik: str, accession: str, document: str) -> str:
    """Where a filing's document lies in the archive."""
    company = f"regexp_replace({cik}, '^0+(?=.)', '')"
    return f"concat_ws('/', {company}, replace({accession}, '-', ''), {document})"


def index_path(cik: str, accession: str) -> str:
    """Where the list of a filing's documents lies in the archive."""
    return document_path(
        cik, accession, f"concat(replace({accession}, '-', ''), '-index.json')"
    )
