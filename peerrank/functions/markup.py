"""HTML character escapes and tables, handled with built-in expressions inside the JVM."""

from __future__ import annotations

import html
import sys
from html.entities import html5, name2codepoint

from peerrank.functions.sql import literal, lookup
from peerrank.functions.strings import strip

# HTML5's named characters; the long-established ones come first, as they are met most often.
_COMMON_ENTITIES = {
    name: html5[f"{name};"] for name in ("amp", "nbsp", "lt", "gt", "quot", "apos")
}
_COMMON_ENTITIES |= {name: html5[f"{name};"] for name in name2codepoint}
_COMMON_ENTITIES |= {
    name[:-1]: text for name, text in html5.items() if name.endswith(";")
}
# The names that also count without a closing semicolon.
_LEGACY_ENTITIES = {
    name: text for name, text in html5.items() if not name.endswith(";")
}
# Character numbers that do not stand for themselves: controls, Windows-1252, non-characters.
_PLANE_NONCHARACTERS = [
    plane * 0x10000 + end for plane in range(17) for end in (0xFFFE, 0xFFFF)
]
_REMAPPED_CODE_POINTS = {
    str(code): html.unescape(f"&#{code};")
    for code in (*range(0xA0), *range(0xFDD0, 0xFDF0), *_PLANE_NONCHARACTERS)
    if html.unescape(f"&#{code};") != chr(code)
}

_NUMERIC_ENTITY_PATTERN = literal("^#(?:([0-9]+)|[xX]([0-9a-fA-F]+));?")
_NAMED_ENTITY_PATTERN = literal("^([A-Za-z0-9]+);")
_LEGACY_ENTITY_PATTERN = literal(
    f"^({'|'.join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))})"
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_ANY_TAG = literal(f"</?[A-Za-z]{_TAG_REST}")
_HIDDEN_MARKUP = literal(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>")
_BEFORE_TABLE_TAG = literal(r"(?i)(?=</?table[\s>])")
_OPENS_TABLE = literal(r"(?i)^<table[\s>]")
_ROW_START = literal(rf"(?i)<tr(?=[\s>]){_TAG_REST}")
_CELL_START = literal(rf"(?i)<t[dh](?=[\s/>]){_TAG_REST}")
_CELL_END = literal(r"(?is)</t[dhr]\s*>.*")


def unescape(text: str) -> str:
    """The text with its HTML5 character escapes decoded once."""
    pieces = f"transform(split({text}, '&'), (piece, i) -> IF(i = 0, piece, {_decode_entity('piece')}))"
    return f"IF(contains({text}, '&'), array_join({pieces}, ''), {text})"


def _decode_entity(piece: str) -> str:
    """The text after an ampersand with the escape at its start decoded, or the ampersand kept."""
    numbered = f"concat({_decode_numeric_entity(piece)}, regexp_replace({piece}, {_NUMERIC_ENTITY_PATTERN}, ''))"
    named, bare = (
        f"""IF({piece} RLIKE {pattern}, concat(
            {lookup(f"regexp_extract({piece}, {pattern})", names)},
            regexp_replace({piece}, {pattern}, '')), NULL)"""
        for pattern, names in (
            (_NAMED_ENTITY_PATTERN, _COMMON_ENTITIES),
            (_LEGACY_ENTITY_PATTERN, _LEGACY_ENTITIES),
        )
    )
    return f"IF({piece} RLIKE {_NUMERIC_ENTITY_PATTERN}, {numbered}, coalesce({named}, {bare}, '&' || {piece}))"


def _decode_numeric_entity(piece: str) -> str:
    """The character of a decimal or hexadecimal escape; U+FFFD if the number names none."""
    decimal = f"nullif(regexp_extract({piece}, {_NUMERIC_ENTITY_PATTERN}, 1), '')"
    # Seven hexadecimal digits are already out of range, and more could overflow `conv`.
    hexadecimal = f"'0' || left(ltrim('0', regexp_extract({piece}, {_NUMERIC_ENTITY_PATTERN}, 2)), 7)"
    number = f"try_cast(coalesce({decimal}, conv({hexadecimal}, 16, 10)) AS INT)"
    character = f"""IF(
        code <= {sys.maxunicode} AND code NOT BETWEEN {0xD800} AND {0xDFFF},
        coalesce(
            {lookup("string(code)", _REMAPPED_CODE_POINTS)},
            decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')),
        '�')"""
    return f"transform(array({number}), code -> {character})[0]"


def first_table_rows(page: str) -> str:
    """The markup of each row of the page's first table. Closing tags are optional, as in HTML.

    A table within a cell loses its tags, so it adds to that cell's text but starts no row.
    """
    pieces = f"split(regexp_replace({page}, {_HIDDEN_MARKUP}, ''), {_BEFORE_TABLE_TAG})"
    depth = f"seen.depth + IF(part RLIKE {_OPENS_TABLE}, 1, -1)"
    table = f"""aggregate(
        {pieces},
        struct(0 AS depth, '' AS markup),
        (seen, part) -> CASE
            WHEN {depth} <= 0 OR seen.depth = 0 AND seen.markup <> ''
            THEN struct(0 AS depth, seen.markup AS markup)
            ELSE struct({depth} AS depth, seen.markup
                || IF({depth} = 1, part, regexp_replace(part, {_ANY_TAG}, '')) AS markup) END,
        seen -> seen.markup)"""
    return _split_after_tag(table, _ROW_START)


def row_cells(row: str) -> str:
    """The markup of each header or data cell of a table row."""
    return _split_after_tag(row, _CELL_START)


def cell_text(cell: str) -> str:
    """What a reader sees in a cell: no tags, escapes decoded, outer white space removed."""
    content = f"regexp_replace(regexp_replace({cell}, {_CELL_END}, ''), {_ANY_TAG}, '')"
    return strip(f"transform(array({content}), content -> {unescape('content')})[0]")


def _split_after_tag(text: str, opening_tag: str) -> str:
    return f"filter(split({text}, {opening_tag}), (markup, i) -> i > 0)"
