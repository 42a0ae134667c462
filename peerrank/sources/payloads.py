"""Strict parsing of landed JSON, so malformed payloads are rejected rather than partially parsed.

On its own, `from_json` ignores content after the first value and returns the leading fields of a
truncated document. Each payload is therefore wrapped in an envelope, which parses to exactly the
expected keys only if the payload is one complete value. The envelope uses a random sentinel key,
so a payload cannot spoof it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, AtomicType, DataType, MapType, StructType

from peerrank.functions.sql import with_columns_once, literal, quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'trouble')"
)
_ANY_OBJECT_SCHEMA = "struct<>"
_NON_WHITESPACE_PATTERN = literal(r"\P{IsWhite_Space}")
_OBJECT_START_PATTERN = literal(r"^\s*\{")
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"


def read_payloads(df: DataFrame, schema: str) -> DataFrame:
    """Add a `document` column parsed with `schema`, or null if the payload cannot be parsed.

    A field with a type mismatch becomes null without affecting other fields. Only payloads that
    fail the first parse are parsed again, to distinguish type mismatches from syntax errors.
    """
    parsed = with_columns_once(df, _envelope=_parse_in_envelope(schema))
    document_expr = f"""CASE
        WHEN {_is_valid_envelope("_envelope")} THEN {_extract_content("_envelope")}[0]
        WHEN {_is_json_object()} THEN {_parse_by_level("payload", DataType.fromDDL(schema))} END"""
    return with_columns_once(parsed, document=document_expr).drop("_envelope")


def parse_payloads(df: DataFrame, schema: str) -> DataFrame:
    """Return valid rows with `payload` replaced by `document`. Accepts already parsed input."""
    parsed = df if "document" in df.columns else read_payloads(df, schema)
    return parsed.filter("document IS NOT NULL").drop("payload")


def filter_valid_payloads(df: DataFrame) -> DataFrame:
    """Return the rows whose payload is one complete JSON object, unchanged."""
    return df.filter(_is_json_object())


def get_rejected_payloads(df: DataFrame, source_table: str, key: str) -> DataFrame:
    """Return rows with a missing or malformed payload, with the rejection reason and payload."""
    is_valid = "document IS NOT NULL" if "document" in df.columns else _is_json_object()
    return df.filter(f"NOT coalesce({is_valid}, false)").selectExpr(
        f"{literal(source_table)} AS source_table",
        f"string({key}) AS record_key",
        f"IF(payload RLIKE {_NON_WHITESPACE_PATTERN}, 'malformed', 'missing') AS reason",
        "bigint(coalesce(length(payload), 0)) AS n_chars",
        "payload",
    )


def _parse_in_envelope(schema: str) -> str:
    envelope_schema = literal(
        f"{_SENTINEL_KEY} map<string, array<{schema}>>, trouble string"
    )
    wrapped = f"""concat('{{"{_SENTINEL_KEY}":{{"content":[', payload, '],"{_SENTINEL_KEY}":[]}}}}')"""
    return f"from_json({wrapped}, {envelope_schema}, {_STRICT_JSON_OPTIONS})"


def _extract_content(envelope: str) -> str:
    return f"{envelope}.{_SENTINEL_KEY}['content']"


def _is_valid_envelope(envelope: str) -> str:
    content = _extract_content(envelope)
    keys = f"map_keys({envelope}.{_SENTINEL_KEY})"
    return f"""({envelope}.trouble IS NULL AND {keys} = array('content', '{_SENTINEL_KEY}')
        AND size({content}) = 1 AND get({content}, 0) IS NOT NULL)"""


def _is_json_object() -> str:
    return f"exists(array({_parse_in_envelope(_ANY_OBJECT_SCHEMA)}), parsed -> {_is_valid_envelope('parsed')})"


def _parse_by_level(json_expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that parses each level as JSON strings first, to isolate type mismatches."""
    lambda_var = f"member_{depth}"

    def parse_child(child_expr: str, child_type: DataType) -> str:
        return _parse_by_level(child_expr, child_type, depth + 1)

    match data_type:
        case MapType():
            raw_map = f"from_json({json_expr}, 'map<string, string>')"
            value = parse_child(lambda_var, data_type.valueType)
            return (
                f"transform_values({raw_map}, (name_{depth}, {lambda_var}) -> {value})"
            )
        case ArrayType():
            element = parse_child(lambda_var, data_type.elementType)
            return f"transform(from_json({json_expr}, 'array<string>'), {lambda_var} -> {element})"
        case StructType() if all(
            isinstance(field.dataType, AtomicType) for field in data_type
        ):
            return f"from_json({json_expr}, {literal(data_type.json())})"
        case StructType():
            string_schema = literal(
                ", ".join(f"{quoted(name)} string" for name in data_type.names)
            )
            fields = ", ".join(
                f"{parse_child(f'{lambda_var}.{name}', field.dataType)} AS {name}"
                for name, field in zip(map(quoted, data_type.names), data_type)
            )
            struct_expr = f"transform(array(from_json({json_expr}, {string_schema})), {lambda_var} -> struct({fields}))[0]"
            return f"IF({json_expr} RLIKE {_OBJECT_START_PATTERN}, {struct_expr}, NULL)"
    return f"try_cast({json_expr} AS {data_type.simpleString()})"
