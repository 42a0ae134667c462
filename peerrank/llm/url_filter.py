"""Allow or block pages by URL host and path rules, in Spark SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from peerrank.functions.sql import with_columns, with_columns_once, literal
from peerrank.llm.bloom_cascade import BloomCascade
from peerrank.runtime import collect_bounded, materialize

VERDICTS = ("allow", "block")
# Each URL is probed once per rule shape, i.e. per distinct (host depth, path length) pair.
MAX_RULE_SHAPES = 10_000


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` and `verdict`.

    The host is the part of `url` after the first `://` up to `/`, `?` or `#`, with A-Z lowercased.
    The path follows it, up to `?` or `#`. A rule (`host`, `path`, `verdict`) matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match wins, with ties
    broken by the longer host. A rule listed with both verdicts blocks. Unmatched pages get `default`.

    The Bloom cascade is built against every key the pages could look up, so lookups are exact and
    the pages are never joined or shuffled.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rows are
    classified independently, including duplicates, and empty input returns no rows. Rules with no
    host or an unknown verdict are ignored; a null rule path matches every path, and a missing
    leading slash is added.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    normalized_rules = materialize(_normalize_rules(rules), "rules")
    parsed_df = pages.selectExpr(
        "page_id",
        _ascii_lower_expr("regexp_extract(coalesce(url, ''), '://([^/?#]*)')")
        + " AS host",
        "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)') AS path",
    )
    keys_expr = _lookup_keys_expr(normalized_rules)
    rule_filter = BloomCascade.build(
        normalized_rules, parsed_df.selectExpr(f"explode({keys_expr}) AS key")
    )
    block_filter = BloomCascade.build(
        normalized_rules.filter("verdict = 'block'"), normalized_rules
    )

    matches_expr = f"filter({keys_expr}, key -> {rule_filter.contains('key')})"
    rank_expr = "key -> struct(length(key) AS chars, instr(key || '/', '/') AS host_end, key AS key)"
    best_match_df = with_columns_once(
        parsed_df, rule=f"array_max(transform({matches_expr}, {rank_expr})).key"
    )
    verdict_expr = f"IF({block_filter.contains('rule')}, 'block', 'allow')"
    return with_columns(
        best_match_df, verdict=f"IF(rule IS NULL, {literal(default)}, {verdict_expr})"
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.filter(
        f"host != '' AND array_contains({literal(VERDICTS)}, verdict)"
    ).selectExpr(
        f"{_ascii_lower_expr('host')} AS host",
        "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
        "verdict",
    )
    return with_columns(valid_df, key="host || path")


def _lookup_keys_expr(rules: DataFrame) -> str:
    """Build SQL for a URL's lookup keys: one `host` suffix plus `path` prefix per rule shape."""
    shapes_df = rules.selectExpr("size(split(host, '[.]'))", "length(path)").distinct()
    shapes = sorted(
        map(tuple, collect_bounded(shapes_df, MAX_RULE_SHAPES, "shapes of rules"))
    )
    key_expr = "substring_index(host, '.', -shape[0]) || left(path, shape[1])"
    return (
        f"transform(CAST({literal(shapes)} AS array<array<int>>), shape -> {key_expr})"
    )


def _ascii_lower_expr(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
