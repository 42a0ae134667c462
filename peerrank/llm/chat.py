r"""Format conversations as training texts within a token budget, with a loss mask.

A turn is serialized as `### role`, a newline, its text, `</turn>` and a newline. In texts and
roles, a backslash is escaped as `\s`, `###` as `\h` and `</turn>` as `\e`, so content cannot be
mistaken for a marker and `parse_turns` recovers every turn. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, with_columns, literal, over
from peerrank.llm.keys import materialize_lookup
from peerrank.operators.selection import union_all

TURN_START = "### "
TURN_END = "</turn>\n"
# Per-turn token overhead for the markers and the role.
MARKER_TOKENS = 4
# Counts words and punctuation marks, as a fallback when tokenizer counts are unavailable.
ESTIMATED_TOKENS = r"regexp_count(text, '[\\p{L}\\p{M}\\p{N}]+|\\S')"

_TEXT_ESCAPES = {"\\": r"\s", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": r"\n"}
_NULL_ROLE = literal(r"\0")
# Longer conversations are summed in blocks of this many turn numbers, so no task holds a whole one.
_BLOCK_TURNS = 1024
_MAX_TURN_POSITION = 2**63 - 1
_TURN_ORDER = "place, role, text, tokens"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: str = ESTIMATED_TOKENS,
) -> DataFrame:
    """Split rows of (`conv_id`, `turn`, `role`, `text`) into windows of at most `budget` tokens.

    A window contains the conversation's opening system turn, if any, then up to `history` tokens of
    the preceding turns, then new turns. Turns are never split and each is new exactly once. A
    conversation within the budget is one window. `tokens` is a SQL expression for the token count
    of a turn's text.

    Returns `conv_id`, `first_turn` (the zero-based rank of the first new turn), `text`,
    `repeated_chars` (how much of `text` repeats earlier windows), `loss_spans` (zero-based `start`
    and `length`, in code points, of each new assistant text), `n_tokens` and `over_budget`. A
    window is over budget only if the system turn plus a single turn already exceeds it.

    Null texts are treated as empty, null roles are preserved, and rows with a null `conv_id` form
    one conversation. Rows with a null `turn` sort last, ties are broken by role and text, and
    duplicate rows are separate turns. Empty input produces no windows.
    """
    return union_all(windows_by_length(turns, budget, history, tokens))


def windows_by_length(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: str = ESTIMATED_TOKENS,
) -> list[DataFrame]:
    """Return the parts of `format_conversations`: regular conversations, then any very long ones.

    Regular conversations are shuffled once and stay partitioned by `conv_id`. Apply
    per-conversation operations to each part before the union to avoid shuffling them again.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive, and the history not negative")
    capacity = f"IF(system_tokens < {budget}, {budget} - system_tokens, {budget})"
    limits = {"room": capacity, "history": f"least({history}, ({capacity}) div 2)"}
    parts = (with_columns(df, **limits) for df in _turns_with_offsets(turns, tokens))
    return [
        _render_windows(_build_windows(_group_into_cells(part)), budget)
        for part in parts
    ]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse windows and compute per-conversation checksums for auditing against the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of role, newline, text and newline per turn),
    `loss_chars` and `loss_sha256` (of all text under the loss mask), `formatted_chars` and
    `n_windows`. SHA-256 has no partial aggregation, so each conversation must fit in one row.
    """
    line = "concat(coalesce(t.role, ''), '\\n', t.text, '\\n')"
    parsed = with_columns(
        windows, turns=parse_turns("substr(text, repeated_chars + 1)")
    ).selectExpr(
        "conv_id",
        "first_turn",
        "size(turns) AS n_turns",
        "length(text) AS chars",
        f"array_join(transform(turns, t -> {line}), '') AS transcript",
        f"{loss_text('text', 'loss_spans')} AS loss",
    )
    conversations = aggregate(
        parsed,
        ["conv_id"],
        parts="sort_array(collect_list(struct(first_turn, transcript, loss)))",
        n_turns="sum(n_turns)",
        loss_chars="sum(length(loss))",
        formatted_chars="sum(chars)",
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


def parse_turns(text: str) -> str:
    """Return a SQL expression that parses formatted text into an array of (`role`, `text`)."""
    role = f"substr(substring_index(piece, '\\n', 1), {len(TURN_START) + 1})"
    role = _unescape(f"nullif({role}, {_NULL_ROLE})", _ROLE_ESCAPES)
    body = _unescape("substr(piece, instr(piece, '\\n') + 1)", _TEXT_ESCAPES)
    raw_turns = f"array_remove(split({text}, {literal(TURN_END)}), '')"
    return f"transform({raw_turns}, piece -> struct({role} AS role, {body} AS text))"


def loss_text(text: str, spans: str) -> str:
    """Return a SQL expression that concatenates and unescapes the text in the loss spans."""
    span_texts = (
        f"transform({spans}, span -> substr({text}, span.start + 1, span.length))"
    )
    return _unescape(f"array_join({span_texts}, '')", _TEXT_ESCAPES)


def _turns_with_offsets(turns: DataFrame, tokens: str) -> Iterator[DataFrame]:
    """Yield turns with prefix sums, first for regular conversations, then for any long ones."""
    normalized = turns.selectExpr(
        "conv_id",
        # Wrap the id in a struct to get a null-safe join key.
        "struct(conv_id) AS conversation",
        f"coalesce(bigint(turn), {_MAX_TURN_POSITION}) AS place",
        "role",
        f"greatest(bigint({tokens}), 0) + {MARKER_TOKENS} AS tokens",
        "coalesce(text, '') AS text",
    )
    turn_counts = aggregate(turns, ["conv_id"], n_turns="count(*)").filter(
        f"n_turns > {_BLOCK_TURNS}"
    )
    long_ids = materialize_lookup(
        turn_counts.selectExpr("struct(conv_id) AS conversation")
    )

    running_window = over(["conv_id"], _TURN_ORDER, "ROWS UNBOUNDED PRECEDING")
    regular_turns = with_columns(
        normalized.join(long_ids, "conversation", "left_anti"),
        turns_before="0",
        tokens_before="0",
        system=f"first(IF(role = 'system', struct(role, text, tokens), NULL)) {running_window}",
    )
    yield _with_prefix_sums(regular_turns, "conv_id")
    if not long_ids.isEmpty():
        yield _with_prefix_sums(
            _assign_blocks(normalized.join(long_ids, "conversation", "left_semi")),
            "block",
        )


def _assign_blocks(turns: DataFrame) -> DataFrame:
    """Add each turn's `block`, turn and token counts of earlier blocks, and the `system` turn."""
    with_block = with_columns(
        turns, block=f"struct(conv_id, floor(place / {_BLOCK_TURNS}) AS number)"
    )
    blocks = aggregate(
        with_block,
        ["block"],
        n_turns="count(*)",
        n_tokens="sum(tokens)",
        opening="min(struct(place, role, IF(role = 'system', text, '') AS text, tokens))",
    )
    window_spec = "PARTITION BY block.conv_id ORDER BY block.number"
    first_turn = f"first(opening) OVER ({window_spec})"
    offsets = blocks.selectExpr(
        "block",
        f"coalesce(sum(n_turns) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}), 0) AS turns_before",
        f"coalesce(sum(n_tokens) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}), 0) AS tokens_before",
        f"IF(({first_turn}).role = 'system', {first_turn}, NULL) AS system",
    )
    return with_block.join(offsets, "block")


def _with_prefix_sums(turns: DataFrame, partition_col: str) -> DataFrame:
    """Add each turn's `rank` and `start`, its token offset from the end of the system turn."""
    preceding = over([partition_col], _TURN_ORDER, _PRECEDING_ROWS_FRAME)
    return with_columns(
        with_columns(turns, system_tokens="coalesce(system.tokens, 0)"),
        rank=f"turns_before + count(*) {preceding}",
        start=f"tokens_before + coalesce(sum(tokens) {preceding}, 0) - system_tokens",
        previous_tokens=f"last(tokens) {preceding}",
    )


def _group_into_cells(turns: DataFrame) -> DataFrame:
    """Group turns, with their context, by the token range (cell) in which they start.

    The first cell spans the budget left after the system turn, and later cells also reserve space
    for history. Since every turn has tokens, the budget bounds the number of turns per cell.
    """

    def cell_expr(start: str) -> str:
        return f"IF({start} < room, 0, 1 + ({start} - room) div (room - history))"

    turn = "struct(rank, start, tokens, role, text)"
    system = "struct(0L AS rank, -system_tokens AS start, system.tokens, system.role, system.text)"
    is_first_in_cell = (
        f"previous_tokens IS NULL OR {cell_expr('start - previous_tokens')} < cell"
    )
    entries = [
        ("true", "cell", "start >= 0", turn),
        (
            f"start >= 0 AND {cell_expr('start + history')} > cell",
            "cell + 1",
            "false",
            turn,
        ),
        (
            f"system IS NOT NULL AND cell > 0 AND ({is_first_in_cell})",
            "cell",
            "false",
            system,
        ),
    ]
    entries_sql = ", ".join(
        f"IF({condition}, struct({cell} AS cell, {is_new} AS is_new, {turn_expr} AS turn), NULL)"
        for condition, cell, is_new, turn_expr in entries
    )
    exploded = with_columns(turns, cell=cell_expr("start")).selectExpr(
        "conv_id", "room", "history", f"inline(array_compact(array({entries_sql})))"
    )
    cells = aggregate(
        exploded,
        ["conv_id", "cell", "room", "history"],
        turns="sort_array(collect_set(turn))",
        first_start="coalesce(min(turn.start) FILTER (WHERE is_new), 0)",
        last_start="coalesce(max(turn.start) FILTER (WHERE is_new), 0)",
        last_end="max(turn.start + turn.tokens)",
    )
    return cells.filter("cell = 0 OR first_start > 0")


def _build_windows(cells: DataFrame) -> DataFrame:
    """Build one window per cell, or two if the cell's last turn overflows the budget."""
    spans = """IF(
        last_end - first_start <= room OR first_start = last_start,
        array(struct(first_start AS low, last_end AS high)),
        array(
            struct(first_start AS low, last_start AS high),
            struct(last_start AS low, last_end AS high)))"""
    history_start = "least(low, greatest(low - history, high - room))"
    return with_columns(
        cells.selectExpr("conv_id", "room", "history", "turns", f"inline({spans})"),
        turns=f"filter(turns, t -> t.start < 0 OR t.start >= {history_start} AND t.start < high)",
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    role = f"coalesce({_escape('t.role', _ROLE_ESCAPES)}, {_NULL_ROLE})"
    escaped_turns = f"""transform(turns, t -> struct(
        t.rank AS rank,
        t.tokens AS tokens,
        low = 0 OR t.start >= low AS is_new,
        t.role <=> 'assistant' AS is_target,
        concat({literal(TURN_START)}, {role}, '\\n') AS header,
        {_escape("t.text", _TEXT_ESCAPES)} AS body))"""
    rendered_turn = f"concat(p.header, p.body, {literal(TURN_END)})"
    turn_chars = f"length(p.header) + length(p.body) + {len(TURN_END)}"
    span = "struct(done.chars + length(p.header) AS start, length(p.body) AS length)"
    loss_spans = f"""aggregate(
        pieces,
        struct(0 AS chars, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (done, p) -> struct(
            done.chars + {turn_chars} AS chars,
            IF(p.is_new AND p.is_target, array_append(done.spans, {span}), done.spans) AS spans),
        done -> done.spans)"""
    texts = windows.selectExpr("conv_id", f"{escaped_turns} AS pieces").selectExpr(
        "conv_id",
        "filter(pieces, p -> p.is_new)[0].rank AS first_turn",
        f"array_join(transform(pieces, p -> {rendered_turn}), '') AS text",
        f"aggregate(pieces, 0, (n, p) -> n + IF(p.is_new, 0, {turn_chars})) AS repeated_chars",
        f"{loss_spans} AS loss_spans",
        "aggregate(pieces, 0L, (n, p) -> n + p.tokens) AS n_tokens",
    )
    return with_columns(texts, over_budget=f"n_tokens > {budget}")


def _escape(text: str, escapes: dict[str, str]) -> str:
    for raw, escaped in escapes.items():
        text = f"replace({text}, {literal(raw)}, {literal(escaped)})"
    return text


def _unescape(text: str, escapes: dict[str, str]) -> str:
    for raw, escaped in reversed(escapes.items()):
        text = f"replace({text}, {literal(escaped)}, {literal(raw)})"
    return text
