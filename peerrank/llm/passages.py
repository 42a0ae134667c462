"""Detect and remove passages that are exact or near duplicates of text in earlier documents.

Seeds are hashes of `seed_words` words, subsampled to the minimum of every `window` consecutive
hashes (minimizers), so two texts that share `seed_words + window - 1` consecutive words share a
seed. Every occurrence of a seed is matched to its first occurrence in the corpus. This links all
copies of a passage to its earliest document with one match per seed, however common the passage
is. Matches are chained per document pair, and only the text around a chain is fetched and aligned.
Unique seeds, and spurious matches whose context cannot align, are filtered out beforehand.

The earliest document with a seed may contain only a fragment of the passage. A second pass
therefore searches long runs of matches that produced no passage, using every shingle of
`min_words` words as a seed. The earliest document with such a seed contains a full passage, so
fragments cannot mask an exact duplicate.

A near duplicate may share no such shingle. A third pass therefore compares spans that are still
uncovered against the later documents that contain their short seeds. Identical spans are
deduplicated to their earliest document, and two spans are paired only if they match at two
positions a passage length apart, so a common line produces no pairs. Words already covered by
adjacent passages are not traced to further sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, over
from peerrank.llm.batches import (
    SAFE_TEXT,
    from_byte_buffers,
    flat_map,
    flat_map_groups,
    build_struct_lists,
    lengths_to_offsets,
    run_starts,
    text_column,
)
from peerrank.llm.chaining import GAP_COST, align_chain, collinear_chains
from peerrank.llm.keys import (
    MAX_BROADCAST_ROWS,
    Salting,
    materialize_lookup,
    deduplicate_by_id,
)
from peerrank.llm.repeats import (
    SEEDING_WEIGHT,
    find_repeated_seeds,
    may_align_batch,
    with_word_hashes,
)
from peerrank.llm.spans import SPAN_SCHEMA, common_seeds, generate_keyed_spans
from peerrank.llm.words import TokenizedTexts, is_space
from peerrank.operators.joins import salted_join
from peerrank.runtime import configured, empty_table, materialize, max_group_rows

# Approximate number of seeds per task when extracting excerpts from a heavily copied document.
SEEDS_PER_REQUEST = 4096
# Approximate number of a key's uncovered spans that one task compares with that key's sources.
SPANS_PER_TASK = 64
# An alignment ending within this many words of its excerpt's boundary may extend past it.
EDGE_WORDS = 25
# The excerpt is then refetched with its margin multiplied by this factor.
WIDENING_FACTOR = 16
# If chains reference at most this fraction of the documents, materialize those separately.
TEXT_PRUNING_THRESHOLD = 1 / 8
# Maximum number of word ranges to broadcast when joining to the texts for reseeding.
FEW_STRETCHES = 250_000

# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_IS_SPACE = is_space(np.arange(256)).tobytes()
_FIRST_WINDOW = "position - lead"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PAIR_KEY = ["doc_id", "source_doc_id"]
_CHAIN_KEY = [*_PAIR_KEY, "chain"]
_SOURCE_COLUMNS = ["source_doc_id", "source_position"]
_SEED_SCHEMA = "doc_id bigint, seed bigint, position int, lead int, n_windows int"
_MATCH_SCHEMA = "doc_id bigint, position int, source_doc_id bigint, source_position int"
_SIDE_SCHEMA = (
    "doc_id bigint, source_doc_id bigint, chain int, owner bigint, seeds binary"
)
_PASSAGE_SCHEMA = (
    "doc_id bigint, start int, end int, source_doc_id bigint, source_start int, source_end int, "
    "n_words int, identity double, first_word int, open_chain int"
)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 4,
    window: int = 4,
) -> DataFrame:
    """Find passages of at least `min_words` words that also occur in a document with a smaller id.

    Returns `doc_id`, `start` and `end` (zero-based code point offsets), the earlier document's
    `source_doc_id`, `source_start` and `source_end`, `n_words`, and `identity` (one minus the word
    edit rate, at least `min_identity`). Words are delimited by ASCII whitespace. Every run of
    `min_words` words found in an earlier document overlaps a returned passage, so none remains
    intact after `remove_passages`.

    Any 50 words at identity 0.8 contain four consecutive unedited words, hence the default seed
    length. A shared seed is guaranteed with `seed_words + window - 1` such words, and likely with
    fewer.

    Texts are searched in full regardless of length. Null, empty and short texts yield no passages,
    and repeats within a document are ignored. Rows with a null id are skipped, and duplicate ids
    keep the row whose text sorts last. Empty input gives an empty result.
    """
    if min(seed_words, window) < 1 or seed_words + window - 1 > min_words:
        raise ValueError("a passage of min_words must hold a whole window of seeds")
    if not 0 < min_identity <= 1:
        raise ValueError("the identity lies above 0 and up to 1")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna(subset="doc_id")
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        passages = _search_passages(
            deduplicate_by_id(texts), min_words, min_identity, seed_words, window
        )
    return _drop_nested_passages(passages.drop("first_word"))


def _search_passages(
    texts: DataFrame, min_words: int, min_identity: float, seed_words: int, window: int
) -> DataFrame:
    """Run all three search passes and return the materialized passages, including nested ones."""
    align_matches = partial(
        _passages_along, texts=texts, min_words=min_words, min_identity=min_identity
    )
    minimizers = partial(_compute_minimizers, seed_words=seed_words, window=window)
    traced = materialize(
        find_repeated_seeds(texts, minimizers, _SEED_SCHEMA, traced=True), "seeds"
    )
    seeds = traced.drop(*_SOURCE_COLUMNS)
    matches = _match_traced_seeds(traced)
    passages = align_matches(matches, seed_words, screened=True)

    window_words = seed_words + window - 1
    filter_long_runs = partial(
        _filter_long_runs, min_windows=min_words - window_words + 1
    )
    matches = _drop_covered_by_longest(
        matches.drop(*_SOURCE_COLUMNS), passages, window_words
    )
    matches = materialize(
        _drop_covered_matches(matches, passages, window_words), "matches"
    )
    unresolved_seeds = materialize_lookup(
        filter_long_runs(matches).select("seed").distinct()
    )
    if not unresolved_seeds.isEmpty():
        runs = filter_long_runs(seeds.join(unresolved_seeds, "seed", "left_semi"))
        full_seeds = materialize(
            _full_length_seeds(runs, texts, window_words, min_words), "seeds"
        )
        full_matches = _first_per_block(_match_seeds(full_seeds), min_words)
        passages = passages.union(align_matches(full_matches, min_words))
        matches = _drop_covered_matches(matches, passages, window_words)

    spans = _spans_around(matches, seeds, texts, seed_words, min_words, min_identity)
    return _add_later_source_passages(
        passages, spans, texts, seed_words, min_words, min_identity
    )


def _add_later_source_passages(
    found: DataFrame,
    spans: DataFrame,
    texts: DataFrame,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Extend `found` with passages from the spans that it does not yet cover."""
    min_extents = min_words - seed_words, int(min_identity * min_words) - seed_words
    full_spans = spans.filter("n_windows > 0")
    unresolved = full_spans.filter("doc_id > array_max(key)")
    # A full span's earliest document resolves most copies, which avoids comparing them pairwise.
    for source_spans, dedup_cols in ((full_spans, ["key"]), (spans, ["key", "seeds"])):
        uncovered = _filter_uncovered(
            unresolved, found, f"position + n_windows + {min_words - 1}"
        )
        unresolved = materialize(
            _drop_covered_matches(uncovered, found, min_words), "spans"
        )
        if unresolved.isEmpty():
            break
        matches = _span_matches(unresolved, source_spans, dedup_cols, *min_extents)
        new_matches = materialize(
            _filter_uncovered_pairs(matches, found, seed_words), "matches"
        )
        if not new_matches.isEmpty():
            found = found.union(
                _passages_along(new_matches, seed_words, texts, min_words, min_identity)
            )
    return found


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all of `docs` with `passages` removed from the text, keeping first occurrences.

    Duplicate ids keep only the row that `find_repeated_passages` searched.
    """
    ranges = aggregate(
        passages, ["doc_id"], cuts="sort_array(collect_set(struct(start, end)))"
    )
    remaining_text = """aggregate(
        cuts,
        struct(0 AS done, '' AS kept),
        (so_far, cut) -> struct(
            greatest(so_far.done, cut.end) AS done,
            so_far.kept || substr(row.text, so_far.done + 1, cut.start - so_far.done) AS kept),
        so_far -> so_far.kept || substr(row.text, so_far.done + 1))"""
    rows = deduplicate_by_id(docs).selectExpr("doc_id", "struct(*) AS row")
    updated_row = F.col("row").withField(
        "text", F.expr(f"coalesce({remaining_text}, row.text)")
    )
    return (
        salted_join(rows, ranges, ["doc_id"], "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _explode_seeds(seed_words: int, window: int) -> Column:
    """Explode `text` into one row per seed.

    Each seed is the minimizer of `n_windows` windows, the first starting `lead` words before it.
    """
    minimizers = text_column(
        lambda: partial(_compute_minimizers, seed_words=seed_words, window=window),
        "array<struct<seed: bigint, position: int, lead: int, n_windows: int>>",
        SEEDING_WEIGHT,
    )
    return F.inline(minimizers)


def _match_traced_seeds(seeds: DataFrame) -> DataFrame:
    """Match the traced output of `find_repeated_seeds` to its sources, like `_match_seeds`.

    Only frequent seeds lack a source and need a join.
    """
    frequent = seeds.filter("source_doc_id IS NULL").drop(*_SOURCE_COLUMNS)
    earliest = seeds.filter("doc_id = source_doc_id AND position = source_position")
    sources = earliest.join(
        materialize_lookup(frequent.select("seed").distinct()), "seed", "left_semi"
    )
    joined = salted_join(frequent, sources.select("seed", *_SOURCE_COLUMNS), ["seed"])
    return seeds.unionByName(materialize(joined, "matches")).filter(
        "doc_id > source_doc_id"
    )


def _match_seeds(seeds: DataFrame) -> DataFrame:
    """Return seeds found in an earlier document, with `source_doc_id` and `source_position`."""
    shared = _shared_seeds(
        seeds, source_position="min_by(position, IF(is_first, doc_id, NULL))"
    )
    return shared.filter("doc_id > source_doc_id").drop("is_first")


def _shared_seeds(seeds: DataFrame, /, **agg_exprs: str) -> DataFrame:
    """Return seeds that occur more than once, with their earliest document and any `agg_exprs`."""
    seed_stats = aggregate(
        seeds,
        ["seed"],
        source_doc_id="min(doc_id)",
        occurrences="count(*)",
        **agg_exprs,
    )
    shared = materialize(seed_stats.filter("occurrences > 1"), "seeds")
    if shared.count() <= MAX_BROADCAST_ROWS:
        return seeds.join(F.broadcast(shared.drop("occurrences")), "seed")
    bucket_size = max(1, max_group_rows(seeds.sparkSession))
    hot_seeds = shared.filter(f"occurrences > {bucket_size}")
    salting = Salting.of(hot_seeds, ["seed"], bucket_size, size="sum(occurrences)")
    salted = salting.deal(seeds, "doc_id, position")
    joined = salted.join(salting.repeat(shared), ["seed", "salt"])
    return joined.drop("occurrences", "salt", "parts")


def _passages_along(
    matches: DataFrame,
    seed_words: int,
    texts: DataFrame,
    min_words: int,
    min_identity: float,
    screened: bool = False,
) -> DataFrame:
    """Chain the matches of each document pair and align the texts along every chain.

    If an alignment ends near an excerpt boundary, the excerpts are widened until the texts diverge.
    `screened` prefilters the chains, which does not affect the result and is faster when most
    matches are spurious.
    """
    packed = matches.selectExpr(
        *_PAIR_KEY, "shiftleft(bigint(position), 32) + source_position AS matches"
    )
    schema = f"{_SIDE_SCHEMA}, first int, last int"
    fast_paths = (_single_match_sides, _single_chain_sides)
    sides = flat_map_groups(
        packed, _PAIR_KEY, "matches", _chain_sides, schema, *fast_paths
    )
    sides = materialize(sides, "chains")

    def align(
        margin: int, _: int, __: int, chain: int, side_pair: list[dict]
    ) -> Iterator[tuple]:
        return _align_passages(
            chain, side_pair, seed_words, min_words, min_identity, margin
        )

    results, margin = [], max(min_words, 2 * EDGE_WORDS)
    if screened:
        sides = _filter_candidate_sides(
            sides, texts, seed_words, min_words, min_identity, margin
        )
    else:
        texts = _prune_texts(texts, sides)
    while True:
        excerpts = _excerpts(sides, texts, seed_words, margin)
        excerpts = excerpts.selectExpr(
            *_CHAIN_KEY, "struct(owner, seeds, offset, excerpt) AS side"
        )
        rows = flat_map_groups(
            excerpts, _CHAIN_KEY, "side.owner", partial(align, margin), _PASSAGE_SCHEMA
        )
        aligned = materialize(rows, "passages")
        results.append(aligned.filter("open_chain IS NULL").drop("open_chain"))
        open_chains = (
            with_columns(aligned, chain="open_chain").select(_CHAIN_KEY).dropna()
        )
        if open_chains.isEmpty():
            return reduce(DataFrame.union, results)
        sides = materialize(
            _sides_to_widen(sides, open_chains, margin - EDGE_WORDS), "chains"
        )
        margin *= WIDENING_FACTOR


def _prune_texts(texts: DataFrame, sides: DataFrame) -> DataFrame:
    """Keep only the texts that `sides` references, if few, so widening avoids a full scan."""
    doc_ids = materialize_lookup(sides.selectExpr("owner AS doc_id").distinct())
    if doc_ids.count() > TEXT_PRUNING_THRESHOLD * texts.count():
        return texts
    return materialize(texts.join(doc_ids, "doc_id", "left_semi"), "texts")


def _filter_candidate_sides(
    sides: DataFrame,
    texts: DataFrame,
    seed_words: int,
    min_words: int,
    min_identity: float,
    margin: int,
) -> DataFrame:
    """Keep both sides of the chains whose excerpts may contain a passage or need widening."""
    min_length = min(min_words, seed_words + margin - EDGE_WORDS + 1)

    def prefilter(chains: pa.RecordBatch) -> tuple[list, pa.RecordBatch]:
        hashes = chains["sides"].flatten().field("marks")
        return [], chains.filter(
            may_align_batch(hashes[::2], hashes[1::2], min_length, min_identity)
        )

    def explode_sides(
        doc_id: int, source_doc_id: int, chain: int, side_pair: list[dict]
    ) -> Iterator[tuple]:
        for side in side_pair:
            yield doc_id, source_doc_id, chain, side["owner"], side["seeds"]

    with_start = with_columns(sides, start=f"greatest(first - {margin}, 0)")
    hashed = with_word_hashes(
        with_columns(with_start, n_words=f"last + {seed_words + margin} - start"), texts
    )
    hashed = hashed.selectExpr(*_CHAIN_KEY, "struct(owner, seeds, marks) AS sides")
    candidates = flat_map_groups(
        hashed, _CHAIN_KEY, "sides.owner", explode_sides, _SIDE_SCHEMA, prefilter
    )
    return materialize(candidates, "chains")


def _sides_to_widen(
    sides: DataFrame, chains: DataFrame, aligned_words: int
) -> DataFrame:
    """Return both sides of `chains`, whose texts align for `aligned_words` beyond their seeds.

    Chains that start closer together than that and match the same source positions indicate
    repetitive text. Only the first and last are kept, since together they cover the same range.
    """
    sources = sides.filter("owner = source_doc_id").join(
        materialize_lookup(chains), _CHAIN_KEY
    )
    blocks = with_columns(sources, block=f"chain div {aligned_words}")
    group_cols = ["doc_id", "source_doc_id", "seeds", "block"]
    outer_chains = aggregate(blocks, group_cols, chains="array(min(chain), max(chain))")
    chain_keys = with_columns(outer_chains, chain="explode(chains)").select(_CHAIN_KEY)
    return sides.join(materialize_lookup(chain_keys), _CHAIN_KEY, "left_semi")


def _drop_covered_by_longest(
    matches: DataFrame, passages: DataFrame, window_words: int
) -> DataFrame:
    """Drop matches covered by their document's longest passage.

    This removes most matches before the window function in `_drop_covered_matches`.
    """
    longest = aggregate(
        passages, ["doc_id"], passage="max(struct(n_words, first_word))"
    )
    joined = matches.join(
        materialize_lookup(longest.select("doc_id", "passage.*")), "doc_id", "left"
    )
    bounds = f"first_word - {window_words - 1} AND first_word + n_words - n_windows"
    return joined.filter(f"({_FIRST_WINDOW} BETWEEN {bounds}) IS NOT TRUE").select(
        matches.columns
    )


def _drop_covered_matches(
    matches: DataFrame, passages: DataFrame, window_words: int
) -> DataFrame:
    """Drop matches whose windows all overlap a single passage in the same document."""
    intervals = passages.selectExpr(
        "doc_id",
        f"first_word - {window_words - 1} AS place",
        "first_word + n_words AS end_word",
    )
    events = with_columns(matches, place=_FIRST_WINDOW).unionByName(
        intervals, allowMissingColumns=True
    )
    window_spec = over(["doc_id"], "place, n_windows NULLS FIRST", _CUMULATIVE_FRAME)
    coverage = with_columns(events, covered=f"coalesce(max(end_word) {window_spec}, 0)")
    return coverage.filter("place + n_windows > covered").select(matches.columns)


def _filter_uncovered(rows: DataFrame, passages: DataFrame, end: str) -> DataFrame:
    """Keep rows with a word in [`position`, `end`) that no passage in their document covers."""
    order = "first_word, end_word"
    intervals = passages.selectExpr(
        "doc_id", "first_word", "first_word + n_words AS end_word"
    )
    is_contiguous = (
        f"first_word <= max(end_word) {over(['doc_id'], order, _PRECEDING_ROWS_FRAME)}"
    )
    merged = with_columns(
        intervals, begin=f"IF({is_contiguous}, NULL, first_word)"
    ).selectExpr(
        "doc_id", f"max(begin) {over(['doc_id'], order)} AS position", "end_word"
    )
    events = rows.unionByName(merged, allowMissingColumns=True)
    coverage = with_columns(
        events, covered=f"coalesce(max(end_word) {over(['doc_id'], 'position')}, 0)"
    )
    return coverage.filter(f"end_word IS NULL AND {end} > covered").select(rows.columns)


def _filter_uncovered_pairs(
    matches: DataFrame, passages: DataFrame, seed_words: int
) -> DataFrame:
    """Keep the matches of document pairs whose first and last match span an uncovered word."""
    collect_expr = "collect_list(struct(position, source_position))"
    pairs = aggregate(
        matches,
        _PAIR_KEY,
        position="min(position)",
        last="max(position)",
        found=collect_expr,
    )
    return _filter_uncovered(pairs, passages, f"last + {seed_words}").selectExpr(
        *_PAIR_KEY, "inline(found)"
    )


def _filter_long_runs(seeds: DataFrame, min_windows: int) -> DataFrame:
    """Keep seeds whose `run` covers at least `min_windows` consecutive windows."""
    window_spec = over(["doc_id"], "position", _CUMULATIVE_FRAME)
    runs = with_columns(
        seeds, run=f"{_FIRST_WINDOW} + n_windows - sum(n_windows) {window_spec}"
    )
    with_length = with_columns(
        runs, run_windows="sum(n_windows) OVER (PARTITION BY doc_id, run)"
    )
    return with_length.filter(f"run_windows >= {min_windows}")


def _full_length_seeds(
    runs: DataFrame, texts: DataFrame, window_words: int, min_words: int
) -> DataFrame:
    """Generate a seed of `min_words` words at every position within the windows of each run."""
    last = f"min({_FIRST_WINDOW}) + sum(n_windows) - 1"
    bounds = aggregate(
        runs, ["doc_id", "run"], first=f"min({_FIRST_WINDOW})", last=last
    )
    seeds = _dense_seeds(bounds, texts, window_words, min_words)
    return with_columns(
        seeds, is_first="position = min(position) OVER (PARTITION BY doc_id, seed)"
    )


def _dense_seeds(
    bounds: DataFrame, texts: DataFrame, tail_words: int, seed_words: int
) -> DataFrame:
    """Generate every seed in the word range [`first`, `last + tail_words`), without subsampling."""

    def to_side(doc_id: int, first: int, last: int) -> Iterator[tuple]:
        yield doc_id, doc_id, first, doc_id, np.array([first, last], "<i4").tobytes()

    sides = materialize(
        flat_map(bounds.select("doc_id", "first", "last"), to_side, _SIDE_SCHEMA),
        "runs",
    )
    excerpts = _excerpts(
        sides, texts, tail_words, margin=0, broadcast=sides.count() <= FEW_STRETCHES
    )
    excerpt_texts = excerpts.withColumnRenamed("excerpt", "text")
    seeds = excerpt_texts.select(
        "doc_id", "chain", _explode_seeds(seed_words, window=1)
    )
    return seeds.selectExpr("doc_id", "seed", "chain + position AS position")


def _group_nearby_seeds(
    seeds: DataFrame, max_gap: int, min_extent: int, /, **agg_exprs: str
) -> DataFrame:
    """Group seeds at most `max_gap` apart, keeping groups where `last - first >= min_extent`."""
    gap = f"position - lag(position) {over(['doc_id'], 'position')}"
    flagged = with_columns(seeds, begins=f"IF({gap} <= {max_gap}, 0, 1)")
    numbered = with_columns(
        flagged, run=f"sum(begins) {over(['doc_id'], 'position', _CUMULATIVE_FRAME)}"
    )
    bounds = {"first": "min(position)", "last": "max(position)"}
    groups = aggregate(numbered, ["doc_id", "run"], **bounds, **agg_exprs)
    return groups.filter(f"last - first >= {min_extent}")


def _spans_around(
    matches: DataFrame,
    seeds: DataFrame,
    texts: DataFrame,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Generate keyed spans around groups of matches that cover at least half a passage.

    All documents containing those seeds are considered. The text is reseeded at every word,
    because minimizers cannot distinguish a passage from a fragment that is one word shorter.
    """
    half = (min_words + 1) // 2
    unresolved = _group_nearby_seeds(
        matches, half, half - seed_words, seeds="collect_set(seed)"
    )
    unresolved = materialize_lookup(
        unresolved.selectExpr("explode(seeds) AS seed").distinct()
    )
    if unresolved.isEmpty():
        return empty_table(seeds.sparkSession, SPAN_SCHEMA)
    groups = _group_nearby_seeds(
        seeds.join(unresolved, "seed", "left_semi"), half, half - seed_words
    )
    prev_end = f"lag(last + {half}) {over(['doc_id'], 'first')}"
    bounds = with_columns(
        groups,
        first=f"greatest(first - {half}, {prev_end} + 1, 0)",
        last=f"last + {half}",
    )
    dense = materialize(_dense_seeds(bounds, texts, seed_words, seed_words), "seeds")
    shared = _shared_seeds(dense).select("doc_id", "position", "seed", "source_doc_id")
    min_extent = int(min_identity * min_words) - seed_words

    def build_spans(
        doc_id: int, positions: list[int], *columns: list[int]
    ) -> Iterator[tuple]:
        breaks = 1 + np.flatnonzero(np.diff(positions) > half)
        for first, end in pairwise([0, *breaks.tolist(), len(positions)]):
            if positions[end - 1] - positions[first] >= min_extent:
                segment = (column[first:end] for column in (positions, *columns))
                yield from generate_keyed_spans(
                    doc_id, *segment, seed_words, min_words, min_identity
                )

    return materialize(
        flat_map_groups(shared, ["doc_id"], "position", build_spans, SPAN_SCHEMA),
        "spans",
    )


def _span_matches(
    spans: DataFrame,
    source_spans: DataFrame,
    dedup_cols: list[str],
    reach: int,
    source_reach: int,
) -> DataFrame:
    """Find the seeds that `spans` share with `source_spans` from earlier documents.

    Source spans are deduplicated on `dedup_cols`, keeping the earliest. A span that repeats within
    a document is compared once for all its positions.
    """
    source_spans = source_spans.join(
        materialize_lookup(spans.select("key").distinct()), "key", "left_semi"
    )
    earliest = aggregate(
        source_spans, dedup_cols, source="min(struct(doc_id, position, seeds))"
    )
    salting = Salting.of(spans, ["key"], SPANS_PER_TASK)
    sources = salting.repeat(earliest.select("key", "source"))
    distinct = aggregate(
        spans, ["doc_id", "key", "seeds"], positions="collect_list(position)"
    )
    joined = salting.deal(distinct, "doc_id, seeds").join(sources, ["key", "salt"])
    pairs = joined.filter("doc_id > source.doc_id").select(
        "doc_id", "positions", "seeds", "source"
    )
    matches = flat_map(
        pairs,
        partial(common_seeds, reach=reach, source_reach=source_reach),
        _MATCH_SCHEMA,
    )
    group_cols = ["doc_id", "source_doc_id", "position"]
    return aggregate(matches, group_cols, source_position="min(source_position)")


def _first_per_block(matches: DataFrame, seed_words: int) -> DataFrame:
    """Keep the first match per block of `seed_words` positions, as its seed overlaps the rest.

    A text that repeats one line would otherwise start a chain at every repetition.
    """
    return aggregate(
        with_columns(matches, block=f"position div {seed_words}"),
        ["doc_id", "block"],
        source_doc_id="min_by(source_doc_id, position)",
        source_position="min_by(source_position, position)",
        position="min(position)",
    )


def _compute_minimizers(texts: pa.Array, seed_words: int, window: int) -> pa.Array:
    hashes, text_indices = TokenizedTexts.as_written(texts).shingles(seed_words)
    count = max(len(text_indices) - window + 1, 0)
    min_hashes = hashes[:count]
    offsets = np.zeros(count, np.int32)
    for offset in range(1, window):
        shifted = hashes[offset : offset + count]
        offsets = np.maximum(offsets, (shifted < min_hashes) * np.int32(offset))
        min_hashes = np.minimum(min_hashes, shifted)
    windows = np.flatnonzero(text_indices[:count] == text_indices[window - 1 :])
    seeds = min_hashes[windows].view(np.int64)
    offsets = offsets[windows]
    text_starts = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    seed_indices = windows + offsets
    text_indices = text_indices[windows]
    positions = (seed_indices - text_starts[text_indices]).astype(np.int32)

    # Adjacent windows usually share a minimizer, and repetitive text yields an identical one at
    # every word. Keeping one per `window` full windows is enough.
    run_indices = run_starts(seeds, text_indices, positions // window**2)
    return build_struct_lists(
        np.searchsorted(seed_indices[run_indices], text_starts),
        seed=seeds[run_indices],
        position=positions[run_indices],
        lead=offsets[run_indices],
        n_windows=np.diff(run_indices, append=len(windows)).astype(np.int32),
    )


def _chain_sides(
    doc_id: int, source_doc_id: int, matches: list[int]
) -> Iterator[tuple]:
    """Yield two rows per chain, one for each document. A chain's id is its first position."""
    for chain in collinear_chains(
        [divmod(match, 1 << 32) for match in sorted(matches)]
    ):
        for owner, positions in zip((doc_id, source_doc_id), np.array(chain, "<i4").T):
            bounds = int(positions[0]), int(positions[-1])
            yield doc_id, source_doc_id, chain[0][
                0
            ], owner, positions.tobytes(), *bounds


def _single_match_sides(pairs: pa.RecordBatch) -> tuple[list, pa.RecordBatch]:
    """Vectorized `_chain_sides` for pairs with a single match.

    Returns the output columns and the remaining pairs.
    """
    is_single_match = pairs["matches"].value_lengths().to_numpy() == 1
    doc_ids, source_ids, matches = pairs.filter(is_single_match).columns
    positions = np.concatenate(np.divmod(matches.flatten().to_numpy(), 1 << 32)).astype(
        "<i4"
    )
    seeds = from_byte_buffers(
        positions, 4 * np.arange(len(positions) + 1), pa.large_binary()
    )
    key = [np.tile(x, 2) for x in (doc_ids, source_ids, positions[: len(doc_ids)])]
    owners = pa.concat_arrays([doc_ids, source_ids])
    return [*key, owners, seeds.cast(pa.binary()), positions, positions], pairs.filter(
        ~is_single_match
    )


def _single_chain_sides(pairs: pa.RecordBatch) -> tuple[list, pa.RecordBatch]:
    """Vectorized `_chain_sides` for pairs whose sorted matches form a single chain.

    Returns the output columns and the remaining pairs.
    """
    rows = pairs["matches"].value_parent_indices().to_numpy()
    matches = pairs["matches"].flatten().to_numpy()
    positions = np.stack([matches >> 32, matches & 0xFFFFFFFF])
    gaps, source_gaps = np.diff(positions)
    breaks = (source_gaps <= 0) | (GAP_COST * (gaps + source_gaps) >= 1)
    is_single_chain = np.ones(len(pairs), bool)
    is_single_chain[rows[1:][breaks & (rows[1:] == rows[:-1])]] = False
    doc_ids, source_ids, chains = pairs.filter(is_single_chain).columns
    positions = positions.astype("<i4").compress(is_single_chain[rows], axis=1).ravel()
    offsets = lengths_to_offsets(np.tile(chains.value_lengths(), 2))
    seeds = from_byte_buffers(positions, 4 * offsets, pa.large_binary()).cast(
        pa.binary()
    )
    first_positions = positions[offsets[:-1]]
    last_positions = positions[offsets[1:] - 1]
    key = [
        np.tile(x, 2) for x in (doc_ids, source_ids, first_positions[: len(doc_ids)])
    ]
    owners = pa.concat_arrays([doc_ids, source_ids])
    return [*key, owners, seeds, first_positions, last_positions], pairs.filter(
        ~is_single_chain
    )


def _excerpts(
    sides: DataFrame,
    texts: DataFrame,
    seed_words: int,
    margin: int,
    broadcast: bool = False,
) -> DataFrame:
    """Extract the text for each side of a chain, padded by `margin` words at both ends.

    Sides are joined to their document in bounded batches, so a text is tokenized once per batch.
    """
    salting = Salting.of(
        sides, ["owner"], SEEDS_PER_REQUEST, size="sum(length(seeds) / 4)"
    )
    requests = aggregate(
        salting.deal(sides, "doc_id, source_doc_id, chain"),
        ["owner", "salt"],
        sides="collect_list(struct(doc_id, source_doc_id, chain, seeds))",
    )
    owners = materialize_lookup(sides.select("owner").distinct())
    owner_texts = texts.selectExpr("doc_id AS owner", "text").join(
        owners, "owner", "left_semi"
    )

    def extract_excerpts(
        owner: int, text: str, requested_sides: list[dict]
    ) -> Iterator[tuple]:
        starts = np.append(_word_spans(text)[:, 0], len(text))
        for side in requested_sides:
            seeds = np.frombuffer(side["seeds"], "<i4")
            first = max(int(seeds[0]) - margin, 0)
            last = min(int(seeds[-1]) + seed_words + margin, len(starts) - 1)
            offset = int(starts[first])
            excerpt = text[starts[first] : starts[last]]
            yield *map(side.get, _CHAIN_KEY), owner, (
                seeds - first
            ).tobytes(), offset, excerpt

    requests = requests.hint("broadcast" if broadcast else "merge")
    joined = requests.join(salting.repeat(owner_texts), ["owner", "salt"])
    schema = f"{_SIDE_SCHEMA}, offset int, excerpt string"
    return flat_map(
        joined.selectExpr("owner", SAFE_TEXT + " AS text", "sides"),
        extract_excerpts,
        schema,
    )


def _align_passages(
    first_position: int,
    sides: list[dict],
    seed_words: int,
    min_words: int,
    min_identity: float,
    margin: int,
) -> Iterator[tuple]:
    """Yield a chain's aligned passages, plus an `open_chain` row if they may extend further."""
    source, copy = sides
    words, source_words = (side["excerpt"].encode().split() for side in (copy, source))
    chain = list(
        zip(*(np.frombuffer(side["seeds"], "<i4").tolist() for side in (copy, source)))
    )
    alignments = align_chain(
        words, source_words, chain, seed_words, min_identity, min_words
    )
    (first, source_first), (last, source_last) = chain[0], chain[-1]
    left_extensions = (
        max(first - x.start, source_first - x.source_start) for x in alignments
    )
    right_extensions = (
        max(x.end - last, x.source_end - source_last) - seed_words for x in alignments
    )
    if max([0, *left_extensions, *right_extensions]) > margin - EDGE_WORDS:
        yield copy["owner"], None, None, source["owner"], *[None] * 5, first_position
    if passages := [
        passage for passage in alignments if passage.end - passage.start >= min_words
    ]:
        spans = copy["offset"] + _word_spans(copy["excerpt"])
        source_spans = source["offset"] + _word_spans(source["excerpt"])
        for passage in passages:
            bounds = spans.item(passage.start, 0), spans.item(passage.end - 1, 1)
            source_bounds = source_spans.item(
                passage.source_start, 0
            ), source_spans.item(passage.source_end - 1, 1)
            first_word = first_position - chain[0][0] + passage.start
            metrics = passage.end - passage.start, passage.identity(), first_word
            yield copy["owner"], *bounds, source[
                "owner"
            ], *source_bounds, *metrics, None


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    space_mask = np.frombuffer(
        f" {text} ".encode("ascii", "replace").translate(_IS_SPACE), bool
    )
    return (space_mask[1:] != space_mask[:-1]).nonzero()[0].reshape(-1, 2)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document."""
    order = "start, end DESC, source_doc_id, source_start, identity DESC, source_end"
    window_spec = over(["doc_id"], order, _PRECEDING_ROWS_FRAME)
    coverage = with_columns(passages, covered=f"max(end) {window_spec}")
    return coverage.filter("covered IS NULL OR end > covered").drop("covered")
