"""Exact membership tests in Spark SQL using a Bloom filter cascade (Larisch et al., 2017)."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, literal
from peerrank.runtime import materialize

# Each level is sent to tasks as a literal, so its size in 64-bit words is capped. This allows
# about five million member keys, regardless of the universe size.
MAX_LEVEL_WORDS = 1 << 22
# Target ratio of inserted keys to false positives at each level.
LEVEL_SHRINK_FACTOR = 8


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter over strings, with hash functions seeded by `depth`."""

    depth: int
    probes: int
    words: list[int]

    @classmethod
    def build(
        cls, keys_df: DataFrame, n_keys: int, n_excluded: int, depth: int
    ) -> BloomLevel:
        """Build a filter on the `key` column, tuning its false positive rate to `n_excluded`."""
        probes = max(
            2, math.ceil(math.log2(LEVEL_SHRINK_FACTOR * max(n_excluded, 1) / n_keys))
        )
        n_words = math.ceil(n_keys * probes / math.log(2) / 64)
        if n_words > MAX_LEVEL_WORDS:
            raise ValueError(f"{n_keys:,} keys are too many for one cascade")
        word_index, bit_index = _probe_position("key", depth, n_words)
        probes_df = keys_df.selectExpr(
            "key", f"explode(sequence(1, {probes})) AS probe"
        )
        bits_df = probes_df.selectExpr(
            f"{word_index} AS word", f"shiftleft(1L, {bit_index}) AS bits"
        )
        words_df = aggregate(bits_df, ["word"], bits="bit_or(bits)")
        words = [0] * n_words
        for index, value in words_df.collect():
            words[index] = value
        return cls(depth, probes, words)

    def may_contain(self, key: str) -> str:
        """Build a predicate that matches every inserted key, with possible false positives."""
        word_index, bit_index = _probe_position(key, self.depth, len(self.words))
        words = f"from_json({literal(json.dumps(self.words))}, 'array<bigint>')"
        return f"forall(sequence(1, {self.probes}), probe -> getbit({words}[{word_index}], {bit_index}) = 1)"


@dataclass(frozen=True)
class BloomCascade:
    """An exact, join-free membership filter over a known universe of keys.

    The first level stores the member keys, the second stores the first level's false positives,
    the third stores the members that match the second, and so on until a level has no false
    positives.
    """

    levels: list[BloomLevel]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build a cascade from two DataFrames that each have a string `key` column.

        Duplicate keys are allowed and null keys are ignored. The universe is scanned twice, and
        only keys that match the first level are shuffled.
        """
        included = materialize(members_df.select("key").dropna().distinct(), "keys")
        if not (n_included := included.count()):
            return cls([])
        excluded = universe_df.select("key").dropna()
        n_excluded = aggregate(excluded, n="approx_count_distinct(key)").first().n
        levels = []
        while n_included:
            levels.append(
                BloomLevel.build(included, n_included, n_excluded, depth=len(levels))
            )
            matches = excluded.filter(levels[-1].may_contain("key")).distinct()
            false_positives = materialize(
                matches.join(included, "key", "left_anti"), "keys"
            )
            included, excluded, n_included, n_excluded = (
                false_positives,
                included,
                false_positives.count(),
                n_included,
            )
        return cls(levels)

    def contains(self, key: str) -> str:
        """Build a membership predicate for `key`. It is exact only for keys in the universe."""
        when_clauses = " ".join(
            f"WHEN NOT {level.may_contain(key)} THEN {level.depth % 2 == 1}"
            for level in self.levels
        )
        return f"CASE WHEN {key} IS NULL THEN false {when_clauses} ELSE {len(self.levels) % 2 == 1} END"


def _probe_position(key: str, depth: int, n_words: int) -> tuple[str, str]:
    """Return the word and bit index expressions for a key under hash function number `probe`."""
    key_hash = f"xxhash64({depth}, probe, {key})"
    return (
        f"int(shiftrightunsigned({key_hash}, 6) % {n_words})",
        f"int({key_hash} & 63)",
    )
