"""Feature vectors, recency weights and the prepared training set shared across model fits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.columns import FEATURES, LABEL, PANEL_KEY
from peerrank.functions.numeric import is_finite
from peerrank.functions.sql import (
    aggregate,
    with_columns,
    is_in,
    literal,
    name_list,
    quoted,
)
from peerrank.model.folds import number_rows
from peerrank.operators.groups import rows_per_date
from peerrank.runtime import checkpoint
from peerrank.settings import Settings

OLDEST_WEIGHT = 0.1
DAYS_PER_MONTH = 30.44
# MLlib trees do not support missing values, so use a sentinel far below any real value.
MISSING_SENTINEL = -1e30

# Rows per task: enough to amortise task overhead, few enough to keep the bins in memory.
_FEWEST_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 500_000
# Use up to this many minimum-size tasks; beyond that, increase task size before task count.
_MAX_SMALL_TASKS = 64


def feature_matrix(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each row's key, label, ordered feature array (nulls preserved) and null count."""
    matrix = panel.selectExpr(
        *PANEL_KEY, f"{LABEL} AS label", f"array({name_list(features)}) AS features"
    )
    return with_columns(
        matrix, n_missing="size(filter(features, value -> value IS NULL))"
    )


def with_vectors(
    panel: DataFrame, features: Sequence[str] = FEATURES, flagged: Sequence[int] = ()
) -> DataFrame:
    """Add the MLlib vector `features`: the values, then a missing indicator per `flagged` index.

    Values are rounded to single precision. Sums over a shuffle can differ in their last bits from
    run to run, and a tree would otherwise treat that noise as a difference between rows.
    """
    return _assemble_vectors(_with_float_features(panel, features), flagged)


def _with_float_features(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `features` as a single-precision array, which is half the size of the vector."""
    return with_columns(
        panel, features=f"array({', '.join(f'float({quoted(x)})' for x in features)})"
    )


def _assemble_vectors(rows: DataFrame, flagged: Sequence[int]) -> DataFrame:
    """Convert the `features` array to an MLlib vector with missing indicators appended.

    A rare sentinel shares the lowest bin with real values, so a split can only isolate missing
    values through the indicator.
    """
    imputed_expr = (
        f"IF({is_finite('value')}, double(value), {literal(MISSING_SENTINEL)})"
    )
    indicators = ", ".join(
        f"IF({is_finite(f'features[{i}]')}, 0D, 1D)" for i in flagged
    )
    values = F.expr(
        f"concat(transform(features, value -> {imputed_expr}), array({indicators}))"
    )
    return rows.withColumn("features", array_to_vector(values))


def with_recency_weights(
    panel: DataFrame,
    date_counts: Mapping[date, int],
    half_life_months: float = Settings.half_life_months,
) -> DataFrame:
    """Filter to the given dates and add a `weight` that doubles every half-life from the first."""
    first_date = min(date_counts, default=None)
    months_elapsed = (
        f"datediff(date, date({literal(first_date)})) / {literal(DAYS_PER_MONTH)}"
    )
    weight = f"{literal(OLDEST_WEIGHT)} * pow(2, {months_elapsed} / {literal(half_life_months)})"
    return with_columns(panel.filter(is_in("date", date_counts)), weight=weight)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, prepared once and reused across model fits.

    Attributes:
        rows: The panel key, `row_index`, the label, `weight` and `features`.
        dates: The row count per date, in date order.
        features: The feature names, in vector order.
        flagged: The indices of the features that have missing values.
    """

    rows: DataFrame
    dates: Mapping[date, int]
    features: tuple[str, ...]
    flagged: tuple[int, ...] = ()

    @classmethod
    def prepare(
        cls,
        panel: DataFrame,
        min_rows_per_date: int = 1,
        half_life_months: float = Settings.half_life_months,
        features: Sequence[str] = FEATURES,
    ) -> TrainingSet:
        """Index, weight and vectorise the rows on dates with at least `min_rows_per_date` rows.

        MLlib samples split candidates per partition. The rows are therefore partitioned and sorted
        by `row_index` alone, so that the same data gives the same model on a cluster of any size.
        """
        date_counts = rows_per_date(panel, min_rows=min_rows_per_date)
        missing_checks = ", ".join(
            f"count_if({is_finite(quoted(name))}) < count(*)" for name in features
        )
        missing_flags = aggregate(panel, gaps=f"array({missing_checks})").first().gaps
        flagged = tuple(
            position
            for position, has_missing in enumerate(missing_flags)
            if has_missing
        )
        filtered = panel.filter(is_in("date", date_counts))
        float_features = _with_float_features(filtered, features).select(
            *PANEL_KEY, LABEL, "features"
        )
        n_rows = sum(date_counts.values())
        min_partitions = min(_MAX_SMALL_TASKS, 2 + n_rows // _FEWEST_ROWS_PER_TASK)
        n_partitions = max(min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
        partitioned = number_rows(float_features, date_counts).repartition(
            n_partitions, "row_index"
        )
        weighted = with_recency_weights(partitioned, date_counts, half_life_months)
        rows = _assemble_vectors(weighted.sortWithinPartitions("row_index"), flagged)
        return cls(
            checkpoint(rows) if n_rows else rows, date_counts, tuple(features), flagged
        )

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return sum(self.dates.values())
