"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerrank.queries import (
    evaluation,
    factors,
    ingest,
    model,
    stages,
    streams,
    text,
    upkeep,
)

QUERY_PACKAGES = (stages, model, streams, upkeep, factors, text, ingest, evaluation)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in QUERY_PACKAGES
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
