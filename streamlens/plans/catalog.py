"""Catalog for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlens.plans import (
    audience,
    chat,
    metrics,
    pages,
    producers,
    telemetry,
    topics,
    video,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            metrics,
            chat,
            topics,
            video,
            telemetry,
            audience,
            producers,
            pages,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
