"""Helpers that shape physical plans: broadcasts and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Counting at most ``max_rows + 1`` rows is a cheap check on a registry or
    lookup table; a larger table is left to the planner, which then picks a
    shuffle join (or broadcasts by its own measured size threshold).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def keep_rows(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated on ``df``'s columns.

    A plain ``where`` is pushed beneath the projections that computed the
    condition's inputs, with their expressions substituted in; for a
    condition built from many derived columns (payload validation) that
    re-evaluates JSON parsing dozens of times per row. Expressing the filter
    as an ``explode`` of a zero- or one-element array keeps it above those
    projections, so each derived column is computed once.
    """
    flag = F.explode(
        F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    )
    return df.select("*", flag.alias("_kept")).drop("_kept")

