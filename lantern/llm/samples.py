"""Reproducible choices of rows: folds by id, and bounded samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold (0 to folds - 1) of a document: crc32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """All rows, if there are at most `limit`; else about 95 % of `limit`, each row as likely as any other.

    Rows are counted first, so that no task has to gather or sort them.
    """
    count = rows.count()
    return rows if count <= limit else rows.where(F.rand(seed) < 0.95 * limit / count)


def sample_of_each(rows: DataFrame, column: str, limit: int, least: int, seed: int = 0) -> DataFrame:
    """All rows, if there are at most `limit`; else about 95 % of `limit`, and more of rare values of `column`.

    Of each value there are about `least` rows, or all that it has if they are fewer.
    """
    counts = dict(rows.groupBy(column).count().collect())
    share = 0.95 * limit / max(1, sum(counts.values()))
    if sum(counts.values()) <= limit:
        return rows
    return rows.sampleBy(column, {value: min(1.0, max(share, least / n)) for value, n in counts.items()}, seed)
