"""Running sums and row positions that stay balanced when one group is huge.

``sum(...).over(Window.partitionBy(key).orderBy(...))`` sends every row of a
key to one task, so a conversation holding a third of all messages would be
sorted by a single task. ``running_sums`` instead range-partitions on
``(key, order...)``, which lets a hot key span many range partitions; it sums
inside each (range partition, key) slice and adds the sums of the key's
earlier slices, taken from a small per-slice table. A row's position is the
running sum of ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.sources.tables import materialize


def running_sums(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    name: str = "running",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over each row and those before it within its ``key``.

    ``order`` must make the order within a key total (end it with a unique
    column). Also adds ``<name>_total``, the sum over the whole key.
    Without ``num_partitions`` adaptive execution sizes the range partitions;
    coalescing only merges neighbouring ranges, so slices stay in order.
    Pass a narrow DataFrame: the sliced rows are written once to the shared
    folder.
    """
    order_cols = [F.col(c) for c in order]
    range_cols = [F.col(key), *order_cols]
    ranged = (
        df.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else df.repartitionByRange(*range_cols)
    )
    sliced = ranged.withColumns({"_slice": F.spark_partition_id(), "_value": value})
    in_slice = Window.partitionBy("_slice", key)
    upto = in_slice.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumns({"_local": F.sum("_value").over(upto), "_n": F.sum("_value").over(in_slice)})
    # The slices feed two branches (the per-slice sums and the rows). Each
    # branch would run its own range exchange, whose sampled boundaries can
    # differ, so the slicing is computed once and stored.
    local = materialize(local.drop("_value"), "slices")
    slices = local.select("_slice", key, "_n").distinct()
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_slice",
        key,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(key)).alias(f"{name}_total"),
    )
    return (
        local.drop("_n")
        .join(offsets, ["_slice", key])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_slice", "_local", "_before")
    )


def positions_within(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``key``.

    Also adds ``<name>_count``, the number of rows of the key. Everything
    else is as in ``running_sums``.
    """
    counted = running_sums(df, key, order, F.lit(1), name, num_partitions)
    return counted.withColumn(name, F.col(name) - 1).withColumnRenamed(f"{name}_total", f"{name}_count")
