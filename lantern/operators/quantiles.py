"""Exact continuous percentiles that scale with distinct values, not rows.

Spark's ``percentile`` aggregate keeps a value-to-count map per group in
every task and merges all maps of a group in one task; for an all-time
overview (one group) over a very large table that final merge touches
roughly one entry per row. Here the rows are first counted per
``(group, value)``, which combines map-side and shuffles by value, so each
group shrinks to its distinct values; the percentile is then read off the
running counts of the sorted distinct values. The largest group costs as
much as its number of distinct values (latencies in whole milliseconds),
however many rows it has.

For the 0.95 percentile of ``n`` integers the exact position is
``19 * (n - 1) / 20``: with ``k`` its whole part and ``r`` its remainder in
twentieths, the value is ``v[k] + r / 20 * (v[k+1] - v[k])``. Twenty times
that is an integer, so rounding half to even is done exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _round_half_even_div(x: Column, d: int) -> Column:
    q = F.floor(x / F.lit(d)).cast("long")
    rem = x - q * d
    half = d // 2
    up = (rem > half) | ((rem == half) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def p95_by(df: DataFrame, groups: Sequence[str], value: str, name: str = "p95") -> DataFrame:
    """Exact interpolated 0.95 percentile of integer ``value`` per group, half to even.

    One row per group that has at least one non-null value.
    """
    keys = list(groups)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("long").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    group_w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = group_w.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *keys,
        "_v",
        F.sum("_c").over(running).alias("_through"),
        F.sum("_c").over(group_w).alias("_n"),
    )
    position = (F.col("_n") - 1) * 19
    k = F.floor(position / F.lit(20)).cast("long")
    ranked = ranked.withColumn("_k", k).withColumn("_r", position - k * 20)
    per_group = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_through") > F.col("_k"), F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_through") > F.col("_k") + 1, F.col("_v"))).alias("_hi"),
        F.first("_r").alias("_r"),
    )
    hi = F.coalesce(F.col("_hi"), F.col("_lo"))
    twenty_times = F.col("_lo") * 20 + F.col("_r") * (hi - F.col("_lo"))
    return per_group.select(*keys, _round_half_even_div(twenty_times, 20).alias(name))


def p95_of_counts(counts: Column, n: Column) -> Column:
    """As ``p95_by``, of one row's array of ``(value, count)`` structs whose counts add up to ``n``.

    Values may repeat and come in any order. Null when the array is empty.
    """
    position = (n - 1) * 19
    k = F.floor(position / F.lit(20)).cast("long")

    def step(seen: Column, x: Column) -> Column:
        through = seen["through"] + x["count"]
        return F.struct(
            through.alias("through"),
            F.coalesce(seen["lo"], F.when(through > k, x["value"])).alias("lo"),
            F.coalesce(seen["hi"], F.when(through > k + 1, x["value"])).alias("hi"),
        )

    none = F.lit(None).cast("long")
    start = F.struct(F.lit(0).cast("long").alias("through"), none.alias("lo"), none.alias("hi"))

    def value(found: Column) -> Column:
        hi = F.coalesce(found["hi"], found["lo"])
        return _round_half_even_div(found["lo"] * 20 + (position - k * 20) * (hi - found["lo"]), 20)

    return F.aggregate(F.array_sort(counts), start, step, value)
