"""Mixing sources to target weights by Poisson replication.

Each source gets the mean repetition rate that brings its share of the text
to its weight. A document is repeated as often as a Poisson distribution with
that mean says at a point that a hash of the document fixes, so a rerun
repeats the same ones. Copies are then shuffled over all output partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.sources.tables import materialize


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text of each source; a null source is a source."""
    return docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size"))


def flattened_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights (source, weight) as a power of the sizes: at 1 nothing changes, at 0 all sources weigh the same."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """How often a document of each source is to occur on average, the amount of text kept as it is.

    Weights need not add up to 1; a source without one is left out. A source
    without any text keeps its documents once.
    """
    joined = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    everything = Window.partitionBy(F.lit(0))
    weight = F.when(F.col("size") > 0, F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
    share = F.try_divide(weight, F.sum(weight).over(everything))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0)) * F.sum("size").over(everything) / F.col("size"))
    return joined.select("source", rate.alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Each source's cumulative Poisson probabilities, as the ascending array `steps`.

    Terms are summed as logarithms, so large means do not underflow; those
    that no double below 1 can reach are left out.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    power = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.log("rate"))
    chance = F.when((F.col("rate") == 0), (F.col("k") == 0).cast("double")).otherwise(F.exp(power - F.col("rate") - log_factorial))
    summed = terms.withColumn("chance", chance).withColumn("reached", F.sum("chance").over(upto))
    return summed.groupBy("source").agg(F.sort_array(F.collect_list("reached")).alias("steps"))


def hashed_uniform(seed: int, *columns: str) -> Column:
    """A number from 0 to below 1 that the columns and the seed fix."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents (doc_id, text, source) so that sources reach their weights, in shuffled order.

    `weights` has source and weight; without it, weights grow as the square
    root of the sources' sizes. Returns the columns of `docs` and `copy`, from
    1, which replaces a column of that name. Rows that are alike in doc_id and
    text are repeated alike.
    """
    sizes = materialize(source_sizes(docs), "source_sizes")
    rates = repetition_rates(sizes, flattened_weights(sizes) if weights is None else weights)
    steps = materialize(poisson_steps(rates), "poisson_steps").withColumnRenamed("source", "of")
    others = [c for c in docs.columns if c != "copy"]
    # As one column, a row cannot clash with the names used here.
    rows = docs.select(F.struct(*others).alias("row"), "source", hashed_uniform(seed, "doc_id", "text").alias("point"))
    times = F.size(F.filter("steps", lambda reached: reached <= F.col("point")))
    counted = rows.join(steps, F.col("source").eqNullSafe(F.col("of"))).select("row", "point", times.alias("times"))
    copies = counted.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    order = F.xxhash64(F.lit(seed + 1), "point", "copy")
    shuffled = copies.select("row", "copy", order.alias("order")).repartition("order").sortWithinPartitions("order")
    return shuffled.select("row.*", "copy")
