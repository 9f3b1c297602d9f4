"""Alerts over the stored logs: providers in trouble, conversations over their token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.operators.quantiles import p95_of_counts
from lantern.operators.ranking import running_sums

STEP_MICROS = 5 * 60 * 1_000_000
#: Windows are worked out in blocks of this many steps.
BLOCK_STEPS = 144


def rolling_windows(logs: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Rows, errors and exact p95 latency of each provider's non-empty windows.

    A window ends at every whole five minutes and reaches ``window_minutes``
    back (a multiple of five), so windows overlap. Logs are first counted per
    five-minute step and latency, which combines map-side; each window is then
    put together from the counts of its steps. A provider's steps are cut into
    blocks of half a day, and only the steps just before a block are sent to
    it too, so a busy provider is spread over many tasks and no log or count
    is copied once per window. ``step`` numbers the step that a window ends
    with; it ends when that step does.
    """
    steps = window_minutes * 60 * 1_000_000 // STEP_MICROS
    started = F.unix_micros("started_at")
    step = ((started - F.pmod(started, F.lit(STEP_MICROS))) / STEP_MICROS).cast("long")
    value = F.col("latency_ms").cast("long").alias("value")
    counts = logs.groupBy("provider", step.alias("step"), value).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("status") == "error").alias("errors")
    )
    known = F.col("value").isNotNull()
    per_step = counts.groupBy("provider", "step").agg(
        F.sum("count").alias("rows"),
        F.sum("errors").alias("errors"),
        F.coalesce(F.sum(F.when(known, F.col("count"))), F.lit(0)).alias("timed"),
        F.collect_list(F.when(known, F.struct("value", "count"))).alias("latencies"),
    )
    # A window may end with a step without logs: each step opens those of the next hour too.
    later = per_step.select("provider", F.explode(F.sequence(F.col("step"), F.col("step") + steps - 1)).alias("step")).distinct()
    filled = later.join(per_step, ["provider", "step"], "left")
    block = lambda s: F.floor(s / F.lit(BLOCK_STEPS))
    blocks = F.explode(F.sequence(block(F.col("step")), block(F.col("step") + steps - 1)))
    within = Window.partitionBy("provider", "block").orderBy("step").rangeBetween(1 - steps, 0)
    windows = filled.withColumn("block", blocks).select(
        "provider", "step", "block",
        *(F.sum(c).over(within).alias(c) for c in ("rows", "errors", "timed")),
        F.flatten(F.collect_list("latencies").over(within)).alias("latencies"),
    )
    # Steps sent ahead to the next block do not have all of their own window there.
    own = windows.where(F.col("block") == block(F.col("step")))
    return own.select("provider", "step", "rows", "errors", p95_of_counts(F.col("latencies"), F.col("timed")).alias("p95_latency_ms"))


def provider_incidents(
    logs: DataFrame, window_minutes: int = 60, error_percent: int = 25, latency_ms: int = 30_000
) -> DataFrame:
    """Periods in which a provider failed too often or answered too slowly.

    A window is breached when more than ``error_percent`` of its logs are
    errors or its exact p95 latency is above ``latency_ms``. Each row is an
    unbroken run of breached windows, with the worst p95 and the reasons.
    """
    errors = F.col("errors") * 100 > F.col("rows") * error_percent
    slow = F.coalesce(F.col("p95_latency_ms") > latency_ms, F.lit(False))
    breached = rolling_windows(logs, window_minutes).withColumns({"by_errors": errors, "by_latency": slow}).where("by_errors or by_latency")
    # Only breached windows are left to number, at most 288 a day for each provider.
    place = F.row_number().over(Window.partitionBy("provider").orderBy("step"))
    runs = breached.withColumn("run", F.col("step") - place).groupBy("provider", "run").agg(
        F.min("step").alias("first"),
        F.max("step").alias("last"),
        F.count(F.lit(1)).alias("windows"),
        F.max("p95_latency_ms").alias("peak_p95_latency_ms"),
        F.bool_or("by_errors").alias("by_errors"),
        F.bool_or("by_latency").alias("by_latency"),
    )

    def end(step: str) -> Column:
        return F.timestamp_micros((F.col(step) + 1) * STEP_MICROS)

    reasons = F.array_compact(F.array(F.when(F.col("by_errors"), F.lit("error_rate")), F.when(F.col("by_latency"), F.lit("p95_latency"))))
    return runs.select(
        "provider",
        end("first").alias("first_window_end"),
        end("last").alias("last_window_end"),
        "windows",
        "peak_p95_latency_ms",
        reasons.alias("reasons"),
    )


def token_budget_alerts(logs: DataFrame, budget: int) -> DataFrame:
    """Conversations whose logged tokens exceed ``budget``, and the log that did it.

    Logs are added up in order of start, then id; nulls count as 0.
    Conversations that cannot exceed the budget are left out by one aggregate
    first. The running sums of the others split a long conversation over many
    tasks (``ranking.running_sums``).
    """
    tokens = F.coalesce(F.col("input_tokens").cast("long"), F.lit(0)) + F.coalesce(F.col("output_tokens").cast("long"), F.lit(0))
    spent = logs.where("conversation_id is not null").select(
        F.lower("conversation_id").alias("conversation_id"), "started_at", "id", tokens.alias("tokens")
    )
    # No running total is above the sum of the positive numbers.
    most = spent.groupBy("conversation_id").agg(F.sum(F.greatest("tokens", F.lit(0))).alias("most"))
    candidates = spent.join(most.where(F.col("most") > budget), "conversation_id", "left_semi")
    running = running_sums(candidates, "conversation_id", ["started_at", "id"], F.col("tokens"), "spent")
    first = F.min_by(F.struct("id", "started_at", "spent"), F.struct("started_at", "id"))
    over = running.where(F.col("spent") > budget).groupBy("conversation_id").agg(first.alias("first"), F.first("spent_total").alias("total"))
    return over.select(
        "conversation_id",
        F.col("first.id").alias("log_id"),
        F.col("first.started_at").alias("exceeded_at"),
        F.col("first.spent").alias("tokens_then"),
        F.col("total").cast("long").alias("total_tokens"),
    )
