"""Dashboard and usage metrics over the stored inference logs.

Every report is one scan of the log table with partial (map-side)
aggregation, so a provider, model or conversation holding a large share of
the rows never concentrates raw rows on one task: each task ships one
partial row per group. Top-k reports use ``orderBy(...).limit(k)``, which
Spark runs as a per-partition top-k (``TakeOrderedAndProject``) instead of a
global sort. Joins against conversations happen after the logs have been
aggregated to one row per conversation id, which removes the skew of a
conversation that holds a tenth of all logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions.numeric import (
    mean_half_away,
    percent_half_up,
    tenths_half_up,
    tenths_to_decimal,
)
from lantern.functions.planning import bounded_broadcast
from lantern.functions.redact import RULE_NAMES, RULES
from lantern.functions.text import utc_date, utc_hour
from lantern.operators.quantiles import p95_by
from lantern.sources.tables import LOG_PARTITION

MEASURE_COLUMNS = [
    "total_requests", "total_successes", "total_errors", "avg_latency_ms",
    "p95_latency_ms", "total_input_tokens", "total_output_tokens",
]


def _as_timestamp(as_of: str | dt.datetime | Column | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of)
    text = as_of.strip().replace(" ", "T")
    if not text.endswith("Z") and "+" not in text[10:] and "-" not in text[10:]:
        text += "Z"
    return F.to_timestamp(F.lit(text))


def _latency_parts() -> list[Column]:
    latency = F.col("latency_ms").cast("long")
    return [F.sum(latency).alias("_lat_sum"), F.count(latency).alias("_lat_n")]


def _token_sum(name: str) -> Column:
    return F.coalesce(F.sum(F.col(name).cast("long")), F.lit(0).cast("long"))


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == "success").alias("total_successes"),
        F.count_if(F.col("status") == "error").alias("total_errors"),
        *_latency_parts(),
        _token_sum("input_tokens").alias("total_input_tokens"),
        _token_sum("output_tokens").alias("total_output_tokens"),
    ]


def _finish_mean(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "avg_latency_ms", mean_half_away(F.col("_lat_sum"), F.col("_lat_n"))
    ).drop("_lat_sum", "_lat_n")


def overview(logs: DataFrame) -> DataFrame:
    """All-time counts, rounded mean and exact p95 latency, and token totals.

    Always exactly one row; with no rows the counts and sums are 0 and both
    latencies null. ``pending`` counts only in the total. The exact p95
    comes from per-value counts (``quantiles.p95_by``) as a scalar subquery.
    """
    p95 = p95_by(logs, [], "latency_ms", "p95_latency_ms").select("p95_latency_ms").scalar()
    return _finish_mean(logs.agg(*_measures())).withColumn("p95_latency_ms", p95).select(*MEASURE_COLUMNS)


def trailing_window(logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Logs that started strictly after ``as_of`` minus ``hours``; no upper bound.

    When the table carries the ``start_date`` partition column, a matching
    bound on it lets the scan skip older date folders.
    """
    cutoff = _as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    out = logs.where(F.col("started_at") > cutoff)
    if LOG_PARTITION in logs.columns:
        out = out.where(F.col(LOG_PARTITION) >= F.to_date(cutoff - F.expr("INTERVAL 1 DAY")))
    return out


def hourly_series(logs: DataFrame, as_of) -> DataFrame:
    """Requests, errors, mean latency and tokens per UTC hour of the last 24 h.

    A row's tokens count only when both token columns are present; hours
    with no rows are absent; rows after ``as_of`` still count.
    """
    window = trailing_window(logs, as_of)
    both = F.col("input_tokens").cast("long") + F.col("output_tokens").cast("long")
    out = window.groupBy(utc_hour(F.col("started_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "error").alias("errors"),
        *_latency_parts(),
        F.coalesce(F.sum(both), F.lit(0).cast("long")).alias("total_tokens"),
    )
    return (
        _finish_mean(out)
        .select("hour", "requests", "errors", "avg_latency_ms", "total_tokens")
        .orderBy("hour")
    )


def provider_breakdown(logs: DataFrame) -> DataFrame:
    """Overview measures per exact (provider, model) pair, busiest first.

    The per-pair exact p95 is computed from per-value counts and joined to
    the per-pair totals; both sides hold one row per pair.
    """
    totals = _finish_mean(logs.groupBy("provider", "model").agg(*_measures()))
    p95 = p95_by(logs, ["provider", "model"], "latency_ms", "p95_latency_ms").withColumnsRenamed(
        {"provider": "_p", "model": "_m"}
    )
    on = totals["provider"].eqNullSafe(p95["_p"]) & totals["model"].eqNullSafe(p95["_m"])
    out = totals.join(p95, on, "left")
    return out.select(
        "provider", "model", "total_requests",
        F.col("total_successes").alias("successes"),
        F.col("total_errors").alias("errors"),
        "avg_latency_ms", "p95_latency_ms", "total_input_tokens", "total_output_tokens",
    ).orderBy(F.desc("total_requests"), "provider", "model")


def provider_p95_approx(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p95 latency per (provider, model) with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group, so
    memory does not grow with the rows of a hot pair. Its rank error is at
    most ``n / accuracy``; the default keeps it at 0.01% of ``n``, well
    inside a 1% budget.
    """
    return logs.groupBy("provider", "model").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.percentile_approx(F.col("latency_ms"), 0.95, accuracy).cast("long").alias("p95_latency_ms"),
    )


def recent_errors(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently started errors of all time, newest first."""
    return (
        logs.where(F.col("status") == "error")
        .select("id", "provider", "model", "error_message", "started_at", "latency_ms")
        .orderBy(F.desc("started_at"), "id")
        .limit(k)
    )


def request_rates(logs: DataFrame) -> DataFrame:
    """Error and success rates in tenths of a percent, pending counted as success."""
    counts = logs.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == "error").alias("total_errors"),
    )
    tenths = F.when(
        F.col("total_requests") > 0,
        tenths_half_up(F.col("total_errors"), F.col("total_requests")),
    ).otherwise(F.lit(0).cast("long"))
    return counts.select(
        "total_requests",
        "total_errors",
        tenths_to_decimal(tenths).alias("error_rate"),
        tenths_to_decimal(F.lit(1000) - tenths).alias("success_rate"),
    )


def provider_share(logs: DataFrame) -> DataFrame:
    """Each provider/model's whole-percent share of all requests.

    Works on the per-pair counts, which are few; the grand total is a scalar
    subquery over them.
    """
    counts = logs.groupBy("provider", "model").agg(F.count(F.lit(1)).alias("value"))
    total = counts.agg(F.sum("value")).scalar()
    return (
        counts.select(
            F.concat_ws("/", "provider", "model").alias("name"),
            "value",
            percent_half_up(F.col("value"), total).alias("percent"),
            "provider",
            "model",
        )
        .orderBy(F.desc("value"), "provider", "model")
        .select("name", "value", "percent")
    )


def filter_logs(logs: DataFrame, provider=None, status=None, conversation_id=None) -> DataFrame:
    """Exact equality on each given filter; null or empty means no filter."""
    for column, value in (("provider", provider), ("status", status), ("conversation_id", conversation_id)):
        if value:
            logs = logs.where(F.col(column) == F.lit(value))
    return logs


def log_search(
    logs: DataFrame,
    provider: str | None = None,
    status: str | None = None,
    conversation_id: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """One page of matching logs, newest first, with the total match count.

    The page is a per-partition top-(offset + limit) followed by a final
    merge; the total is a scalar subquery counting the same pruned scan.
    """
    matches = filter_logs(logs, provider, status, conversation_id).drop("raw_payload")
    if LOG_PARTITION in matches.columns:
        matches = matches.drop(LOG_PARTITION)
    page = matches.orderBy(F.desc("started_at"), "id").offset(offset).limit(limit)
    total = matches.agg(F.count(F.lit(1))).scalar()
    return page.withColumn("total", total)


def count_logs(
    logs: DataFrame,
    provider: str | None = None,
    status: str | None = None,
    conversation_id: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """One row: matching logs before paging (``total``) and rows on the page (``count``)."""
    matches = filter_logs(logs, provider, status, conversation_id)
    total = F.count(F.lit(1))
    page = F.greatest(F.least(total - F.lit(offset), F.lit(limit)), F.lit(0))
    return matches.agg(total.alias("total"), page.alias("count"))


def orphan_logs(logs: DataFrame, conversations: DataFrame) -> DataFrame:
    """Logs per conversation id that names no stored conversation.

    Logs are first reduced to one row per stored id, so the anti-join works
    on distinct ids and a hot conversation costs one row.
    """
    per_id = (
        logs.where(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .withColumn("_key", F.lower("conversation_id"))
    )
    known = conversations.select(F.lower("id").alias("_key"))
    return per_id.join(known, "_key", "left_anti").drop("_key")


def conversation_usage(conversations: DataFrame, logs: DataFrame) -> DataFrame:
    """Requests, errors, token totals and last start time per conversation."""
    per_conv = (
        logs.where(F.col("conversation_id").isNotNull())
        .groupBy(F.lower("conversation_id").alias("_key"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") == "error").alias("errors"),
            F.sum(F.col("input_tokens").cast("long")).alias("input_tokens"),
            F.sum(F.col("output_tokens").cast("long")).alias("output_tokens"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        conversations.select(F.col("id").alias("conversation_id"), "title", F.lower("id").alias("_key"))
        .join(per_conv, "_key", "left")
        .select(
            "conversation_id",
            "title",
            F.coalesce("requests", zero).alias("requests"),
            F.coalesce("errors", zero).alias("errors"),
            F.coalesce("input_tokens", zero).alias("input_tokens"),
            F.coalesce("output_tokens", zero).alias("output_tokens"),
            "last_started_at",
        )
    )


def residual_pii_scan(logs: DataFrame) -> DataFrame:
    """Stored previews that the redaction rules would still change.

    One row per log and preview column whose text changes, naming the rules
    whose step changed it. Mask tokens such as ``[PHONE]`` hold no digit or
    ``@`` and are never matched again.
    """
    fields = F.explode(
        F.array(
            F.struct(F.lit("input_preview").alias("field"), F.col("input_preview").alias("value")),
            F.struct(F.lit("output_preview").alias("field"), F.col("output_preview").alias("value")),
        )
    )
    pairs = logs.select("id", fields.alias("p")).select("id", "p.field", "p.value").where(
        F.col("value").isNotNull() & F.col("value").rlike("[0-9@]")
    )
    staged = pairs
    prev = "value"
    for i, rule in enumerate(RULES):
        staged = staged.withColumn(f"_s{i}", F.regexp_replace(F.col(prev), rule[1], rule[2]))
        prev = f"_s{i}"
    changed = [
        F.when(F.col(f"_s{i}") != F.col("value" if i == 0 else f"_s{i - 1}"), F.lit(name))
        for i, name in enumerate(RULE_NAMES)
    ]
    return (
        staged.where(F.col(prev) != F.col("value"))
        .select(
            "id",
            "field",
            F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("rules"),
            F.col(prev).alias("redacted"),
        )
    )


def daily_usage(logs: DataFrame) -> DataFrame:
    """Requests, errors and tokens per UTC day, provider and model.

    For usage and cost reports: one row per day holding at least one log
    of the pair; token sums skip nulls and are 0 when there are none.
    """
    return (
        logs.groupBy(utc_date(F.col("started_at")).alias("day"), "provider", "model")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") == "error").alias("errors"),
            _token_sum("input_tokens").alias("input_tokens"),
            _token_sum("output_tokens").alias("output_tokens"),
        )
        .orderBy("day", "provider", "model")
    )


def error_breakdown(logs: DataFrame) -> DataFrame:
    """Failed calls grouped by provider, model and error text, most frequent first.

    For error triage: how often each message occurred, and when it was
    first and last seen. A null message is its own group.
    """
    return (
        logs.where(F.col("status") == "error")
        .groupBy("provider", "model", "error_message")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
        .orderBy(F.desc("errors"), "provider", "model", "error_message")
    )


def call_costs(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """What each logged call cost in dollars, exactly; null for calls without a price.

    ``prices`` (provider, model, valid_from, input_price, output_price) are
    dollars per million tokens, with up to two decimals. A price holds from its
    date until the next one of the same provider and model.
    """
    until = F.lead("valid_from").over(Window.partitionBy("provider", "model").orderBy("valid_from"))
    amount = "decimal(12,2)"
    listed = bounded_broadcast(prices.select(
        F.col("provider").alias("_p"), F.col("model").alias("_m"), F.unix_micros("valid_from").alias("_from"),
        F.unix_micros(until).alias("_until"), F.col("input_price").cast(amount).alias("_in"), F.col("output_price").cast(amount).alias("_out"),
    ))
    at = F.unix_micros("started_at")
    holds = (F.col("provider") == F.col("_p")) & (F.col("model") == F.col("_m")) & (at >= F.col("_from")) & (F.col("_until").isNull() | (at < F.col("_until")))

    def charge(tokens: str, price: str) -> Column:
        return F.coalesce(F.col(tokens), F.lit(0)).cast("decimal(10,0)") * F.col(price)

    millionths = (charge("input_tokens", "_in") + charge("output_tokens", "_out")) * F.lit("0.000001").cast("decimal(6,6)")
    return logs.join(listed, holds, "left").select("id", "conversation_id", "started_at", millionths.cast("decimal(28,8)").alias("cost"))


def conversation_costs(costs: DataFrame) -> DataFrame:
    """Calls, unpriced calls and total cost per conversation; calls without one share a row."""
    return costs.groupBy(F.lower("conversation_id").alias("conversation_id")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("cost").isNull()).alias("unpriced_calls"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,8)").alias("cost"),
    )


def personal_data_index(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Every email address, phone, SSN, card number and IP address in chats and logs, with where it is.

    What counts is what redaction would mask. Spellings of one value are
    unified: an address in lower case, a phone's last ten digits, the digits of
    SSNs and cards. A row that holds a value several times counts once.
    """
    texts = messages.select(F.lit(True).alias("is_message"), "conversation_id", F.array("content").alias("texts")).union(
        logs.select(F.lit(False), "conversation_id", F.array("input_preview", "output_preview", "error_message"))
    )

    def unified(kind: str, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        return {"EMAIL": F.lower(value), "PHONE": F.right(digits, F.lit(10)), "IP": value}.get(kind, digits)

    found = texts.select("is_message", "conversation_id", F.filter("texts", lambda t: t.rlike("[0-9@]")).alias("_0"))
    found = found.where(F.size("_0") > 0)
    for i, (kind, pattern, mask) in enumerate(RULES):  # each rule reads what the one before has left
        matches = F.flatten(F.transform(f"_{i}", lambda t: F.regexp_extract_all(t, F.lit(pattern), F.lit(0))))
        values = F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), unified(kind, m).alias("value")))
        found = found.withColumns({kind: values, f"_{i + 1}": F.transform(f"_{i}", lambda t: F.regexp_replace(t, pattern, mask))})
    each = found.select("is_message", "conversation_id", F.inline(F.array_distinct(F.concat(*RULE_NAMES))))
    return each.groupBy("kind", "value").agg(
        F.count_if("is_message").alias("messages"),
        F.count_if(~F.col("is_message")).alias("logs"),
        F.array_sort(F.collect_set(F.lower("conversation_id"))).alias("conversation_ids"),
    )


def dashboard_parts(logs: DataFrame, as_of) -> dict[str, DataFrame]:
    """The four dashboard reports over one log snapshot and one time."""
    return {
        "overview": overview(logs),
        "time_series": hourly_series(logs, as_of),
        "providers": provider_breakdown(logs),
        "recent_errors": recent_errors(logs),
    }


def dashboard_snapshot(logs: DataFrame, as_of) -> DataFrame:
    """One row bundling overview, hourly series, providers and recent errors.

    The caller passes one snapshot of the logs (a fixed set of files, or a
    cached narrow projection), so all four parts see the same rows. Each
    array is built from an already small, aggregated result and attached as
    a scalar subquery.
    """
    parts = dashboard_parts(logs, as_of)

    def packed(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
        fields = df.columns
        keyed = df.select(F.struct(*order, F.struct(*fields).alias("v")).alias("k"))
        return keyed.agg(
            F.transform(F.array_sort(F.collect_list("k")), lambda x: x["v"]).alias(name)
        )

    er_order = [(-F.unix_micros("started_at")).alias("t"), F.col("id")]
    pv_order = [(-F.col("total_requests")).alias("n"), F.col("provider"), F.col("model")]
    return parts["overview"].select(
        F.struct(*MEASURE_COLUMNS).alias("overview"),
        packed(parts["time_series"], "time_series", [F.col("hour")]).scalar().alias("time_series"),
        packed(parts["providers"], "providers", pv_order).scalar().alias("providers"),
        packed(parts["recent_errors"], "recent_errors", er_order).scalar().alias("recent_errors"),
    )
