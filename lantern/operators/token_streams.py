"""Provider token streams: normalisation, folding into logs, replies.

Captured provider outcomes arrive as ``raw_chunks`` rows (one JSON chunk
per row, numbered by ``seq`` within a request, possibly delivered twice
and out of order). Streamed calls are normalised into provider-neutral
events (``text``, ``usage``, ``end``, ``error``) numbered by ``pos``; a
finished stream folds into one inference log row and, when it succeeded,
into the assistant reply. Non-streamed calls carry one whole response.

Chunks are parsed as single JSON objects into variants, so a chunk whose
``message`` is a string (an error marker) and one whose ``message`` is an
object (a message start) parse alike. Per-request work is keyed by
``request_id``: a request is one model call, so no key grows with the
table; windows share one partitioning and sort, and folding collects
one call's events, whose number is bounded by the call's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions.ids import derived_uuid
from lantern.functions.planning import bounded_broadcast
from lantern.functions.text import iso_utc_millis, json_object, utf16_prefix, whole_millis_between

PREVIEW_UNITS = 200
TERMINAL = ("end", "error")
PROVIDERS = ("claude", "openai")


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def distinct_chunks(raw_chunks: DataFrame) -> DataFrame:
    """Chunks with repeated ``(request_id, seq)`` deliveries counted once."""
    return raw_chunks.dropDuplicates(["request_id", "seq"])


def _streamed(requests: DataFrame, provider: str) -> DataFrame:
    return requests.where(F.col("stream") & (F.col("provider") == provider)).select("request_id")


def _chunks_of(raw_chunks: DataFrame, requests: DataFrame, provider: str) -> DataFrame:
    chunks = distinct_chunks(raw_chunks).select("request_id", "seq", "ts", "json")
    return chunks.join(_streamed(requests, provider), "request_id", "left_semi").withColumn(
        "_v", json_object(F.col("json"))
    )


def _renumber(events: DataFrame, order: list[str]) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(*order)
    return events.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


EVENT_COLUMNS = ["request_id", "pos", "ts", "type", "text", "input_tokens", "output_tokens"]


def normalize_anthropic(raw_chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Text, usage and terminal events of streamed claude requests."""
    c = _chunks_of(raw_chunks, requests, "claude")
    kind = _get(F.col("_v"), "$.type")
    c = c.select(
        "request_id", "seq", "ts",
        kind.alias("_type"),
        _get(F.col("_v"), "$.delta.type").alias("_delta_type"),
        _get(F.col("_v"), "$.delta.text").alias("_delta_text"),
        _get(F.col("_v"), "$.usage.output_tokens", "int").alias("_out"),
        _get(F.col("_v"), "$.message.usage.input_tokens", "int").alias("_in"),
        _get(F.col("_v"), "$.message").alias("_message"),
    )
    upto = Window.partitionBy("request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    start = F.when(F.col("_type") == "message_start", F.struct(F.col("_in").alias("v")))
    c = c.withColumn("_carried", F.last(start, ignorenulls=True).over(upto))
    t = F.col("_type")
    event_type = (
        F.when((t == "content_block_delta") & (F.col("_delta_type") == "text_delta"), F.lit("text"))
        .when(t == "message_delta", F.lit("usage"))
        .when(t == "end", F.lit("end"))
        .when(t == "error", F.lit("error"))
    )
    events = c.select(
        "request_id", "seq", "ts",
        event_type.alias("type"),
        F.when(event_type == "text", F.col("_delta_text"))
        .when(event_type == "error", F.col("_message"))
        .alias("text"),
        F.when(event_type == "usage", F.col("_carried.v")).alias("input_tokens"),
        F.when(event_type == "usage", F.col("_out")).alias("output_tokens"),
    ).where(F.col("type").isNotNull())
    return _renumber(events, ["seq"]).select(*EVENT_COLUMNS)


def normalize_openai(raw_chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Text, usage and terminal events of streamed openai requests.

    A chunk may give a text and a usage event (text first); an end row is
    preceded by an empty usage event when no earlier usage carried input
    tokens.
    """
    c = _chunks_of(raw_chunks, requests, "openai")
    content = F.try_variant_get(F.col("_v"), "$.choices[0].delta.content", "variant")
    usage = F.try_variant_get(F.col("_v"), "$.usage", "variant")
    has_usage = usage.isNotNull() & ~F.is_variant_null(usage)
    c = c.select(
        "request_id", "seq", "ts",
        _get(F.col("_v"), "$.type").alias("_type"),
        F.when(F.schema_of_variant(content) == "STRING", _get(content, "$")).alias("_content"),
        has_usage.alias("_has_usage"),
        _get(F.col("_v"), "$.usage.prompt_tokens", "int").alias("_prompt"),
        _get(F.col("_v"), "$.usage.completion_tokens", "int").alias("_completion"),
        _get(F.col("_v"), "$.message").alias("_message"),
    )
    upto = Window.partitionBy("request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn(
        "_seen_input",
        F.coalesce(F.max((F.col("_has_usage") & F.col("_prompt").isNotNull()).cast("int")).over(upto), F.lit(0)) > 0,
    )

    def event(kind: str, text=None, tin=None, tout=None) -> Column:
        return F.struct(
            F.lit(kind).alias("type"),
            (text if text is not None else F.lit(None).cast("string")).alias("text"),
            (tin if tin is not None else F.lit(None).cast("int")).alias("input_tokens"),
            (tout if tout is not None else F.lit(None).cast("int")).alias("output_tokens"),
        )

    t = F.col("_type")
    is_end = F.coalesce(t == "end", F.lit(False))
    is_error = F.coalesce(t == "error", F.lit(False))
    candidates = F.array(
        F.when(~is_end & ~is_error & (F.col("_content") != ""), event("text", F.col("_content"))),
        F.when(~is_end & ~is_error & F.col("_has_usage"), event("usage", None, F.col("_prompt"), F.col("_completion"))),
        F.when(is_end & ~F.col("_seen_input"), event("usage")),
        F.when(is_end, event("end")),
        F.when(is_error, event("error", F.col("_message"))),
    )
    events = c.select(
        "request_id", "seq", "ts",
        F.posexplode(F.filter(candidates, lambda e: e.isNotNull())).alias("_sub", "_e"),
    ).select("request_id", "seq", "ts", "_sub", "_e.*")
    return _renumber(events, ["seq", "_sub"]).select(*EVENT_COLUMNS)


def normalize_chunks(raw_chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Events of every streamed claude or openai request, with the provider."""
    return normalize_anthropic(raw_chunks, requests).withColumn("provider", F.lit("claude")).unionByName(
        normalize_openai(raw_chunks, requests).withColumn("provider", F.lit("openai"))
    )


def log_envelope(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Log envelope of each request whose provider is registered (exact name)."""
    registry = bounded_broadcast(
        providers.select(F.col("name").alias("provider"), F.col("default_model").alias("_default"))
    )
    last = F.get(F.col("messages"), F.size("messages") - 1)
    return requests.join(registry, "provider").select(
        "request_id",
        derived_uuid("log", F.col("request_id")).alias("log_id"),
        "provider",
        F.when(F.col("model").isNull() | (F.col("model") == ""), F.col("_default"))
        .otherwise(F.col("model"))
        .alias("model"),
        F.when(F.col("conversation_id") != "", F.col("conversation_id")).alias("conversation_id"),
        F.size("messages").cast("int").alias("input_messages"),
        F.coalesce(utf16_prefix(last["content"], PREVIEW_UNITS), F.lit("")).alias("input_preview"),
        F.col("submitted_at").alias("started_at"),
    )


def _stream_folds(events: DataFrame) -> DataFrame:
    """Per request: the first terminal event and what came before it."""
    packed = events.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "type", "text", "input_tokens", "output_tokens", "ts"))).alias("_ev")
    )
    terminal = F.get(F.filter("_ev", lambda e: e["type"].isin(*TERMINAL)), 0)
    packed = packed.withColumn("_term", terminal).where(F.col("_term").isNotNull())
    before = F.filter("_ev", lambda e: e["pos"] < F.col("_term")["pos"])
    spoken = F.filter(before, lambda e: e["type"] == "text")
    usages = F.filter(before, lambda e: e["type"] == "usage")
    return packed.select(
        "request_id",
        F.col("_term")["type"].alias("_end_type"),
        F.col("_term")["text"].alias("_end_text"),
        F.col("_term")["ts"].alias("finished_at"),
        F.array_join(F.transform(spoken, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("_reply"),
        F.transform(spoken, lambda e: F.unix_micros(e["ts"])).alias("_text_at"),
        F.get(usages, F.size(usages) - 1).alias("_usage"),
    )


OUTCOME_COLUMNS = [
    "request_id", "log_id", "provider", "model", "conversation_id", "input_messages",
    "input_preview", "status", "latency_ms", "input_tokens", "output_tokens",
    "output_preview", "error_message", "started_at", "finished_at",
]


def fold_streams(events: DataFrame, envelopes: DataFrame) -> DataFrame:
    """One log row per request with an envelope and a terminal event."""
    folds = _stream_folds(events)
    ok = F.col("_end_type") == "end"
    return envelopes.join(folds, "request_id").select(
        *[c for c in envelopes.columns if c != "started_at"],
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        whole_millis_between(F.col("started_at"), F.col("finished_at")).alias("latency_ms"),
        F.when(ok, F.col("_usage.input_tokens")).alias("input_tokens"),
        F.when(ok, F.col("_usage.output_tokens")).alias("output_tokens"),
        F.when(ok, utf16_prefix(F.col("_reply"), PREVIEW_UNITS)).alias("output_preview"),
        F.when(~ok, F.col("_end_text")).alias("error_message"),
        "started_at",
        "finished_at",
    ).select(*OUTCOME_COLUMNS)


def stream_pace(events: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Time to the first text, longest pause and output speed of each finished stream.

    Speed counts from the first text to the end of the stream, and is null
    when that takes no time.
    """
    folds = _stream_folds(events)
    ok = F.col("_end_type") == "end"
    tokens = F.when(ok, F.col("_usage.output_tokens"))
    first = F.get("_text_at", 0)
    pauses = F.transform("_text_at", lambda t, i: F.get("_text_at", i + 1) - t)
    micros = F.unix_micros("finished_at") - first
    return envelopes.join(folds, "request_id").select(
        "request_id",
        "provider",
        "model",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        tokens.alias("output_tokens"),
        F.size("_text_at").cast("long").alias("text_events"),
        F.floor((first - F.unix_micros("started_at")) / 1000).alias("first_text_ms"),
        F.floor(F.array_max(pauses) / 1000).alias("longest_pause_ms"),
        F.when(micros > 0, tokens / (micros / 1_000_000)).alias("tokens_per_second"),
    )


def assemble_replies(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Full reply text of each stream that ended without an error."""
    folds = _stream_folds(events).where(F.col("_end_type") == "end")
    return folds.join(requests.select("request_id", "conversation_id"), "request_id").select(
        "request_id", "conversation_id", F.col("_reply").alias("reply")
    )


def response_logs(raw_chunks: DataFrame, requests: DataFrame, envelopes: DataFrame) -> DataFrame:
    """One log row per non-streamed request with a captured response."""
    whole = (
        distinct_chunks(raw_chunks)
        .where(F.col("seq") == 0)
        .select("request_id", F.col("ts").alias("finished_at"), json_object(F.col("json")).alias("_v"))
    )
    plain = requests.where(~F.col("stream")).select("request_id")
    v = F.col("_v")
    failed = F.coalesce(_get(v, "$.type") == "error", F.lit(False))
    text = F.coalesce(_get(v, "$.content[0].text"), _get(v, "$.choices[0].message.content"), F.lit(""))
    return (
        envelopes.join(plain, "request_id", "left_semi")
        .join(whole, "request_id")
        .select(
            *[c for c in envelopes.columns if c != "started_at"],
            F.when(failed, F.lit("error")).otherwise(F.lit("success")).alias("status"),
            whole_millis_between(F.col("started_at"), F.col("finished_at")).alias("latency_ms"),
            F.when(~failed, F.coalesce(_get(v, "$.usage.input_tokens", "int"), _get(v, "$.usage.prompt_tokens", "int"))).alias("input_tokens"),
            F.when(~failed, F.coalesce(_get(v, "$.usage.output_tokens", "int"), _get(v, "$.usage.completion_tokens", "int"))).alias("output_tokens"),
            F.when(~failed, utf16_prefix(text, PREVIEW_UNITS)).alias("output_preview"),
            F.when(failed, _get(v, "$.message")).alias("error_message"),
            "started_at",
            "finished_at",
        )
        .select(*OUTCOME_COLUMNS)
    )


def outcome_logs(raw_chunks: DataFrame, requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Logs of every request with a complete captured outcome, streamed or not."""
    envelopes = log_envelope(requests, providers)
    streamed = fold_streams(normalize_chunks(raw_chunks, requests), envelopes).withColumn("stream", F.lit(True))
    plain = response_logs(raw_chunks, requests, envelopes).withColumn("stream", F.lit(False))
    return streamed.unionByName(plain)


def log_payload_json(logs: DataFrame) -> Column:
    """A log row as the camelCase JSON payload producers send to ingest.

    Null values are left out; times are ISO-8601 UTC text with milliseconds.
    """
    return F.to_json(
        F.struct(
            F.col("log_id").alias("logId"),
            F.col("conversation_id").alias("conversationId"),
            "provider",
            "model",
            "status",
            F.col("latency_ms").alias("latencyMs"),
            F.col("input_tokens").alias("inputTokens"),
            F.col("output_tokens").alias("outputTokens"),
            F.col("input_messages").alias("inputMessages"),
            F.col("input_preview").alias("inputPreview"),
            F.col("output_preview").alias("outputPreview"),
            F.col("error_message").alias("errorMessage"),
            iso_utc_millis(F.col("started_at")).alias("startedAt"),
            iso_utc_millis(F.col("finished_at")).alias("finishedAt"),
        )
    )


def outcome_payloads(logs: DataFrame) -> DataFrame:
    """Outcome logs as ingest payload rows (published when the call finished)."""
    return logs.select(
        F.col("request_id").alias("arrival_seq"),
        F.col("finished_at").alias("received_at"),
        F.lit("sdk").alias("channel"),
        log_payload_json(logs).alias("body"),
    )


def merge_log_sources(payloads: DataFrame, logs: DataFrame) -> DataFrame:
    """External payloads and internal call logs as one feed, duplicates kept."""
    external = payloads.select(
        F.lit("external").alias("source"), F.col("arrival_seq").alias("source_key"), F.col("body").alias("payload")
    )
    internal = logs.select(
        F.lit("internal").alias("source"), F.col("request_id").alias("source_key"), log_payload_json(logs).alias("payload")
    )
    return external.unionByName(internal)


def incomplete_streams(raw_chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Streamed calls that never reached a terminal row or have a gap before it."""
    chunks = distinct_chunks(raw_chunks).select(
        "request_id", "seq", "ts",
        F.try_variant_get(json_object(F.col("json")), "$.type", "string").isin(*TERMINAL).alias("_terminal"),
    )
    per = chunks.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.max("seq").alias("last_seq"),
        F.max("ts").alias("last_ts"),
        F.min(F.when(F.col("_terminal"), F.col("seq"))).alias("_first_terminal"),
        F.collect_list("seq").alias("_seqs"),
    )
    streamed = requests.where(F.col("stream") & F.col("provider").isin(*PROVIDERS)).select("request_id", "provider")
    joined = streamed.join(per, "request_id", "left")
    below = F.size(F.filter("_seqs", lambda s: s <= F.col("_first_terminal")))
    complete = F.col("_first_terminal").isNotNull() & (below == F.col("_first_terminal") + 1)
    return joined.where(~F.coalesce(complete, F.lit(False))).select(
        "request_id",
        "provider",
        F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"),
        "last_seq",
        "last_ts",
        F.col("_first_terminal").isNotNull().alias("has_terminal"),
    )
