"""Ready-to-run jobs: each reads the tables it needs from one folder.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
stored tables as ``<name>.parquet``, and returns a DataFrame. Jobs that
write (ingest, header refresh, deletes, stream sinks) write into a new run
folder under the session's shared folder (``lantern.session.run_dir``) and
return what they wrote, read back; they never write into ``tables_dir``.

Report jobs take the reporting instant as ``as_of``; ``REPORT_AS_OF`` is the
instant used when none is given, so that repeated runs over the same tables
give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern import schemas
from lantern import streaming
from lantern.functions.redact import redact
from lantern.operators import (
    alerts, conversations, ingest, metrics, payload_review, requests, search, summaries, token_streams, transcripts, turns,
)
from lantern.session import run_dir
from lantern.sources import log_store
from lantern.sources.tables import LOG_PARTITION, materialize, read_table, table_path, write_snapshot

# Reporting instant used by the bundled report jobs when none is passed.
REPORT_AS_OF = "2026-02-27 12:30:00"

LOG_SEARCH_DEFAULTS = {"provider": "claude", "status": "error", "conversation_id": None, "limit": 50, "offset": 100}


def _t(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), columns)


def _dated_logs(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Stored logs with their date partition, where they have one, so that time bounds skip old folders."""
    logs = _t(spark, tables_dir, "inference_logs")
    return logs.select(*columns, *(c for c in logs.columns if c == LOG_PARTITION))


_METRIC_COLUMNS = ["provider", "model", "status", "latency_ms", "input_tokens", "output_tokens"]


# ---------------------------------------------------------------- metrics

def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time request, outcome, latency and token totals over the stored logs."""
    return metrics.overview(_t(spark, tables_dir, "inference_logs", _METRIC_COLUMNS))


def hourly_series(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per-UTC-hour totals for logs started in the 24 hours before ``as_of``."""
    logs = _dated_logs(spark, tables_dir, _METRIC_COLUMNS + ["started_at"])
    return metrics.hourly_series(logs, as_of)


def provider_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview measures per provider and model, busiest first."""
    return metrics.provider_breakdown(_t(spark, tables_dir, "inference_logs", _METRIC_COLUMNS))


def provider_p95_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p95 latency per provider and model, with a bounded rank error."""
    logs = _t(spark, tables_dir, "inference_logs", ["provider", "model", "latency_ms"])
    return metrics.provider_p95_approx(logs)


def recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recently started failed calls."""
    return metrics.recent_errors(_t(spark, tables_dir, "inference_logs"))


def request_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and success rates in tenths of a percent."""
    return metrics.request_rates(_t(spark, tables_dir, "inference_logs", ["status"]))


def provider_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider and model's whole-percent share of all requests."""
    return metrics.provider_share(_t(spark, tables_dir, "inference_logs", ["provider", "model"]))


def log_search(
    spark: SparkSession,
    tables_dir: str,
    provider: str | None = LOG_SEARCH_DEFAULTS["provider"],
    status: str | None = LOG_SEARCH_DEFAULTS["status"],
    conversation_id: str | None = LOG_SEARCH_DEFAULTS["conversation_id"],
    limit: int = LOG_SEARCH_DEFAULTS["limit"],
    offset: int = LOG_SEARCH_DEFAULTS["offset"],
) -> DataFrame:
    """One page of filtered logs, newest first, with the total match count.

    The defaults are the bundled report's filters (claude errors, page of 50
    after the first 100); pass your own filters and paging.
    """
    logs = _t(spark, tables_dir, "inference_logs")
    return metrics.log_search(logs, provider, status, conversation_id, limit, offset)


def orphan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log counts per conversation id that names no stored conversation."""
    logs = _t(spark, tables_dir, "inference_logs", ["conversation_id", "started_at"])
    return metrics.orphan_logs(logs, _t(spark, tables_dir, "chat_conversations", ["id"]))


def conversation_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and tokens per stored conversation."""
    logs = _t(
        spark, tables_dir, "inference_logs",
        ["conversation_id", "status", "input_tokens", "output_tokens", "started_at"],
    )
    return metrics.conversation_usage(_t(spark, tables_dir, "chat_conversations", ["id", "title"]), logs)


def daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and tokens per UTC day, provider and model."""
    logs = _t(spark, tables_dir, "inference_logs", ["provider", "model", "status", "input_tokens", "output_tokens", "started_at"])
    return metrics.daily_usage(logs)


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed calls per provider, model and error text."""
    logs = _t(spark, tables_dir, "inference_logs", ["provider", "model", "status", "error_message", "started_at"])
    return metrics.error_breakdown(logs)


def residual_pii_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored previews that the redaction rules would still change."""
    logs = _t(spark, tables_dir, "inference_logs", ["id", "input_preview", "output_preview"])
    return metrics.residual_pii_scan(logs)


def provider_incidents(
    spark: SparkSession, tables_dir: str, window_minutes: int = 60, error_percent: int = 25, latency_ms: int = 30_000
) -> DataFrame:
    """Periods in which a provider's errors or p95 latency exceeded their limits over a rolling window."""
    logs = _t(spark, tables_dir, "inference_logs", ["provider", "status", "latency_ms", "started_at"])
    return alerts.provider_incidents(logs, window_minutes, error_percent, latency_ms)


def token_budget_alerts(spark: SparkSession, tables_dir: str, budget: int = 20_000) -> DataFrame:
    """Conversations whose logged tokens exceed a budget, with the call that did it."""
    columns = ["id", "conversation_id", "input_tokens", "output_tokens", "started_at"]
    return alerts.token_budget_alerts(_t(spark, tables_dir, "inference_logs", columns), budget)


#: Dollars per million input and output tokens: provider, model, date from which they hold.
PRICES = (
    ("claude", "claude-sonnet-4-6", "2026-01-01", "4", "16"),
    ("claude", "claude-sonnet-4-6", "2026-02-15", "3", "12"),
    ("openai", "gpt-4o-mini", "2026-01-01", "0.25", "1.50"),
)


def conversation_costs(spark: SparkSession, tables_dir: str, prices=PRICES) -> DataFrame:
    """Write what each logged call cost; return the cost of each conversation."""
    listed = spark.createDataFrame(prices, "provider string, model string, valid_from string, input_price string, output_price string")
    listed = listed.withColumn("valid_from", F.to_timestamp(F.concat("valid_from", F.lit("T00:00:00Z"))))
    logs = _t(spark, tables_dir, "inference_logs", ["id", "conversation_id", "provider", "model", "input_tokens", "output_tokens", "started_at"])
    costs = write_snapshot(metrics.call_costs(logs, listed), f"{run_dir(spark, 'conversation_costs')}/call_costs")
    return metrics.conversation_costs(costs)


def personal_data_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an index of the personal data in chats and logs; return it."""
    logs = _t(spark, tables_dir, "inference_logs", ["conversation_id", "input_preview", "output_preview", "error_message"])
    index = metrics.personal_data_index(_t(spark, tables_dir, "chat_messages", ["conversation_id", "content"]), logs)
    return write_snapshot(index, f"{run_dir(spark, 'personal_data_index')}/personal_data_index")


# ---------------------------------------------------------- conversations

def _conversations(spark, tables_dir):
    return _t(spark, tables_dir, "chat_conversations")


def _messages(spark, tables_dir):
    return _t(spark, tables_dir, "chat_messages")


def conversation_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive headers from messages and write them as a new snapshot."""
    headers = conversations.conversation_headers(
        _conversations(spark, tables_dir), _messages(spark, tables_dir)
    )
    return write_snapshot(headers, f"{run_dir(spark, 'conversation_headers')}/chat_conversations")


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers that disagree with what their messages imply."""
    return conversations.header_drift(_conversations(spark, tables_dir), _messages(spark, tables_dir))


def conversation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header with its full ordered message history."""
    return conversations.conversation_history(
        _conversations(spark, tables_dir), _messages(spark, tables_dir)
    )


def latest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest message content of every conversation."""
    return conversations.latest_message(_conversations(spark, tables_dir), _messages(spark, tables_dir))


def list_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All headers with latest-message preview and display title."""
    return conversations.list_conversations(
        _conversations(spark, tables_dir), _messages(spark, tables_dir)
    )


def conversation_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older listing form: first-message title and last-message preview."""
    return conversations.conversation_summaries(
        _conversations(spark, tables_dir), _messages(spark, tables_dir)
    )


def context_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model context of every stored user message."""
    return conversations.context_windows(_messages(spark, tables_dir))


def archive_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an archive of the conversations that delete requests name; delete nothing."""
    archive = conversations.archive_conversations(
        _t(spark, tables_dir, "delete_requests"),
        _conversations(spark, tables_dir),
        _messages(spark, tables_dir),
        _t(spark, tables_dir, "inference_logs", ["id", "conversation_id", "provider", "model", "status", "started_at"]),
    )
    return write_snapshot(archive, f"{run_dir(spark, 'archive_deleted')}/archive")


def turn_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply to each stored user message, and the calls made for it."""
    logs = _t(spark, tables_dir, "inference_logs", ["id", "conversation_id", "provider", "model", "status", "started_at"])
    return turns.turn_outcomes(_t(spark, tables_dir, "chat_messages", ["id", "conversation_id", "role", "seq", "created_at"]), logs)


def message_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an index of all words in messages, in term order; return it."""
    messages = _t(spark, tables_dir, "chat_messages", ["id", "conversation_id", "content", "seq", "created_at"])
    return write_snapshot(search.by_term(search.message_index(messages)), f"{run_dir(spark, 'message_index')}/message_index")


def conversation_search(spark: SparkSession, tables_dir: str, words: str = "Here, TAB", index: str | None = None) -> DataFrame:
    """Conversations in which a message holds all the words, latest match first.

    ``index`` may name a folder that ``message_index`` has written for the same messages.
    """
    stored = read_table(spark, index) if index else None
    return search.search_conversations(_messages(spark, tables_dir), _conversations(spark, tables_dir), words, stored)


def context_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what each long conversation's model context leaves out, in its most telling sentences; return it."""
    found = summaries.context_summaries(_messages(spark, tables_dir))
    return write_snapshot(found, f"{run_dir(spark, 'context_summaries')}/context_summaries")


def delete_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply delete requests into new conversation and message snapshots.

    The stored tables are only read; the kept rows are written to a new run
    folder, so no snapshot is overwritten while it is read. Returns the
    per-id outcome.
    """
    outcome, kept_conv, kept_msgs = conversations.delete_conversations(
        _t(spark, tables_dir, "delete_requests"),
        _conversations(spark, tables_dir),
        _messages(spark, tables_dir),
    )
    out = run_dir(spark, "delete_conversations")
    write_snapshot(kept_conv, f"{out}/chat_conversations")
    write_snapshot(kept_msgs, f"{out}/chat_messages")
    return write_snapshot(outcome, f"{out}/delete_outcome")


# -------------------------------------------------------------- redaction

def redact_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat message contents with personal data masked."""
    return conversations.redact_messages(_t(spark, tables_dir, "chat_messages", ["id", "content"]))


def redact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document texts with personal data masked, in full."""
    docs = _t(spark, tables_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", redact(F.col("text")).alias("redacted"))


# ----------------------------------------------------------- chat requests

def _requests(spark, tables_dir):
    return _t(spark, tables_dir, "chat_requests")


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat requests with trimmed messages, defaulted providers and an accepted flag."""
    return requests.clean_requests(_requests(spark, tables_dir))


def resolve_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid chat request continues, starts or names an unknown conversation."""
    return requests.resolve_conversations(
        _requests(spark, tables_dir), _t(spark, tables_dir, "chat_conversations", ["id"])
    ).select("request_id", "outcome", "conversation_id")


def resolve_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lookup of each valid chat request's provider."""
    return requests.resolve_providers(_requests(spark, tables_dir), _t(spark, tables_dir, "providers"))


def request_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model context of each resolvable chat request."""
    return requests.request_contexts(
        _requests(spark, tables_dir),
        _t(spark, tables_dir, "chat_conversations", ["id"]),
        _messages(spark, tables_dir),
    )


def _refresh_headers(stored_conv: DataFrame, new_conv: DataFrame, messages: DataFrame, touched: DataFrame) -> DataFrame:
    """New header snapshot: untouched stored rows plus re-derived touched rows.

    Only the touched conversations' messages are aggregated.
    """
    all_conv = stored_conv.unionByName(new_conv)
    keys = touched.select(F.col("conversation_id").alias("id")).distinct()
    touched_msgs = messages.join(keys.withColumnRenamed("id", "conversation_id"), "conversation_id", "left_semi")
    refreshed = conversations.conversation_headers(all_conv.join(keys, "id", "left_semi"), touched_msgs)
    return all_conv.join(keys, "id", "left_anti").unionByName(refreshed)


def create_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create headers for requests that start a conversation; append them."""
    created = requests.create_conversations(_requests(spark, tables_dir))
    out = run_dir(spark, "create_conversations")
    stored = _conversations(spark, tables_dir)
    written = write_snapshot(created, f"{out}/created")
    write_snapshot(stored.unionByName(written.drop("request_id")), f"{out}/chat_conversations")
    return written


def append_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store user messages of resolvable requests and refresh touched headers.

    The stored message table is only read: the new messages are written as
    an appended part (``chat_messages`` in the run folder) and the header
    snapshot is rewritten with the touched conversations re-derived.
    """
    reqs = _requests(spark, tables_dir)
    stored_conv = _conversations(spark, tables_dir)
    stored_msgs = _messages(spark, tables_dir)
    first_seq = stored_msgs.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    out = run_dir(spark, "append_messages")
    added = write_snapshot(
        requests.append_user_messages(reqs, stored_conv.select("id"), first_seq), f"{out}/chat_messages"
    )
    new_conv = requests.create_conversations(reqs).drop("request_id")
    all_msgs = stored_msgs.unionByName(added.drop("request_id"))
    headers = _refresh_headers(stored_conv, new_conv, all_msgs, added)
    write_snapshot(headers, f"{out}/chat_conversations")
    return added.select("request_id", "conversation_id", "role", "content", "created_at")


def store_chat_turns(
    spark: SparkSession, tables_dir: str, made: dict[str, DataFrame], folder: str | None = None
) -> DataFrame:
    """Store what ``inference.chat_turns`` made; return its turns.

    The stored tables are only read. The new folder (by default a run folder)
    gets the user messages and replies, a header snapshot with the touched
    conversations re-derived, the logs of the calls, and the turns.
    """
    out = folder or run_dir(spark, "chat_turns")
    added = write_snapshot(made["messages"], f"{out}/chat_messages")
    messages = _messages(spark, tables_dir).unionByName(added.drop("request_id"))
    created = made["new_conversations"].drop("request_id")
    headers = _refresh_headers(_conversations(spark, tables_dir), created, messages, added)
    write_snapshot(headers, f"{out}/chat_conversations")
    store_call_logs(spark, tables_dir, made["logs"], out)
    return write_snapshot(made["turns"], f"{out}/turns")


# ------------------------------------------------------------- transcripts

def decode_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept events of every captured reply body, in order."""
    return transcripts.decode_transcripts(_t(spark, tables_dir, "transcripts"))


def transcript_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text, conversation and outcome of every captured reply body."""
    return transcripts.transcript_replies(_t(spark, tables_dir, "transcripts"))


def store_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store finished replies as assistant messages and refresh touched headers."""
    stored_conv = _conversations(spark, tables_dir)
    stored_msgs = _messages(spark, tables_dir)
    replies = transcripts.finished_replies(
        _t(spark, tables_dir, "transcripts"), _requests(spark, tables_dir), stored_conv.select("id")
    )
    first_seq = stored_msgs.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    out = run_dir(spark, "store_replies")
    added = write_snapshot(requests.with_new_ids(replies, first_seq), f"{out}/chat_messages")
    all_msgs = stored_msgs.unionByName(added.drop("request_id"))
    empty = stored_conv.limit(0)
    write_snapshot(_refresh_headers(stored_conv, empty, all_msgs, added), f"{out}/chat_conversations")
    return added.select("request_id", "conversation_id", "role", "content", "created_at")


# ------------------------------------------------------------------ ingest

def _payloads(spark, tables_dir):
    return _t(spark, tables_dir, "log_payloads")


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known fields of each raw ingest body as text."""
    return ingest.parse_payloads(_payloads(spark, tables_dir))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields that are missing from each parsed payload."""
    return ingest.check_required(_payloads(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing validation rule of each payload."""
    return ingest.check_constraints(_payloads(spark, tables_dir))


def redact_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redacted previews and retained payload of each accepted payload."""
    return ingest.redact_logs(_payloads(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected payload to a quarantine table; return it."""
    rejects = ingest.ingest_rejects(ingest.with_validation(_payloads(spark, tables_dir)))
    path = f"{run_dir(spark, 'ingest_rejects')}/quarantine"
    return write_snapshot(rejects, path)


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payloads that ingest skips, with the reason.

    The narrow (id, arrival) keys are materialised once, so the bodies are
    parsed a single time although the keys feed two shuffles.
    """
    keys = materialize(ingest.accepted_keys(ingest.with_validation(_payloads(spark, tables_dir))), "accepted-keys")
    return ingest.duplicate_rows(keys, _t(spark, tables_dir, "inference_logs", ["id"]))


def ingest_log_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the payload table into a log table beside the stored logs.

    The stored logs in ``tables_dir`` are read only; new logs go to a log
    table (partitioned by UTC start date) in the folder ``target``, by
    default a new run folder. Ids of both count as stored, so running the
    ingest again with the same target appends nothing.
    """
    out = target or run_dir(spark, "ingest_log_batch")
    base = _t(spark, tables_dir, "inference_logs", ["id"])
    return log_store.ingest_into(
        _payloads(spark, tables_dir), f"{out}/inference_logs", f"{out}/quarantine", base
    )


def rebuild_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a new snapshot of the logs, rebuilt from their raw payloads; return it."""
    rebuilt = payload_review.rebuild_logs(_t(spark, tables_dir, "inference_logs"))
    return write_snapshot(rebuilt, f"{run_dir(spark, 'rebuild_logs')}/inference_logs")


def lost_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending logs whose final outcome was sent but dropped as a later copy."""
    return payload_review.lost_outcomes(_payloads(spark, tables_dir), _t(spark, tables_dir, "inference_logs", ["id", "status"]))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fields of stored payloads, with types and when they were seen."""
    return payload_review.payload_fields(_t(spark, tables_dir, "inference_logs", ["provider", "received_at", "raw_payload"]))


# ------------------------------------------------------------ token streams

def _stream_inputs(spark, tables_dir):
    return _t(spark, tables_dir, "raw_chunks"), _t(spark, tables_dir, "inference_requests")


def normalize_anthropic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-neutral events of streamed claude calls."""
    return token_streams.normalize_anthropic(*_stream_inputs(spark, tables_dir))


def normalize_openai(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-neutral events of streamed openai calls."""
    return token_streams.normalize_openai(*_stream_inputs(spark, tables_dir))


def normalize_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise all streamed outcomes and write the stream_events table."""
    events = token_streams.normalize_chunks(*_stream_inputs(spark, tables_dir))
    path = f"{run_dir(spark, 'normalize_chunks')}/stream_events"
    events.write.partitionBy("provider").parquet(path)
    return spark.read.schema(events.schema).parquet(path).select(events.columns)


def log_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log envelope of each request with a registered provider."""
    return token_streams.log_envelope(_t(spark, tables_dir, "inference_requests"), _t(spark, tables_dir, "providers"))


def fold_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log row per finished streamed call."""
    chunks, reqs = _stream_inputs(spark, tables_dir)
    envelopes = token_streams.log_envelope(reqs, _t(spark, tables_dir, "providers"))
    return token_streams.fold_streams(token_streams.normalize_chunks(chunks, reqs), envelopes)


def stream_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time to first text, longest pause and output speed of each finished streamed call."""
    chunks, reqs = _stream_inputs(spark, tables_dir)
    envelopes = token_streams.log_envelope(reqs, _t(spark, tables_dir, "providers"))
    return token_streams.stream_pace(token_streams.normalize_chunks(chunks, reqs), envelopes)


def response_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log row per captured non-streamed response."""
    chunks, reqs = _stream_inputs(spark, tables_dir)
    envelopes = token_streams.log_envelope(reqs, _t(spark, tables_dir, "providers"))
    return token_streams.response_logs(chunks, reqs, envelopes)


def assemble_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full reply text of each stream that ended without an error."""
    chunks, reqs = _stream_inputs(spark, tables_dir)
    return token_streams.assemble_replies(token_streams.normalize_chunks(chunks, reqs), reqs)


def incomplete_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed calls without a terminal chunk or with gaps before it."""
    return token_streams.incomplete_streams(*_stream_inputs(spark, tables_dir))


def outcome_logs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build outcome logs, hand them to ingest beside the stored logs; return them."""
    chunks, reqs = _stream_inputs(spark, tables_dir)
    logs = token_streams.outcome_logs(chunks, reqs, _t(spark, tables_dir, "providers"))
    return store_call_logs(spark, tables_dir, logs, target)


def store_call_logs(spark: SparkSession, tables_dir: str, logs: DataFrame, target: str | None = None) -> DataFrame:
    """Ingest the logs of model calls beside the stored logs; return them.

    The logs are computed once and ingested as SDK payloads into a log table
    in the folder ``target``, by default a new run folder. Ids stored in
    either place are not appended again.
    """
    logs = materialize(logs, "call-logs")
    out = target or run_dir(spark, "call_logs")
    base = _t(spark, tables_dir, "inference_logs", ["id"])
    log_store.ingest_into(
        token_streams.outcome_payloads(logs), f"{out}/inference_logs", f"{out}/quarantine", base
    )
    return logs


def merge_log_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External payloads and internal call logs as one ingest feed."""
    chunks, reqs = _stream_inputs(spark, tables_dir)
    logs = token_streams.outcome_logs(chunks, reqs, _t(spark, tables_dir, "providers"))
    return token_streams.merge_log_sources(_payloads(spark, tables_dir), logs)


# ---------------------------------------------------------------- dashboard

def dashboard_snapshot(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Build the dashboard document once and write it as one JSON file.

    All four parts read the same listing of log files; the one-row result is
    materialised once, written as JSON, and returned.
    """
    logs = _dated_logs(spark, tables_dir, _METRIC_COLUMNS + ["id", "error_message", "started_at"])
    doc = materialize(metrics.dashboard_snapshot(logs, as_of), "dashboard")
    doc.coalesce(1).write.json(f"{run_dir(spark, 'dashboard_snapshot')}/dashboard")
    return doc


# ---------------------------------------------------------------- streaming

def ingest_log_stream(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Stream the payload table into the ingest, oldest payloads first; return what it appended.

    The first copy of a log is the one that counts, so copies must arrive in
    order. The table need not be stored in order, so its payloads land in
    ranges, and the stream takes each range whole before the next one lands.
    """
    out = run_dir(spark, "ingest_log_stream")
    base = _t(spark, tables_dir, "inference_logs", ["id"])
    for part in streaming.in_ranges(_payloads(spark, tables_dir), ["received_at", "arrival_seq"], parts):
        part.write.mode("append").parquet(f"{out}/landing")
        stream = streaming.read_stream(spark, f"{out}/landing", schemas.LOG_PAYLOADS)
        streaming.ingest_log_stream(
            stream, f"{out}/inference_logs", f"{out}/quarantine", f"{out}/checkpoint", base
        ).awaitTermination()
    return spark.read.schema(schemas.INFERENCE_LOGS_STORED).parquet(f"{out}/inference_logs").drop("start_date")


def _stream(spark, tables_dir, name, ddl):
    return streaming.read_stream(spark, table_path(tables_dir, name), ddl, files_per_batch=1000)


def _metric_stream(spark, tables_dir, job, start):
    out = run_dir(spark, job)
    logs = _stream(spark, tables_dir, "inference_logs", schemas.INFERENCE_LOGS)
    start(logs, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return streaming.latest_version(spark, f"{out}/table")


def hourly_series_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the logs into per-hour totals; return the latest totals."""
    return _metric_stream(spark, tables_dir, "hourly_series_stream", streaming.hourly_series_stream)


def overview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the logs into running all-time totals; return the latest totals."""
    return _metric_stream(spark, tables_dir, "overview_stream", streaming.overview_stream)


def provider_breakdown_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the logs into per-pair totals; return the latest totals."""
    return _metric_stream(spark, tables_dir, "provider_breakdown_stream", streaming.provider_breakdown_stream)


def conversation_headers_live(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream the messages into a live header table; return the current headers.

    The header table and the stream's checkpoint lie in the folder ``target``,
    by default a new run folder. With the same target, a later run reads only
    messages that have arrived since.
    """
    out = target or run_dir(spark, "conversation_headers_live")
    messages = _stream(spark, tables_dir, "chat_messages", schemas.CHAT_MESSAGES)
    streaming.conversation_headers_live(
        messages, lambda: _conversations(spark, tables_dir), f"{out}/headers", f"{out}/checkpoint"
    ).awaitTermination()
    return streaming.current_headers(spark, f"{out}/headers")


def fold_stream_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the captured chunks into live folding; return the emitted logs."""
    out = run_dir(spark, "fold_stream_live")
    q = streaming.fold_stream_live(
        _stream(spark, tables_dir, "raw_chunks", schemas.RAW_CHUNKS),
        lambda: _t(spark, tables_dir, "inference_requests"),
        _t(spark, tables_dir, "providers"),
        f"{out}/emitted",
        f"{out}/checkpoint",
        log_table=f"{out}/inference_logs",
        stored_logs=_t(spark, tables_dir, "inference_logs", ["id"]),
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/emitted")
