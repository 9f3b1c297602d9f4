"""Logged batch inference and whole chat turns over tables of requests.

``call_providers`` runs a caller-supplied client once per request inside
``mapInPandas`` (one client per task, requests in Arrow batches) and
records every outcome row as it would be captured: the provider's chunks of
a streamed call followed by an ``{"type":"end"}`` row, its single response
for a non-streamed call, or an ``{"type":"error","message":...}`` row when
the call raises. The outcomes are checkpointed once, because Spark may run
a task again and a model call must not be repeated downstream; log ids
derive from the request id, so a repeated call still yields one stored log.
The recorded outcomes go through the same normalisation and folding as
captured ones (``token_streams``).

A client is any object with ``send(request) -> iterable of (ts, json)``,
where ``request`` is a dict with ``request_id``, ``provider``, ``model``,
``messages`` (list of ``{role, content}``), ``max_tokens`` and ``stream``,
plus any extra columns of the request row. For a streamed call it yields
the provider's chunks as JSON text; for a plain call, the one response.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern import schemas
from lantern.functions.planning import bounded_broadcast
from lantern.operators import conversations, token_streams
from lantern.operators import requests as chat_requests
from lantern.operators.conversations import CONTEXT_SIZE
from lantern.sources.tables import materialize

DEFAULT_MAX_TOKENS = 1024
TERMINAL_TYPES = ("end", "error")


def _recorder(client_factory: Callable[[], object]):
    """What runs on executors: open a client, then send requests and record what comes back.

    The functions below are nested and use only the standard library and
    pandas, so they are shipped to executors by value; the client class must be
    importable there (or registered for pickling by value).
    """
    terminal_types = TERMINAL_TYPES

    def parsed(chunk: str) -> dict:
        try:
            value = json.loads(chunk)
        except ValueError:
            return {}
        return value if isinstance(value, dict) else {}

    def start():
        client = client_factory()

        def now() -> dt.datetime:
            return dt.datetime.now(dt.timezone.utc)

        def call(request: dict) -> list[tuple]:
            """The (ts, json) rows of one call; a failure is recorded, not raised."""
            rows = []
            try:
                for ts, chunk in client.send(request):
                    rows.append((ts, chunk))
                if request["stream"] and not (rows and parsed(rows[-1][1]).get("type") in terminal_types):
                    rows.append((now(), json.dumps({"type": "end"})))
            except Exception as err:
                rows.append((now(), json.dumps({"type": "error", "message": str(err)})))
            return [(pd.Timestamp(ts), chunk) for ts, chunk in rows]

        return call

    def present(value):
        return None if value is None or (isinstance(value, float) and value != value) or value is pd.NaT else value

    def reply(provider: str, rows: list[tuple]) -> str | None:
        """The text of a streamed call, as it will be stored; None if the call failed."""
        text = []
        for chunk in (parsed(chunk) for _, chunk in rows):
            if chunk.get("type") in terminal_types:
                return "".join(text) if chunk["type"] == "end" else None
            if provider == "claude" and chunk.get("type") == "content_block_delta":
                delta = chunk.get("delta") or {}
                text.append(delta.get("text") or "" if delta.get("type") == "text_delta" else "")
            elif provider == "openai" and chunk.get("choices"):
                content = (chunk["choices"][0].get("delta") or {}).get("content")
                text.append(content if isinstance(content, str) else "")
        return None

    return start, present, reply


def call_providers(calls: DataFrame, client_factory: Callable[[], object]) -> DataFrame:
    """Call the client for every row of ``calls``; return raw outcome rows.

    ``calls`` needs ``request_id``, ``provider``, ``model``, ``messages``,
    ``max_tokens`` and ``stream``. The output has the ``raw_chunks`` schema.
    """
    start, present, _ = _recorder(client_factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = start()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                request = {k: present(v) for k, v in rec.items()}
                messages = request["messages"]
                request["messages"] = [] if messages is None else [{"role": m["role"], "content": m["content"]} for m in messages]
                for seq, (ts, chunk) in enumerate(call(request)):
                    out.append((rec["request_id"], seq, ts, rec["provider"], chunk))
            yield pd.DataFrame(out, columns=["request_id", "seq", "ts", "provider", "json"])

    return calls.mapInPandas(run, schemas.RAW_CHUNKS)


def hold_dialogues(
    asked: DataFrame, earlier: DataFrame, client_factory: Callable[[], object], size: int = CONTEXT_SIZE
) -> DataFrame:
    """Call the client for one request after another of each conversation.

    ``asked`` holds a row per request: ``request_id``, ``conversation_id``,
    ``content``, ``created_at``, ``provider``, ``model`` (null if there is nobody
    to call: then only the message counts) and columns for the client.
    ``earlier`` holds the last messages stored before. A request's context is
    the last ``size - 1`` messages before it, replies to earlier requests
    included, then its own message.

    Conversations run side by side. One conversation is a chain, as each call
    needs the reply before it, so its rows reach one task, in order. The task
    reads them batch by batch and remembers ``size`` messages only, however
    long the conversation is. Returns outcome rows as ``call_providers`` does,
    each call's first with its context as ``messages``.
    """
    start, present, reply = _recorder(client_factory)
    max_tokens = DEFAULT_MAX_TOKENS
    lines = earlier.select(
        "conversation_id", F.lit(False).alias("asks"), "created_at", F.col("seq").alias("number"), "role", "content"
    ).unionByName(
        asked.withColumns({"asks": F.lit(True), "number": F.col("request_id"), "role": F.lit("user")}), allowMissingColumns=True
    )
    ordered = lines.repartition("conversation_id").sortWithinPartitions("conversation_id", "asks", "created_at", "number")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call, conversation, context = start(), None, []
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if rec["conversation_id"] != conversation:
                    conversation, context = rec["conversation_id"], []
                context = [*context, {"role": rec["role"], "content": rec["content"]}][-size:]
                if not rec["asks"] or present(rec["model"]) is None:
                    continue
                request = {k: present(v) for k, v in rec.items() if k not in ("asks", "number", "role", "content")}
                # Not the column request_id: earlier messages have none, which makes pandas round large ids.
                request |= {"request_id": rec["number"], "messages": context, "stream": True, "max_tokens": max_tokens}
                rows = call(request)
                for seq, (ts, chunk) in enumerate(rows):
                    out.append((request["request_id"], seq, ts, rec["provider"], chunk, None if seq else context))
                answer = reply(rec["provider"], rows)
                if answer is not None:
                    context = [*context, {"role": "assistant", "content": answer}]
            yield pd.DataFrame(out, columns=["request_id", "seq", "ts", "provider", "json", "messages"])

    return ordered.mapInPandas(run, f"{schemas.RAW_CHUNKS}, messages array<struct<role:string,content:string>>")


def inference_calls(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Requests with a registered provider, with model and token cap resolved."""
    registry = bounded_broadcast(
        providers.select(F.col("name").alias("provider"), F.col("default_model").alias("_default"))
    )
    model = F.when(F.col("model").isNull() | (F.col("model") == ""), F.col("_default")).otherwise(F.col("model"))
    return requests.join(registry, "provider").withColumn("model", model).withColumn(
        "max_tokens", F.coalesce(F.col("max_tokens"), F.lit(DEFAULT_MAX_TOKENS))
    ).drop("_default")


def logged_inference(
    requests: DataFrame, providers: DataFrame, client_factory: Callable[[], object]
) -> tuple[DataFrame, DataFrame]:
    """Call the provider for each request; return ``(outcomes, logs)``.

    Requests naming an unknown provider are not called and get no log.
    Every attempted call gets exactly one log row.
    """
    outcomes = materialize(call_providers(inference_calls(requests, providers), client_factory), "call-outcomes")
    return outcomes, attempted_logs(outcomes, requests, providers)


def attempted_logs(outcomes: DataFrame, requests: DataFrame, providers: DataFrame) -> DataFrame:
    """One log per request with recorded outcomes, streamed or not."""
    return token_streams.outcome_logs(outcomes, requests, providers)


def chat_turns(
    requests: DataFrame,
    conversations_table: DataFrame,
    messages: DataFrame,
    providers: DataFrame,
    client_factory: Callable[[], object],
    first_seq=0,
    extra_columns: tuple[str, ...] = (),
) -> dict[str, DataFrame]:
    """Run whole chat turns for a table of requests.

    Valid requests are resolved to a conversation (continuing, or starting
    one) and to a registered provider. The requests of a conversation run in
    (requested_at, request_id) order, each with the last 19 messages before it
    as context, the replies just given included (``hold_dialogues``). The user
    message is stored even when the call fails or names an unknown provider;
    the model is called once (streamed, 1,024 output tokens), and a successful
    reply is stored as the assistant message. ``extra_columns`` of the requests
    are passed to the client. Returns ``turns`` (one row per request with its
    outcome), the new conversations, the messages of both sides, and the call
    logs.
    """
    convs = conversations_table.select("id")
    cleaned = chat_requests.clean_requests(requests)
    resolved = chat_requests.resolve_conversations(requests, convs)
    registry = chat_requests.resolve_providers(requests, providers).select("request_id", "provider", "known", "model")
    asked = chat_requests.user_messages(requests, convs).join(registry.drop("known"), "request_id")
    if extra_columns:
        asked = asked.join(requests.select("request_id", *extra_columns), "request_id", "left")
    asked = materialize(asked, "chat-requests")
    own = messages.join(asked, "conversation_id", "left_semi")
    earlier = conversations.last_messages(own, CONTEXT_SIZE - 1).drop("_from_end")
    outcomes = materialize(hold_dialogues(asked.drop("role"), earlier, client_factory), "chat-outcomes")
    as_requests = outcomes.where("messages is not null").select("request_id", "messages").join(
        asked.select("request_id", F.col("created_at").alias("submitted_at"), "provider", "model", "conversation_id"), "request_id"
    ).withColumns({"stream": F.lit(True), "max_tokens": F.lit(DEFAULT_MAX_TOKENS)})
    events = token_streams.normalize_chunks(outcomes.drop("messages"), as_requests)
    logs = token_streams.fold_streams(events, token_streams.log_envelope(as_requests, providers))
    texts = token_streams.assemble_replies(events, as_requests).select("request_id", "reply")
    said = asked.select("request_id", "conversation_id", "role", "content", "created_at")
    replies = said.join(texts, "request_id").withColumns({"role": F.lit("assistant"), "content": F.col("reply")}).drop("reply")
    stored = chat_requests.with_new_ids(said.unionByName(replies), first_seq)
    outcome = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("_resolution") == "not_found", F.lit("not_found"))
        .when(~F.coalesce(F.col("known"), F.lit(False)), F.lit("unknown_provider"))
        .otherwise(F.coalesce(F.col("status"), F.lit("incomplete")))
    )
    turns = (
        cleaned.select("request_id", "accepted")
        .join(resolved.select("request_id", F.col("outcome").alias("_resolution")), "request_id", "left")
        .join(registry.select("request_id", "known"), "request_id", "left")
        .join(said.select("request_id", "conversation_id"), "request_id", "left")
        .join(logs.select("request_id", "status", "log_id"), "request_id", "left")
        .join(texts, "request_id", "left")
        .select("request_id", outcome.alias("outcome"), "conversation_id", "log_id", "reply")
    )
    return {
        "turns": turns,
        "new_conversations": chat_requests.create_conversations(requests),
        "messages": stored,
        "logs": logs,
    }
