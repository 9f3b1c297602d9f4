"""Captured server-sent-event reply bodies: decoding and reply rebuilding.

A transcript is one chat reply as the browser received it: frames
``data: {json}`` separated by blank lines. Everything here works inside
each row with array functions (split, filter, transform), so decoding needs
no shuffle however many transcripts there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.functions.text import json_object, json_trim

EVENT_TYPES = ("conversation_id", "text", "done", "error")


def _event(x: Column) -> Column:
    """The kept event of one parsed data line, or null."""
    v = x["v"]
    kind = F.try_variant_get(v, "$.type", "string")
    event = F.struct(
        kind.alias("type"),
        F.when(kind == "text", F.try_variant_get(v, "$.text", "string")).alias("text"),
        F.when(
            kind.isin("conversation_id", "done"), F.try_variant_get(v, "$.conversationId", "string")
        ).alias("conversation_id"),
        F.when(kind == "error", F.try_variant_get(v, "$.error", "string")).alias("error"),
    )
    return F.when(v.isNotNull() & kind.isin(*EVENT_TYPES), event)


def transcript_events(body: Column) -> Column:
    """The kept events of one body, in body order, as an array of structs.

    The piece after the last line feed is unfinished and dropped. Each stage
    is its own array transform, so every line is trimmed and parsed once.
    """
    pieces = F.split(body, "\n")
    finished = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    data = F.filter(finished, lambda line: line.startswith("data: "))
    rests = F.transform(data, lambda line: json_trim(F.substring(line, 7, 1 << 30)))
    parsed = F.transform(rests, lambda r: F.struct(json_object(r).alias("v")))
    return F.filter(F.transform(parsed, _event), lambda e: e.isNotNull())


def decode_transcripts(transcripts: DataFrame) -> DataFrame:
    """One row per kept event, numbered by ``pos`` from 0 per request."""
    events = transcripts.select("request_id", F.posexplode(transcript_events(F.col("body"))))
    return events.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "col.type",
        "col.text",
        "col.conversation_id",
        "col.error",
    )


def transcript_replies(transcripts: DataFrame) -> DataFrame:
    """Reply text, conversation and outcome of each captured body."""
    ev = transcripts.select("request_id", transcript_events(F.col("body")).alias("ev"))
    conv = F.filter("ev", lambda e: e["type"] == "conversation_id")
    texts = F.filter("ev", lambda e: e["type"] == "text")
    ends = F.filter("ev", lambda e: e["type"].isin("done", "error"))
    first_end = F.get(ends, 0)
    outcome = F.coalesce(first_end["type"], F.lit("incomplete"))
    return ev.select(
        "request_id",
        F.get(conv, 0)["conversation_id"].alias("conversation_id"),
        F.array_join(F.transform(texts, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("reply"),
        outcome.alias("outcome"),
        F.when(outcome == "error", first_end["error"]).alias("error"),
    )


def finished_replies(transcripts: DataFrame, requests: DataFrame, conversations: DataFrame) -> DataFrame:
    """Assistant messages for replies that finished with ``done``.

    The conversation named in the transcript must exist (compared ignoring
    case); the message time is the request's ``requested_at``.
    """
    done = transcript_replies(transcripts).where(F.col("outcome") == "done")
    stored = conversations.select(F.lower("id").alias("_key"), F.col("id").alias("_stored"))
    return (
        done.withColumn("_key", F.lower("conversation_id"))
        .join(stored, "_key")
        .join(requests.select("request_id", "requested_at"), "request_id")
        .select(
            "request_id",
            F.col("_stored").alias("conversation_id"),
            F.lit("assistant").alias("role"),
            F.col("reply").alias("content"),
            F.col("requested_at").alias("created_at"),
        )
    )
