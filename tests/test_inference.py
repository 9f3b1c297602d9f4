"""Logged inference and chat turns with a stub client."""

from __future__ import annotations

import datetime as dt
import json

from collections import Counter

from lantern import schemas
from lantern.operators import inference
from lantern.plans import jobs

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
REQ = (
    "request_id bigint, submitted_at timestamp, provider string, model string, conversation_id string, "
    "stream boolean, max_tokens int, messages array<struct<role:string,content:string>>"
)


class StubClient:
    """Made-up provider answers for the test: echoes, fails or answers once."""

    def send(self, request):
        text = request["messages"][-1]["content"] if request["messages"] else ""
        if text == "fail":
            raise RuntimeError("provider unavailable")
        if not request["stream"]:
            body = {"type": "message", "content": [{"type": "text", "text": text.upper()}],
                    "usage": {"input_tokens": 3, "output_tokens": 4}}
            yield T0 + dt.timedelta(milliseconds=250), json.dumps(body)
            return
        assert request["max_tokens"] == 1024
        yield T0 + dt.timedelta(milliseconds=10), json.dumps({"type": "message_start", "message": {"usage": {"input_tokens": 5}}})
        for i, part in enumerate([text[:2], text[2:]]):
            delta = {"type": "text_delta", "text": part}
            yield T0 + dt.timedelta(milliseconds=20 + i), json.dumps({"type": "content_block_delta", "delta": delta})
        yield T0 + dt.timedelta(milliseconds=30), json.dumps({"type": "message_delta", "usage": {"output_tokens": 2}})
        if text != "open":
            yield T0 + dt.timedelta(milliseconds=40), json.dumps({"type": "end"})


def test_one_log_per_attempted_call(spark):
    providers = spark.createDataFrame(
        [("claude", "Claude", "claude-sonnet-4-6"), ("openai", "OpenAI", "gpt-4o-mini")],
        "name string, display_name string, default_model string",
    )
    reqs = spark.createDataFrame(
        [
            (1, T0, "claude", None, None, True, None, [("user", "hello")]),
            (2, T0, "claude", "m", "", False, 50, [("user", "quiet")]),
            (3, T0, "claude", None, None, True, None, [("user", "fail")]),
            (4, T0, "gemini", None, None, True, None, [("user", "nobody")]),
            (5, T0, "openai", None, None, False, None, []),
            (6, T0, "claude", None, None, True, None, [("user", "open")]),
        ],
        REQ,
    )
    outcomes, logs = inference.logged_inference(reqs, providers, StubClient)
    got = {r.request_id: r for r in logs.collect()}
    assert set(got) == {1, 2, 3, 5, 6}
    assert got[6].status == "success" and got[6].finished_at > got[6].started_at
    assert (got[1].status, got[1].output_preview, got[1].input_tokens, got[1].output_tokens) == ("success", "hello", 5, 2)
    assert got[1].latency_ms == 40 and got[1].model == "claude-sonnet-4-6"
    assert (got[2].status, got[2].output_preview, got[2].latency_ms) == ("success", "QUIET", 250)
    assert (got[3].status, got[3].error_message) == ("error", "provider unavailable")
    assert outcomes.where("request_id = 4").count() == 0


class RememberingClient:
    """Made-up provider for the test: answers with how many messages it was given, and the one before last."""

    def send(self, request):
        given = [m["content"] for m in request["messages"]]
        if given[-1] == "fail":
            raise RuntimeError("provider unavailable")
        text = f"{len(given)}<{given[-2] if len(given) > 1 else ''}>"
        if request["provider"] == "openai":
            yield T0, json.dumps({"choices": [{"delta": {"content": text}}]})
        else:
            yield T0, json.dumps({"type": "content_block_delta", "delta": {"type": "text_delta", "text": text}})


def test_later_requests_see_earlier_replies(spark):
    conversation = "00000000-0000-4000-8000-00000000000{}".format
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    asked = [
        (5, at(2), conversation(1), "openai", "second"),
        (4, at(1), conversation(1).upper(), None, " first "),
        (6, at(2), conversation(1), "gemini", "to nobody"),
        (7, at(3), conversation(1), None, "fail"),
        (8, at(4), conversation(1), None, "last"),
        (1, at(9), conversation(2), None, "alone"),
        (2, at(9), None, None, "new"),
        (3, at(9), None, None, "  "),
        (2**60 + 1, at(9), None, None, "large id"),
    ]
    asked += [(100 + i, at(10), conversation(3), None, f"m{i}") for i in range(25)]
    requests = spark.createDataFrame(asked, "request_id bigint, requested_at timestamp, conversation_id string, provider string, message string")
    conversations = spark.createDataFrame([(conversation(i), None, T0, T0, 0) for i in (1, 2, 3)], schemas.CHAT_CONVERSATIONS)
    stored = [(f"s{i}", conversation(1), "user", f"stored {i}", i, T0) for i in range(3)]
    messages = spark.createDataFrame(stored, schemas.CHAT_MESSAGES)
    providers = spark.createDataFrame([("claude", "Claude", "c1"), ("openai", "OpenAI", "g1")], "name string, display_name string, default_model string")
    made = inference.chat_turns(requests, conversations, messages, providers, RememberingClient, 10)
    turns = {r.request_id: (r.outcome, r.reply) for r in made["turns"].collect()}
    expected = {
        4: ("success", "4<stored 2>"),
        5: ("success", "6<4<stored 2>>"),
        6: ("unknown_provider", None),
        7: ("error", None),
        8: ("success", "10<fail>"),
        1: ("success", "1<>"),
        2: ("success", "1<>"),
        3: ("rejected", None),
        2**60 + 1: ("success", "1<>"),
    }
    assert {k: turns[k] for k in expected} == expected
    assert turns[100][1] == "1<>" and turns[101][1] == "3<1<>>" and turns[124][1].startswith("20<20<")
    logs = {r.request_id: r.input_messages for r in made["logs"].collect()}
    assert logs[5] == 6 and logs[124] == 20 and 6 not in logs
    lines = sorted((r for r in made["messages"].collect() if r.conversation_id == conversation(1)), key=lambda r: (r.created_at, r.seq))
    assert [r.content for r in lines] == ["first", "4<stored 2>", "second", "6<4<stored 2>>", "to nobody", "fail", "last", "10<fail>"]
    seqs = sorted(r.seq for r in made["messages"].collect())
    assert seqs == list(range(11, 11 + len(seqs)))


def test_chat_turns_are_stored(spark, sf0001, tmp_path):
    names = "chat_requests", "chat_conversations", "chat_messages", "providers"
    requests, conversations, messages, providers = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names)
    last = messages.agg({"seq": "max"}).first()[0]
    made = inference.chat_turns(requests, conversations, messages, providers, StubClient, last)
    turns = jobs.store_chat_turns(spark, sf0001, made, f"{tmp_path}/turns").collect()
    stored = {n: spark.read.parquet(f"{tmp_path}/turns/{n}") for n in ("chat_messages", "chat_conversations", "inference_logs")}
    answered = [t for t in turns if t.outcome == "success" and t.reply]
    replies = {m.request_id: m.content for m in stored["chat_messages"].collect() if m.role == "assistant"}
    assert answered and all(replies[t.request_id] == t.reply for t in answered)
    assert {t.log_id for t in answered} <= {r.id for r in stored["inference_logs"].collect()}
    counts = Counter(r[0] for part in (messages, stored["chat_messages"]) for r in part.select("conversation_id").collect())
    headers = {h.id: h.message_count for h in stored["chat_conversations"].collect()}
    assert all(headers[t.conversation_id] == counts[t.conversation_id] for t in answered)
