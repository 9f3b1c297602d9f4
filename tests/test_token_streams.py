"""Token streams: hand-derived cases and a brute-force check on the tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lantern.operators import token_streams as ts
from lantern.plans import jobs
from tests import stream_model as ref

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
REQ = (
    "request_id bigint, submitted_at timestamp, provider string, model string, conversation_id string, "
    "stream boolean, max_tokens int, messages array<struct<role:string,content:string>>"
)
CHUNK = "request_id bigint, seq bigint, ts timestamp, provider string, json string"


def chunks(spark, rid, provider, items):
    """Made-up provider chunks for the test, 10 ms apart."""
    rows = [(rid, i, T0 + dt.timedelta(milliseconds=10 * (i + 1)), provider, json.dumps(j)) for i, j in enumerate(items)]
    return spark.createDataFrame(rows, CHUNK)


def request(spark, rid, provider, stream=True, text="hi"):
    return spark.createDataFrame([(rid, T0, provider, None, "", stream, None, [("user", text)])], REQ)


def providers(spark):
    return spark.createDataFrame(
        [("claude", "Claude", "claude-sonnet-4-6"), ("openai", "OpenAI", "gpt-4o-mini")],
        "name string, display_name string, default_model string",
    )


def test_anthropic_usage_and_text(spark):
    c = chunks(spark, 1, "claude", [
        {"type": "message_start", "message": {"usage": {"input_tokens": 12}}},
        {"type": "content_block_delta", "delta": {"type": "text_delta", "text": "Hel"}},
        {"type": "ping"},
        {"type": "content_block_delta", "delta": {"type": "text_delta", "text": "lo"}},
        {"type": "message_delta", "usage": {"output_tokens": 2}},
        {"type": "end"},
    ])
    r = request(spark, 1, "claude")
    ev = [(e.pos, e.type, e.text, e.input_tokens, e.output_tokens) for e in ts.normalize_anthropic(c, r).orderBy("pos").collect()]
    assert ev == [(0, "text", "Hel", None, None), (1, "text", "lo", None, None), (2, "usage", None, 12, 2), (3, "end", None, None, None)]
    (log,) = ts.fold_streams(ts.normalize_chunks(c, r), ts.log_envelope(r, providers(spark))).collect()
    assert (log.status, log.output_preview, log.input_tokens, log.output_tokens, log.latency_ms) == ("success", "Hello", 12, 2, 60)
    assert log.conversation_id is None and log.model == "claude-sonnet-4-6"


def test_anthropic_delta_without_start(spark):
    c = chunks(spark, 2, "claude", [{"type": "message_delta", "usage": {"output_tokens": 2}}, {"type": "end"}])
    ev = ts.normalize_anthropic(c, request(spark, 2, "claude")).orderBy("pos").collect()
    assert (ev[0].input_tokens, ev[0].output_tokens) == (None, 2)


def test_openai_events(spark):
    c = chunks(spark, 3, "openai", [
        {"choices": [{"delta": {"content": ""}}]},
        {"choices": [{"delta": {"content": "Hi"}}]},
        {"choices": [], "usage": {"prompt_tokens": 9, "completion_tokens": 1}},
        {"type": "end"},
    ])
    ev = [(e.type, e.text, e.input_tokens, e.output_tokens) for e in ts.normalize_openai(c, request(spark, 3, "openai")).orderBy("pos").collect()]
    assert ev == [("text", "Hi", None, None), ("usage", None, 9, 1), ("end", None, None, None)]
    c2 = chunks(spark, 4, "openai", [{"choices": [{"delta": {"content": "Hi"}}]}, {"type": "end"}])
    ev2 = [(e.type, e.input_tokens) for e in ts.normalize_openai(c2, request(spark, 4, "openai")).orderBy("pos").collect()]
    assert ev2 == [("text", None), ("usage", None), ("end", None)]


def test_last_usage_wins_and_errors_drop_tokens(spark):
    c = chunks(spark, 5, "openai", [
        {"choices": [{"delta": {"content": "x" * 250}}], "usage": {"prompt_tokens": 5, "completion_tokens": 1}},
        {"choices": [], "usage": {"prompt_tokens": None, "completion_tokens": 3}},
        {"type": "end"},
    ])
    r = request(spark, 5, "openai")
    (log,) = ts.fold_streams(ts.normalize_chunks(c, r), ts.log_envelope(r, providers(spark))).collect()
    assert (log.input_tokens, log.output_tokens, len(log.output_preview)) == (None, 3, 200)
    (reply,) = ts.assemble_replies(ts.normalize_chunks(c, r), r).collect()
    assert len(reply.reply) == 250
    e = chunks(spark, 6, "claude", [
        {"type": "content_block_delta", "delta": {"type": "text_delta", "text": "a"}},
        {"type": "message_delta", "usage": {"output_tokens": 2}},
        {"type": "error", "message": "boom"},
    ])
    r6 = request(spark, 6, "claude")
    (log6,) = ts.fold_streams(ts.normalize_chunks(e, r6), ts.log_envelope(r6, providers(spark))).collect()
    assert (log6.status, log6.error_message, log6.input_tokens, log6.output_preview) == ("error", "boom", None, None)
    assert ts.assemble_replies(ts.normalize_chunks(e, r6), r6).count() == 0


def test_input_preview_counts_utf16_units(spark):
    text = "x" * 199 + "\U0001F600" + "tail"
    r = request(spark, 7, "claude", text=text)
    (env,) = ts.log_envelope(r, providers(spark)).collect()
    assert env.input_preview == "x" * 199


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_match_brute_force(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    reqs = {
        r.request_id: r.asDict()
        for r in spark.read.parquet(f"{tables}/inference_requests.parquet").collect()
    }
    by_req: dict = {}
    for c in spark.read.parquet(f"{tables}/raw_chunks.parquet").collect():
        by_req.setdefault(c.request_id, {})[c.seq] = (c.ts, c.json)
    want = ref.normalize(by_req, reqs)
    got: dict = {}
    for e in jobs.normalize_chunks(spark, tables).collect():
        got.setdefault(e.request_id, []).append(e)
    assert set(got) == {k for k, v in want.items() if v}
    for rid, events in got.items():
        events.sort(key=lambda e: e.pos)
        assert [e.pos for e in events] == list(range(len(events)))
        assert [(e.type, e.text, e.input_tokens, e.output_tokens) for e in events] == [w[:4] for w in want[rid]]

    logs = {r.request_id: r for r in jobs.fold_streams(spark, tables).collect()}
    registered = {"claude", "openai"}
    expected = {
        rid for rid, ev in want.items() if ref.fold(ev) is not None and reqs[rid]["provider"] in registered
    }
    assert set(logs) == expected
    for rid in expected:
        status, text, usage, term = ref.fold(want[rid])
        log = logs[rid]
        assert log.status == ("success" if status == "end" else "error")
        if status == "end":
            assert log.output_preview == ref.utf16_prefix(text, 200)
            assert (log.input_tokens, log.output_tokens) == ((usage[2], usage[3]) if usage else (None, None))
        else:
            assert log.error_message == term[1] and log.output_preview is None
    replies = {r.request_id: r.reply for r in jobs.assemble_replies(spark, tables).collect()}
    assert replies == {rid: ref.fold(ev)[1] for rid, ev in want.items() if ref.fold(ev) and ref.fold(ev)[0] == "end"}

    incomplete = {r.request_id for r in jobs.incomplete_streams(spark, tables).collect()}
    for rid, req in reqs.items():
        if not req["stream"] or req["provider"] not in registered:
            assert rid not in incomplete
            continue
        seqs = by_req.get(rid, {})
        terms = sorted(s for s, (_, j) in seqs.items() if (ref._load(j) or {}).get("type") in ("end", "error"))
        complete = bool(terms) and all(s in seqs for s in range(terms[0] + 1))
        assert (rid in incomplete) == (not complete)


def test_outcome_logs_are_one_per_request(spark, sf001):
    rows = jobs.outcome_logs(spark, sf001).collect()
    assert len({r.request_id for r in rows}) == len(rows)
    merged = jobs.merge_log_sources(spark, sf001)
    internal = merged.where("source = 'internal'").collect()
    assert len(internal) == len(rows)
    assert all("null" not in r.payload for r in internal)


@pytest.mark.parametrize(
    "name, keys",
    [
        ("incomplete_streams", ["request_id"]),
        ("normalize_anthropic", ["request_id", "pos"]),
        ("normalize_openai", ["request_id", "pos"]),
        ("normalize_chunks", ["request_id", "pos"]),
        ("assemble_replies", ["request_id"]),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_match_check_sql(spark, folder, name, keys):
    from lantern.operators import token_streams_sql
    from tests.oracle import assert_same

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(token_streams_sql, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, tables), sql, tables, keys=keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelopes_and_responses_match_model(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    defaults = {r.name: r.default_model for r in spark.read.parquet(f"{tables}/providers.parquet").collect()}
    reqs = {r.request_id: r for r in spark.read.parquet(f"{tables}/inference_requests.parquet").collect()}
    envelopes = {r.request_id: r for r in jobs.log_envelope(spark, tables).collect()}
    assert set(envelopes) == {rid for rid, r in reqs.items() if r.provider in defaults}
    for rid, env in envelopes.items():
        req = reqs[rid]
        last = req.messages[-1].content if req.messages else None
        assert env.model == (req.model or defaults[req.provider])
        assert env.conversation_id == (req.conversation_id or None)
        assert env.input_messages == len(req.messages)
        assert env.input_preview == ref.utf16_prefix(last or "", 200)
        assert env.started_at == req.submitted_at
    chunks: dict = {}
    for c in spark.read.parquet(f"{tables}/raw_chunks.parquet").collect():
        if c.seq == 0:
            chunks[c.request_id] = c
    logs = {r.request_id: r for r in jobs.response_logs(spark, tables).collect()}
    want = {rid for rid in envelopes if not reqs[rid].stream and rid in chunks}
    assert set(logs) == want
    for rid in want:
        body = ref._load(chunks[rid].json) or {}
        log = logs[rid]
        assert log.finished_at == chunks[rid].ts
        if body.get("type") == "error":
            assert (log.status, log.error_message, log.output_preview) == ("error", body.get("message"), None)
            continue
        usage = body.get("usage") or {}
        text = ((body.get("content") or [{}])[0].get("text")
                or (((body.get("choices") or [{}])[0].get("message") or {}).get("content")) or "")
        assert log.status == "success"
        assert log.input_tokens == usage.get("input_tokens", usage.get("prompt_tokens"))
        assert log.output_tokens == usage.get("output_tokens", usage.get("completion_tokens"))
        assert log.output_preview == ref.utf16_prefix(text, 200)
