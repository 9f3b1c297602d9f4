"""Chat requests and transcripts: hand-derived cases and check SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from lantern.operators import requests_sql, transcripts
from lantern.plans import jobs
from tests.oracle import assert_same

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
REQ = "request_id bigint, requested_at timestamp, conversation_id string, provider string, message string"


def test_transcript_decoding_small(spark):
    body = (
        'data: {"type":"text","text":"Hi"}\n\n'
        "data: {bad\n\n"
        ": comment\n\n"
        'data: {"type":"done","conversationId":"c"}'
    )
    df = spark.createDataFrame([(1, body)], "request_id bigint, body string")
    events = transcripts.decode_transcripts(df).collect()
    assert [(e.pos, e.type, e.text) for e in events] == [(0, "text", "Hi")]
    (rep,) = transcripts.transcript_replies(df).collect()
    assert (rep.reply, rep.outcome) == ("Hi", "incomplete")


CASES = [
    ("clean_requests", requests_sql.CLEAN_REQUESTS_SQL, ["request_id"]),
    ("resolve_conversations", requests_sql.RESOLVE_CONVERSATIONS_SQL, ["request_id"]),
    ("resolve_providers", requests_sql.RESOLVE_PROVIDERS_SQL, ["request_id"]),
    ("request_contexts", requests_sql.REQUEST_CONTEXTS_SQL, ["request_id"]),
    ("decode_transcripts", requests_sql.DECODE_TRANSCRIPTS_SQL, ["request_id", "pos"]),
    ("transcript_replies", requests_sql.TRANSCRIPT_REPLIES_SQL, ["request_id"]),
    ("store_replies", requests_sql.STORE_REPLIES_SQL, ["request_id"]),
]


@pytest.mark.parametrize("name, sql, keys", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_match_check_sql(spark, name, sql, keys, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, tables), sql, tables, keys=keys)


def test_append_and_store_jobs(spark, sf001):
    added = jobs.append_messages(spark, sf001).collect()
    ctx = {r.request_id for r in jobs.request_contexts(spark, sf001).collect()}
    assert {r.request_id for r in added} == ctx
    stored = jobs.store_replies(spark, sf001).collect()
    replies = {
        r.request_id
        for r in jobs.transcript_replies(spark, sf001).collect()
        if r.outcome == "done"
    }
    assert {r.request_id for r in stored} <= replies
    created = jobs.create_conversations(spark, sf001).collect()
    assert all(r.message_count == 0 and r.title is None for r in created)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_conversation_ids_are_consistent_and_fresh(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    created = {r.request_id: r for r in jobs.create_conversations(spark, tables).collect()}
    stored = {r.id for r in spark.read.parquet(f"{tables}/chat_conversations.parquet").select("id").collect()}
    assert not {r.id for r in created.values()} & stored
    assert len({r.id for r in created.values()}) == len(created)
    reqs = {r.request_id: r for r in spark.read.parquet(f"{tables}/chat_requests.parquet").collect()}
    for rid, r in created.items():
        assert r.created_at == r.updated_at == reqs[rid].requested_at
    outcomes = {r.request_id: r for r in jobs.resolve_conversations(spark, tables).collect()}
    added = jobs.append_messages(spark, tables).collect()
    for m in added:
        if outcomes[m.request_id].outcome == "new":
            assert m.conversation_id == created[m.request_id].id
        else:
            assert m.conversation_id == outcomes[m.request_id].conversation_id
        assert m.role == "user" and m.created_at == reqs[m.request_id].requested_at
