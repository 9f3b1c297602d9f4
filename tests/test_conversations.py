"""Conversation operators: hand-derived cases and check SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from lantern.operators import conversations as conv
from lantern.operators import conversations_sql
from lantern.plans import jobs
from tests.oracle import assert_same

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def small(spark):
    convs = spark.createDataFrame(
        [("c-empty", None, at(0), at(0), 0), ("c-three", "x", at(0), at(5), 9), ("c-long", None, at(0), at(0), 0)],
        "id string, title string, created_at timestamp, updated_at timestamp, message_count int",
    )
    # made-up conversations and chat turns for the test
    msgs = [
        ("m1", "c-three", "system", "S", 1, at(10)),
        ("m2", "c-three", "user", "u" * 70, 2, at(20)),
        ("m3", "c-three", "assistant", "a" * 150, 3, at(30)),
    ]
    # 25 alternating turns, user first; turns 7 and 8 share a timestamp
    for t in range(1, 26):
        role = "user" if t % 2 == 1 else "assistant"
        msgs.append((f"L{t:02d}", "c-long", role, f"turn {t}", 100 + t, at(100 + (t if t != 8 else 7))))
    msgs_df = spark.createDataFrame(
        msgs, "id string, conversation_id string, role string, content string, seq bigint, created_at timestamp"
    )
    return convs, msgs_df


def test_headers_small(small):
    convs, msgs = small
    rows = {r.id: r for r in conv.conversation_headers(convs, msgs).collect()}
    assert rows["c-empty"].title is None and rows["c-empty"].message_count == 0
    assert rows["c-empty"].updated_at == rows["c-empty"].created_at
    assert rows["c-three"].title == "u" * 60 and rows["c-three"].message_count == 3
    assert rows["c-long"].message_count == 25 and rows["c-long"].title == "turn 1"


def test_previews_and_listing(small):
    convs, msgs = small
    prev = {r.id: r.preview for r in conv.latest_message(convs, msgs).collect()}
    assert prev["c-empty"] is None and prev["c-three"] == "a" * 150
    listing = {r.id: r for r in conv.list_conversations(convs, msgs).collect()}
    assert listing["c-empty"].display_title == "New conversation"
    summ = {r.id: r for r in conv.conversation_summaries(convs, msgs).collect()}
    assert summ["c-three"].title == "S" and summ["c-three"].preview == "a" * 100
    assert summ["c-empty"].title == "New conversation" and summ["c-empty"].preview == ""
    hist = {r.id: r for r in conv.conversation_history(convs, msgs).collect()}
    assert hist["c-empty"].messages == []
    assert [m.content for m in hist["c-long"].messages][6:8] == ["turn 7", "turn 8"]


def test_context_window_of_turn_25(small, spark):
    _, msgs = small
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rows = {r.message_id: r for r in conv.context_windows(msgs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ctx = rows["L25"].context
    assert [c.content for c in ctx] == [f"turn {t}" for t in range(6, 26)]
    assert ctx[0].role == "assistant"
    assert [c.content for c in rows["L01"].context] == ["turn 1"]
    for r in rows.values():
        n = int(r.message_id[1:])
        assert len(r.context) == min(20, n)


def test_messages_go_only_where_a_context_may_need_them(spark):
    """Conversations shorter than, as long as and longer than some buckets of four messages."""
    counts = [1, 3, 4, 5, 8, 9, 11]
    rows = spark.createDataFrame([(p, n) for n in counts for p in range(n)], "pos long, count long")
    found = rows.select("pos", "count", conv.context_buckets(rows["pos"], rows["count"], 4).alias("buckets")).collect()
    for r in found:
        assert r.buckets == sorted({later // 4 for later in range(r.pos, min(r.pos + 4, r["count"]))})


def test_delete_small(spark, small):
    convs, msgs = small
    reqs = spark.createDataFrame(
        [("C-THREE",), ("c-three",), ("nope",), ("00000000-0000-4000-8000-000000000001",)],
        "conversation_id string",
    )
    convs2 = convs.union(
        spark.createDataFrame([("00000000-0000-4000-8000-000000000001", None, at(0), at(0), 0)], convs.schema)
    )
    outcome, kept_c, kept_m = conv.delete_conversations(reqs, convs2, msgs)
    got = {r.conversation_id: r.deleted for r in outcome.collect()}
    assert got == {"c-three": False, "nope": False, "00000000-0000-4000-8000-000000000001": True}
    assert kept_c.count() == 3


@pytest.mark.parametrize(
    "name, sql, keys, ordered",
    [
        ("conversation_headers", conversations_sql.CONVERSATION_HEADERS_SQL, ["id"], False),
        ("header_drift", conversations_sql.HEADER_DRIFT_SQL, ["id"], False),
        ("conversation_history", conversations_sql.CONVERSATION_HISTORY_SQL, ["id"], False),
        ("latest_message", conversations_sql.LATEST_MESSAGE_SQL, ["id"], False),
        ("list_conversations", conversations_sql.LIST_CONVERSATIONS_SQL, None, True),
        ("conversation_summaries", conversations_sql.CONVERSATION_SUMMARIES_SQL, None, True),
        ("context_windows", conversations_sql.CONTEXT_WINDOWS_SQL, ["message_id"], False),
        ("delete_conversations", conversations_sql.DELETE_CONVERSATIONS_SQL, ["conversation_id"], False),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_match_check_sql(spark, name, sql, keys, ordered, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, tables), sql, tables, keys=keys, ordered=ordered)


def test_delete_job_keeps_other_rows(spark, sf001):
    out = jobs.delete_conversations(spark, sf001)
    rows = out.collect()
    assert len({r.conversation_id for r in rows}) == len(rows)
    assert any(r.deleted for r in rows)
