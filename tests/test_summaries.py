"""Context summaries against check SQL and made-up conversations."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lantern import schemas
from lantern.operators import summaries, summaries_sql
from lantern.plans import jobs
from tests.oracle import assert_same

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_match_check_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.context_summaries(spark, tables), summaries_sql.CONTEXT_SUMMARIES_SQL, tables, ["conversation_id"])


def talk(spark, **conversations):
    """Made-up chat turns, in order, by user and assistant."""
    rows = [
        (f"{name}{i}", name, "assistant" if i % 2 else "user", text, i, T0 + dt.timedelta(minutes=i))
        for name, texts in conversations.items()
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schemas.CHAT_MESSAGES).repartition(3)


def test_only_what_has_no_room_is_summarised(spark):
    small = ["ok then"] * 3
    messages = talk(
        spark,
        long=["My allergy is peanuts. ok", "Noted: peanuts allergy!", "ok", "ok", *small],
        fits=["My cat is old", *small[:2]],
        blank=["...", "", " ", *small],
        other=["ok", "then"],
    )
    found = {r.conversation_id: r for r in summaries.context_summaries(messages, size=4, sentences=2).collect()}
    assert set(found) == {"long", "blank"}
    assert (found["long"].left_out, found["blank"].left_out) == (4, 3)
    assert [tuple(q) for q in found["long"].quotes] == [
        ("long0", "user", "My allergy is peanuts."),
        ("long1", "assistant", "Noted: peanuts allergy!"),
    ]
    assert found["blank"].quotes == []
    assert summaries.context_summaries(messages.limit(0)).count() == 0


def test_context_starts_with_the_summary(spark):
    messages = talk(spark, long=["I live in Oslo.", "Nice", "a", "b"], short=["a", "b"])
    pairs = "context array<struct<role: string, content: string>>"
    contexts = spark.createDataFrame(
        [("long", [("user", "a"), ("assistant", "b")]), ("short", [("user", "a")])], f"conversation_id string, {pairs}"
    )
    told = summaries.with_summaries(contexts, summaries.context_summaries(messages, size=3, sentences=1))
    found = {r.conversation_id: [tuple(m) for m in r.context] for r in told.collect()}
    assert found["short"] == [("user", "a")]
    assert found["long"] == [("user", "Earlier in this conversation:\nuser: I live in Oslo.\n\na"), ("assistant", "b")]
