"""The keyword index and search against check SQL and made-up messages."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lantern import schemas
from lantern.operators import search, search_sql
from lantern.plans import jobs
from tests.oracle import assert_same

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_and_search_match_check_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.message_index(spark, tables), search_sql.MESSAGE_INDEX_SQL, tables, ["term", "conversation_id"])
    assert_same(jobs.conversation_search(spark, tables), search_sql.CONVERSATION_SEARCH_SQL, tables, ordered=True)


def test_messages_are_shuffled_before_they_are_split_into_terms(spark):
    messages = spark.createDataFrame([("m", "c", "user", "a text", 0, T0)], schemas.CHAT_MESSAGES)
    index = search.by_term(search.message_index(messages))
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2
    assert plan.index("Exchange rangepartitioning") < plan.index("Generate inline") < plan.index("Exchange hashpartitioning")


def test_terms_of_many_scripts(spark):
    texts = ["Café, CAFÉ! café", "你好世界 2026年", "", "...", "naïve-ness ét", "the the THE", "ΣΑΣ 𝟘x"]
    rows = [(f"m{i}", "c1" if i < 3 else "c2", "user", t, i, T0) for i, t in enumerate(texts)]
    rows += [("late", "c1", "user", "CAFÉ again", 0, T0 + dt.timedelta(hours=1))]
    messages = spark.createDataFrame(rows, schemas.CHAT_MESSAGES).repartition(3)
    index = search.message_index(messages)
    found = {(r.term, r.conversation_id): (r.occurrences, r.messages, r.last_message_id) for r in index.collect()}
    assert found == {
        ("café", "c1"): (4, 2, "late"),
        ("again", "c1"): (1, 1, "late"),
        ("你好世界", "c1"): (1, 1, "m1"),
        ("2026年", "c1"): (1, 1, "m1"),
        ("naïve", "c2"): (1, 1, "m4"),
        ("ness", "c2"): (1, 1, "m4"),
        ("ét", "c2"): (1, 1, "m4"),
        ("the", "c2"): (3, 1, "m5"),
        ("σας", "c2"): (1, 1, "m6"),
        ("𝟘x", "c2"): (1, 1, "m6"),
    }
    headers = spark.createDataFrame([("c1", "", T0, T0, 4)], schemas.CHAT_CONVERSATIONS)
    for known in (None, search.by_term(index)):
        find = lambda words: [(r.conversation_id, r.display_title, r.matches, r.message_id) for r in
                              search.search_conversations(messages, headers, words, known).collect()]
        assert find("café") == [("c1", "New conversation", 2, "late")]
        assert find("Again; CAFÉ again") == [("c1", "New conversation", 1, "late")]
        assert find("again 你好世界") == find("caf") == find("") == find(" .") == []
