"""Alerts equal check SQL, and plain readings of made-up logs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from lantern.operators import alerts, alerts_sql
from lantern.plans import jobs
from tests.oracle import assert_same

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
LOGS = "id string, conversation_id string, provider string, status string, latency_ms int, input_tokens int, output_tokens int, started_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_check_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.provider_incidents(spark, tables), alerts_sql.PROVIDER_INCIDENTS_SQL, tables, ["provider", "first_window_end"])
    assert_same(jobs.token_budget_alerts(spark, tables), alerts_sql.TOKEN_BUDGET_ALERTS_SQL, tables, ["conversation_id"])


def test_incident_edges(spark):
    minute = lambda m, s=0: T0 + dt.timedelta(minutes=m, seconds=s)
    rows = [
        ("slow", "success", 30_001, minute(5)),  # on a border: in the windows that end from 00:10 to 01:05
        ("limit", "success", 30_000, minute(7)),
        ("untimed", "error", None, minute(-1, 59)),
        ("mixed", "error", 10, minute(0)),
        *[("mixed", "success", 10, minute(4))] * 3,  # a quarter of four is not above 25 percent
        ("mixed", "error", 40_000, minute(62)),
    ]
    logs = spark.createDataFrame([(str(i), None, p, s, ms, 0, 0, at) for i, (p, s, ms, at) in enumerate(rows)], LOGS)
    iso = lambda t: t.strftime("%H:%M")
    found = {(r.provider, iso(r.first_window_end), iso(r.last_window_end), r.windows, r.peak_p95_latency_ms, *r.reasons)
             for r in alerts.provider_incidents(logs).collect()}
    assert found == {
        ("slow", "00:10", "01:05", 12, 30_001, "p95_latency"),
        ("untimed", "00:00", "00:55", 12, None, "error_rate"),
        ("mixed", "01:05", "02:00", 12, 40_000, "error_rate", "p95_latency"),
    }
    assert alerts.provider_incidents(logs.limit(0)).count() == 0


def test_long_conversation_is_added_up_in_slices(spark):
    """One conversation holds most rows; totals may fall again, as nothing keeps tokens from being negative."""
    random = np.random.default_rng(1)
    tokens = random.integers(-50, 60, 20_000).tolist()
    rows = [(f"{i:06}", "AB" if i % 2 else "ab", "p", "success", 1, t, None, T0 + dt.timedelta(seconds=i // 3)) for i, t in enumerate(tokens)]
    rows += [("x", "exact", "p", "success", 1, 1000, None, T0), ("y", None, "p", "success", 1, 10**6, None, T0)]
    logs = spark.createDataFrame(rows, LOGS).repartition(8)
    sums = np.cumsum(tokens)
    at = int(np.argmax(sums > 1000))
    assert sums[at] > 1000
    (found,) = alerts.token_budget_alerts(logs, 1000).collect()
    assert (found.conversation_id, found.log_id, found.tokens_then, found.total_tokens) == ("ab", f"{at:06}", sums[at], sums[-1])
