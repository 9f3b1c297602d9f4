"""Metrics: hand-derived cases and comparison with check SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lantern.operators import metrics, metrics_sql
from lantern.plans import jobs
from tests.oracle import assert_same, spark_rows

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def five_logs(spark):
    # made-up log rows for the test
    rows = [
        ("1", "claude", "m1", "success", 100, 10, 20, ts("2024-01-01 12:30:00")),
        ("2", "claude", "m1", "success", 110, 5, None, ts("2024-01-01 12:45:00")),
        ("3", "openai", "m2", "error", 2, None, None, ts("2024-01-02 09:00:00")),
        ("4", "openai", "m2", "success", 3, 7, 0, ts("2024-01-02 09:59:59")),
        ("5", "openai", "m2", "pending", None, None, None, ts("2024-01-02 14:00:00")),
    ]
    return spark.createDataFrame(
        rows,
        "id string, provider string, model string, status string, latency_ms int, "
        "input_tokens int, output_tokens int, started_at timestamp",
    ).withColumn("error_message", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))


def test_overview_small(five_logs):
    (row,) = metrics.overview(five_logs).collect()
    assert tuple(row) == (5, 3, 1, 54, 108, 22, 20)


def test_overview_empty(five_logs):
    (row,) = metrics.overview(five_logs.limit(0)).collect()
    assert tuple(row) == (0, 0, 0, None, None, 0, 0)


def test_hourly_small(five_logs):
    rows = [tuple(r) for r in metrics.hourly_series(five_logs, "2024-01-02 12:30:00").collect()]
    assert rows == [
        (dt.datetime(2024, 1, 1, 12), 1, 0, 110, 0),
        (dt.datetime(2024, 1, 2, 9), 2, 1, 3, 7),
        (dt.datetime(2024, 1, 2, 14), 1, 0, None, 0),
    ]


def test_breakdown_small(five_logs):
    rows = [tuple(r) for r in metrics.provider_breakdown(five_logs).collect()]
    assert rows == [("openai", "m2", 3, 1, 1, 3, 3, 7, 0), ("claude", "m1", 2, 2, 0, 105, 110, 15, 20)]


def test_rates_and_share_small(five_logs):
    (r,) = metrics.request_rates(five_logs).collect()
    assert (float(r.error_rate), float(r.success_rate)) == (20.0, 80.0)
    (e,) = metrics.request_rates(five_logs.limit(0)).collect()
    assert (float(e.error_rate), float(e.success_rate)) == (0.0, 100.0)
    share = [tuple(x) for x in metrics.provider_share(five_logs).collect()]
    assert share == [("openai/m2", 3, 60), ("claude/m1", 2, 40)]


def test_recent_errors_and_search_small(five_logs):
    assert [r.id for r in metrics.recent_errors(five_logs).collect()] == ["3"]
    page = metrics.log_search(five_logs, provider="openai", limit=1, offset=1).collect()
    assert [(r.id, r.total) for r in page] == [("4", 3)]


def test_count_logs_small(five_logs):
    (row,) = metrics.count_logs(five_logs, provider="openai", limit=1, offset=1).collect()
    assert (row["total"], row["count"]) == (3, 1)
    (row,) = metrics.count_logs(five_logs, provider="openai", limit=5, offset=10).collect()
    assert (row["total"], row["count"]) == (3, 0)


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", -1), ("a", -2), ("b", 1), ("b", 2)], "provider string, latency_ms int"
    ).selectExpr("provider", "'m' as model", "'success' as status", "latency_ms",
                 "cast(null as int) as input_tokens", "cast(null as int) as output_tokens")
    got = {r.provider: r.avg_latency_ms for r in metrics.provider_breakdown(df).collect()}
    assert got == {"a": -2, "b": 2}


@pytest.mark.parametrize(
    "name, sql, keys, ordered",
    [
        ("overview", metrics_sql.OVERVIEW_SQL, None, True),
        ("hourly_series", metrics_sql.HOURLY_SERIES_SQL, None, True),
        ("provider_breakdown", metrics_sql.PROVIDER_BREAKDOWN_SQL, None, True),
        ("recent_errors", metrics_sql.RECENT_ERRORS_SQL, None, True),
        ("request_rates", metrics_sql.REQUEST_RATES_SQL, None, True),
        ("provider_share", metrics_sql.PROVIDER_SHARE_SQL, None, True),
        ("log_search", metrics_sql.LOG_SEARCH_SQL, None, True),
        ("orphan_logs", metrics_sql.ORPHAN_LOGS_SQL, ["conversation_id"], False),
        ("conversation_usage", metrics_sql.CONVERSATION_USAGE_SQL, ["conversation_id"], False),
        ("daily_usage", metrics_sql.DAILY_USAGE_SQL, None, True),
        ("error_breakdown", metrics_sql.ERROR_BREAKDOWN_SQL, ["provider", "model", "error_message"], False),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metrics_match_check_sql(spark, name, sql, keys, ordered, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, tables), sql, tables, keys=keys, ordered=ordered)


def test_p95_approx_within_rank_bound(spark, sf001):
    exact = {
        (r.provider, r.model): r
        for r in spark_rows(jobs.provider_breakdown(spark, sf001))
        for r in [type("R", (), r)]
    }
    logs = spark.read.parquet(f"{sf001}/inference_logs.parquet")
    values = {}
    for r in logs.select("provider", "model", "latency_ms").collect():
        values.setdefault((r.provider, r.model), []).append(r.latency_ms)
    for r in jobs.provider_p95_approx(spark, sf001).collect():
        key = (r.provider, r.model)
        assert r.total_requests == exact[key].total_requests
        vals = sorted(v for v in values[key] if v is not None)
        if not vals:
            assert r.p95_latency_ms is None
            continue
        n = len(vals)
        target = 0.95 * (n - 1)
        ok = [p for p, v in enumerate(vals) if v == r.p95_latency_ms]
        assert any(abs(p - target) <= 0.01 * n + 1 for p in ok)


def test_dashboard_parts_equal_their_reports(spark, sf001):
    (doc,) = jobs.dashboard_snapshot(spark, sf001).collect()
    assert spark_rows(jobs.overview(spark, sf001)) == [doc.overview.asDict()]

    def as_rows(items):
        return [i.asDict() for i in items]

    assert as_rows(doc.time_series) == [r.asDict() for r in jobs.hourly_series(spark, sf001).collect()]
    assert as_rows(doc.providers) == [r.asDict() for r in jobs.provider_breakdown(spark, sf001).collect()]
    assert as_rows(doc.recent_errors) == [r.asDict() for r in jobs.recent_errors(spark, sf001).collect()]
    empty = spark.read.parquet(f"{sf001}/inference_logs.parquet").limit(0)
    (none,) = metrics.dashboard_snapshot(empty, "2026-02-27 12:30:00").collect()
    assert none.time_series == [] and none.providers == [] and none.recent_errors == []
    assert none.overview.total_requests == 0
