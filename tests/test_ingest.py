"""Payload parsing, validation, redaction and idempotent ingest."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from lantern.plans import jobs
from lantern.sources import log_store
from lantern.sources.tables import append_logs_partitioned

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
LOG_ID = "04b491ed-0c2b-4ad1-83d8-0c804a481e65"
CONV_ID = "0e22ccaa-310d-42d1-9088-b276a6ea61b1"

# A made-up, valid payload; each case below changes one thing.
BASE = {
    "logId": LOG_ID,
    "conversationId": CONV_ID,
    "provider": "claude",
    "model": "claude-sonnet-4-6",
    "status": "success",
    "latencyMs": 120,
    "inputTokens": 10,
    "outputTokens": 20,
    "inputMessages": 2,
    "inputPreview": "hello",
    "outputPreview": "world",
    "errorMessage": None,
    "startedAt": "2026-02-01T03:40:32.630Z",
    "finishedAt": "2026-02-01T03:40:32.750Z",
}


def body(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


def frame(spark, bodies):
    rows = [(i, T0 + dt.timedelta(seconds=i), "http", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "arrival_seq bigint, received_at timestamp, channel string, body string")


def test_first_valid_copy_wins_and_rerun_appends_nothing(spark, tmp_path):
    bodies = [
        body(status="pending"),
        body(status="success"),
        body(logId="bad-id"),
        body(logId="11111111-2222-4333-8444-555555555555", status="SUCCESS"),
        body(logId="11111111-2222-4333-8444-555555555555", status="error"),
        body(logId=LOG_ID.upper()),
    ]
    df = frame(spark, bodies)
    logs = str(tmp_path / "logs")
    quarantine = str(tmp_path / "quarantine")
    first = {r.id: r for r in log_store.ingest_into(df, logs, quarantine).collect()}
    assert first[LOG_ID].status == "pending"
    assert first["11111111-2222-4333-8444-555555555555"].status == "error"
    assert len(first) == 2
    assert log_store.ingest_into(df, logs, quarantine).count() == 0
    assert log_store.ingest_into(df, logs, quarantine, return_logs=False) is None
    assert spark.read.parquet(logs).count() == 2
    assert spark.read.parquet(quarantine).count() == 2
    assert "start_date" in spark.read.parquet(logs).columns


def test_duplicates_explain_every_unstored_accepted_row(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    accepted = {
        r.arrival_seq for r in jobs.check_constraints(spark, tables).collect() if r.reject_reason is None
    }
    dups = {r.arrival_seq for r in jobs.duplicate_payloads(spark, tables).collect()}
    appended = jobs.ingest_log_batch(spark, tables)
    assert appended.count() + len(dups) == len(accepted)
    rejects = jobs.ingest_rejects(spark, tables).count()
    assert rejects + len(accepted) == spark.read.parquet(f"{tables}/log_payloads.parquet").count()


def test_ingesting_twice_into_one_target_appends_once(spark, sf0001, tmp_path):
    assert jobs.ingest_log_batch(spark, sf0001, f"{tmp_path}/logs").count() > 0
    assert jobs.ingest_log_batch(spark, sf0001, f"{tmp_path}/logs").count() == 0


def test_small_batches_skip_log_files(spark, sf001, tmp_path):
    """Looking a few ids up reads only log files that may hold them."""
    logs = spark.read.parquet(f"{sf001}/inference_logs.parquet")
    append_logs_partitioned(logs.repartition(4), str(tmp_path))
    some = logs.orderBy("id").limit(3)
    wanted = log_store.few_ids(some)
    assert len(wanted) == 3 and log_store.few_ids(logs) is None
    found = log_store.stored_log_ids(spark, str(tmp_path), among=wanted)
    assert sorted(r.id for r in found.collect()) == sorted(wanted)
    plan = found._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 3 <= read < logs.count() / 5
