"""Reports on stored chats and logs: against check SQL, plain Python and made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from lantern import schemas
from lantern.operators import conversations_sql, metrics, metrics_sql, payload_review, token_streams, turns_sql
from lantern.plans import jobs
from tests import stream_model
from tests.oracle import assert_same, spark_rows

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def tables_in(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@FOLDERS
def test_reports_match_check_sql(spark, folder):
    tables = tables_in(folder)
    assert_same(jobs.conversation_costs(spark, tables), metrics_sql.CONVERSATION_COSTS_SQL, tables, ["conversation_id"])
    assert_same(jobs.archive_deleted(spark, tables), conversations_sql.ARCHIVE_DELETED_SQL, tables, ["id"])
    assert_same(jobs.turn_outcomes(spark, tables), turns_sql.TURN_OUTCOMES_SQL, tables, ["message_id"])


def log(**changed):
    payload = {
        "logId": "04b491ed-0c2b-4ad1-83d8-0c804a481e65", "provider": "claude", "model": "m", "status": "success",
        "latencyMs": 5, "inputPreview": "mail a@b.io", "startedAt": "2026-02-01T00:00:00.123Z", **changed.pop("payload", {}),
    }
    row = dict.fromkeys(schemas.LOG_COLUMNS) | {
        "id": payload["logId"], "provider": "claude", "model": "m", "status": "success", "latency_ms": 5,
        "input_preview": "mail [EMAIL]", "started_at": T0 + dt.timedelta(microseconds=123_456), "received_at": T0,
    }
    return tuple((row | {"raw_payload": json.dumps(payload)} | changed).values())


def test_rebuilt_logs(spark):
    """Made-up logs: as stored, stored before redaction, with newer fields, and no longer acceptable."""
    rows = [
        log(),
        log(input_preview="mail a@b.io", latency_ms=None),
        log(payload={"sdkVersion": "1.2", "tags": ["a", 1], "meta": {"b": None}}),
        log(payload={"sdkVersion": 3, "tags": None, "status": "gone"}, model="kept"),
        log(raw_payload='{"sdkVersion": "cut'),
    ]
    got = payload_review.rebuild_logs(spark.createDataFrame(rows, schemas.INFERENCE_LOGS)).collect()
    assert [(r.rebuilt, r.changed) for r in got] == [
        (True, []), (True, ["latency_ms", "input_preview"]), (True, []), (False, []), (False, []),
    ]
    assert all(r.input_preview == "mail [EMAIL]" for r in got) and got[3].model == "kept"
    assert [(r.sdk_version, r.tags, r.meta) for r in got[1:]] == [
        (None, None, None), ("1.2", '["a",1]', '{"b":null}'), ("3", None, None), (None, None, None),
    ]
    assert json.loads(got[1].raw_payload)["inputPreview"] == "mail [EMAIL]" and got[4].raw_payload == '{"sdkVersion": "cut'


@FOLDERS
def test_rebuilt_logs_equal_ingested_ones(spark, folder):
    """What a stored payload is rebuilt to is what ingest makes of it."""
    logs = spark.read.parquet(f"{tables_in(folder)}/inference_logs.parquet")
    rebuilt = {r["id"]: r for r in spark_rows(jobs.rebuild_logs(spark, tables_in(folder)))}
    assert len(rebuilt) == logs.count()
    bodies = logs.selectExpr("row_number() over (order by id) arrival_seq", "received_at", "'sdk' channel", "raw_payload body", "id stored")
    fresh = {r["stored"]: r for r in spark_rows(jobs.ingest.shape_payloads(jobs.ingest.with_validation(bodies), "stored"))}
    for id_, r in rebuilt.items():
        assert r["rebuilt"] == (fresh[id_]["reject_reason"] is None)
        if r["rebuilt"]:
            assert all(r[c] == fresh[id_][c] for c in schemas.LOG_COLUMNS if c != "id")


@FOLDERS
def test_stream_pace(spark, folder):
    tables = tables_in(folder)
    read = lambda name: spark_rows(spark.read.parquet(f"{tables}/{name}.parquet"))
    requests, chunks = {r["request_id"]: r for r in read("inference_requests")}, defaultdict(dict)
    for c in read("raw_chunks"):
        chunks[c["request_id"]].setdefault(c["seq"], (c["ts"], c["json"]))
    micros = lambda delta: delta // dt.timedelta(microseconds=1)
    want = {}
    for rid, events in stream_model.normalize(chunks, requests).items():
        if (folded := stream_model.fold(events)) is None:
            continue
        kind, _, usage, end = folded
        at = [e[4] for e in events[: events.index(end)] if e[0] == "text"]
        tokens = usage[3] if usage and kind == "end" else None
        first = micros(at[0] - requests[rid]["submitted_at"]) // 1000 if at else None
        pause = max((micros(b - a) for a, b in zip(at, at[1:])), default=None)
        taken = micros(end[4] - at[0]) if at else 0
        speed = tokens / (taken / 1e6) if tokens is not None and taken > 0 else None
        want[rid] = len(at), first, None if pause is None else pause // 1000, speed
    got = {r["request_id"]: r for r in spark_rows(jobs.stream_pace(spark, tables))}
    assert set(got) == set(want)
    for rid, r in got.items():
        assert (r["text_events"], r["first_text_ms"], r["longest_pause_ms"]) == want[rid][:3]
        assert r["tokens_per_second"] == (None if want[rid][3] is None else pytest.approx(want[rid][3]))


def test_stream_pace_edges(spark):
    at = lambda ms: T0 + dt.timedelta(milliseconds=ms)
    events = [
        (1, 0, at(1), "usage", None, 1, 9), (1, 1, at(5), "end", None, None, None),
        (2, 0, at(1), "text", "a", None, None), (2, 1, at(1), "usage", None, 1, 9), (2, 2, at(1), "end", None, None, None),
        (3, 0, at(2), "text", "a", None, None), (3, 1, at(5), "text", "b", None, None), (3, 2, at(6), "usage", None, 1, 8), (3, 3, at(6), "end", None, None, None),
    ]
    envelopes = spark.createDataFrame([(i, "p", "m", T0) for i in (1, 2, 3)], "request_id bigint, provider string, model string, started_at timestamp")
    found = token_streams.stream_pace(spark.createDataFrame(events, schemas.STREAM_EVENTS), envelopes)
    assert {r.request_id: tuple(r)[5:] for r in found.collect()} == {1: (0, None, None, None), 2: (1, 1, None, None), 3: (2, 2, 3, 2000.0)}


@FOLDERS
def test_lost_outcomes(spark, folder):
    """Equal to going through the payloads that ingest reports as dropped."""
    tables = tables_in(folder)
    status = {r["id"]: r["status"] for r in spark_rows(spark.read.parquet(f"{tables}/inference_logs.parquet").select("id", "status"))}
    status |= {r["id"]: r["status"] for r in spark_rows(jobs.ingest_log_batch(spark, tables).select("id", "status"))}
    sent = {r["arrival_seq"]: r for r in spark_rows(jobs.ingest.log_rows(jobs.ingest.with_validation(spark.read.parquet(f"{tables}/log_payloads.parquet"))))}
    want = {}
    for d in spark_rows(jobs.duplicate_payloads(spark, tables)):
        p = sent[d["arrival_seq"]]
        if status[d["log_id"]] == "pending" and p["status"] != "pending":
            want[p["id"]] = max(want.get(p["id"], p), p, key=lambda x: (x["received_at"], x["arrival_seq"]))
    got = {r["id"]: r for r in spark_rows(jobs.lost_outcomes(spark, tables))}
    assert set(got) == set(want)
    for id_, r in got.items():
        assert r["final_status"] == want[id_]["status"]
        assert all(r[c] == want[id_][c] for c in r if c != "final_status")


def test_payload_fields(spark):
    """Made-up payloads with nested, escaped and repeated fields."""
    at = lambda day: T0 + dt.timedelta(days=day)
    rows = [
        log(provider="b", received_at=at(1), raw_payload='{"a": [1, 2.5, {"x/y": null}], "m~": {}}'),
        log(provider="a", received_at=at(3), raw_payload='{"m~": {"a": true}, "a": "s"}'),
        log(provider="c", received_at=at(2), raw_payload='{"a": [7]}'),
        log(raw_payload='{"a": 1'),
        log(raw_payload="[1]"),
        log(raw_payload="{}"),
    ]
    found = payload_review.payload_fields(spark.createDataFrame(rows, schemas.INFERENCE_LOGS))
    day = lambda t: (t.replace(tzinfo=None) - T0.replace(tzinfo=None)).days
    assert {(r["path"], r["type"]): (r["logs"], r["providers"], day(r["first_received_at"]), day(r["last_received_at"])) for r in spark_rows(found)} == {
        ("/a", "array"): (2, ["b", "c"], 1, 2),
        ("/a/*", "number"): (2, ["b", "c"], 1, 2),
        ("/a/*", "object"): (1, ["b"], 1, 1),
        ("/a/*/x~1y", "null"): (1, ["b"], 1, 1),
        ("/m~0", "object"): (2, ["a", "b"], 1, 3),
        ("/m~0/a", "boolean"): (1, ["a"], 3, 3),
        ("/a", "string"): (1, ["a"], 3, 3),
    }


def test_personal_data_index(spark):
    """Made-up personal data in several spellings."""
    messages = [
        ("1", "C1", "user", "Write to Ann@Example.org or ann@example.org, call +1 (212) 555-0199", 1, T0),
        ("2", "c2", "user", "212.555.0199 from 10.0.0.1; [EMAIL]", 2, T0),
        ("3", "c2", "user", "nothing here", 3, T0),
    ]
    logs = [
        log(conversation_id="c1", input_preview="ssn 123-45-6789", output_preview="123 45 6789", error_message="ANN@EXAMPLE.ORG"),
        log(conversation_id=None, input_preview=None, error_message="host 10.0.0.1 and card 4111-1111-1111-1111"),
    ]
    found = metrics.personal_data_index(spark.createDataFrame(messages, schemas.CHAT_MESSAGES), spark.createDataFrame(logs, schemas.INFERENCE_LOGS))
    assert {(r.kind, r.value): (r.messages, r.logs, r.conversation_ids) for r in found.collect()} == {
        ("EMAIL", "ann@example.org"): (1, 1, ["c1"]),
        ("PHONE", "2125550199"): (2, 0, ["c1", "c2"]),
        ("SSN", "123456789"): (0, 1, ["c1"]),
        ("IP", "10.0.0.1"): (1, 1, ["c2"]),
        ("CARD", "4111111111111111"): (0, 1, []),
    }
