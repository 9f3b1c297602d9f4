"""Appended log rows compared with a plain-Python reading of the ingest rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from lantern.plans import jobs
from tests.test_validation_model import falsy, reason, strict_json, text_of

S = "\t\n\x0b\f\r    -     　﻿"
L, R = r"(?<![0-9A-Za-z_])", r"(?![0-9A-Za-z_])"
RULES = [
    (re.compile(r"[\w.%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", re.ASCII), "[EMAIL]"),
    (re.compile(rf"(?:\+?1[{S}.-]?)?\(?\d{{3}}\)?[{S}.-]?\d{{3}}[{S}.-]?\d{{4}}", re.ASCII), "[PHONE]"),
    (re.compile(rf"{L}\d{{3}}[{S}-]\d{{2}}[{S}-]\d{{4}}{R}", re.ASCII), "[SSN]"),
    (re.compile(rf"{L}(?:\d{{4}}[{S}-]?){{3}}\d{{4}}{R}", re.ASCII), "[CARD]"),
    (re.compile(rf"{L}(?:\d{{1,3}}\.){{3}}\d{{1,3}}{R}", re.ASCII), "[IP]"),
]


def redact(text):
    for pattern, mask in RULES:
        text = pattern.sub(mask, text)
    return text


def canonical(u):
    h = u.replace("-", "").lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def as_int(v):
    if v is None:
        return None
    return int(v.strip(" \t\n\r\x0b\f")) if isinstance(v, str) else int(v)


def instant(v):
    text = re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", v.replace(" ", "T").replace("Z", "+00:00"))
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def expected_rows(payloads, stored):
    rows = {}
    for p in sorted(payloads, key=lambda p: (p.received_at, p.arrival_seq)):
        if reason(p.body) is not None:
            continue
        obj = strict_json(p.body.strip(" \t\n\r"))
        key = canonical(obj["logId"])
        if key in stored or key in rows:
            continue
        raw = dict(obj)
        for k in ("inputPreview", "outputPreview"):
            if obj.get(k) is not None:
                raw[k] = redact(text_of(obj[k]))
        rows[key] = {
            "id": key,
            "conversation_id": None if falsy(obj.get("conversationId")) else canonical(obj["conversationId"]),
            "provider": text_of(obj["provider"]),
            "model": text_of(obj["model"]),
            "status": obj["status"],
            "latency_ms": as_int(obj.get("latencyMs")),
            "input_tokens": as_int(obj.get("inputTokens")),
            "output_tokens": as_int(obj.get("outputTokens")),
            "input_messages": as_int(obj.get("inputMessages")),
            "input_preview": None if falsy(obj.get("inputPreview")) else redact(text_of(obj["inputPreview"])),
            "output_preview": None if falsy(obj.get("outputPreview")) else redact(text_of(obj["outputPreview"])),
            "error_message": None if falsy(obj.get("errorMessage")) else text_of(obj["errorMessage"]),
            "started_at": instant(obj["startedAt"]),
            "finished_at": None if falsy(obj.get("finishedAt")) else instant(obj["finishedAt"]),
            "received_at": p.received_at,
            "raw_payload": raw,
        }
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appended_rows_match_model(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    payloads = spark.read.parquet(f"{tables}/log_payloads.parquet").collect()
    stored = {r.id.lower() for r in spark.read.parquet(f"{tables}/inference_logs.parquet").select("id").collect()}
    want = expected_rows(payloads, stored)
    got = {r.id: r.asDict() for r in jobs.ingest_log_batch(spark, tables).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = dict(got[key])
        g["raw_payload"] = json.loads(g["raw_payload"])
        for col, value in w.items():
            assert g[col] == value, (key, col, g[col], value)


KNOWN = ("logId", "conversationId", "provider", "model", "status", "latencyMs", "inputTokens", "outputTokens",
         "inputMessages", "inputPreview", "outputPreview", "errorMessage", "startedAt", "finishedAt")


def parsed_or_none(body):
    try:
        obj = strict_json(body.strip(" \t\n\r"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_outputs_match_model(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    payloads = spark.read.parquet(f"{tables}/log_payloads.parquet").collect()
    by_seq = {p.arrival_seq: p for p in payloads}

    parsed = {r.arrival_seq: r for r in jobs.parse_payloads(spark, tables).collect()}
    required = {r.arrival_seq: r for r in jobs.check_required(spark, tables).collect()}
    for seq, p in by_seq.items():
        obj = parsed_or_none(p.body)
        if obj is None:
            assert seq not in required and parsed[seq].non_string is None
            continue
        assert parsed[seq].non_string == [k for k in KNOWN if k in obj and obj[k] is not None and not isinstance(obj[k], str)]
        assert parsed[seq].extra_keys == [k for k in obj if k not in KNOWN]
        missing = [k for k in ("logId", "provider", "model", "status", "startedAt") if falsy(obj.get(k))]
        assert (required[seq].missing, required[seq].passed) == (missing, not missing)

    accepted = {seq for seq, p in by_seq.items() if reason(p.body) is None}
    red = {r.arrival_seq: r for r in jobs.redact_logs(spark, tables).collect()}
    assert set(red) == accepted
    for seq in accepted:
        obj = strict_json(by_seq[seq].body.strip(" \t\n\r"))
        raw = dict(obj)
        for k in ("inputPreview", "outputPreview"):
            if obj.get(k) is not None:
                raw[k] = redact(text_of(obj[k]))
        assert json.loads(red[seq].raw_payload) == raw
        assert red[seq].input_preview == (None if falsy(obj.get("inputPreview")) else redact(text_of(obj["inputPreview"])))

    rejects = {r.arrival_seq: r for r in jobs.ingest_rejects(spark, tables).collect()}
    assert set(rejects) == set(by_seq) - accepted
    for seq, r in rejects.items():
        assert (r.reject_reason, r.body_redacted) == (reason(by_seq[seq].body), redact(by_seq[seq].body))

    stored = {r.id.lower() for r in spark.read.parquet(f"{tables}/inference_logs.parquet").select("id").collect()}
    first: dict = {}
    for p in sorted((by_seq[s] for s in accepted), key=lambda p: (p.received_at, p.arrival_seq)):
        first.setdefault(canonical(strict_json(p.body.strip(" \t\n\r"))["logId"]), p.arrival_seq)
    want = {}
    for seq in accepted:
        key = canonical(strict_json(by_seq[seq].body.strip(" \t\n\r"))["logId"])
        if key in stored:
            want[seq] = (key, "already_stored", None)
        elif first[key] != seq:
            want[seq] = (key, "later_copy", first[key])
    got = {r.arrival_seq: (r.log_id, r.reason, r.kept_arrival_seq) for r in jobs.duplicate_payloads(spark, tables).collect()}
    assert got == want
