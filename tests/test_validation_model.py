"""Payload validation compared with a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from lantern.plans import jobs

UUID = re.compile(r"^(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})$")
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
INT_TEXT = re.compile(r"^[ \t\n\r\x0b\f]*[+-]?[0-9]+[ \t\n\r\x0b\f]*$")
REQUIRED = ("logId", "provider", "model", "status", "startedAt")


def strict_json(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def bad_constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=bad_constant)


def falsy(v):
    if v is None or v is False or v == "":
        return True
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0


def text_of(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def int_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return float(v).is_integer() and -2147483648 <= v <= 2147483647
    if isinstance(v, str) and INT_TEXT.match(v):
        return -2147483648 <= int(v.strip(" \t\n\r\x0b\f")) <= 2147483647
    return False


def time_ok(v):
    if not isinstance(v, str) or not TIME.match(v):
        return False
    text = v.replace(" ", "T").replace("Z", "+00:00")
    text = re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", text)
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return False
    offset = parsed.utcoffset()
    return offset is None or abs(offset) <= dt.timedelta(hours=18)


def reason(body):
    try:
        obj = strict_json(body.strip(" \t\n\r"))
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if any(falsy(obj.get(k)) for k in REQUIRED):
        return "missing_fields"
    if obj["status"] not in ("success", "error", "pending") or not isinstance(obj["status"], str):
        return "bad_status"
    if not isinstance(obj["logId"], str) or not UUID.match(obj["logId"]):
        return "bad_log_id"
    conv = obj.get("conversationId")
    if not falsy(conv) and not (isinstance(conv, str) and UUID.match(conv)):
        return "bad_conversation_id"
    if len(text_of(obj["provider"])) > 50:
        return "provider_too_long"
    if len(text_of(obj["model"])) > 100:
        return "model_too_long"
    if not all(int_ok(obj.get(k)) for k in ("latencyMs", "inputTokens", "outputTokens", "inputMessages")):
        return "bad_integer"
    if not time_ok(obj["startedAt"]):
        return "bad_started_at"
    if not falsy(obj.get("finishedAt")) and not time_ok(obj["finishedAt"]):
        return "bad_finished_at"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_reject_reasons_match_model(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bodies = {r.arrival_seq: r.body for r in spark.read.parquet(f"{tables}/log_payloads.parquet").collect()}
    got = {r.arrival_seq: r.reject_reason for r in jobs.check_constraints(spark, tables).collect()}
    wrong = {k: (got[k], reason(b), b[:200]) for k, b in bodies.items() if got[k] != reason(b)}
    assert not wrong, list(wrong.items())[:5]
