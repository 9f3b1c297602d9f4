"""Looking back at stored and dropped payloads: rebuilt logs, lost outcomes, the fields producers send."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.functions.text import canonical_uuid, json_object
from lantern.operators import ingest

#: Payload fields that became columns after their logs were stored, as (key, column).
NEWER_FIELDS = (("sdkVersion", "sdk_version"), ("tags", "tags"), ("meta", "meta"))


def rebuild_logs(logs: DataFrame, newer_fields: tuple[tuple[str, str], ...] = NEWER_FIELDS) -> DataFrame:
    """Every stored log as its raw payload reads under the present rules, with newer fields as columns.

    ``rebuilt`` tells whether the payload would be accepted today; if not, the
    log stays as stored. ``changed`` names the columns whose value differs from
    the stored one, times by the millisecond. The stored row travels with its
    payload as one column, so nothing is joined and each payload is parsed once.
    """
    stored = logs.select(
        F.struct(*ingest.LOG_COLUMNS).alias("stored"),
        F.lit(None).cast("long").alias("arrival_seq"),
        "received_at",
        F.lit(None).cast("string").alias("channel"),
        F.col("raw_payload").alias("body"),
    )
    shaped = ingest.shape_payloads(ingest.with_validation(stored), "stored", "_v")
    rebuilt = F.col("reject_reason").isNull()
    kept = ("id", "received_at")
    columns = [
        (F.col(f"stored.{c}") if c in kept else F.when(rebuilt, F.col(c)).otherwise(F.col(f"stored.{c}"))).alias(c)
        for c in ingest.LOG_COLUMNS
    ]

    def newer(key: str):
        value = F.try_variant_get("_v", f"$.{key}", "variant")
        kind = F.schema_of_variant(value)
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(kind != "VOID", F.to_json(value))

    def differs(c: str):
        new, old = F.col(c), F.col(f"stored.{c}")
        if c.endswith("_at"):
            new, old = F.unix_millis(new), F.unix_millis(old)
        return F.when(rebuilt & ~new.eqNullSafe(old), F.lit(c))

    compared = [c for c in ingest.LOG_COLUMNS if c not in (*kept, "raw_payload")]
    return shaped.select(
        *columns, *(newer(k).alias(c) for k, c in newer_fields), rebuilt.alias("rebuilt"), F.array_compact(F.array(*map(differs, compared))).alias("changed")
    )


def lost_outcomes(payloads: DataFrame, logs: DataFrame) -> DataFrame:
    """Logs left pending although a later payload told how the call ended.

    Ingest keeps the first copy of a log, so a final outcome that is sent after
    a pending one is dropped. For each such log this gives the last outcome
    sent. The copies of a log are reduced to one row map-side.
    """
    rows = ingest.log_rows(ingest.with_validation(payloads))
    order = F.struct("received_at", "arrival_seq")
    final = F.col("status").isin("success", "error")
    values = ["arrival_seq", "received_at", "latency_ms", "input_tokens", "output_tokens", "error_message", "finished_at"]
    sent = rows.groupBy("id").agg(
        F.min_by("status", order).alias("first"),
        F.max_by(F.when(final, F.struct(F.col("status").alias("final_status"), *values)), F.when(final, order)).alias("last"),
    )
    stored = logs.select(F.coalesce(canonical_uuid(F.col("id")), F.col("id")).alias("id"), F.col("status").alias("stored"))
    left = sent.where("last is not null").join(stored, "id", "left").where(F.coalesce("stored", "first") == "pending")
    return left.select("id", "last.*")


def payload_fields(logs: DataFrame) -> DataFrame:
    """Every field of the stored payloads, at any depth, with its types and when it was seen.

    A path has a slash before each key (``~`` in it as ``~0``, ``/`` as ``~1``)
    and ``*`` for array elements. Fields nest to any depth, which SQL functions
    cannot follow, so payloads are walked in Python; each gives a path and type
    once. Payloads that are not one JSON object are left out.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}

        def fields(value) -> set:
            found, left = set(), [("", value)]
            while left:
                path, value = left.pop()
                inner = value.items() if isinstance(value, dict) else (("*", x) for x in value)
                for key, x in inner:
                    step = key.replace("~", "~0").replace("/", "~1") if isinstance(value, dict) else key
                    found.add((f"{path}/{step}", kinds[type(x)]))
                    if isinstance(x, (dict, list)):
                        left.append((f"{path}/{step}", x))
            return found

        for pdf in batches:
            rows = zip(pdf["provider"], pdf["received_at"], map(json.loads, pdf["raw_payload"]))
            out = [(provider, at, *found) for provider, at, payload in rows for found in fields(payload)]
            yield pd.DataFrame(out, columns=["provider", "received_at", "path", "type"])

    sound = logs.where(json_object(F.col("raw_payload")).isNotNull()).select("provider", "received_at", "raw_payload")
    found = sound.mapInPandas(walk, "provider string, received_at timestamp, path string, type string")
    return found.groupBy("path", "type").agg(
        F.count(F.lit(1)).alias("logs"),
        F.array_sort(F.collect_set("provider")).alias("providers"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
