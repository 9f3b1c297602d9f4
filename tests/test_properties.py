"""Laws the operators must keep, checked on generated and stored data."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from fractions import Fraction
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lantern import schemas
from lantern.functions.redact import redact
from lantern.functions.text import utf16_prefix
from lantern.operators import conversations, metrics, quantiles
from lantern.operators import token_streams as ts
from lantern.sources.tables import ensure_tables, read_stored
from tests import stream_model

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)


@SETTINGS
@given(st.lists(TEXT.filter(lambda t: "@" not in t and not any(c.isascii() and c.isdigit() for c in t)), min_size=1, max_size=40))
def test_text_without_digit_or_at_is_unchanged(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("t", redact(F.col("t")).alias("r")).collect():
        assert r.r == r.t


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "é", "中", "\U0001F600", "\U00010348"]), max_size=260), min_size=1, max_size=30))
def test_utf16_prefix_matches_python_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", utf16_prefix(F.col("t"), 200).alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == stream_model.utf16_prefix(t, 200)


def test_rechunking_keeps_the_reply(spark):
    rng = random.Random(7)
    # made-up reply text and chunkings for the test
    text = "Hello, wörld! 😀 " * 20
    rows, reqs = [], []
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    for rid in range(12):
        provider = "claude" if rid % 2 else "openai"
        cuts = sorted(rng.sample(range(1, len(text)), rng.randint(0, 30)))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        chunks = []
        for p in parts:
            if provider == "claude":
                chunks.append({"type": "content_block_delta", "delta": {"type": "text_delta", "text": p}})
            else:
                chunks.append({"choices": [{"delta": {"content": p}}]})
        chunks.append({"type": "end"})
        order = list(range(len(chunks)))
        rng.shuffle(order)
        for seq in order:
            rows.append((rid, seq, t0 + dt.timedelta(milliseconds=seq), provider, json.dumps(chunks[seq])))
            if seq % 5 == 0:
                rows.append((rid, seq, t0 + dt.timedelta(milliseconds=seq), provider, json.dumps(chunks[seq])))
        reqs.append((rid, t0, provider, None, None, True, None, [("user", "hi")]))
    chunks_df = spark.createDataFrame(rows, schemas.RAW_CHUNKS)
    req_df = spark.createDataFrame(
        reqs,
        "request_id bigint, submitted_at timestamp, provider string, model string, conversation_id string, "
        "stream boolean, max_tokens int, messages array<struct<role:string,content:string>>",
    )
    replies = ts.assemble_replies(ts.normalize_chunks(chunks_df, req_df), req_df).collect()
    assert len(replies) == 12 and all(r.reply == text for r in replies)


def test_pages_tile_and_counts_sum(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/inference_logs.parquet")
    ordered = [r.id for r in logs.where("provider = 'claude'").orderBy(F.desc("started_at"), "id").select("id").collect()]
    pages = []
    for offset in range(0, len(ordered) + 40, 40):
        pages += [r.id for r in metrics.log_search(logs, provider="claude", limit=40, offset=offset).collect()]
    assert pages == ordered
    (ov,) = metrics.overview(logs).collect()
    totals = metrics.provider_breakdown(logs).agg(
        F.sum("total_requests"), F.sum("successes"), F.sum("errors"),
        F.sum("total_input_tokens"), F.sum("total_output_tokens"),
    ).first()
    assert tuple(totals) == (ov.total_requests, ov.total_successes, ov.total_errors,
                             ov.total_input_tokens, ov.total_output_tokens)


def test_delete_leaves_no_orphan_messages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    convs = spark.read.parquet(f"{folder}/chat_conversations.parquet")
    msgs = spark.read.parquet(f"{folder}/chat_messages.parquet")
    reqs = spark.read.parquet(f"{folder}/delete_requests.parquet")
    outcome, kept_c, kept_m = conversations.delete_conversations(reqs, convs, msgs)
    deleted = {r.conversation_id for r in outcome.where("deleted").collect()}
    assert not {r.id for r in kept_c.collect()} & deleted
    assert kept_m.join(kept_c, kept_m.conversation_id == kept_c.id, "left_anti").count() == 0
    gone = msgs.count() - kept_m.count()
    assert gone == msgs.where(F.col("conversation_id").isin(list(deleted))).count()


def test_ensure_tables_is_idempotent(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    paths = ensure_tables(spark, warehouse)
    again = ensure_tables(spark, warehouse)
    assert paths == again
    logs = read_stored(spark, warehouse, "inference_logs")
    assert logs.count() == 0 and set(schemas.LOG_COLUMNS) <= set(logs.columns)
    assert read_stored(spark, warehouse, "chat_messages").columns[:3] == ["id", "conversation_id", "role"]


def test_exact_p95_matches_fraction_model(spark):
    rng = random.Random(11)
    rows = []
    for g in range(40):
        n = rng.choice([1, 2, 3, 20, 21, 41, 200])
        spread_ = rng.choice([3, 50, 10_000])
        rows += [(g, rng.randint(-spread_, spread_)) for _ in range(n)]
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.p for r in quantiles.p95_by(df, ["g"], "v", "p").collect()}
    for g in range(40):
        values = sorted(v for k, v in rows if k == g and v is not None)
        pos = Fraction(95, 100) * (len(values) - 1)
        k = int(pos)
        upper = values[min(k + 1, len(values) - 1)]
        exact = values[k] + (pos - k) * (upper - values[k])
        assert got[g] == round(exact), (g, values)


def test_positions_match_row_number_with_a_hot_key(spark):
    from pyspark.sql import Window

    from lantern.operators.ranking import positions_within

    n = 200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 997).alias("k"),
        ((F.col("id") * 7919) % 100_003).alias("t"),
        F.col("id").alias("u"),
    ).repartition(8)
    got = positions_within(df, "k", ["t", "u"], name="p", num_partitions=16)
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("k").orderBy("t", "u")) - 1)
    diff = got.join(want, ["k", "t", "u"]).where(F.col("p") != F.col("w"))
    assert got.count() == n and diff.count() == 0
    counts = got.groupBy("k").agg(F.max("p_count").alias("c"), F.count(F.lit(1)).alias("n"))
    assert counts.where(F.col("c") != F.col("n")).count() == 0


def test_trailing_window_prunes_date_partitions(spark, sf001):
    from lantern.sources import log_store

    work = tempfile.mkdtemp(prefix="pruning-")
    log_store.ingest_into(spark.read.parquet(f"{sf001}/log_payloads.parquet"), f"{work}/logs", f"{work}/q")
    logs = spark.read.parquet(f"{work}/logs")
    report = metrics.hourly_series(logs, "2026-02-20 12:30:00")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in plan and ">= 2026-02-18" in plan
    unpruned = metrics.hourly_series(logs.drop("start_date"), "2026-02-20 12:30:00")
    assert sorted(report.collect()) == sorted(unpruned.collect())


PII_ALPHABET = list("0123456789") * 3 + list(" -.()+@_abcXYZé") + [" ", "　", "\t", "\n", ".com", "1", "555"]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PII_ALPHABET), max_size=60).map("".join), min_size=1, max_size=60))
def test_redaction_matches_python_regex_model(spark, texts):
    from tests.test_ingest_model import redact as model_redact

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.r for r in df.select("i", redact(F.col("t")).alias("r")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == model_redact(t), t
