"""Structured Streaming versions of ingest, metrics, headers and folding.

Every query reads Parquet files as they land in a folder, checkpoints its
progress in a checkpoint folder and can be stopped and restarted at any
point. Sinks are idempotent, so a micro-batch that is replayed after a
failure changes nothing twice:

* ingest appends only ids not yet stored and rejects not yet quarantined;
* the metric totals are aggregated in Spark's state store and each batch
  writes the complete (small) result as a new version folder named by the
  batch id, overwritten if the batch is replayed;
* conversation headers keep per-conversation aggregates in the state
  store, and each batch sets them in the touched buckets of the header table;
* live folding holds each call's chunks in the state store until the call
  is terminated and gap-free, emits them once, and folds them with the
  batch code; logs are appended only if not emitted before.

There is no watermark anywhere: logs are accepted however late,
so nothing is ever dropped for lateness and state is kept per hour, per
provider pair or per conversation, which are bounded by the data itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from lantern import schemas
from lantern.functions.numeric import mean_half_away
from lantern.functions.text import json_object, utc_hour
from lantern.operators import conversations, token_streams
from lantern.sources import log_store
from lantern.sources.bucketed_table import BucketedTable
from lantern.sources.tables import newest_number, stored_once

# ------------------------------------------------------------------ sources


def in_ranges(df: DataFrame, order: list[str], parts: int) -> Iterator[DataFrame]:
    """Cut a table into about ``parts`` ranges of the first ordering column, oldest first.

    Boundaries come from an approximate quantile, and rows that are alike in
    that column stay together. To replay a table in order, write one range after
    another into a folder that a stream reads, and let the stream catch up in
    between.
    """
    first = order[0]
    key = F.unix_micros(first) if dict(df.dtypes)[first].startswith("timestamp") else F.col(first).cast("double")
    cuts = df.select(key.alias("_k")).approxQuantile("_k", [i / parts for i in range(1, parts)], 0.001) if parts > 1 else []
    bounds = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        above = F.lit(True) if lo is None else key > F.lit(lo)
        yield df.where(above if hi is None else above & (key <= F.lit(hi))).sortWithinPartitions(*order)


def replay_table(df: DataFrame, landing: str, order: list[str], parts: int) -> None:
    """Write a table into ``landing`` range by range, so that files of older rows are older."""
    for part in in_ranges(df, order, parts):
        part.write.mode("append").parquet(landing)


def read_stream(spark: SparkSession, path: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table as a stream: the Parquet files in a folder, oldest file first, or one file.

    Each micro-batch takes ``files_per_batch`` new files, or all there are.
    """
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(stored) and files.getFileStatus(stored).isFile():  # a stream reads folders
        return reader.option("pathGlobFilter", stored.getName()).parquet(stored.getParent().toString())
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ ingest


def ingest_log_stream(
    payloads: DataFrame,
    log_table: str,
    quarantine: str,
    checkpoint: str,
    stored_ids: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously ingest a stream of payloads into the log table.

    Each micro-batch runs the batch ingest; ids are checked against every
    stored id (the log table plus ``stored_ids``), with no watermark.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        log_store.ingest_into(df, log_table, quarantine, stored_ids, return_logs=False)

    return _run(payloads.writeStream.foreachBatch(batch), checkpoint, available_now)


# ----------------------------------------------------------------- metrics


def _versioned_writer(table: str, finish: Callable[[DataFrame], DataFrame]):
    def batch(df: DataFrame, batch_id: int) -> None:
        # Only finished totals move to the task that writes them; each partition of the state keeps its own task.
        finish(df).repartition(1).write.mode("overwrite").parquet(f"{table}/{batch_id:012d}")

    return batch


def latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version written by a metrics stream."""
    return spark.read.parquet(f"{table}/{newest_number(spark, table):012d}")


def _totals():
    latency = F.col("latency_ms").cast("long")
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == "success").alias("total_successes"),
        F.count_if(F.col("status") == "error").alias("total_errors"),
        F.sum(latency).alias("_lat_sum"),
        F.count(latency).alias("_lat_n"),
        F.sum(F.col("input_tokens").cast("long")).alias("_in"),
        F.sum(F.col("output_tokens").cast("long")).alias("_out"),
    ]


def _finish_totals(df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return df.withColumn("avg_latency_ms", mean_half_away(F.col("_lat_sum"), F.col("_lat_n"))).withColumn(
        "total_input_tokens", F.coalesce("_in", zero)
    ).withColumn("total_output_tokens", F.coalesce("_out", zero)).drop("_lat_sum", "_lat_n", "_in", "_out")


def overview_stream(logs: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running all-time totals, one row, rewritten as a new version per batch."""
    agg = logs.groupBy().agg(*_totals())

    def finish(df: DataFrame) -> DataFrame:
        return _finish_totals(df).select(
            "total_requests", "total_successes", "total_errors", "avg_latency_ms",
            "total_input_tokens", "total_output_tokens",
        )

    writer = agg.writeStream.outputMode("complete").foreachBatch(_versioned_writer(table, finish))
    return _run(writer, checkpoint, available_now)


def provider_breakdown_stream(logs: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running totals per exact (provider, model) pair."""
    agg = logs.groupBy("provider", "model").agg(*_totals())

    def finish(df: DataFrame) -> DataFrame:
        return _finish_totals(df).select(
            "provider", "model", "total_requests",
            F.col("total_successes").alias("successes"), F.col("total_errors").alias("errors"),
            "avg_latency_ms", "total_input_tokens", "total_output_tokens",
        )

    writer = agg.writeStream.outputMode("complete").foreachBatch(_versioned_writer(table, finish))
    return _run(writer, checkpoint, available_now)


def hourly_series_stream(logs: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running totals per UTC hour of ``started_at``, late rows included."""
    both = F.col("input_tokens").cast("long") + F.col("output_tokens").cast("long")
    latency = F.col("latency_ms").cast("long")
    agg = logs.groupBy(utc_hour(F.col("started_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.sum(latency).alias("_lat_sum"),
        F.count(latency).alias("_lat_n"),
        F.sum(both).alias("_tokens"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "hour", "requests", "errors",
            mean_half_away(F.col("_lat_sum"), F.col("_lat_n")).alias("avg_latency_ms"),
            F.coalesce("_tokens", F.lit(0).cast("long")).alias("total_tokens"),
        )

    writer = agg.writeStream.outputMode("complete").foreachBatch(_versioned_writer(table, finish))
    return _run(writer, checkpoint, available_now)


# ----------------------------------------------------------------- headers


def header_table(spark: SparkSession, path: str) -> BucketedTable:
    """The conversation headers that ``conversation_headers_live`` keeps."""
    return BucketedTable(spark, path, schemas.CHAT_CONVERSATIONS)


def current_headers(spark: SparkSession, path: str) -> DataFrame:
    """The headers of all stored conversations, as of the last micro-batch."""
    return header_table(spark, path).read().where("created_at is not null")


def conversation_headers_live(
    messages: DataFrame,
    conversations_table: DataFrame | Callable[[], DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a header table current as messages stream in, in any order.

    The state store holds per-conversation count, last time and the first
    user message (``min_by`` on (created_at, seq), so an earlier message
    arriving late still wins). Each micro-batch rewrites only the buckets of the
    header table that hold touched conversations. Conversations without
    messages are added when the stream starts, and with each micro-batch;
    ``conversations_table`` may be a function that reads the table anew. Messages
    may come before their conversation: their header is complete once that
    is stored.
    """
    key = F.struct("created_at", "seq")
    user = F.col("role") == "user"
    agg = messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("_count"),
        F.max("created_at").alias("_last_at"),
        F.min_by(
            F.when(user, F.substring("content", 1, conversations.TITLE_CHARS)), F.when(user, key)
        ).alias("_first_user"),
    )
    headers = header_table(messages.sparkSession, table)

    def add_conversations() -> None:
        stored = conversations_table() if callable(conversations_table) else conversations_table
        known = headers.read()
        new = stored.select("id", "created_at").join(known.where("created_at is not null"), "id", "left_anti")
        # A conversation whose messages came first has its count and time already.
        fresh = new.join(known.select("id", F.lit(True).alias("_met")), "id", "left")
        headers.merge(
            fresh.select(
                "id",
                F.lit(None).cast("string").alias("title"),
                "created_at",
                F.when(F.col("_met").isNull(), F.col("created_at")).alias("updated_at"),
                F.when(F.col("_met").isNull(), F.lit(0)).alias("message_count"),
            )
        )

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = df.select(
            F.col("conversation_id").alias("id"),
            F.col("_first_user").alias("title"),
            F.lit(None).cast("timestamp").alias("created_at"),
            F.col("_last_at").alias("updated_at"),
            F.col("_count").cast("int").alias("message_count"),
        )
        with stored_once(touched, "touched-headers") as touched:
            headers.merge(touched)
        add_conversations()

    add_conversations()
    writer = agg.writeStream.outputMode("update").foreachBatch(batch)
    return _run(writer, checkpoint, available_now)


# ----------------------------------------------------------------- folding

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def _complete_calls(forget_after_ms: int | None) -> StatefulProcessor:
    """Holds a call's chunks until they end without gaps, then emits them once.

    New chunks are appended to the state, and what is held is read only when
    there is enough of it for a whole call. Nested, so that it is shipped to
    executors by value.
    """

    class CompleteCalls(StatefulProcessor):
        def init(self, handle) -> None:
            self.chunks = handle.getListState("chunks", "seq bigint, ts timestamp, provider string, json string")
            # How many chunks are held, repeats included, and the number of the first that ends the call.
            self.held = handle.getValueState("held", "chunks bigint, last bigint")
            self.done = handle.getValueState("done", "done boolean", forget_after_ms)

        def handleInputRows(self, key, rows, timerValues):
            if self.done.exists():
                return
            before, first_end = self.held.get() if self.held.exists() else (0, None)
            found, ends = [], [] if first_end is None else [first_end]
            # Most calls have few chunks, so plain lists cost far less than operations on frames.
            for part in rows:
                seqs = [int(s) for s in part["seq"]]
                found += zip(seqs, part["ts"], part["provider"], part["json"])
                ends += [s for s, terminal in zip(seqs, part["terminal"]) if terminal]
            count, last = before + len(found), min(ends, default=None)
            if last is not None and count > last:
                whole = {r[0]: r for r in [*found, *(self.chunks.get() if before else [])] if r[0] <= last}
                if len(whole) == last + 1:
                    self.done.update((True,))
                    if before:
                        self.held.clear()
                        self.chunks.clear()
                    seq, ts, provider, json = zip(*(whole[i] for i in range(last + 1)))
                    yield pd.DataFrame({"request_id": key[0], "seq": seq, "ts": ts, "provider": provider, "json": json})
                    return
            self.held.update((count, last))
            self.chunks.appendList(found)

    return CompleteCalls()


def fold_stream_live(
    chunks: DataFrame,
    requests: DataFrame | Callable[[], DataFrame],
    providers: DataFrame,
    emitted: str,
    checkpoint: str,
    log_table: str | None = None,
    stored_logs: DataFrame | None = None,
    available_now: bool = True,
    forget_after_ms: int | None = None,
) -> StreamingQuery:
    """Emit each streamed call's log once its chunks are terminated and gap-free.

    A stateful step keyed by request holds each call's chunks, repeats counted
    once, until a terminal chunk and every chunk before it have arrived; it
    then emits that call's chunks once and remembers the call, so late repeats
    are dropped. A continuous run (not ``available_now``) may forget a call
    ``forget_after_ms`` after it was emitted. Each micro-batch folds the emitted
    chunks with the batch fold and appends logs not emitted before; they can
    also be appended to a log table under the ingest rules, but for ids among
    ``stored_logs``. ``requests`` may be a function that reads the table anew.
    A completed call whose request is not stored yet waits beside ``emitted``.
    It is looked at again when the stream starts and with every micro-batch; a
    continuous run has those also when no chunks arrive.
    """
    spark = chunks.sparkSession
    waiting = f"{emitted}_waiting"
    parsed = chunks.select("request_id", "seq", "ts", "provider", "json", json_object(F.col("json")).alias("_v"))
    kind = F.try_variant_get("_v", "$.type", "string")
    # The answer of a call that was not streamed has no end to wait for.
    whole = (kind == "message") | F.try_variant_get("_v", "$.choices[0].message", "variant").isNotNull()
    complete = (
        parsed.where((F.col("seq") > 0) | ~F.coalesce(whole, F.lit(False)))
        .select("request_id", "seq", "ts", "provider", "json", F.coalesce(kind.isin(*token_streams.TERMINAL), F.lit(False)).alias("terminal"))
        .groupBy("request_id")
        .transformWithStateInPandas(
            _complete_calls(None if available_now else forget_after_ms),
            schemas.RAW_CHUNKS,
            "Append",
            "None" if available_now else "ProcessingTime",
        )
    )

    def still_waiting(before: int | None = None) -> DataFrame | None:
        newest = newest_number(spark, waiting, before)
        return None if newest is None else spark.read.schema(schemas.RAW_CHUNKS).parquet(f"{waiting}/{newest:012d}")

    def batch(df: DataFrame, batch_id: int) -> None:
        # the batch is used several times; store it once so the stateful
        # step runs once per micro-batch
        with stored_once(df, "completed-chunks") as completed:
            earlier = still_waiting(batch_id)
            if completed.isEmpty():
                fold(earlier)
                return
            ready = fold(completed if earlier is None else completed.unionByName(earlier))
            unknown = ready.join(known_requests().select("request_id"), "request_id", "left_anti")
            unknown.write.mode("overwrite").parquet(f"{waiting}/{batch_id:012d}")

    def known_requests() -> DataFrame:
        return requests() if callable(requests) else requests

    def fold(ready: DataFrame | None) -> DataFrame | None:
        """Append the logs of calls that are not emitted yet and whose request is known."""
        if ready is None:
            return None
        done = log_store.read_or_none(spark, emitted, ["request_id"])
        fresh = ready if done is None else ready.join(done, "request_id", "left_anti")
        subset = known_requests().join(fresh.select("request_id").distinct(), "request_id", "left_semi").where(F.col("stream"))
        envelopes = token_streams.log_envelope(subset, providers)
        logs = token_streams.fold_streams(token_streams.normalize_chunks(fresh, subset), envelopes)
        with stored_once(logs, "live-folds") as logs:
            if log_table is not None:
                payloads = token_streams.outcome_payloads(logs)
                log_store.ingest_into(payloads, log_table, f"{emitted}_quarantine", stored_logs, return_logs=False)
            logs.write.mode("append").parquet(emitted)
        return ready

    fold(still_waiting())
    # This kind of state needs RocksDB. A query keeps the setting that it starts with.
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return _run(complete.writeStream.outputMode("append").foreachBatch(batch), checkpoint, available_now)
    finally:
        spark.conf.set(STATE_STORE_KEY, before)
