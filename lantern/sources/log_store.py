"""Appending ingested logs and quarantined payloads to stored tables.

Both sinks are idempotent by key, which is what makes a replayed batch
(a stream restarted after a crash, or a job run twice) safe: a log is
appended only when its id is not stored yet, and a reject only when its
``arrival_seq`` is not quarantined yet. The batch's new rows are
materialised once as Parquet in the shared checkpoint folder before
anything is written, so the rows returned are exactly the rows written,
and the id check is not re-evaluated against the rows it just appended.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators import ingest
from lantern.sources.tables import append_logs_partitioned, materialize, stored_once

#: Batches of up to so many logs look their ids up one by one.
FEW_IDS = 1000


def read_or_none(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The given columns of a Parquet folder, or None when it does not exist yet."""
    try:
        return spark.read.parquet(path).select(*columns)
    except AnalysisException:
        return None


def few_ids(rows: DataFrame) -> list[str] | None:
    """The distinct ids of a small batch; None if there are more than ``FEW_IDS``."""
    ids = [r.id for r in rows.select("id").distinct().limit(FEW_IDS + 1).collect()]
    return ids if len(ids) <= FEW_IDS else None


def stored_log_ids(
    spark: SparkSession, log_table: str, extra: DataFrame | None = None, among: list[str] | None = None
) -> DataFrame:
    """Ids of stored logs: the log table's ``id`` column, plus ``extra`` ids.

    With ``among``, only those ids are looked for in the log table, and files
    whose Bloom filters rule them out are not read.
    """
    ids = read_or_none(spark, log_table, ["id"])
    if ids is not None and among is not None:
        ids = ids.where(F.col("id").isin(among))
    if extra is not None:
        ids = extra.select("id") if ids is None else ids.unionByName(extra.select("id"))
    if ids is None:
        ids = spark.createDataFrame([], "id string")
    return ids


def ingest_into(
    payloads: DataFrame,
    log_table: str,
    quarantine: str,
    extra_stored_ids: DataFrame | None = None,
    return_logs: bool = True,
) -> DataFrame | None:
    """Ingest one batch of payloads into the log table and the quarantine.

    Every body is parsed and shaped once; the shaped rows are materialised
    and split into rejects and accepted log rows.
    Returns the log rows appended by this call (empty on a replay). Without
    ``return_logs`` it returns nothing and leaves no intermediate copy behind.
    """
    with ExitStack() as copies:
        return _ingest(payloads, log_table, quarantine, extra_stored_ids, return_logs, copies)


def _ingest(
    payloads: DataFrame,
    log_table: str,
    quarantine: str,
    extra_stored_ids: DataFrame | None,
    return_logs: bool,
    copies: ExitStack,
) -> DataFrame | None:
    spark = payloads.sparkSession
    shaped = copies.enter_context(
        stored_once(ingest.shape_payloads(ingest.with_validation(payloads)), "ingest-shaped")
    )
    rejects = shaped.where(F.col("reject_reason").isNotNull()).select(
        "arrival_seq", "received_at", "channel", "reject_reason", "body_redacted"
    )
    seen = read_or_none(spark, quarantine, ["arrival_seq"])
    if seen is not None:
        rejects = rejects.join(seen, "arrival_seq", "left_anti")
    rows = shaped.where(F.col("reject_reason").isNull()).select(*ingest.LOG_COLUMNS, "arrival_seq")
    stored = stored_log_ids(spark, log_table, extra_stored_ids, few_ids(rows))
    fresh = ingest.new_logs(rows, stored)
    if return_logs:
        appended = materialize(fresh, "ingest-new-logs")
    else:
        appended = copies.enter_context(stored_once(fresh, "ingest-new-logs"))
    rejects.write.mode("append").parquet(quarantine)
    append_logs_partitioned(appended, log_table)
    return appended if return_logs else None
