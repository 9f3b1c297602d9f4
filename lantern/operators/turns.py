"""What became of each user message: its reply and the calls made for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.operators.ranking import running_sums


def turn_outcomes(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Each stored user message with the first reply before the next one, and its calls.

    A log belongs to the last user message sent before it started. Messages and
    logs of a conversation are put in one order, where the running number of
    user messages tells turns apart. That splits a long conversation over many
    tasks (``ranking.running_sums``), and then each turn is an aggregate.
    """
    said = messages.select(
        F.lower("conversation_id").alias("key"), F.col("created_at").alias("at"), "role", "seq", "id", "conversation_id"
    )
    called = logs.where("conversation_id is not null").select(
        F.lower("conversation_id").alias("key"), F.col("started_at").alias("at"), F.lit("log").alias("role"), "id", "status", "provider", "model"
    )
    # At the same time, messages come first.
    lines = said.unionByName(called, allowMissingColumns=True).withColumn("is_log", F.col("role") == "log")
    numbered = running_sums(lines, "key", ["at", "is_log", "seq", "id"], (F.col("role") == "user").cast("int"), "turn")

    def of(condition, *columns):
        return F.when(condition, F.struct(*columns))

    user, reply, good = F.col("role") == "user", F.col("role") == "assistant", F.col("is_log") & (F.col("status") == "success")
    turns = numbered.where("turn > 0").groupBy("key", "turn").agg(
        F.max(of(user, "id", "conversation_id", "at")).alias("asked"),
        F.min_by(of(reply, "id", "at"), of(reply, "at", "seq")).alias("reply"),
        F.count_if("is_log").alias("calls"),
        F.count_if(F.col("is_log") & (F.col("status") == "error")).alias("failed_calls"),
        F.max_by(of(good, "id", "provider", "model"), of(good, "at", "id")).alias("log"),
    )
    return turns.select(
        F.col("asked.id").alias("message_id"),
        "asked.conversation_id",
        F.col("asked.at").alias("asked_at"),
        F.col("reply.id").alias("reply_id"),
        F.col("reply.at").alias("replied_at"),
        "calls",
        "failed_calls",
        F.col("log.id").alias("log_id"),
        "log.provider",
        "log.model",
    )
