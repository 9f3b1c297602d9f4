"""Conversation headers, histories, previews, listings and model contexts.

Message order within a conversation is ``created_at`` then ``seq``.
Per-conversation facts (count, last time, first user message, latest
message) are aggregates with partial (map-side) evaluation (``count``,
``max``, ``min_by``, ``max_by``), so a conversation holding a tenth of all
messages is reduced on every task before the shuffle and joined to its
header as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions.redact import redact
from lantern.functions.text import canonical_uuid
from lantern.operators.ranking import positions_within

TITLE_CHARS = 60
SUMMARY_PREVIEW_CHARS = 100
CONTEXT_SIZE = 20
NEW_CONVERSATION = "New conversation"


def _order_key() -> Column:
    return F.struct(F.col("created_at"), F.col("seq"))


def message_facts(messages: DataFrame) -> DataFrame:
    """Per conversation: message count, last time, first user text, latest text.

    Texts are cut to what titles and summary previews use (60 and 100 code
    points) before they enter the aggregation buffers, so partial
    aggregates and shuffles carry short strings.
    """
    title = F.substring("content", 1, TITLE_CHARS)
    user_first = F.min_by(
        F.when(F.col("role") == "user", title),
        F.when(F.col("role") == "user", _order_key()),
    )
    return messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).cast("int").alias("_count"),
        F.max("created_at").alias("_last_at"),
        user_first.alias("_first_user"),
        F.max_by(F.substring("content", 1, SUMMARY_PREVIEW_CHARS), _order_key()).alias("_latest"),
        F.min_by(title, _order_key()).alias("_first_any"),
    )


def conversation_headers(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Headers derived from messages; stored counters and titles are ignored.

    ``title`` is the first 60 code points of the first user message, null
    when there is none; ``updated_at`` is the last message time, else the
    creation time.
    """
    facts = message_facts(messages)
    return (
        conversations.select("id", "created_at")
        .join(facts, F.col("id") == F.col("conversation_id"), "left")
        .select(
            "id",
            F.substring("_first_user", 1, TITLE_CHARS).alias("title"),
            "created_at",
            F.coalesce("_last_at", "created_at").alias("updated_at"),
            F.coalesce("_count", F.lit(0)).cast("int").alias("message_count"),
        )
    )


def header_drift(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored headers whose counter, title or update time disagree with messages."""
    derived = conversation_headers(conversations, messages).select(
        "id",
        F.col("message_count").alias("derived_count"),
        F.col("title").alias("derived_title"),
        F.col("updated_at").alias("derived_updated_at"),
    )
    stored = conversations.select(
        "id",
        F.col("message_count").alias("stored_count"),
        F.col("title").alias("stored_title"),
        F.col("updated_at").alias("stored_updated_at"),
    )
    pairs = (("message_count", "count"), ("title", "title"), ("updated_at", "updated_at"))
    flags = [
        F.when(~F.col(f"stored_{s}").eqNullSafe(F.col(f"derived_{s}")), F.lit(name))
        for name, s in pairs
    ]
    return (
        stored.join(derived, "id")
        .withColumn("drift", F.filter(F.array(*flags), lambda x: x.isNotNull()))
        .where(F.size("drift") > 0)
        .select(
            "id", "stored_count", "derived_count", "stored_title", "derived_title",
            "stored_updated_at", "derived_updated_at", "drift",
        )
    )


def conversation_history(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Every header with all its messages as an ordered array.

    The output holds each conversation's whole history in one row, so the
    largest conversation bounds the row size; messages are never dropped.
    """
    per_conv = messages.groupBy("conversation_id").agg(
        F.array_sort(
            F.collect_list(F.struct("created_at", "seq", "role", "content"))
        ).alias("_msgs")
    )
    history = F.transform(
        F.col("_msgs"),
        lambda m: F.struct(
            m["role"].alias("role"), m["content"].alias("content"), m["created_at"].alias("timestamp")
        ),
    )
    empty = F.array().cast("array<struct<role:string,content:string,timestamp:timestamp>>")
    return conversations.join(
        per_conv, F.col("id") == F.col("conversation_id"), "left"
    ).select(
        "id", "title", "created_at", "updated_at", "message_count",
        F.coalesce(history, empty).alias("messages"),
    )


def latest_message(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """The untruncated content of each conversation's newest message."""
    latest = messages.groupBy("conversation_id").agg(
        F.max_by(F.col("content"), _order_key()).alias("preview")
    )
    return conversations.select("id").join(
        latest, F.col("id") == F.col("conversation_id"), "left"
    ).select("id", "preview")


def display_title(title: Column) -> Column:
    """The title, or ``New conversation`` when it is null or empty."""
    return F.when(title.isNull() | (title == ""), F.lit(NEW_CONVERSATION)).otherwise(title)


def list_conversations(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored headers with latest-message preview, most recently updated first."""
    previews = latest_message(conversations, messages).withColumnRenamed("id", "_pid")
    return (
        conversations.join(previews, F.col("id") == F.col("_pid"), "left")
        .select(
            "id", "title", "created_at", "updated_at", "message_count", "preview",
            display_title(F.col("title")).alias("display_title"),
        )
        .orderBy(F.desc("updated_at"), "id")
    )


def conversation_summaries(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Older listing: title from the first message of any role, preview from the last."""
    facts = message_facts(messages)
    return (
        conversations.select("id", "created_at")
        .join(facts, F.col("id") == F.col("conversation_id"), "left")
        .select(
            "id",
            "created_at",
            F.coalesce("_last_at", "created_at").alias("updated_at"),
            F.coalesce("_count", F.lit(0)).cast("int").alias("message_count"),
            F.when(F.col("_count").isNull(), F.lit(NEW_CONVERSATION))
            .otherwise(F.substring("_first_any", 1, TITLE_CHARS))
            .alias("title"),
            F.coalesce("_latest", F.lit("")).alias("preview"),
        )
        .orderBy(F.desc("updated_at"), "id")
    )


def context_buckets(pos: Column, count: Column, size: int) -> Column:
    """The buckets of ``size`` positions in which a message may be part of a context.

    That is its own bucket and, unless it is the first message there or the
    conversation of ``count`` messages ends before, the next.
    """
    own = F.floor(pos / size)
    reaches_next = (pos % size > 0) & ((own + 1) * size < count)
    return F.when(reaches_next, F.array(own, own + 1)).otherwise(F.array(own))


def context_windows(messages: DataFrame, size: int = CONTEXT_SIZE) -> DataFrame:
    """For each user message, it and up to ``size - 1`` messages before it.

    Positions within a conversation come from a skew-safe ranking over a
    narrow projection; the content joins back once by message id. Positions
    are cut into buckets of ``size``: a user message at position ``p``
    needs positions ``p - size + 1 .. p``, which lie in its own bucket and
    the one before, so a message is sent to its own bucket and, where the
    conversation goes on that far, to the next. Each (conversation, bucket)
    group holds fewer than ``2 * size`` rows, however long the conversation
    is. Each user message's context is then built inside its group.
    """
    narrow = messages.select("id", "conversation_id", "created_at", "seq")
    pos = positions_within(narrow, "conversation_id", ["created_at", "seq"], name="pos").select("id", "pos", "pos_count")
    placed = messages.select("id", "conversation_id", "role", "content").join(pos, "id")
    spread_rows = placed.select(
        "conversation_id",
        F.explode(context_buckets(F.col("pos"), F.col("pos_count"), size)).alias("bucket"),
        F.struct("pos", "id", "role", "content").alias("m"),
    )
    groups = spread_rows.groupBy("conversation_id", "bucket").agg(
        F.array_sort(F.collect_list("m")).alias("msgs")
    )

    def window_of(u: Column) -> Column:
        inside = F.filter("msgs", lambda x: (x["pos"] <= u["pos"]) & (x["pos"] > u["pos"] - size))
        return F.struct(
            u["id"].alias("message_id"),
            F.transform(inside, lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content"))).alias("context"),
        )

    users = F.filter(
        "msgs", lambda m: (m["role"] == "user") & (F.floor(m["pos"] / size) == F.col("bucket"))
    )
    return groups.select("conversation_id", F.explode(F.transform(users, window_of)).alias("w")).select(
        "w.message_id", "conversation_id", "w.context"
    )


def last_messages(messages: DataFrame, keep: int) -> DataFrame:
    """The last ``keep`` messages of each conversation, with their rank from the end.

    ``row_number() <= keep`` becomes a per-partition group limit before the
    shuffle, so a long conversation ships only ``keep`` rows per task.
    """
    newest_first = Window.partitionBy("conversation_id").orderBy(
        F.desc("created_at"), F.desc("seq")
    )
    return (
        messages.select("conversation_id", "role", "content", "created_at", "seq")
        .withColumn("_from_end", F.row_number().over(newest_first))
        .where(F.col("_from_end") <= keep)
    )


def redact_messages(messages: DataFrame) -> DataFrame:
    """Chat message contents with personal data masked."""
    return messages.select("id", "content", redact(F.col("content")).alias("redacted"))


def delete_conversations(
    requests: DataFrame, conversations: DataFrame, messages: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply delete requests; logs are not touched.

    Returns ``(outcome, kept_conversations, kept_messages)``: one outcome row
    per distinct requested id (as a lower-case UUID, or the lower-cased text
    when it is not a UUID) with ``deleted`` true when the conversation
    existed, and the two tables without the deleted conversations and their
    messages. The requested ids are reduced to distinct values before the
    joins.
    """
    wanted = requests.select(
        F.coalesce(canonical_uuid(F.col("conversation_id")), F.lower("conversation_id")).alias("conversation_id"),
        canonical_uuid(F.col("conversation_id")).alias("_key"),
    ).distinct()
    stored = conversations.select(F.lower("id").alias("_key"), F.lit(True).alias("_exists"))
    outcome = wanted.join(stored, "_key", "left").select(
        "conversation_id", F.coalesce("_exists", F.lit(False)).alias("deleted")
    )
    gone = wanted.where(F.col("_key").isNotNull()).select("_key").distinct()
    kept_conv = (
        conversations.withColumn("_key", F.lower("id")).join(gone, "_key", "left_anti").drop("_key")
    )
    kept_msgs = (
        messages.withColumn("_key", F.lower("conversation_id"))
        .join(gone, "_key", "left_anti")
        .drop("_key")
    )
    return outcome, kept_conv, kept_msgs


def archive_conversations(
    requests: DataFrame, conversations: DataFrame, messages: DataFrame, logs: DataFrame
) -> DataFrame:
    """Each conversation that delete requests name, with its messages and the calls logged for it.

    Everything is reduced to the requested conversations before it is gathered.
    Like a history, an archived conversation is one row.
    """
    wanted = requests.select(canonical_uuid(F.col("conversation_id")).alias("_key")).where("_key is not null").distinct()
    gone = conversations.withColumn("_key", F.lower("id")).join(wanted, "_key", "left_semi")
    own = messages.join(gone.select(F.col("id").alias("conversation_id")), "conversation_id", "left_semi")
    history = conversation_history(gone, own).drop("message_count").withColumn("_key", F.lower("id"))
    call = F.struct("started_at", "id", "provider", "model", "status")
    calls = logs.withColumn("_key", F.lower("conversation_id")).join(wanted, "_key", "left_semi").groupBy("_key").agg(
        F.array_sort(F.collect_list(call)).alias("_calls")
    )
    fields = "id", "provider", "model", "status", "started_at"
    listed = F.transform("_calls", lambda c: F.struct(*(c[f].alias(f) for f in fields)))
    empty = F.array().cast("array<struct<id:string,provider:string,model:string,status:string,started_at:timestamp>>")
    return history.join(calls, "_key", "left").select(
        "id", "title", "created_at", "updated_at", "messages", F.coalesce(listed, empty).alias("logs")
    )
