"""Summaries of what a long conversation's model context leaves out.

A model sees the last messages of a conversation only. A summary quotes the
most telling sentences said before them, in the order they were said, so that
it holds nothing that was not said. It costs no model call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.operators.conversations import CONTEXT_SIZE, last_messages
from lantern.operators.search import message_index, terms_of

SENTENCE_PATTERN = r"[^.!?。！？\n]+[.!?。！？]*"
SENTENCES = 5
#: Longer sentences are quoted up to here.
QUOTE_CHARS = 300
INTRODUCTION = "Earlier in this conversation:"


def left_out(messages: DataFrame, size: int = CONTEXT_SIZE) -> DataFrame:
    """Stored messages that the next call's context of ``size`` messages has no room for.

    The oldest message that still has room marks the limit: one row for each
    long conversation, so no conversation is sorted as a whole.
    """
    limit = (
        last_messages(messages, size - 1)
        .where(F.col("_from_end") == size - 1)
        .select("conversation_id", F.struct("created_at", "seq").alias("_limit"))
    )
    older = F.struct("created_at", "seq") < F.col("_limit")
    return messages.join(limit, "conversation_id").where(older).drop("_limit")


def _sentences(messages: DataFrame) -> DataFrame:
    """Each different sentence of a conversation where it was said first, with its different terms."""
    cut = F.transform(F.regexp_extract_all("content", F.lit(SENTENCE_PATTERN), F.lit(0)), F.trim)
    said = messages.select("conversation_id", "created_at", "seq", "id", "role", F.posexplode(cut).alias("place", "sentence"))
    first = F.min(F.struct("created_at", "seq", "place", "id", "role")).alias("said")
    return (
        said.groupBy("conversation_id", "sentence")
        .agg(first)
        .withColumn("terms", F.array_distinct(terms_of(F.col("sentence"))))
        .where(F.size("terms") > 0)
    )


def _milli_log(ratio: Column) -> Column:
    return F.floor(1000 * F.log(ratio))


def context_summaries(
    messages: DataFrame, size: int = CONTEXT_SIZE, sentences: int = SENTENCES, index: DataFrame | None = None
) -> DataFrame:
    """For each conversation longer than its context: how much is left out, and its most telling sentences.

    A term tells more the more left-out sentences of the conversation hold it
    and the fewer other conversations do. A sentence's score is the sum over
    its different terms, divided by the root of their number so that length
    alone does not win; of equal scores the earlier sentence wins. Weights are
    whole thousandths, so that sums do not depend on their order. Sentences
    without any term are not quoted, and repeated ones once.

    ``index`` may be a stored ``message_index`` of the same messages. Returns
    ``conversation_id``, ``left_out`` (messages), ``until`` (time of the last
    of them) and ``quotes`` (message_id, role, text), oldest first.
    """
    old = left_out(messages, size)
    said = _sentences(old)
    spread = (index if index is not None else message_index(messages)).groupBy("term").agg(F.count(F.lit(1)).alias("held_by"))
    terms = said.select("conversation_id", "said", F.explode("terms").alias("term"))
    # Counted per term and conversation before the join, so that a common word is one row for each conversation.
    uses = terms.groupBy("conversation_id", "term").agg(F.count(F.lit(1)).alias("uses"))
    all_conversations = messages.agg(F.count_distinct("conversation_id").alias("n"))
    weights = uses.join(spread, "term").select(
        "conversation_id",
        "term",
        (_milli_log(1 + F.col("uses")) * _milli_log((1 + all_conversations.scalar()) / F.col("held_by"))).alias("weight"),
    )
    scores = (
        terms.join(weights, ["conversation_id", "term"])
        .groupBy("conversation_id", "said")
        .agg((F.sum("weight") / F.sqrt(F.count(F.lit(1)))).alias("score"))
    )
    best_first = Window.partitionBy("conversation_id").orderBy(F.desc("score"), "said")
    best = scores.withColumn("_rank", F.row_number().over(best_first)).where(F.col("_rank") <= sentences)
    text = F.when(F.length("sentence") > QUOTE_CHARS, F.concat(F.substring("sentence", 1, QUOTE_CHARS), F.lit("…"))).otherwise(F.col("sentence"))
    quoted = (
        said.join(best.select("conversation_id", "said"), ["conversation_id", "said"])
        .groupBy("conversation_id")
        .agg(F.array_sort(F.collect_list(F.struct("said", text.alias("text")))).alias("_quotes"))
    )
    quote = lambda q: F.struct(q["said"]["id"].alias("message_id"), q["said"]["role"].alias("role"), q["text"].alias("text"))
    counts = old.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("left_out"), F.max("created_at").alias("until"))
    return counts.join(quoted, "conversation_id", "left").select(
        "conversation_id", "left_out", "until", F.coalesce(F.transform("_quotes", quote), F.array()).alias("quotes")
    )


def with_summaries(contexts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Put each conversation's summary before the first message of its ``context``.

    ``contexts`` has ``conversation_id`` and ``context``, whose first message
    is extended, since providers want user and assistant to take turns.
    Contexts without a summary, or whose summary quotes nothing, stay as they are.
    """
    lines = F.transform("quotes", lambda q: F.concat(q["role"], F.lit(": "), q["text"]))
    notes = summaries.where(F.size("quotes") > 0).select(
        "conversation_id", F.array_join(F.concat(F.array(F.lit(INTRODUCTION)), lines), "\n").alias("_note")
    )

    def extended(message: Column, place: Column) -> Column:
        content = F.when(place == 0, F.concat_ws("\n\n", "_note", message["content"])).otherwise(message["content"])
        return F.struct(message["role"].alias("role"), content.alias("content"))

    context = F.when(F.col("_note").isNull(), F.col("context")).otherwise(F.transform("context", extended))
    return contexts.join(notes, "conversation_id", "left").withColumn("context", context).drop("_note")
