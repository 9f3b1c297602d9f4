"""Finding conversations by the words in their messages.

A term is a run of letters, marks and numbers of any script, in lower case.
Texts are not stemmed, and accents and common words are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.operators.conversations import display_title

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
#: So many messages of a conversation are counted together.
STRETCH = 1000


def terms_of(text: Column) -> Column:
    """All terms of a text, in order, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0)), F.lower)


def message_index(messages: DataFrame) -> DataFrame:
    """For each term and conversation: how often it occurs, in how many messages, and the latest of them.

    Messages are dealt out before they are split into terms, since terms take
    many times their room. Stretches of a conversation are counted first. So a
    word that every message of a long conversation holds reaches the second
    shuffle as one row per stretch. That one deals the index in ranges of terms.

    A message's terms are sorted, so that the first of equal ones counts the
    message.
    """
    # With a number given, small shuffled texts are not put together into tasks whose terms would not fit in memory.
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("seq") / STRETCH).alias("stretch")
    dealt = messages.select("id", "conversation_id", stretch, "created_at", "seq", "content").repartition(parts, "conversation_id", "stretch")
    terms = dealt.select(
        "id", "conversation_id", "stretch", F.struct("created_at", "seq").alias("at"), F.array_sort(terms_of(F.col("content"))).alias("terms")
    )
    flagged = F.transform("terms", lambda t, i: F.struct(t.alias("term"), ((i == 0) | (F.get("terms", i - 1) != t)).alias("first")))
    counted = (
        terms.select("id", "conversation_id", "stretch", "at", F.inline(flagged))
        .groupBy("conversation_id", "stretch", "term")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if("first").alias("messages"),
            F.max_by(F.struct("id", "at"), "at").alias("last"),
        )
    )
    return (
        counted.repartitionByRange("term", "conversation_id")
        .groupBy("term", "conversation_id")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("messages").alias("messages"),
            F.max_by("last.id", "last.at").alias("last_message_id"),
        )
    )


def by_term(index: DataFrame) -> DataFrame:
    """The index in term order, so that a search reads only the files and row groups that may hold its terms.

    It is in ranges of terms already. Very common terms span several files.
    """
    return index.sortWithinPartitions("term", "conversation_id")


def search_conversations(
    messages: DataFrame, conversations: DataFrame, words: str, index: DataFrame | None = None
) -> DataFrame:
    """Conversations in which one message holds all terms of ``words``, latest match first.

    Words without any term find nothing. With a stored ``index`` of the
    messages, only conversations that hold every term are read.
    """
    wanted = F.array_distinct(terms_of(F.lit(words)))
    if index is not None:
        held = index.where(F.array_contains(wanted, F.col("term"))).groupBy("conversation_id").agg(F.count(F.lit(1)).alias("terms"))
        messages = messages.join(held.where(F.col("terms") == F.size(wanted)), "conversation_id", "left_semi")
    matching = messages.where((F.size(wanted) > 0) & (F.size(F.array_except(wanted, terms_of(F.col("content")))) == 0))
    found = matching.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("matches"), F.max_by(F.struct("id", "created_at"), F.struct("created_at", "seq")).alias("latest")
    )
    return (
        found.join(conversations.select(F.col("id").alias("conversation_id"), "title"), "conversation_id", "left")
        .select(
            "conversation_id",
            display_title(F.col("title")).alias("display_title"),
            "matches",
            F.col("latest.id").alias("message_id"),
            F.col("latest.created_at").alias("matched_at"),
        )
        .orderBy(F.desc("matched_at"), "conversation_id")
    )
