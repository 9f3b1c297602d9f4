"""A training corpus from raw documents, in five stages that each store their result.

Every stage takes the session, the documents that the stage before kept, and
the folder of the stored tables. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.jobs import word_tokenizer
from lantern.llm.language_id import identify_languages, train_language_model
from lantern.llm.mixing import mix_sources
from lantern.llm.near_duplicates import near_duplicates, row_hash
from lantern.llm.packing import pack_documents
from lantern.llm.repeated_spans import remove_repeats
from lantern.session import run_dir

#: Documents whose language is less certain than this go.
LEAST_LANGUAGE_SCORE = 0.4


def keep_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply a stage to the documents, of which only the columns `used` have their names meanwhile.

    So columns that the stage adds cannot clash with others.
    """
    names = [c if c in used else f"_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with text in a language that can be told."""
    model = train_language_model(docs)
    certain = (F.col("lang_pred") != "und") & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return keep_columns(docs, lambda named: identify_languages(named, model).where(certain), "text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and of rows that repeat it one.

    A document without doc_id stays if its group has no other kind, and then only one does.
    """
    firsts = near_duplicates(docs).where("row = first_row").select("row")

    def first_rows(named: DataFrame) -> DataFrame:
        return named.join(firsts, row_hash() == F.col("row"), "left_semi").dropDuplicates(["doc_id", "text"])

    return keep_columns(docs, first_rows, "doc_id", "text")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out that occur earlier, and with them characters that this cuts."""

    def shortened(named: DataFrame) -> DataFrame:
        kept = remove_repeats(named, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
        return kept.withColumn("n_chars", F.length("text").cast("long"))

    return keep_columns(docs, shortened, "doc_id", "text", "n_chars")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more."""
    return keep_columns(docs, mix_sources, "doc_id", "text", "source")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack token ids into training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_spans", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
