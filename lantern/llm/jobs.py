"""The bundled jobs: each applies one operator to whole stored tables.

Every job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.decontamination import find_benchmark_passages
from lantern.llm.exact_search import exact_top_k
from lantern.llm.importance import draw_by_score, score_importance
from lantern.llm.language_id import identify_languages, train_language_model
from lantern.llm.mixing import mix_sources
from lantern.llm.near_duplicates import near_duplicates
from lantern.llm.neighbour_graph import approximate_top_k
from lantern.llm.packing import pack_documents
from lantern.llm.repeated_spans import remove_repeats
from lantern.llm.samples import bounded_sample, id_fold
from lantern.llm.token_files import read_token_files, write_token_files
from lantern.llm.toxicity import SAMPLE_DOCUMENTS, score_toxicity, train_toxicity_model
from lantern.llm.vector_codes import compress_vectors
from lantern.session import run_dir
from lantern.sources.tables import materialize, read_table, table_path


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "documents"), columns or None)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as binary files and digest what is read back."""
    path = run_dir(spark, "token_files")
    write_token_files(_documents(spark, tables_dir, "doc_id", "text"), path, word_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens."""
    pieces = pack_documents(_documents(spark, tables_dir, "doc_id", "text"), word_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language by a model that has not seen a quarter of them."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang").withColumn("held_out", id_fold(F.col("doc_id"), 4) == 2)
    model = train_language_model(docs.where("not held_out or held_out is null"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity by a model that has not seen a fifth of the labels."""
    docs = _documents(spark, tables_dir, "doc_id", "text").withColumn("held_out", id_fold(F.col("doc_id"), 5) == 0)
    labels = read_table(spark, table_path(tables_dir, "labels"), ["doc_id", "toxic"])
    usable = labels.where((id_fold(F.col("doc_id"), 5) != 0) & F.col("toxic").isNotNull())
    # The sample has a fixed bound, so it can go to all tasks and no text moves for the join.
    sample = F.broadcast(bounded_sample(usable, SAMPLE_DOCUMENTS))
    model = train_toxicity_model(docs.join(sample, "doc_id").select("text", "toxic"))
    scored = score_toxicity(docs, model).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mix_sources(_documents(spark, tables_dir))


def nearest_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth vector with all others."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vectors = read_table(spark, table_path(tables_dir, "embeddings"), ["vec_id", "embedding"]).where(finite)
    vectors = vectors.withColumn("embedding", scaled)
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def nearest_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours found of every twentieth vector among all others."""
    vectors = read_table(spark, table_path(tables_dir, "embeddings"), ["vec_id", "embedding"])
    return approximate_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(_documents(spark, tables_dir, "doc_id", "text")).select("doc_id", "n_shingles", "component_id")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest what is left of every document without passages of 100 bytes that occur earlier."""
    kept = remove_repeats(_documents(spark, tables_dir, "doc_id", "text"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is inside passages of benchmark items, and of which."""
    items = read_table(spark, table_path(tables_dir, "benchmark"), ["item_id", "text"])
    found = find_benchmark_passages(_documents(spark, tables_dir, "doc_id", "text"), items)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark's texts more often than others."""
    target = read_table(spark, table_path(tables_dir, "benchmark"), ["text"])
    scored = score_importance(_documents(spark, tables_dir, "doc_id", "text"), target).drop("text")
    return draw_by_score(scored).selectExpr("doc_id", "n_features", "weight", "score", "cast(rank as long) rank")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress every vector to four bytes, with the error that this makes, also for all vectors of its label."""
    codes, codebooks = compress_vectors(read_table(spark, table_path(tables_dir, "embeddings"), ["vec_id", "embedding", "label"]))
    codes = materialize(codes, "vector_codes")
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
