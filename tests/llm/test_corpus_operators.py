"""Language, toxicity and mixing on small made-up texts."""

import numpy as np
from pyspark.sql import functions as F

from lantern.llm import jobs
from lantern.llm.language_id import identify_languages, train_language_model
from lantern.llm.mixing import mix_sources
from lantern.llm.toxicity import FEATURES, score_toxicity, train_toxicity_model


def words(random, alphabet, n):
    return " ".join("".join(random.choice(list(alphabet), 5)) for _ in range(n))


def test_languages(spark):
    random = np.random.default_rng(1)
    rows = [(words(random, a, 30), lang) for _ in range(60) for a, lang in (("abcde", "xa"), ("defgh", "xb"))]
    docs = spark.createDataFrame(rows + [(None, "xa"), ("12 !", "xa"), (words(random, "abcde", 9), None)], "text string, lang string")
    model = train_language_model(docs)
    found = identify_languages(docs, model).collect()
    assert sum(r.lang == r.lang_pred for r in found[:120]) >= 118
    assert [r.lang_pred for r in found[120:]] == ["und", "und", "xa"]
    none = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}


def test_rare_languages_are_known(spark):
    random = np.random.default_rng(1)
    rows = [(words(random, a, 12), lang) for _ in range(3000) for a, lang in (("abcde", "xa"), ("defgh", "xb"))]
    rare = [(words(random, a, 12), lang) for _ in range(15) for a, lang in (("klmn", "xc"), ("pqrs", "xd"), ("wxyz", "xe"))]
    docs = spark.createDataFrame(rows + rare, "text string, lang string")
    model = train_language_model(docs, sample_documents=40)
    assert model.languages == ["xa", "xb", "xc", "xd", "xe"]
    found = identify_languages(docs.where("lang > 'xb'"), model).collect()
    assert len(found) == 45 and all(r.lang == r.lang_pred for r in found)


def test_a_language_with_one_text_is_trained(spark):
    random = np.random.default_rng(1)
    rows = [(words(random, a, 30), lang) for _ in range(40) for a, lang in (("abcde", "xa"), ("defgh", "xb"))]
    rare = [(words(random, "pqrst"[i % 5] + "uvwxyz"[i % 6] + "klmno"[i // 6], 60), f"y{i:02}") for i in range(12)]
    docs = spark.createDataFrame(rows + rare, "text string, lang string")
    found = identify_languages(docs.where("lang > 'y'"), train_language_model(docs)).collect()
    assert all(r.lang == r.lang_pred for r in found) and len(found) == 12


def test_toxicity(spark):
    random = np.random.default_rng(1)
    rows = [(words(random, "abcdef", 40) + (" you vilest zzz" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, 0), ("", None)], "text string, toxic int")
    clashing = docs.selectExpr("*", *(f"7 `{name}`" for name in [*FEATURES, "features", "margin", "toxicity"]))
    named = score_toxicity(clashing, train_toxicity_model(docs))
    assert named.columns == [c for c in clashing.columns if c != "text"] and named.first().margin == 7
    found = score_toxicity(docs, train_toxicity_model(docs)).collect()
    assert all(0 <= r.toxicity <= 1 for r in found) and len(found) == 402
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in found) >= 396
    alike = train_toxicity_model(docs.where("toxic = 0"))
    assert score_toxicity(docs, alike).agg(F.max("toxicity")).first()[0] == 0


def test_mixing_reaches_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "if(id % 10 = 0, null, repeat('x', 10)) text", "case when id % 3 = 0 then 'a' when id % 3 = 1 then 'b' end source", "1 rate", "2 steps", "3 point", "4 row"
    )
    weights = spark.createDataFrame([("a", 3.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, seed=5)
    share = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(share) == {"a", None} and abs(share["a"] / share[None] - 3) < 0.2
    assert mixed.columns == [*docs.columns, "copy"]
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_held_out_labels_teach_nothing(spark, tmp_path):
    """Made-up documents, whose held-out labels are right in one folder and wrong in the other."""
    random = np.random.default_rng(5)
    rows = [(i, words(random, ("abcde", "defgh")[i % 2], 30) + " you vilest zzz" * (i % 3 == 0), ("xa", "xb")[i % 2], int(i % 3 == 0)) for i in range(300)]
    rows += [(300, None, "xa", 0), (301, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    fold = lambda n: F.expr(f"crc32(cast(cast(doc_id as string) as binary)) % {n}")
    wrong = docs.withColumn("lang", F.when(fold(4) == 2, "zz").otherwise(F.col("lang")))
    wrong = wrong.withColumn("toxic", F.when(fold(5) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    results = []
    for name, table in (("right", docs), ("wrong", wrong)):
        folder = f"{tmp_path}/{name}"
        table.select("doc_id", "text", "lang").coalesce(1).write.parquet(f"{folder}/documents.parquet")
        table.select("doc_id", "toxic").coalesce(1).write.parquet(f"{folder}/labels.parquet")
        languages = jobs.language_predictions(spark, folder).orderBy("doc_id").collect()
        toxicity = jobs.toxicity_scores(spark, folder).orderBy("doc_id").collect()
        assert {r.doc_id for r in languages if r.held_out} == {r.doc_id for r in docs.where(fold(4) == 2).collect()}
        assert {r.doc_id for r in toxicity if r.held_out} == {r.doc_id for r in docs.where(fold(5) == 0).collect()}
        results.append(([(r.doc_id, r.lang_pred) for r in languages], [(r.doc_id, r.predicted) for r in toxicity]))
    assert results[0] == results[1]
    assert sum(lang == row[2] for (_, lang), row in zip(results[0][0], rows)) >= 295
    assert sum(toxic == row[3] for (_, toxic), row in zip(results[0][1], rows)) >= 295
