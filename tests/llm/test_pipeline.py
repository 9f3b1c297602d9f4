"""Stages of the corpus pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    # Made up: rows without an id, and different texts under one id.
    rows = [(None, one), (None, two), (None, two + " end"), (7, one + " end"), (8, three), (8, one), (9, three + " end"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, r.text[:2]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect())
    assert kept == [(0, "al"), (0, "b0"), (7, "a0"), (8, "c0")]


def test_only_characters_that_a_cut_splits_go(spark):
    passage = "".join(f"{i:03}" for i in range(50))
    # Made up: replacement characters that stood in the text before, and letters whose bytes a cut parts.
    rows = [(1, "a\ufffdb"), (2, "\u00e9" + passage + "\u00e9"), (3, "\ufffd\u0129" + passage + "\u00e8\ufffd"), (4, "\u00c9\u00e9" + passage)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert found == {1: ("a\ufffdb", 3), 2: (rows[1][1], 152), 3: ("\ufffd\ufffd", 2), 4: ("\u00c9", 1)}


def test_all_stages_run_with_clashing_columns(spark, tmp_path):
    random = np.random.default_rng(6)
    word = lambda letters: "".join(random.choice(list(letters), 6))
    # Made up: two languages, exact copies, and columns named like those that stages add.
    texts = [" ".join(word(("abcdef", "ghijkl")[i % 2]) for _ in range(80)) for i in range(60)]
    rows = [(i, t, ("xa", "xb")[i % 2], ("s", "t", None)[i % 3], len(t)) for i, t in enumerate(texts + texts[:20])]
    rows += [(80, None, None, "s", None), (81, "12 34", "xa", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clashing = "row", "kept", "lang_pred", "tree", "others", "copy", "first_row"
    docs = docs.selectExpr("*", *(f"doc_id {name}" for name in clashing))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").persist()
        assert kept.columns == docs.columns
        assert kept.where("not (row = doc_id and kept = doc_id and lang_pred = doc_id and copy = doc_id)").isEmpty()
        if name == "near_duplicates":
            assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
