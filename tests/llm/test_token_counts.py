"""Counts after edits equal counts of the edited texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lantern.llm.token_counts import count_tokens, edit_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_follow_edits(spark, path):
    random = np.random.default_rng(3)
    words = np.array("the Editor's note, naïve café x1y2 don't  stop".split(" "))
    rows = [(0, None, [(5, 2, "new text")]), (1, "", []), (2, "one", None), (3, "a" * 5_000, [(2_000, 1, " ")])]
    for i in range(4, 60):
        text = " ".join(random.choice(words, random.integers(1, 3_000)))
        edits = [
            (int(random.integers(0, len(text) + 9)), int(random.choice([0, 1, 30, 3_000])), str(random.choice(["", " ", "x", "Two words"])))
            for _ in range(random.integers(1, 12))
        ]
        rows.append((i, text, edits))
    rows.append((60, "a b " * 2_000, [(1_024 * k, 1, "") for k in range(8)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, length: long, text: string>>")
    found = {r.doc_id: r for r in edit_texts(count_tokens(docs, path), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, edits in rows:
        text = text or ""
        for start, length, new in edits or ():
            text = text[:start] + new + text[start + length :]
        assert found[doc_id].text == text
        assert found[doc_id].tree.tokens[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert found[doc_id].tree.chars[1] == len(text)


def test_only_touched_segments_are_encoded(spark, path):
    row = (1, "word " * 50_000, [(100_000, 4, "other")])
    docs = spark.createDataFrame([row], "doc_id long, text string, edits array<struct<start: long, length: long, text: string>>")
    assert edit_texts(count_tokens(docs, path), path).first().encoded_chars < 4_000
    assert count_tokens(docs.limit(0), path).count() == 0


def test_inserted_text_is_split(spark, path):
    edits = "array<struct<start: long, length: long, text: string>>"
    row = (1, "word " * 900, [(1_000, 0, " more" * 100_000), (0, 1_500, "")], 0, 0)
    docs = spark.createDataFrame([row], f"doc_id long, text string, edits {edits}, tree int, encoded_chars int")
    grown = edit_texts(count_tokens(docs, path), path)
    assert grown.first().encoded_chars > 400_000
    again = grown.withColumn("edits", F.expr(f"cast(array(named_struct('start', 250000, 'length', 1, 'text', 'x')) as {edits})"))
    found = edit_texts(again, path).first()
    assert found.encoded_chars < 4_000
    assert found.tree.tokens[1] == len(Tokenizer.from_file(path).encode(found.text, add_special_tokens=False).ids)
    assert found.tree.chars[1] == len(found.text)
