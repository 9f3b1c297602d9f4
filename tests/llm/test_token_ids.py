"""Word-wise encoding, token files and packing against the tokenizers library."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lantern.llm.packing import CONTEXT_SIZES, STEP_TOKENS, pack_documents
from lantern.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from lantern.llm.word_ids import END_ID, WordEncoder

TEXTS = [
    None,
    "",
    " \n ",
    "Don't'LL x́ é it's",
    "İstanbul ΣΑΣ ª ǅ œ 日本語",
    "<|endoftext|> a\r\nb\x0b c\x85d \x1c! ~\x7f",
    "１２ ½ ² K Å 3.14",
    "word " * 30_000,
    "same text, same text.",
    "same text, same text.",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_word_ids_equal_whole_text_ids(path, expected):
    ids, starts = WordEncoder(path).encode_ended(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 150_000, dtype=np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        planes = to_planes(part)
        assert (from_planes(b"".join(planes), [len(p) for p in planes]) == part).all()


def test_token_files_round_trip(spark, docs, path, expected, tmp_path):
    write_token_files(docs, f"{tmp_path}/ids", path)
    rows = read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_empty_table(spark, docs, path, tmp_path):
    write_token_files(docs.limit(0), f"{tmp_path}/none", path)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
    assert pack_documents(docs.limit(0), path).count() == 0


def test_packing_places_each_id_once(docs, path, expected):
    rows = pack_documents(docs, path).collect()
    for i, ids in enumerate(expected):
        pieces = sorted((r.start, r.length, r.ids) for r in rows if r.doc_id == i)
        assert b"".join(p[2] for p in pieces) == np.array(ids, "<u4").tobytes()
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context_size))
    partial = 0
    for pieces in sequences.values():
        pieces.sort()
        total = sum(p[1] for p in pieces)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
        assert pieces[0][2] in CONTEXT_SIZES and total <= pieces[0][2]
        partial += total < pieces[0][2]
    assert partial <= 3  # one for each task


def test_steps_are_full_across_tasks(spark, path):
    docs = spark.range(0, 400, 1, 8).selectExpr("id doc_id", "repeat('word ', 300 + int(id * 37 % 1500)) text")
    steps = {}
    for r in pack_documents(docs, path).collect():
        steps.setdefault((r.context_size, r.step_id), set()).add(r.sequence_id)
    for size in CONTEXT_SIZES:
        tokens = [size * len(steps[k]) for k in sorted(steps) if k[0] == size]
        assert all(n == STEP_TOKENS for n in tokens[:-1]) and tokens[-1:] <= [STEP_TOKENS]
    assert len({step for _, step in steps}) == len(steps)


def test_jobs_digest_the_same_ids(spark, sf0001, path):
    from lantern.llm import jobs

    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    start = 0
    for row in jobs.token_files(spark, sf0001).orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [END_ID], "<u4")
        assert row[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
