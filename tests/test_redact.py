"""Redaction rules: hand-derived cases and comparison with check SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lantern.functions.redact import redact
from lantern.operators import redact_sql
from lantern.plans import jobs
from tests.oracle import assert_same

NBSP = " "

# Made-up emails, phone, SSN, card and IP strings for the test.
CASES = [
    ("a.b+c@ex.co.uk", "[EMAIL]"),
    ("4155550123@ex.com", "[EMAIL]"),
    ("bob@exam", "bob@exam"),
    ("+1 (415) 555-0123", "[PHONE]"),
    (f"+1{NBSP}(415){NBSP}555-0123", "[PHONE]"),
    ("1700000000000", "[PHONE]00"),
    ("123-45-6789", "[SSN]"),
    ("123456789", "123456789"),
    ("4111 1111 1111 1111", "[CARD]"),
    ("4111111111111111", "[PHONE]111111"),
    ("1234567812345678", "[PHONE]45678"),
    ("999.999.999.999", "[IP]"),
    ("v1.2.3.4", "v1.2.3.4"),
    ("é10.0.0.1", "é[IP]"),
    ("", ""),
    (None, None),
    ("no digits here", "no digits here"),
    ("[PHONE]111111", "[PHONE]111111"),
]


def test_rules_on_hand_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.r for r in df.select("i", redact(F.col("t")).alias("r")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, (CASES[i], got[i])


@pytest.mark.parametrize(
    "name, sql, keys",
    [
        ("redact_documents", redact_sql.REDACT_DOCUMENTS_SQL, ["doc_id"]),
        ("redact_text", redact_sql.REDACT_TEXT_SQL, ["id"]),
        ("residual_pii_scan", redact_sql.RESIDUAL_PII_SCAN_SQL, ["id", "field"]),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redaction_matches_check_sql(spark, name, sql, keys, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, tables), sql, tables, keys=keys)


def test_documents_changed_count(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    changed = jobs.redact_documents(spark, sf001).join(docs, "doc_id").where("redacted != text").count()
    assert changed > 0
