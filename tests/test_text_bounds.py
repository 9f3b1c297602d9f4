"""White space at the end of ids and texts, times in any session zone, and linear email masking."""

import time

from pyspark.sql import functions as F

from lantern.functions.redact import RULES, redact
from lantern.functions.text import canonical_uuid, hour_label, is_uuid, iso_instant, iso_utc_millis, js_trim


def test_line_ends_are_part_of_a_value(spark):
    uuid = "0" * 32
    rows = [(uuid + end, "2026-02-01T00:00:00Z" + end) for end in ("", "\n", "\u0085", " ")]
    df = spark.createDataFrame(rows, "id string, at string")
    found = df.select(is_uuid(F.col("id")), canonical_uuid(F.col("id")).isNotNull(), iso_instant(F.col("at")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(True,) * 3] + [(False,) * 3] * 3
    assert spark.createDataFrame([("abc \u0085",)], "t string").select(js_trim(F.col("t"))).first()[0] == "abc \u0085"


def test_iso_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        at = spark.range(1).select(iso_utc_millis(F.timestamp_micros(F.lit(1_772_937_000_123_456)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert at == "2026-03-08T02:30:00.123Z"


def test_email_masking_is_linear_and_needs_no_digit(spark):
    # The address and the long word are made up for the test.
    df = spark.createDataFrame([("x" * 40_000 + " write a@b.com",)], "t string")
    began = time.monotonic()
    for rules in (RULES, sorted(RULES, key=lambda r: r[0] != "CARD")):
        assert df.select(redact(F.col("t"), rules)).first()[0].endswith("write [EMAIL]")
    assert time.monotonic() - began < 20


def test_hour_labels(spark):
    times = "timestamp'2026-02-01 09:59:59.999Z', timestamp'2026-02-01 00:00:00+02:00', timestamp'1969-12-31 23:30:00Z', null"
    rows = spark.sql(f"select explode(array({times})) t").select(hour_label(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["09:00", "22:00", "23:00", None]
