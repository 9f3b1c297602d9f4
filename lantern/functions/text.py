"""String, id and time expressions shared by the operators.

All of these build Column expressions that run inside the JVM (whole-stage
code generation), so none of them moves rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space (what String.prototype.trim and the regex class \s
# remove), as a Java regex character-class body: ASCII white space, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE/PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE and the byte-order mark.
JS_SPACE = r"\t\n\x0B\f\r\x20\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF"

# JSON allows only these four characters around a value.
JSON_SPACE = r"\t\n\r\x20"

UUID_PATTERN = (
    r"^(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})\z"
)

# Full ISO-8601 date and time: date, T or one space, clock time, optional
# fraction and an optional Z or +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"
ISO_ZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def js_trim(col: Column) -> Column:
    """Remove leading and trailing JavaScript white space; null stays null."""
    return F.regexp_replace(col, rf"^[{JS_SPACE}]+|[{JS_SPACE}]+\z", "")


def json_trim(col: Column) -> Column:
    """Remove the white space JSON allows around a document."""
    return F.regexp_replace(col, rf"^[{JSON_SPACE}]+|[{JSON_SPACE}]+\z", "")


def utf16_prefix(col: Column, units: int) -> Column:
    """The first ``units`` UTF-16 code units of a string.

    JavaScript's ``slice`` counts UTF-16 units, while Spark strings count
    code points. A character above U+FFFF takes two units; when the cut would
    split one, the dangling high surrogate is dropped. Strings made only of
    BMP characters take the plain ``substring`` path.
    """
    nbytes = 2 * units
    encoded = F.encode(col, "UTF-16BE")
    head = F.substring(encoded, 1, nbytes)
    last_high = F.substring(F.hex(F.substring(encoded, nbytes - 1, 1)), 1, 2)
    split_pair = (F.length(head) == nbytes) & last_high.isin("D8", "D9", "DA", "DB")
    cut = F.when(split_pair, F.substring(encoded, 1, nbytes - 2)).otherwise(head)
    astral = col.rlike(r"[\x{10000}-\x{10FFFF}]")
    return F.when(astral, F.decode(cut, "UTF-16BE")).otherwise(F.substring(col, 1, units))


def is_uuid(col: Column) -> Column:
    """True for 32 hex digits, plain or grouped 8-4-4-4-12, in any case."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(col: Column) -> Column:
    """Lower-case, hyphenated form of a UUID string; null when not a UUID."""
    hexed = F.lower(F.regexp_replace(col, "-", ""))
    grouped = F.concat_ws(
        "-",
        F.substring(hexed, 1, 8),
        F.substring(hexed, 9, 4),
        F.substring(hexed, 13, 4),
        F.substring(hexed, 17, 4),
        F.substring(hexed, 21, 12),
    )
    return F.when(is_uuid(col), grouped)


def iso_instant(col: Column) -> Column:
    """Parse full ISO-8601 text to a timestamp; null when the text is not one.

    The shape is tested first because Spark's cast also accepts partial
    forms such as a bare year. Text without an offset is read as UTC,
    whatever the session time zone; an impossible date or time is null.
    """
    zoned = F.when(col.rlike(ISO_ZONE_PATTERN), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(zoned))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``, independent of session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_label(ts: Column) -> Column:
    """The UTC clock hour holding ``ts`` as a chart label, e.g. ``09:00``."""
    hour = F.call_function("div", F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_HOUR))
    return F.when(ts.isNotNull(), F.format_string("%02d:00", hour))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, independent of session zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, e.g. 2026-02-01T03:40:32.630Z."""
    millis = F.call_function("div", F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), F.lit(1000))
    parts = [F.call_function("div", millis, F.lit(unit)) % size for unit, size in ((3_600_000, 24), (60_000, 60), (1000, 60), (1, 1000))]
    return F.when(ts.isNotNull(), F.format_string("%sT%02d:%02d:%02d.%03dZ", utc_date(ts).cast("string"), *parts))


def whole_millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, rounded down.

    Null when the span does not fit the 32-bit latency column.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1000)).try_cast("int")


def json_object(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one JSON object, else null.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so ``{"a":1} {"b":2}`` would parse. The text is parsed inside a
    one-element array instead: trailing content then either breaks the
    array or adds a second element, and both are rejected. Repeated keys
    and non-standard tokens (NaN, single quotes) are rejected by the parser.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
    return F.when(single & is_object, first)
