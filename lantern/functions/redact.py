"""Personal-data masking with five ordered regular-expression rules.

Each rule replaces every leftmost, non-overlapping, greedy match in the
output of the previous rule. ``\\w`` and ``\\d`` are ASCII (Java's default),
and the word bound used by SSN, CARD and IP is ASCII as well, written as
look-arounds so that an accented letter next to a number is not a word
character. The order matters: PHONE runs before CARD and has no bounds, so
an unspaced 16-digit card number reads as ``[PHONE]`` plus its last digits.
Callers who want cards masked first can pass their own rule order.

Everything runs as nested ``regexp_replace`` calls in the JVM. Text with no
``@`` skips the email rule, which starts only where a run of address characters
does and so takes linear time; text with no digit skips the numeric rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from lantern.functions.text import JS_SPACE

_S = JS_SPACE
_L = r"(?<![0-9A-Za-z_])"
_R = r"(?![0-9A-Za-z_])"

# The five rules, in the order they run: name, Java regex, mask.
RULES: tuple[tuple[str, str, str], ...] = (
    ("EMAIL", r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]"),
    ("PHONE", rf"(?:\+?1[{_S}.-]?)?\(?\d{{3}}\)?[{_S}.-]?\d{{3}}[{_S}.-]?\d{{4}}", "[PHONE]"),
    ("SSN", rf"{_L}\d{{3}}[{_S}-]\d{{2}}[{_S}-]\d{{4}}{_R}", "[SSN]"),
    ("CARD", rf"{_L}(?:\d{{4}}[{_S}-]?){{3}}\d{{4}}{_R}", "[CARD]"),
    ("IP", rf"{_L}(?:\d{{1,3}}\.){{3}}\d{{1,3}}{_R}", "[IP]"),
)

RULE_NAMES = tuple(name for name, _, _ in RULES)


def _replace(col: Column, rule: tuple[str, str, str]) -> Column:
    _, pattern, mask = rule
    return F.regexp_replace(col, pattern, mask)


def redact(col: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Mask personal data in a text column; null and empty pass through.

    Neighbouring rules with the same test (an ``@`` or a digit) share it, so
    the expression stays small inside larger plans.
    """
    for email, group in groupby(rules, lambda rule: rule[0] == "EMAIL"):
        masked = reduce(_replace, group, col)
        col = F.when(col.contains("@") if email else col.rlike("[0-9]"), masked).otherwise(col)
    return col
