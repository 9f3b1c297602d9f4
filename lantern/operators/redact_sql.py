"""Check SQL (DuckDB dialect, RE2 patterns) for the redaction jobs.

RE2 has no look-arounds, so the ASCII word bound is written as \\b, which
RE2 also treats as ASCII; U+XXXX code points are written \\x{XXXX}.
"""

# JavaScript white space as an RE2 character-class body.
_S = r"\t\n\x0B\f\r\x20\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

# The five rules in the order they run, as RE2 patterns with their masks.
RE2_RULES = (
    ("EMAIL", r"[\w.%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]"),
    ("PHONE", rf"(?:\+?1[{_S}.-]?)?\(?\d{{3}}\)?[{_S}.-]?\d{{3}}[{_S}.-]?\d{{4}}", "[PHONE]"),
    ("SSN", rf"\b\d{{3}}[{_S}-]\d{{2}}[{_S}-]\d{{4}}\b", "[SSN]"),
    ("CARD", rf"\b(?:\d{{4}}[{_S}-]?){{3}}\d{{4}}\b", "[CARD]"),
    ("IP", r"\b(?:\d{1,3}\.){3}\d{1,3}\b", "[IP]"),
)


def redact_expr(col: str, upto: int = len(RE2_RULES)) -> str:
    """The first ``upto`` rules applied to ``col``, as nested replacements."""
    expr = col
    for _, pattern, mask in RE2_RULES[:upto]:
        expr = f"regexp_replace({expr}, '{pattern}', '{mask}', 'g')"
    return expr


REDACT_DOCUMENTS_SQL = f"SELECT doc_id, {redact_expr('text')} AS redacted FROM documents"

REDACT_TEXT_SQL = f"SELECT id, content, {redact_expr('content')} AS redacted FROM chat_messages"

_STAGES = ",\n    ".join(f"{redact_expr('v', i + 1)} AS s{i}" for i in range(len(RE2_RULES)))
_CHANGED = ", ".join(
    f"CASE WHEN s{i} <> {'v' if i == 0 else f's{i - 1}'} THEN '{name}' END"
    for i, (name, _, _) in enumerate(RE2_RULES)
)

RESIDUAL_PII_SCAN_SQL = f"""
WITH p AS (
  SELECT id, 'input_preview' AS field, input_preview AS v FROM inference_logs WHERE input_preview IS NOT NULL
  UNION ALL
  SELECT id, 'output_preview', output_preview FROM inference_logs WHERE output_preview IS NOT NULL),
s AS (
  SELECT id, field, v,
    {_STAGES}
  FROM p)
SELECT id, field, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS rules, s4 AS redacted
FROM s WHERE s4 <> v
"""
