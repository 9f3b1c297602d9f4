"""Check SQL (DuckDB dialect) for the chat-request and transcript operators."""

# JavaScript white space as an RE2 character-class body.
_JS_SPACE = r"\t\n\x0B\f\r\x20\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

CLEAN_REQUESTS_SQL = rf"""
WITH t AS (SELECT request_id, conversation_id, coalesce(provider, 'claude') AS provider,
  regexp_replace(message, '^[{_JS_SPACE}]+|[{_JS_SPACE}]+$', '', 'g') AS message FROM chat_requests)
SELECT *, coalesce(message <> '', false) AS accepted FROM t
"""

_UUID = r"^([0-9A-Fa-f]{32}|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})$"

RESOLVE_CONVERSATIONS_SQL = rf"""
WITH a AS (SELECT * FROM ({CLEAN_REQUESTS_SQL}) WHERE accepted),
k AS (SELECT *, CASE WHEN regexp_matches(conversation_id, '{_UUID}')
                     THEN lower(replace(conversation_id, '-', '')) END AS key FROM a)
SELECT k.request_id,
  CASE WHEN k.conversation_id IS NULL OR k.conversation_id = '' THEN 'new'
       WHEN c.id IS NOT NULL THEN 'continue' ELSE 'not_found' END AS outcome,
  CASE WHEN k.conversation_id IS NULL OR k.conversation_id = '' THEN NULL
       WHEN c.id IS NOT NULL THEN c.id ELSE k.conversation_id END AS conversation_id
FROM k LEFT JOIN chat_conversations c ON lower(replace(c.id, '-', '')) = k.key
"""

RESOLVE_PROVIDERS_SQL = rf"""
SELECT a.request_id, a.provider, p.name IS NOT NULL AS known, p.display_name, p.default_model AS model
FROM (SELECT * FROM ({CLEAN_REQUESTS_SQL}) WHERE accepted) a LEFT JOIN providers p ON p.name = a.provider
"""

REQUEST_CONTEXTS_SQL = rf"""
WITH r AS (SELECT r.*, c.message FROM ({RESOLVE_CONVERSATIONS_SQL}) r
           JOIN ({CLEAN_REQUESTS_SQL}) c USING (request_id)
           WHERE outcome IN ('continue', 'new')),
m AS (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC, seq DESC) AS k
      FROM chat_messages)
SELECT r.request_id,
  list_concat(
    coalesce((SELECT list({{'role': m.role, 'content': m.content}} ORDER BY m.created_at, m.seq)
              FROM m WHERE m.conversation_id = r.conversation_id AND m.k <= 19), []),
    [{{'role': 'user', 'content': r.message}}]) AS context
FROM r
"""

DECODE_TRANSCRIPTS_SQL = r"""
WITH s AS (SELECT request_id, string_split(body, chr(10)) AS parts FROM transcripts),
l AS (SELECT request_id, len(parts) AS n, unnest(range(1, len(parts) + 1)) AS i FROM s),
x AS (SELECT l.request_id, l.i, s.parts[l.i] AS line, l.n FROM l JOIN s USING (request_id)),
j AS (SELECT request_id, i, trim(substr(line, 7), ' ' || chr(9) || chr(10) || chr(13)) AS js
      FROM x WHERE i < n AND starts_with(line, 'data: ')),
v AS (SELECT request_id, i, js FROM j
      WHERE json_valid(js) AND json_type(js) = 'OBJECT'
        AND json_extract_string(js, '$.type') IN ('conversation_id', 'text', 'done', 'error'))
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY i) - 1 AS INT) AS pos,
  json_extract_string(js, '$.type') AS type,
  CASE WHEN json_extract_string(js, '$.type') = 'text' THEN json_extract_string(js, '$.text') END AS text,
  CASE WHEN json_extract_string(js, '$.type') IN ('conversation_id', 'done')
       THEN json_extract_string(js, '$.conversationId') END AS conversation_id,
  CASE WHEN json_extract_string(js, '$.type') = 'error' THEN json_extract_string(js, '$.error') END AS error
FROM v
"""

TRANSCRIPT_REPLIES_SQL = rf"""
WITH e AS ({DECODE_TRANSCRIPTS_SQL})
SELECT t.request_id,
  (SELECT conversation_id FROM e WHERE e.request_id = t.request_id AND type = 'conversation_id'
   ORDER BY pos LIMIT 1) AS conversation_id,
  coalesce((SELECT string_agg(coalesce(text, ''), '' ORDER BY pos) FROM e
            WHERE e.request_id = t.request_id AND type = 'text'), '') AS reply,
  coalesce((SELECT type FROM e WHERE e.request_id = t.request_id AND type IN ('done', 'error')
            ORDER BY pos LIMIT 1), 'incomplete') AS outcome,
  (SELECT CASE WHEN type = 'error' THEN error END FROM e
   WHERE e.request_id = t.request_id AND type IN ('done', 'error') ORDER BY pos LIMIT 1) AS error
FROM transcripts t
"""

STORE_REPLIES_SQL = rf"""
WITH r AS ({TRANSCRIPT_REPLIES_SQL})
SELECT r.request_id, c.id AS conversation_id, 'assistant' AS role, r.reply AS content,
  q.requested_at AS created_at
FROM r JOIN chat_conversations c ON lower(c.id) = lower(r.conversation_id)
JOIN chat_requests q ON q.request_id = r.request_id
WHERE r.outcome = 'done'
"""
