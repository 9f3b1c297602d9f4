"""Check SQL (DuckDB dialect) for the token-stream operators."""

INCOMPLETE_STREAMS_SQL = """
WITH c AS (SELECT DISTINCT request_id, seq, ts, json FROM raw_chunks),
k AS (SELECT *, CASE WHEN json_valid(json) THEN json_extract_string(json, '$.type') END AS kind FROM c),
t AS (SELECT request_id, count(*)::BIGINT AS chunks, max(seq) AS last_seq, max(ts) AS last_ts,
             min(seq) FILTER (WHERE kind IN ('end', 'error')) AS first_terminal
      FROM k GROUP BY request_id),
g AS (SELECT t.*, (SELECT count(*) FROM k WHERE k.request_id = t.request_id AND k.seq <= t.first_terminal) AS below
      FROM t)
SELECT r.request_id, r.provider, coalesce(g.chunks, 0)::BIGINT AS chunks, g.last_seq, g.last_ts,
  coalesce(g.first_terminal IS NOT NULL, false) AS has_terminal
FROM inference_requests r LEFT JOIN g USING (request_id)
WHERE r.stream AND r.provider IN ('claude', 'openai')
  AND NOT coalesce(g.first_terminal IS NOT NULL AND g.below = g.first_terminal + 1, false)
"""

_CHUNKS = """
  SELECT request_id, seq, ts,
    CASE WHEN json_valid(json) AND json_type(json) = 'OBJECT' THEN json ELSE '{{}}' END AS j
  FROM (SELECT DISTINCT request_id, seq, ts, json FROM raw_chunks)
  WHERE request_id IN (SELECT request_id FROM inference_requests WHERE stream AND provider = '{provider}')
"""

NORMALIZE_ANTHROPIC_SQL = f"""
WITH p AS ({_CHUNKS.format(provider='claude')}),
f AS (
  SELECT request_id, seq, ts, json_extract_string(j, '$.type') AS t,
    json_extract_string(j, '$.delta.type') AS dt, json_extract_string(j, '$.delta.text') AS dtext,
    TRY_CAST(json_extract_string(j, '$.usage.output_tokens') AS INTEGER) AS o,
    TRY_CAST(json_extract_string(j, '$.message.usage.input_tokens') AS INTEGER) AS i,
    json_extract_string(j, '$.message') AS msg
  FROM p),
w AS (
  SELECT *, last_value(CASE WHEN t = 'message_start' THEN {{'v': i}} END IGNORE NULLS)
    OVER (PARTITION BY request_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
  FROM f),
e AS (
  SELECT request_id, seq, ts,
    CASE WHEN t = 'content_block_delta' AND dt = 'text_delta' THEN 'text'
         WHEN t = 'message_delta' THEN 'usage' WHEN t = 'end' THEN 'end' WHEN t = 'error' THEN 'error' END AS type,
    CASE WHEN t = 'content_block_delta' AND dt = 'text_delta' THEN dtext WHEN t = 'error' THEN msg END AS text,
    CASE WHEN t = 'message_delta' THEN carried.v END AS input_tokens,
    CASE WHEN t = 'message_delta' THEN o END AS output_tokens
  FROM w)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY seq) - 1 AS INTEGER) AS pos,
  ts, type, text, input_tokens, output_tokens
FROM e WHERE type IS NOT NULL
"""

NORMALIZE_OPENAI_SQL = f"""
WITH p AS ({_CHUNKS.format(provider='openai')}),
f AS (
  SELECT request_id, seq, ts, json_extract_string(j, '$.type') AS t,
    CASE WHEN json_type(j, '$.choices[0].delta.content') = 'VARCHAR'
         THEN json_extract_string(j, '$.choices[0].delta.content') END AS content,
    coalesce(json_type(j, '$.usage') <> 'NULL', false) AS has_usage,
    TRY_CAST(json_extract_string(j, '$.usage.prompt_tokens') AS INTEGER) AS prompt,
    TRY_CAST(json_extract_string(j, '$.usage.completion_tokens') AS INTEGER) AS completion,
    json_extract_string(j, '$.message') AS msg
  FROM p),
s AS (
  SELECT *, coalesce(t IN ('end', 'error'), false) AS terminal,
    coalesce(max(CASE WHEN has_usage AND prompt IS NOT NULL THEN 1 ELSE 0 END)
      OVER (PARTITION BY request_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) > 0 AS seen
  FROM f),
ev AS (
  SELECT request_id, seq, 0 AS sub, ts, 'text' AS type, content AS text,
         NULL::INTEGER AS input_tokens, NULL::INTEGER AS output_tokens
  FROM s WHERE NOT terminal AND content <> ''
  UNION ALL SELECT request_id, seq, 1, ts, 'usage', NULL, prompt, completion FROM s WHERE NOT terminal AND has_usage
  UNION ALL SELECT request_id, seq, 2, ts, 'usage', NULL, NULL, NULL FROM s WHERE t = 'end' AND NOT seen
  UNION ALL SELECT request_id, seq, 3, ts, 'end', NULL, NULL, NULL FROM s WHERE t = 'end'
  UNION ALL SELECT request_id, seq, 4, ts, 'error', msg, NULL, NULL FROM s WHERE t = 'error')
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY seq, sub) - 1 AS INTEGER) AS pos,
  ts, type, text, input_tokens, output_tokens
FROM ev
"""

NORMALIZE_CHUNKS_SQL = f"""
SELECT *, 'claude' AS provider FROM ({NORMALIZE_ANTHROPIC_SQL})
UNION ALL
SELECT *, 'openai' AS provider FROM ({NORMALIZE_OPENAI_SQL})
"""

ASSEMBLE_REPLIES_SQL = f"""
WITH ev AS ({NORMALIZE_CHUNKS_SQL}),
term AS (SELECT request_id, min(pos) AS tpos FROM ev WHERE type IN ('end', 'error') GROUP BY request_id),
ok AS (SELECT t.request_id, t.tpos FROM term t JOIN ev e ON e.request_id = t.request_id AND e.pos = t.tpos
       WHERE e.type = 'end')
SELECT ok.request_id, r.conversation_id,
  coalesce((SELECT string_agg(coalesce(ev.text, ''), '' ORDER BY ev.pos) FROM ev
            WHERE ev.request_id = ok.request_id AND ev.type = 'text' AND ev.pos < ok.tpos), '') AS reply
FROM ok JOIN inference_requests r USING (request_id)
"""
