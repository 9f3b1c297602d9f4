r"""Check SQL (DuckDB dialect) for context summaries, used to test the operator."""

CONTEXT_SUMMARIES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC, seq DESC) AS from_end
  FROM chat_messages),
old AS (SELECT * FROM ranked WHERE from_end > 19),
cut AS (
  SELECT conversation_id, created_at, seq, id, role, generate_subscripts(parts, 1) AS place, trim(unnest(parts), ' ') AS sentence
  FROM (SELECT *, regexp_extract_all(content, '[^.!?。！？\n]+[.!?。！？]*') AS parts FROM old)),
said AS (
  SELECT conversation_id, sentence, min((created_at, seq, place, id, role)) AS first_at,
    arg_min(id, (created_at, seq, place)) AS id, arg_min(role, (created_at, seq, place)) AS role
  FROM cut GROUP BY ALL),
terms AS (
  SELECT DISTINCT conversation_id, first_at, lower(unnest(regexp_extract_all(sentence, '[\p{L}\p{M}\p{N}]+'))) AS term FROM said),
spread AS (
  SELECT term, count(DISTINCT conversation_id) AS held_by
  FROM (SELECT conversation_id, lower(unnest(regexp_extract_all(content, '[\p{L}\p{M}\p{N}]+'))) AS term FROM chat_messages)
  GROUP BY term),
weights AS (
  SELECT conversation_id, term, floor(1000 * ln(1 + count(*)))
    * floor(1000 * ln((1 + (SELECT count(DISTINCT conversation_id) FROM chat_messages)) / any_value(held_by))) AS weight
  FROM terms JOIN spread USING (term) GROUP BY conversation_id, term),
scores AS (
  SELECT conversation_id, first_at, sum(weight) / sqrt(count(*)) AS score
  FROM terms JOIN weights USING (conversation_id, term) GROUP BY ALL),
best AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY score DESC, first_at) <= 5),
quoted AS (
  SELECT conversation_id, list({'message_id': id, 'role': role,
    'text': CASE WHEN length(sentence) > 300 THEN sentence[1:300] || '…' ELSE sentence END} ORDER BY first_at) AS quotes
  FROM said JOIN best USING (conversation_id, first_at) GROUP BY conversation_id)
SELECT conversation_id, count(*) AS left_out, max(created_at) AS until, coalesce(any_value(quotes), []) AS quotes
FROM old LEFT JOIN quoted USING (conversation_id) GROUP BY conversation_id
"""
