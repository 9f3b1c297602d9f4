"""Check SQL (DuckDB dialect) for turn outcomes, used to test the operator."""

TURN_OUTCOMES_SQL = """
WITH m AS (
  SELECT *, lower(conversation_id) AS key,
    row_number() OVER (PARTITION BY lower(conversation_id) ORDER BY created_at, seq) AS pos
  FROM chat_messages),
users AS (
  SELECT *, lead(pos) OVER (PARTITION BY key ORDER BY pos) AS next_pos,
    lead(created_at) OVER (PARTITION BY key ORDER BY pos) AS next_at
  FROM m WHERE role = 'user'),
replies AS (
  SELECT u.id AS message_id, min_by(r.id, r.pos) AS reply_id, min_by(r.created_at, r.pos) AS replied_at
  FROM users u JOIN m r ON r.key = u.key AND r.role = 'assistant' AND r.pos > u.pos AND r.pos < coalesce(u.next_pos, 1e18)
  GROUP BY u.id),
calls AS (
  SELECT u.id AS message_id, count(*) AS calls, count(*) FILTER (WHERE l.status = 'error') AS failed_calls,
    max_by({'id': l.id, 'provider': l.provider, 'model': l.model}, (l.started_at, l.id)) FILTER (WHERE l.status = 'success') AS log
  FROM users u JOIN inference_logs l ON lower(l.conversation_id) = u.key
    AND l.started_at >= u.created_at AND (u.next_at IS NULL OR l.started_at < u.next_at)
  GROUP BY u.id)
SELECT u.id AS message_id, conversation_id, created_at AS asked_at, reply_id, replied_at,
  coalesce(calls, 0) AS calls, coalesce(failed_calls, 0) AS failed_calls, log.id AS log_id, log.provider AS provider, log.model AS model
FROM users u LEFT JOIN replies r ON r.message_id = u.id LEFT JOIN calls c ON c.message_id = u.id
"""
