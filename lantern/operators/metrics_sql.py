"""Check SQL (DuckDB dialect) for the metrics, used to test the operators.

Each constant computes the same result as the operator of the same name,
over views named after the stored tables. Tests run them with DuckDB on the
same Parquet files and compare row for row.
"""

_MEASURES = """
  count(*)::BIGINT AS total_requests,
  count(*) FILTER (WHERE status = 'success')::BIGINT AS total_successes,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS total_errors,
  CAST(round(avg(latency_ms)) AS BIGINT) AS avg_latency_ms,
  CAST(round_even(round(quantile_cont(latency_ms, 0.95), 2), 0) AS BIGINT) AS p95_latency_ms,
  coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
  coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
"""

OVERVIEW_SQL = f"SELECT {_MEASURES} FROM inference_logs"

HOURLY_SERIES_SQL = """
SELECT date_trunc('hour', started_at AT TIME ZONE 'UTC') AS hour,
  count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  CAST(round(avg(latency_ms)) AS BIGINT) AS avg_latency_ms,
  coalesce(sum(input_tokens::BIGINT + output_tokens::BIGINT), 0)::BIGINT AS total_tokens
FROM inference_logs
WHERE started_at > TIMESTAMPTZ '2026-02-27 12:30:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""

PROVIDER_BREAKDOWN_SQL = """
SELECT provider, model,
  count(*)::BIGINT AS total_requests,
  count(*) FILTER (WHERE status = 'success')::BIGINT AS successes,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  CAST(round(avg(latency_ms)) AS BIGINT) AS avg_latency_ms,
  CAST(round_even(round(quantile_cont(latency_ms, 0.95), 2), 0) AS BIGINT) AS p95_latency_ms,
  coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
  coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
FROM inference_logs GROUP BY provider, model
ORDER BY total_requests DESC, provider, model
"""

RECENT_ERRORS_SQL = """
SELECT id, provider, model, error_message, started_at, latency_ms
FROM inference_logs WHERE status = 'error'
ORDER BY started_at DESC, id LIMIT 10
"""

REQUEST_RATES_SQL = """
WITH c AS (SELECT count(*)::BIGINT AS total_requests,
                  count(*) FILTER (WHERE status = 'error')::BIGINT AS total_errors
           FROM inference_logs),
t AS (SELECT *, CASE WHEN total_requests = 0 THEN 0
                     ELSE (2000 * total_errors + total_requests) // (2 * total_requests) END AS tenths
      FROM c)
SELECT total_requests, total_errors,
  CAST(tenths / 10 AS DECIMAL(4,1)) AS error_rate,
  CAST((1000 - tenths) / 10 AS DECIMAL(4,1)) AS success_rate
FROM t
"""

PROVIDER_SHARE_SQL = """
WITH c AS (SELECT provider, model, count(*)::BIGINT AS value FROM inference_logs GROUP BY 1, 2)
SELECT provider || '/' || model AS name, value,
  CAST((200 * value + sum(value) OVER ()) // (2 * sum(value) OVER ()) AS INT) AS percent
FROM c ORDER BY value DESC, provider, model
"""

LOG_SEARCH_SQL = """
WITH m AS (SELECT * EXCLUDE (raw_payload) FROM inference_logs
           WHERE provider = 'claude' AND status = 'error')
SELECT *, (SELECT count(*) FROM m)::BIGINT AS total FROM m
ORDER BY started_at DESC, id LIMIT 50 OFFSET 100
"""

ORPHAN_LOGS_SQL = """
SELECT conversation_id, count(*)::BIGINT AS logs,
  min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM inference_logs l
WHERE conversation_id IS NOT NULL
  AND lower(conversation_id) NOT IN (SELECT lower(id) FROM chat_conversations)
GROUP BY conversation_id
"""

CONVERSATION_USAGE_SQL = """
SELECT c.id AS conversation_id, c.title,
  count(l.conversation_id)::BIGINT AS requests,
  count(*) FILTER (WHERE l.status = 'error')::BIGINT AS errors,
  coalesce(sum(l.input_tokens), 0)::BIGINT AS input_tokens,
  coalesce(sum(l.output_tokens), 0)::BIGINT AS output_tokens,
  max(l.started_at) AS last_started_at
FROM chat_conversations c LEFT JOIN inference_logs l ON lower(l.conversation_id) = lower(c.id)
GROUP BY c.id, c.title
"""

DAILY_USAGE_SQL = """
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, provider, model,
  count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
  coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM inference_logs GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

ERROR_BREAKDOWN_SQL = """
SELECT provider, model, error_message, count(*)::BIGINT AS errors,
  min(started_at) AS first_seen, max(started_at) AS last_seen
FROM inference_logs WHERE status = 'error'
GROUP BY provider, model, error_message
ORDER BY errors DESC, provider, model, error_message NULLS FIRST
"""

OVERVIEW_STREAM_SQL = """
SELECT count(*)::BIGINT AS total_requests,
  count(*) FILTER (WHERE status = 'success')::BIGINT AS total_successes,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS total_errors,
  CAST(round(avg(latency_ms)) AS BIGINT) AS avg_latency_ms,
  coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
  coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
FROM inference_logs
"""

PROVIDER_BREAKDOWN_STREAM_SQL = """
SELECT provider, model,
  count(*)::BIGINT AS total_requests,
  count(*) FILTER (WHERE status = 'success')::BIGINT AS successes,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  CAST(round(avg(latency_ms)) AS BIGINT) AS avg_latency_ms,
  coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
  coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
FROM inference_logs GROUP BY provider, model
"""

HOURLY_SERIES_STREAM_SQL = """
SELECT date_trunc('hour', started_at AT TIME ZONE 'UTC') AS hour,
  count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  CAST(round(avg(latency_ms)) AS BIGINT) AS avg_latency_ms,
  coalesce(sum(input_tokens::BIGINT + output_tokens::BIGINT), 0)::BIGINT AS total_tokens
FROM inference_logs GROUP BY 1
"""

CONVERSATION_COSTS_SQL = """
WITH prices(provider, model, valid_from, input_price, output_price) AS (VALUES
  ('claude', 'claude-sonnet-4-6', TIMESTAMPTZ '2026-01-01 00:00:00+00', 4::DECIMAL(12,2), 16::DECIMAL(12,2)),
  ('claude', 'claude-sonnet-4-6', TIMESTAMPTZ '2026-02-15 00:00:00+00', 3, 12),
  ('openai', 'gpt-4o-mini', TIMESTAMPTZ '2026-01-01 00:00:00+00', 0.25, 1.5)),
priced AS (
  SELECT l.conversation_id, coalesce(input_tokens, 0) AS i, coalesce(output_tokens, 0) AS o,
    (SELECT {'i': input_price, 'o': output_price} FROM prices p
     WHERE p.provider = l.provider AND p.model = l.model AND valid_from <= started_at ORDER BY valid_from DESC LIMIT 1) AS price
  FROM inference_logs l)
SELECT lower(conversation_id) AS conversation_id, count(*) AS calls, count(*) FILTER (WHERE price IS NULL) AS unpriced_calls,
  CAST(coalesce(sum(i * price.i + o * price.o), 0) * 0.000001 AS DECIMAL(28,8)) AS cost
FROM priced GROUP BY 1
"""
