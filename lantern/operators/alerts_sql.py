"""Check SQL (DuckDB dialect) for the alerts, used to test the operators."""

PROVIDER_INCIDENTS_SQL = """
WITH logs AS (SELECT provider, status, latency_ms, epoch_us(started_at) // 300000000 AS step FROM inference_logs),
windows AS (SELECT DISTINCT provider, step + d AS last FROM logs, range(12) r(d)),
measured AS (
  SELECT w.provider, last, count(*) FILTER (WHERE status = 'error') * 100 > 25 * count(*) AS by_errors,
    CAST(round_even(round(quantile_cont(latency_ms, 0.95), 2), 0) AS BIGINT) AS p95
  FROM windows w JOIN logs l ON l.provider = w.provider AND l.step BETWEEN last - 11 AND last
  GROUP BY w.provider, last),
breached AS (
  SELECT *, coalesce(p95 > 30000, false) AS by_latency,
    last - row_number() OVER (PARTITION BY provider ORDER BY last) AS run
  FROM measured WHERE by_errors OR coalesce(p95 > 30000, false))
SELECT provider, make_timestamp((min(last) + 1) * 300000000) AS first_window_end,
  make_timestamp((max(last) + 1) * 300000000) AS last_window_end, count(*) AS windows,
  max(p95) AS peak_p95_latency_ms,
  list_filter([CASE WHEN bool_or(by_errors) THEN 'error_rate' END, CASE WHEN bool_or(by_latency) THEN 'p95_latency' END],
    lambda x: x IS NOT NULL) AS reasons
FROM breached GROUP BY provider, run
"""

TOKEN_BUDGET_ALERTS_SQL = """
WITH running AS (
  SELECT lower(conversation_id) AS conversation_id, id, started_at,
    sum(coalesce(input_tokens, 0)::BIGINT + coalesce(output_tokens, 0)) OVER
      (PARTITION BY lower(conversation_id) ORDER BY started_at, id ROWS UNBOUNDED PRECEDING) AS spent,
    sum(coalesce(input_tokens, 0)::BIGINT + coalesce(output_tokens, 0)) OVER (PARTITION BY lower(conversation_id)) AS total
  FROM inference_logs WHERE conversation_id IS NOT NULL)
SELECT conversation_id, id AS log_id, started_at AS exceeded_at, spent::BIGINT AS tokens_then, total::BIGINT AS total_tokens
FROM running WHERE spent > 20000
QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY started_at, id) = 1
"""
