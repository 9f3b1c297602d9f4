r"""Check SQL (DuckDB dialect) for the keyword index and search, used to test the operators."""

MESSAGE_INDEX_SQL = r"""
WITH terms AS (
  SELECT id, conversation_id, created_at, seq,
    lower(unnest(regexp_extract_all(content, '[\p{L}\p{M}\p{N}]+'))) AS term
  FROM chat_messages)
SELECT term, conversation_id, count(*) AS occurrences, count(DISTINCT id) AS messages,
  max_by(id, (created_at, seq)) AS last_message_id
FROM terms GROUP BY term, conversation_id
"""

CONVERSATION_SEARCH_SQL = r"""
WITH matching AS (
  SELECT * FROM chat_messages
  WHERE list_has_all(list_transform(regexp_extract_all(content, '[\p{L}\p{M}\p{N}]+'), lambda t: lower(t)), ['here', 'tab']))
SELECT conversation_id, any_value(coalesce(nullif(title, ''), 'New conversation')) AS display_title, count(*) AS matches,
  max_by(m.id, (m.created_at, seq)) AS message_id, max(m.created_at) AS matched_at
FROM matching m JOIN chat_conversations c ON c.id = conversation_id
GROUP BY conversation_id ORDER BY matched_at DESC, conversation_id
"""
