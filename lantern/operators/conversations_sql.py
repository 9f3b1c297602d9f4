"""Check SQL (DuckDB dialect) for the conversation operators.

Views are named after the stored tables; tests compare each constant with
the operator of the same name.
"""

CONVERSATION_HEADERS_SQL = """
SELECT c.id,
  substr((SELECT m.content FROM chat_messages m WHERE m.conversation_id = c.id AND m.role = 'user'
          ORDER BY m.created_at, m.seq LIMIT 1), 1, 60) AS title,
  c.created_at,
  coalesce((SELECT max(m.created_at) FROM chat_messages m WHERE m.conversation_id = c.id), c.created_at) AS updated_at,
  (SELECT count(*) FROM chat_messages m WHERE m.conversation_id = c.id)::INT AS message_count
FROM chat_conversations c
"""

HEADER_DRIFT_SQL = f"""
WITH d AS ({CONVERSATION_HEADERS_SQL}),
j AS (
  SELECT s.id, s.message_count AS stored_count, d.message_count AS derived_count,
    s.title AS stored_title, d.title AS derived_title,
    s.updated_at AS stored_updated_at, d.updated_at AS derived_updated_at
  FROM chat_conversations s JOIN d ON s.id = d.id)
SELECT *, list_filter([
    CASE WHEN stored_count IS DISTINCT FROM derived_count THEN 'message_count' END,
    CASE WHEN stored_title IS DISTINCT FROM derived_title THEN 'title' END,
    CASE WHEN stored_updated_at IS DISTINCT FROM derived_updated_at THEN 'updated_at' END],
    lambda x: x IS NOT NULL) AS drift
FROM j
WHERE stored_count IS DISTINCT FROM derived_count OR stored_title IS DISTINCT FROM derived_title
   OR stored_updated_at IS DISTINCT FROM derived_updated_at
"""

CONVERSATION_HISTORY_SQL = """
SELECT c.id, c.title, c.created_at, c.updated_at, c.message_count,
  coalesce((SELECT list({'role': m.role, 'content': m.content, 'timestamp': m.created_at}
                        ORDER BY m.created_at, m.seq)
            FROM chat_messages m WHERE m.conversation_id = c.id), []) AS messages
FROM chat_conversations c
"""

LATEST_MESSAGE_SQL = """
SELECT c.id, (SELECT m.content FROM chat_messages m WHERE m.conversation_id = c.id
              ORDER BY m.created_at DESC, m.seq DESC LIMIT 1) AS preview
FROM chat_conversations c
"""

LIST_CONVERSATIONS_SQL = f"""
SELECT c.id, c.title, c.created_at, c.updated_at, c.message_count, p.preview,
  CASE WHEN c.title IS NULL OR c.title = '' THEN 'New conversation' ELSE c.title END AS display_title
FROM chat_conversations c JOIN ({LATEST_MESSAGE_SQL}) p ON p.id = c.id
ORDER BY c.updated_at DESC, c.id
"""

CONVERSATION_SUMMARIES_SQL = """
WITH f AS (
  SELECT conversation_id, count(*) AS n, max(created_at) AS last_at,
    arg_min(content, (created_at, seq)) AS first_content,
    arg_max(content, (created_at, seq)) AS last_content
  FROM chat_messages GROUP BY conversation_id)
SELECT c.id, c.created_at, coalesce(f.last_at, c.created_at) AS updated_at,
  coalesce(f.n, 0)::INT AS message_count,
  CASE WHEN f.n IS NULL THEN 'New conversation' ELSE substr(f.first_content, 1, 60) END AS title,
  coalesce(substr(f.last_content, 1, 100), '') AS preview
FROM chat_conversations c LEFT JOIN f ON f.conversation_id = c.id
ORDER BY updated_at DESC, c.id
"""

CONTEXT_WINDOWS_SQL = """
WITH m AS (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, seq) AS pos
           FROM chat_messages)
SELECT u.id AS message_id, u.conversation_id,
  list({'role': p.role, 'content': p.content} ORDER BY p.pos) AS context
FROM m u JOIN m p ON p.conversation_id = u.conversation_id AND p.pos BETWEEN u.pos - 19 AND u.pos
WHERE u.role = 'user'
GROUP BY u.id, u.conversation_id
"""

DELETE_CONVERSATIONS_SQL = """
SELECT DISTINCT lower(d.conversation_id) AS conversation_id,
  lower(d.conversation_id) IN (SELECT lower(id) FROM chat_conversations) AS deleted
FROM delete_requests d
"""

ARCHIVE_DELETED_SQL = """
SELECT id, title, created_at, updated_at,
  coalesce((SELECT list({'role': role, 'content': content, 'timestamp': m.created_at} ORDER BY m.created_at, seq)
    FROM chat_messages m WHERE m.conversation_id = c.id), []) AS messages,
  coalesce((SELECT list({'id': l.id, 'provider': provider, 'model': model, 'status': status, 'started_at': started_at} ORDER BY started_at, l.id)
    FROM inference_logs l WHERE lower(l.conversation_id) = lower(c.id)), []) AS logs
FROM chat_conversations c
WHERE lower(replace(id, '-', '')) IN (SELECT lower(replace(conversation_id, '-', '')) FROM delete_requests)
"""
