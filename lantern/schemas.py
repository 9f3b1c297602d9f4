"""Schemas of the stored tables and of the intermediate event tables.

DDL strings, so they can be passed to ``spark.read.schema`` and
``createDataFrame`` alike. Times are instants (``timestamp``, shown in the
session zone); ids are UUID text.
"""

INFERENCE_LOGS = (
    "id string, conversation_id string, provider string, model string, status string, "
    "latency_ms int, input_tokens int, output_tokens int, input_messages int, "
    "input_preview string, output_preview string, error_message string, "
    "started_at timestamp, finished_at timestamp, received_at timestamp, raw_payload string"
)

INFERENCE_LOGS_STORED = INFERENCE_LOGS + ", start_date date"

LOG_COLUMNS = [c.strip().split(" ")[0] for c in INFERENCE_LOGS.split(",")]

CHAT_CONVERSATIONS = (
    "id string, title string, created_at timestamp, updated_at timestamp, message_count int"
)

CHAT_MESSAGES = (
    "id string, conversation_id string, role string, content string, seq bigint, created_at timestamp"
)

LOG_PAYLOADS = "arrival_seq bigint, received_at timestamp, channel string, body string"

RAW_CHUNKS = "request_id bigint, seq bigint, ts timestamp, provider string, json string"

STREAM_EVENTS = (
    "request_id bigint, pos int, ts timestamp, type string, text string, "
    "input_tokens int, output_tokens int"
)

OUTCOME_LOG_COLUMNS = [
    "request_id", "log_id", "provider", "model", "conversation_id", "input_messages",
    "input_preview", "status", "latency_ms", "input_tokens", "output_tokens",
    "output_preview", "error_message", "started_at", "finished_at",
]
