"""A plain-Python reading of the token-stream rules, used to check the Spark jobs."""

from __future__ import annotations

import json


def utf16_prefix(text: str, units: int) -> str:
    out, used = [], 0
    for ch in text:
        size = 2 if ord(ch) > 0xFFFF else 1
        if used + size > units:
            break
        out.append(ch)
        used += size
    return "".join(out)


def _load(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def normalize(chunks_by_request: dict, requests: dict) -> dict:
    """request_id -> list of (type, text, input_tokens, output_tokens, ts)."""
    out = {}
    for rid, rows in chunks_by_request.items():
        req = requests.get(rid)
        if req is None or not req["stream"] or req["provider"] not in ("claude", "openai"):
            continue
        events = []
        carried = None
        seen_input = False
        for seq in sorted(rows):
            ts, raw = rows[seq]
            c = _load(raw) or {}
            t = c.get("type")
            if req["provider"] == "claude":
                if t == "message_start":
                    carried = ((c.get("message") or {}).get("usage") or {}).get("input_tokens")
                elif t == "content_block_delta" and (c.get("delta") or {}).get("type") == "text_delta":
                    events.append(("text", c["delta"].get("text"), None, None, ts))
                elif t == "message_delta":
                    events.append(("usage", None, carried, (c.get("usage") or {}).get("output_tokens"), ts))
                elif t == "end":
                    events.append(("end", None, None, None, ts))
                elif t == "error":
                    events.append(("error", c.get("message"), None, None, ts))
            else:
                if t == "end":
                    if not seen_input:
                        events.append(("usage", None, None, None, ts))
                    events.append(("end", None, None, None, ts))
                    continue
                if t == "error":
                    events.append(("error", c.get("message"), None, None, ts))
                    continue
                choices = c.get("choices") or []
                content = (choices[0].get("delta") or {}).get("content") if choices else None
                if isinstance(content, str) and content:
                    events.append(("text", content, None, None, ts))
                usage = c.get("usage")
                if usage is not None:
                    events.append(("usage", None, usage.get("prompt_tokens"), usage.get("completion_tokens"), ts))
                    if usage.get("prompt_tokens") is not None:
                        seen_input = True
        out[rid] = events
    return out


def fold(events: list):
    """(status, text before terminal, last usage, terminal) or None when unfinished."""
    for i, e in enumerate(events):
        if e[0] in ("end", "error"):
            before = events[:i]
            text = "".join(x[1] or "" for x in before if x[0] == "text")
            usages = [x for x in before if x[0] == "usage"]
            return e[0], text, (usages[-1] if usages else None), e
    return None
