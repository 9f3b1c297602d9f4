"""lantern: Spark jobs for LLM inference logs and chat conversations.

The package validates, redacts and de-duplicates inference logs, reports
request counts, error rates, latency percentiles and token usage, derives
conversation headers, histories and model contexts, turns captured provider
token streams into replies and log rows, and runs logged batch inference
through a caller-supplied client. Every operator takes and returns Spark
DataFrames so that the work is planned by Catalyst and spread over the
cluster; I/O happens only at the edges (``lantern.sources``) and in the
bundled jobs (``lantern.plans.jobs``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
