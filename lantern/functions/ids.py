"""Deterministic ids derived from a request key.

Spark may run a task more than once, so ids minted with ``uuid()`` would
change between attempts. Ids here are a SHA-256 of a namespace and the key,
shaped as a UUID with version nibble 8 (custom) and the RFC 4122 variant,
so the same request always gets the same id and it can never equal a
random (version 4) UUID.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_uuid(namespace: str, key: Column) -> Column:
    """A stable UUID for ``key`` within ``namespace``."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), key.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("8"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
