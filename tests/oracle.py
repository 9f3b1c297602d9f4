"""Run check SQL with DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if isinstance(value, dict):
        return {k: _norm(v) for k, v in value.items()}
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None and hasattr(value, "astimezone"):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if type(value).__name__ == "Decimal":
        return float(value)
    return value


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def duck_rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for rec in pdf.to_dict("records"):
        out.append({k: _norm(v) for k, v in rec.items()})
    return out


def _key(row: dict, keys):
    return json.dumps([row.get(k) for k in keys], default=str)


def assert_same(spark_df, sql: str, tables_dir: str, keys=None, ordered: bool = False):
    got = spark_rows(spark_df)
    want = duck_rows(duck(sql, tables_dir))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        keys = keys or list(got[0].keys()) if got else []
        got = sorted(got, key=lambda r: _key(r, keys))
        want = sorted(want, key=lambda r: _key(r, keys))
    for g, w in zip(got, want):
        assert set(g) == set(w), f"columns {sorted(g)} != {sorted(w)}"
        for col in g:
            assert g[col] == w[col], f"{col}: {g[col]!r} != {w[col]!r}\n spark={g}\n duck={w}"
