"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("sensor_readings", "partition_readings", "reading_lines", "text_lines", "order_events", "report_rules")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo else value
        return ("ts", value.value // 1000)
    if hasattr(value, "isoformat") and hasattr(value, "year"):
        import datetime as dt
        if isinstance(value, dt.datetime):
            if value.tzinfo is not None:
                value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return ("ts", int((value - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    return ("v", value)


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def spark_records(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows."""
    got_cols = df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = _rows(res.fetchall())
    assert got_cols == want_cols, (got_cols, want_cols)
    got = _rows(spark_records(df))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
