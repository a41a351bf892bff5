"""Helpers that compare a Spark result with a DuckDB reference query."""

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("measurements", "countries", "gas_factors", "metrics", "upload_events")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def duckdb_connection(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _sort_key(row):
    """Order rows by their fields with floats at low precision, then exactly,
    so that float noise rarely changes the order of two lists."""
    def part(v, coarse):
        if isinstance(v, float):
            return (1, f"{v:.4g}" if coarse else repr(v))
        if isinstance(v, tuple):
            return (2, tuple(part(x, coarse) for x in v))
        return (0, repr(v))
    return (tuple(part(v, True) for v in row), tuple(part(v, False) for v in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_sort_key)


def duckdb_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=_sort_key)


def assert_same_rows(df, con, sql, columns=None):
    """The Spark rows equal the reference rows as multisets (floats to 1e-7)."""
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duckdb_rows(con, sql, columns)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if len(got) != len(want) or bad:
        raise AssertionError(
            f"rows differ: spark {len(got)} vs reference {len(want)}\nfirst differences: {bad[:3]}"
        )
