"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import json
import math

import duckdb
import numpy as np
import pandas as pd

from pulseboard.sources.tables import SCHEMAS, table_path

REL_TOL = 1e-9


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray) or isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], json_cols=()) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        vals = []
        for col, v in zip(columns, rec):
            if col in json_cols and v is not None:
                v = tuple(sorted(json.loads(v).items()))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sortable(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, repr(round(v, 6)))
    if isinstance(v, tuple):
        return (2, tuple(_sortable(x) for x in v))
    return (1, repr(v))


def _key(row):
    return tuple(_sortable(v) for v in row)


def assert_same(spark_df, con, sql: str, json_cols=(), columns=None) -> int:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = columns or list(got.columns)
    assert set(columns) <= set(want.columns), (columns, list(want.columns))
    a = sorted(rows_of(got, columns, json_cols), key=_key)
    b = sorted(rows_of(want, columns, json_cols), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(a)
