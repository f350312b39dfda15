"""Compare a Spark result with a DuckDB reference query over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import datetime
import decimal

from meshcast.plans.reference import reference_sql
from meshcast.sources.tables import TABLES, table_path


def duck_rows(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = table_path(data_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def normalise(records, positions=None) -> list[tuple]:
    out = []
    for rec in records:
        vals = [rec[i] for i in positions] if positions is not None else list(rec)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, name: str, data_dir: str) -> int:
    cols, got = spark_rows(spark_df)
    wcols, want = duck_rows(name, data_dir)
    assert sorted(cols) == sorted(wcols), (cols, wcols)
    g = normalise(got)
    w = normalise(want, [wcols.index(c) for c in cols])
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{name}: {len(g)} rows vs {len(w)} expected; extra {extra}; missing {missing}")
    return len(g)
