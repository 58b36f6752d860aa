"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def duck_rows(sql, data_dir, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql, data_dir, tables):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir, tables)
    assert scols == dcols, (scols, dcols)
    cs, cd = Counter(srows), Counter(drows)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(srows)} spark rows vs {len(drows)} duckdb rows; spark only {only_s}; duckdb only {only_d}"
    return len(srows)
