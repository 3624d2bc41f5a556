"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df):
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    got = spark_rows(df.select(*cols))
    rel = con.sql(sql)
    want = rows_of(rel.select(*[f'"{c}"' for c in cols]).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
