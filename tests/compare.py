"""Compare a Spark result with the expected SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["request_arrivals", "order_headers", "order_lines", "product_catalog", "order_reviews", "category_names",
          "landed_files", "price_requests", "removed_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    if value is None:
        return ("~null",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("n", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("x", bytes(value))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(canonical(v) for v in value))
    if isinstance(value, dict):
        return ("m", tuple(sorted((k, canonical(v)) for k, v in value.items())))
    return ("s", str(value))


def spark_rows(df) -> list[tuple]:
    rows = []
    for r in df.collect():
        rows.append(tuple(canonical(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r))
    return sorted(rows, key=repr)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(canonical(v) for v in r) for r in cur.fetchall()]
    return names, sorted(rows, key=repr)


def assert_same(df, con, sql: str, label: str = "") -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{label}: {len(got)} rows != {len(expected)}"
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, f"{label}: {len(mismatches)} rows differ, first {mismatches[0]}"
