"""Run a job in Spark and its reference SQL in DuckDB; compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("manifest_nodes", "access_docs", "masking_docs", "db_identities", "role_members",
          "db_objects", "db_columns", "attached_masks", "grant_snapshots", "build_runs",
          "access_log", "member_records", "db_grants")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.column_names, table.to_pylist()


def spark_rows(df) -> tuple[list[str], list[dict]]:
    table = df.toArrow()
    return table.column_names, table.to_pylist()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def multiset(columns: list[str], rows: list[dict]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    if set(s_cols) != set(d_cols):
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = multiset(s_cols, s_rows), multiset(s_cols, d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
                   f"only spark: {only_spark}; only sql: {only_sql}")
