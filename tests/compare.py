"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

RAW_TABLES = ["scan_runs", "scan_shards", "scan_payloads", "source_records", "asset_snapshots", "stage_events"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[col] = s.round(6).astype(str)
        else:
            out[col] = s.map(lambda x: None if x is None or (isinstance(x, float) and pd.isna(x)) else str(x))
    out = out.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> int:
    """Rows of the Spark frame equal the rows of the SQL, as multisets; returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_over(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    got_n, want_n = _normalize(got), _normalize(want)
    assert len(got_n) == len(want_n), f"{len(got_n)} rows, expected {len(want_n)}"
    diff = got_n.compare(want_n)
    assert diff.empty, diff.head(10).to_string()
    return len(got_n)
