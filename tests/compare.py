"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["card_tx", "card_tx_new", "landed_files", "tx_messages", "scorer_replies"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalize(df: pd.DataFrame) -> list[tuple]:
    cols = []
    for c in df.columns:
        s = df[c]
        if s.map(lambda v: isinstance(v, datetime.date)).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
            cols.append([None if pd.isna(v) else int(v.value // 1000) for v in s])
        else:
            cols.append([None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT) else v for v in s])
    rows = list(zip(*cols)) if cols else []

    def key(row):
        return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else (v.hex() if isinstance(v, (bytes, bytearray)) else v)) for v in row)

    return sorted(rows, key=key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _normalize(got), _normalize(expected)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for ca, cb, name in zip(ra, rb, got.columns):
            if ca is None or cb is None:
                assert ca is None and cb is None, (i, name, ra, rb)
            elif isinstance(ca, float) or isinstance(cb, float):
                assert np.isclose(float(ca), float(cb), rtol=rel, atol=1e-12), (i, name, ca, cb)
            else:
                assert ca == cb, (i, name, ra, rb)
