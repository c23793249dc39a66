"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _same(a, b, tol: float) -> bool:
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        if a is None or b is None:
            return a is None and b is None
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    a_missing = a is None or a is pd.NaT or (isinstance(a, float) and math.isnan(a)) or a is pd.NA
    b_missing = b is None or b is pd.NaT or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (datetime.date, pd.Timestamp)) or isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Same columns, same rows by key, values equal within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    actual = _normalise(actual).sort_values(key, kind="stable").reset_index(drop=True)
    expected = _normalise(expected).sort_values(key, kind="stable").reset_index(drop=True)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for c in actual.columns:
        bad = [i for i, (x, y) in enumerate(zip(actual[c].tolist(), expected[c].tolist())) if not _same(x, y, tol)]
        assert not bad, f"column {c}: {len(bad)} mismatches, first at {actual.loc[bad[0]].to_dict()} vs {expected.loc[bad[0]].to_dict()}"


def assert_matches_sql(spark_df, base_dir: str, sql: str, key: list[str], tol: float = 1e-9) -> None:
    assert_frames_match(spark_df.toPandas(), run_sql(base_dir, sql), key, tol)
