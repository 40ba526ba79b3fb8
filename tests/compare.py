"""Comparison of a Spark result with a DuckDB result, row by row on a key."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows(df: pd.DataFrame, columns, key):
    out = {}
    for rec in df[columns].to_dict("records"):
        k = tuple(_norm(rec[c]) for c in key) if key else len(out)
        assert k not in out, f"key {k} repeats"
        out[k] = {c: _norm(rec[c]) for c in columns}
    return out


def assert_match(spark_df, duck_df: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9, tolerances=None):
    """Assert that a Spark DataFrame and a pandas frame hold the same rows (same columns, keyed)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    if not key:
        got = got.sort_values(columns).reset_index(drop=True)
        duck_df = duck_df.sort_values(columns).reset_index(drop=True)
    a, b = rows(got, columns, key), rows(duck_df, columns, key)
    assert set(a) == set(b), f"keys differ: only spark {list(set(a) - set(b))[:5]}, only sql {list(set(b) - set(a))[:5]}"
    tolerances = tolerances or {}
    bad = []
    for k in a:
        for c in columns:
            r, t = tolerances.get(c, (rel, abs_tol))
            if not _close(a[k][c], b[k][c], r, t):
                bad.append((k, c, a[k][c], b[k][c]))
    assert not bad, f"{len(bad)} differing cells, e.g. {bad[:5]}"
    return len(a)
