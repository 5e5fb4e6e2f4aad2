"""Compare a Spark result with restated SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
import string
from importlib import resources

import duckdb
import pandas as pd

TABLES = (
    "deliveries",
    "zone_hourly",
    "rider_contracts",
    "roster",
    "past_shifts",
    "zone_regions",
    "topology",
    "zone_clusters",
    "blackouts",
)


def restated_sql(name: str, **params) -> str:
    text = resources.files("fleetcast.plans.sql").joinpath(f"{name}.sql").read_text()
    return string.Template(text).substitute({k: str(v) for k, v in params.items()})


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9):
    """Same columns, same key set, values equal within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = {tuple(_norm(r[k]) for k in keys): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in keys): r for r in expected.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    assert not missing, f"missing keys, e.g. {sorted(missing, key=str)[:3]}"
    bad = []
    for key, erow in e.items():
        grow = g[key]
        for col in expected.columns:
            a, b = _norm(grow[col]), _norm(erow[col])
            if a is None or b is None:
                if a is not b:
                    bad.append((key, col, a, b))
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((key, col, a, b))
            elif hasattr(a, "__len__") and not isinstance(a, str):
                if list(a) != list(b):
                    bad.append((key, col, a, b))
            elif a != b:
                bad.append((key, col, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"


def assert_same_bag(spark_df, expected: pd.DataFrame):
    """Same columns and the same multiset of rows (no key)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    norm = lambda df: sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=repr)
    assert norm(got) == norm(expected)
