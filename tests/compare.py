"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("card_txns", "card_txns_text", "cards", "segment_models")


def duck(data_dir: str, sql: str, **where: str) -> pd.DataFrame:
    """The result of a statement over the tables, each with the rows that `where` names for it."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet') "
                    f"WHERE {where.get(t, 'true')}")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key=None, rel=1e-9, abs_=1e-9):
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    left = rows_of(spark_df.toPandas(), cols)
    right = rows_of(duck_df, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if key:
        idx = [cols.index(k) for k in key]
        left.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        right.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), f"column {c}: spark {x!r} vs reference {y!r} in {a} / {b}"
