"""Result comparison for tests: rows compared as bags, doubles with a relative tolerance."""

from __future__ import annotations

import math

import duckdb

INPUT_TABLES = ["ratings", "movies", "rating_lines", "movie_lines", "rating_feed"]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag_difference(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> str | None:
    """None if both lists hold the same rows in any order, else a description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=_sort_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"width {len(ra)} != {len(rb)}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if abs(x - y) > tol * max(1.0, abs(x)):
                    return f"{ra} != {rb}"
            elif x != y:
                return f"{ra} != {rb}"
    return None


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
