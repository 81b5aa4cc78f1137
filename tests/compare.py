"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math


def _norm(v, ndigits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, ndigits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), ndigits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, set_columns=()):
    """Same multiset of rows; columns listed in ``set_columns`` are arrays
    compared as sets."""
    cols = df.columns
    got = rows_of_spark(df)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    idx = [cols.index(c) for c in set_columns]

    def fix(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in idx:
                if r[i] is not None:
                    r[i] = tuple(sorted(r[i], key=lambda x: (x is None, x)))
            out.append(tuple(r))
        return sorted(out, key=_key)

    got, want = fix(got), fix(want)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark  {g}\n duckdb {w}"
