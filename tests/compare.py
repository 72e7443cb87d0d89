"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, duck_con, sql, digits=6, columns=None):
    got = [r.asDict() for r in spark_df.collect()]
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    columns = columns or list(spark_df.columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    a, b = rows_of(got, columns, digits), rows_of(want, columns, digits)
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            close = all((p == q) or (isinstance(p, float) and isinstance(q, float)
                                     and abs(p - q) <= 10 ** (-digits + 1) * max(1.0, abs(q)))
                        for p, q in zip(x, y))
            assert close, f"row {i} differs:\n spark {x}\n sql   {y}"
