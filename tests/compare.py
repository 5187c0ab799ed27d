"""Comparing a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", Decimal(v).normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    # NULLs sort first; floats are rounded so tiny differences do not reorder rows.
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, repr(round(v, 6))))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b, rel: float) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return va == vb


def assert_rows_equal(actual, expected, columns=None, rel: float = 1e-9, ordered: bool = False):
    """Compare two lists of row tuples as multisets (or in order), with float tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if not _same(x, y, rel):
                name = columns[j] if columns else j
                raise AssertionError(f"row {i} column {name}: {x[1]!r} != {y[1]!r}\n{ra}\n{re_}")


def assert_matches_sql(df, con, sql: str, drop: tuple[str, ...] = (), rel: float = 1e-9, ordered: bool = False):
    """Run ``sql`` in DuckDB and compare with the Spark DataFrame ``df`` (minus ``drop`` columns)."""
    cols = [c for c in df.columns if c not in drop]
    actual = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    expected = [tuple(r[i] for i in keep) for r in rel_.fetchall()]
    assert [names[i] for i in keep] == cols, f"columns differ: {[names[i] for i in keep]} != {cols}"
    assert_rows_equal(actual, expected, cols, rel=rel, ordered=ordered)
