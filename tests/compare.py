"""Row-set comparison with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "nan") if math.isnan(value) else (1, round(value, 3))
    if isinstance(value, (int, bool)):
        return (1, float(value))
    if isinstance(value, datetime.datetime):
        return (2, value.isoformat())
    return (3, str(value))


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same multiset of rows, doubles equal within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=lambda r: [_key(v) for v in r])
    e = sorted((tuple(r) for r in expected), key=lambda r: [_key(v) for v in r])
    bad = [(x, y) for x, y in zip(a, e) if not _same(list(x), list(y), rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
