"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables
(and the small ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pandas as pd
import pytest

from pairlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=4, app_name="pairlens-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pairlens-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_roots(names=("sf0.01", "odd")) -> list[str]:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        return []
    return [f"{base}/{n}" for n in names if os.path.isdir(f"{base}/{n}")]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__) if not isinstance(v, (int, float)) else "n",
                                            v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison of two result tables on the expected columns."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False)), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
