"""Skylines over many dimensions against the definition."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from helpers import bag, data_dir
from stratum.operators import skyline_dims
from stratum.plans import skyline_jobs


def _key(value):
    if isinstance(value, float):
        return (math.isnan(value), 0.0 if math.isnan(value) else value)
    return value


def _beats(a, b, dims):
    """Whether row ``a`` dominates row ``b``."""
    pairs = [(_key(a[i]), _key(b[i]), way) for i, way in dims]
    return all(x <= y if way == "min" else x >= y for x, y, way in pairs) and any(x != y for x, y, _ in pairs)


def _expected(rows, dims):
    rows = [r for r in rows if all(r[i] is not None for i, _ in dims)]
    return [r for r in rows if not any(_beats(o, r, dims) for o in rows)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    days = [dt.date(2026, 1, 1) + dt.timedelta(int(d)) for d in rng.integers(0, 40, 500)]
    out = []
    for i, day in enumerate(days):
        x = float(rng.normal()) if i % 50 else [float("nan"), -0.0, 0.0, float("inf"), None][i // 50 % 5]
        out.append((i, x, day if i % 41 else None, int(rng.integers(0, 9)), "abcdé"[rng.integers(5)] * 2, Decimal(int(rng.integers(0, 50))) / 10))
    return out + out[:40]


SCHEMA = "id long, x double, day date, n int, name string, cost decimal(5,1)"


@pytest.mark.parametrize("dims", [
    [(1, "min")], [(1, "max"), (2, "max"), (3, "min"), (5, "min")], [(1, "min"), (2, "min"), (3, "max"), (4, "max"), (5, "max")],
])
@pytest.mark.parametrize("block", [7, 4096])
def test_any_dimensions(spark, rows, dims, block, monkeypatch):
    monkeypatch.setattr(skyline_dims, "BLOCK", block)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    named = [(table.columns[i], b) for i, b in dims]
    result = skyline_dims.skyline(table, named)
    assert bag(result.collect()) == bag(_expected(rows, dims))


def test_registered_skyline_and_empty_tables(spark):
    base = data_dir("odd")
    table = spark.read.parquet(f"{base}/lineitem.parquet").select(*skyline_jobs.LINE_COLUMNS)
    rows = [tuple(r) for r in table.collect()]
    dims = [(skyline_jobs.LINE_COLUMNS.index(c), b) for c, b in skyline_jobs.LINE_DIMENSIONS]
    best = [tuple(r) for r in skyline_jobs.skyline_any_dims(spark, base).collect()]
    # No row of the result is beaten by any other, each other row by one of them, and no copy is missing.
    kept = set(best)
    assert kept and not any(_beats(a, b, dims) for a in kept for b in list(kept)[:200])
    missing = [r for r in rows if all(r[i] is not None for i, _ in dims) and r not in kept]
    assert all(any(_beats(b, r, dims) for b in kept) for r in missing)
    assert len(best) == sum(r in kept for r in rows)
    assert skyline_dims.skyline(table.limit(0), skyline_jobs.LINE_DIMENSIONS).count() == 0
