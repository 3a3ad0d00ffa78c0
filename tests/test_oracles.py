"""Each job with an SQL statement of its result is compared with DuckDB running it.

Jobs and statements are paired by name: ``plans.<module>.<job>`` and
``plans.<module>.<JOB>_SQL``. Both the regular small tables and the copy with
NULLs, repeated rows and repeated keys are used.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import ledgerlens.plans
from tests.conftest import assert_same_rows, duck_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(ledgerlens.plans.__path__):
        mod = importlib.import_module(f"ledgerlens.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((f"{info.name}.{fn.__name__}", fn, getattr(mod, attr)))
    return sorted(out, key=lambda x: x[0])


PAIRS = _pairs()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, name, fn, sql, dataset):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), dataset)
    got = fn(spark, base)
    cols, rows = duck_rows(base, sql)
    assert_same_rows(got.select(*cols) if set(cols) == set(got.columns) else got, cols, rows)
