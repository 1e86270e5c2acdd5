"""Every job with reference SQL matches DuckDB over the same tables, on the
smallest set and on the odd set (nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from oracle import assert_matches

MODULES = ("workforce", "incidents", "runs", "chat", "mail", "tickets", "sheets", "cycle", "operations")


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"switchyard.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod, attr[:-4].lower(), id=f"{name}.{attr[:-4].lower()}"))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,query", CASES)
def test_matches_reference_sql(spark, data_dir, folder, mod, query):
    root = f"{data_dir}/{folder}"
    df = getattr(mod, query)(spark, root)
    assert_matches(df, root, getattr(mod, query.upper() + "_SQL"))
