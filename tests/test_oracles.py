"""Each job with a SQL statement of its result beside it, compared with
DuckDB over the same tables: the regular tables and the small odd-rows copy
(NULLs, repeated rows, repeated keys)."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import metricforge.plans as plans
from oracle import compare, duck

SQL = {p.stem: p.read_text() for p in sorted(Path(plans.__file__).parent.glob("*.sql"))}


def job(name):
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"metricforge.plans.{info.name}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    extra, missing = compare(job(name)(spark, source), duck(source), SQL[name])
    assert not extra and not missing, (extra[:3], missing[:3])
