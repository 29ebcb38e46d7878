"""Every job that has expected-result SQL returns the same rows as the SQL on DuckDB, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from urnestat.plans.sql import expected_sql

MODULES = ["ballots", "features", "census", "labour", "crime", "dataset", "quality", "models",
           "streams", "election_night"]
SQL = expected_sql()


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"urnestat.plans.{m}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, name, folder):
    root = data_dir(folder)
    df = job(name)(spark, root)
    cols, rows = duckdb_rows(SQL[name], root)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)
