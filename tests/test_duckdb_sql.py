"""Every job with a DuckDB SQL statement returns exactly the rows that statement returns."""

from __future__ import annotations

import pytest

from pagetide.plans import explore, files, loads, series, traffic
from tests.compare import assert_same


def _cases():
    for module in (explore, series, files, loads, traffic):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(module, name, id=name)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", list(_cases()))
def test_matches_duckdb_sql(spark, data_dir, module, name, folder_name):
    folder = f"{data_dir}/{folder_name}"
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, folder), sql, folder)
