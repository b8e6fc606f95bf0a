"""Every query with reference SQL returns exactly the rows DuckDB computes from that SQL, on the
sized tables and on the small tables full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from costlens import catalog
from tests.conftest import data_root
from tests.sql_check import assert_same_rows

CASES = sorted(catalog.reference_sql().items())
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(catalog, name)(spark, data_dir)
    assert_same_rows(df, data_dir, sql)
