"""Every named query with a reference SQL file must give the same rows as DuckDB."""

import os

import pytest

from shelfwise.plans import named
from tests.compare import assert_same, reference_sql, reference_sql_files
from tests.conftest import data_dir

NAMES = sorted(reference_sql_files())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = getattr(named, name)(spark, root)
    assert_same(df, root, reference_sql(name))
