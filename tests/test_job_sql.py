"""Every job that has a SQL statement must return exactly what DuckDB returns for it."""

import os

import pytest

from eventide import plans
from eventide.plans import catalog
from tests.compare import assert_same, duck
from tests.conftest import data_root

NAMES = plans.sql_job_names()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, dataset):
    root = os.path.join(data_root(), dataset)
    job = catalog.JOBS[name]
    assert_same(job(spark, root), duck(root), plans.job_sql(name))
