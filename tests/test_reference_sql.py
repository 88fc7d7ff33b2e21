"""Every job with reference SQL equals DuckDB on the small and the odd tables."""

import os

import pytest

from tests.compare import compare
from veilkit import jobs
from veilkit.reference_sql import reference_sql

SQL = reference_sql()
BATCH_JOBS = sorted(name for name in SQL if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    ok, message = compare(getattr(jobs, name)(spark, root), SQL[name], root)
    assert ok, message
