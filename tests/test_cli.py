"""The command-line entry runs one job and writes its rows as Parquet."""

import os

from veilkit import jobs
from veilkit.__main__ import job_names, main


def test_cli_writes_the_job_result(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert "resolve_access" in job_names() and "masked_member_records" not in job_names()
    out = os.path.join(scratch_dir, "resolved")
    main(["resolve_access", root, out])
    assert spark.read.parquet(out).count() == jobs.resolve_access(spark, root).count()
