"""Deliberate semantic decisions, one test each."""

import decimal
import os

from pyspark.sql import functions as F

from veilkit import jobs
from veilkit.functions import masks as M
from veilkit.sources import snapshots as S


def test_schema_usage_is_granted_but_never_revoked(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    grants = jobs.expand_grants(spark, root)
    revokes = jobs.expand_revokes(spark, root)
    assert grants.filter("privilege = 'USAGE' AND model_name IS NULL").count() > 0
    assert revokes.filter("privilege = 'USAGE'").count() == 0


def test_char_mask_is_cut_and_decimal_mask_fits_or_is_null(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.5"), decimal.Decimal("12.25"))],
                               "small decimal(3,1), wide decimal(12,2)")
    row = df.select(M.mask_decimal(F.col("small"), 3, 1).alias("s"),
                    M.mask_decimal(F.col("wide"), 12, 2).alias("w"),
                    M.mask_char(F.col("small"), 1).alias("c1"),
                    M.mask_char(F.col("small")).alias("c")).first()
    assert row["s"] is None
    assert row["w"] == decimal.Decimal("-999.00")
    assert row["c1"] == "*" and row["c"] == "***"


def test_withheld_projects_publish_nothing(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    withheld = {r[0] for r in jobs.withheld_projects(spark, root).select("project_name").collect()}
    assert withheld
    plan = jobs.configure_project(spark, root, publish_to=f"{scratch_dir}/pub",
                                  as_of="2026-07-01T00:00:00")
    assert plan.filter(F.col("project_name").isin(*withheld)).count() == 0
    schema = spark.createDataFrame([], "project_name string").schema
    for half in ("access", "masking"):
        published = S.read_latest(spark, f"{scratch_dir}/pub/{half}", schema)
        assert published.filter(F.col("project_name").isin(*withheld)).count() == 0
