"""Results do not depend on the session time zone."""

import os

import pytest
from veilkit import jobs

NAMES = ["denied_requests_by_table_daily", "snapshot_version_diff", "mask_constant_families"]


@pytest.fixture()
def half_hour_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_publish_stamp_is_zone_free(spark, data_dir, scratch_dir, half_hour_zone):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.publish_masking_snapshot(spark, root, "2026-07-01T00:00:00",
                                         publish_to=f"{scratch_dir}/pub")
    stamps = {r["created_timestamp"].isoformat() for r in rows.select("created_timestamp").collect()}
    assert stamps == {"2026-07-01T00:00:00"}
