"""Versioned snapshots: visibility, restarts, empty versions, idempotent plans."""

import datetime as dt
import os

from pyspark.sql import functions as F

from veilkit import jobs
from veilkit.operators import access as A
from veilkit.sources import snapshots as S

SCHEMA = "project_name string, value int"


def test_publish_and_read_latest_per_project(spark, scratch_dir):
    base = f"{scratch_dir}/snap"
    one = spark.createDataFrame([("p1", 1), ("p2", 2)], SCHEMA)
    S.publish_snapshot(one, one.select("project_name"), base, "2026-01-01T00:00:00")
    two = spark.createDataFrame([("p1", 10)], SCHEMA)
    projects = spark.createDataFrame([("p1",), ("p2",)], "project_name string")
    written = S.publish_snapshot(two, projects, base, "2026-02-01T00:00:00")
    assert [r["value"] for r in written.collect()] == [10]
    schema = written.schema
    latest = {(r["project_name"], r["value"]) for r in S.read_latest(spark, base, schema).collect()}
    # p2 published an empty version in February, which hides its January rows.
    assert latest == {("p1", 10)}


def test_uncommitted_attempt_is_invisible_and_restart_replaces_it(spark, scratch_dir):
    base = f"{scratch_dir}/snap"
    rows = spark.createDataFrame([("p1", 1)], SCHEMA)
    version = S.version_name("2026-03-01T00:00:00")
    # A stopped run: rows written, no commit record.
    rows.withColumn("value", F.lit(999)).withColumn(
        "created_timestamp", F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz")
    ).write.parquet(f"{base}/rows/{version}/a00000000000000000000dead")
    rows.select("project_name").write.parquet(f"{base}/projects/{version}/a00000000000000000000dead")
    schema = rows.withColumn("created_timestamp", F.lit(None).cast("timestamp_ntz")).schema
    assert S.read_latest(spark, base, schema).count() == 0
    S.publish_snapshot(rows, rows.select("project_name"), base, "2026-03-01T00:00:00")
    S.publish_snapshot(rows, rows.select("project_name"), base, "2026-03-01T00:00:00")
    got = [(r["project_name"], r["value"]) for r in S.read_latest(spark, base, schema).collect()]
    assert got == [("p1", 1)]


def test_republishing_the_matrix_plans_nothing(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    published = jobs.publish_access_snapshot(spark, root, "2026-07-01T00:00:00",
                                             publish_to=f"{scratch_dir}/pub")
    # The published rows become the previous state: the new state adds and
    # removes nothing against it.
    new = jobs.distinct_privileges(spark, root)
    t_objects = jobs.catalog_objects(spark, root)
    from veilkit.operators.privileges import previous_statements
    from veilkit.sources.catalog import existing_identities
    from veilkit.sources.tables import Tables
    identities = existing_identities(Tables(spark, root).db_identities)
    previous = previous_statements(published, t_objects, identities)
    grants = A.statements_to_add(new.filter("kind = 'grant'"), previous.filter("kind = 'grant'"))
    revokes = A.statements_to_add(previous.filter("kind = 'revoke'"),
                                  new.filter("kind = 'revoke'"))
    assert grants.count() == 0 and revokes.count() == 0


def test_publishing_some_projects_again_hides_no_other(spark, scratch_dir):
    base = f"{scratch_dir}/snap"
    both = spark.createDataFrame([("p1", 1), ("p2", 2)], SCHEMA)
    schema = S.publish_snapshot(both, both.select("project_name"), base, "2026-01-01T00:00:00").schema
    one = spark.createDataFrame([("p1", 10)], SCHEMA)
    S.publish_snapshot(one, one.select("project_name"), base, "2026-01-01T00:00:00")
    got = {(r["project_name"], r["value"]) for r in S.read_latest(spark, base, schema).collect()}
    assert got == {("p1", 10), ("p2", 2)}


def test_configuring_twice_plans_nothing_the_second_time(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    first = jobs.configure_access(spark, root, publish_to=f"{scratch_dir}/pub")
    assert first.count() > 0
    again = jobs.configure_access(spark, root, publish_to=f"{scratch_dir}/pub", published_in=f"{scratch_dir}/pub")
    assert again.count() == 0
