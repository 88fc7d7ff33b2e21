"""Plan properties: join strategy, validation, idempotent re-planning."""

import os

import pytest
from pyspark.sql import functions as F

from veilkit import jobs
from veilkit.operators import access as A
from veilkit.plans import configure as CF
from veilkit.sources.tables import Tables


def test_resolution_plans_no_nested_loop_join(spark, data_dir):
    df = jobs.resolve_access(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_unknown_identities_raise_when_asked(spark, data_dir):
    report = jobs.unknown_identities(spark, os.path.join(data_dir, "sf0.01"))
    assert report.count() > 0
    with pytest.raises(A.UnknownIdentitiesError):
        A.require_known(report, "unknown identities")
    A.require_known(report.limit(0), "unknown identities")


def test_database_filter_keeps_one_database(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    nodes = jobs._nodes(t)
    rules = jobs._valid_rules(t)
    one = nodes.select("database_name").dropna().first()[0]
    n, r = A.select_database(nodes, rules, one)
    assert {x[0] for x in n.select("database_name").distinct().collect()} == {one}
    assert {x[0] for x in r.select("database_name").distinct().collect()} <= {one}


def test_applying_the_masking_plan_then_replanning_plans_nothing(spark, data_dir, scratch_dir):
    """Apply detachments and attachments to the catalog export, then plan again."""
    src = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, src)
    result = CF.plan_masking(t)
    plan = result.plan
    detach = plan.filter("phase = 'detach'")
    attach = plan.filter("phase = 'attach'")
    key = ["database_name", "schema_name", "table_name", "grantee", "grantee_type"]
    current = t.attached_masks.withColumn(
        "column_name", F.get(F.from_json("input_columns", "array<string>"), 0))
    kept = current.join(
        detach.select("database_name", "schema_name", F.col("model_name").alias("table_name"),
                      "column_name", "grantee", "grantee_type", "policy_name"),
        [*key, "column_name", "policy_name"], "left_anti").drop("column_name")
    added = attach.select(
        "policy_name", "database_name", "schema_name", F.col("model_name").alias("table_name"),
        F.to_json(F.array("column_name")).alias("input_columns"), "grantee", "grantee_type",
        "priority")
    applied = kept.unionByName(added)
    folder = f"{scratch_dir}/applied"
    for name in ("manifest_nodes", "masking_docs", "db_objects", "db_columns", "db_identities"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    applied.write.parquet(f"{folder}/attached_masks.parquet")
    again = CF.plan_masking(Tables(spark, folder))
    withheld = {r[0] for r in result.withheld.select("project_name").collect()}
    replanned = again.plan.filter(~F.col("project_name").isin(*withheld)) if withheld else again.plan
    # Kind-mismatched tables keep their held-back detachments until rebuilt.
    held_back = CF.kind_mismatched_tables(jobs.C.eligible_nodes(t.manifest_nodes),
                                          jobs.C.catalog_objects(t.db_objects))
    assert replanned.join(held_back, ["project_name", "database_name", "schema_name",
                                      "model_name"], "left_anti").count() == 0


def test_applying_the_access_plan_gives_the_new_privileges(spark, data_dir):
    """Previous table privileges, minus revokes, plus grants, equal the new ones."""
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    result = CF.plan_access(t)
    withheld = {r[0] for r in result.withheld.select("project_name").collect()}
    objects = jobs.C.catalog_objects(t.db_objects)
    identities = jobs.C.existing_identities(t.db_identities)
    from veilkit.operators.privileges import previous_statements

    def table_privileges(statements):
        out = set()
        for r in statements:
            if r["project_name"] in withheld:
                continue
            words = r["statement"].rstrip(";").split(" ")
            if words[1] == "USAGE":
                continue
            out.add((r["project_name"], r["database_name"], words[1], words[3],
                     " ".join(words[5:])))
        return out

    previous = previous_statements(t.grant_snapshots, objects, identities)
    new = jobs.distinct_privileges(spark, root)
    before = table_privileges(previous.filter("kind = 'grant'").collect())
    plan = result.plan.collect()
    revoked = table_privileges([r for r in plan if r["phase"] == "revoke"])
    granted = table_privileges([r for r in plan if r["phase"] == "grant"])
    after = (before - revoked) | granted
    assert revoked and granted
    assert after == table_privileges(new.filter("kind = 'grant'").collect())


def test_one_large_project_is_resolved_in_many_tasks(spark):
    from veilkit.operators import access as A

    nodes = spark.range(300).selectExpr("'p' project_name", "'d' database_name", "'s' schema_name", "concat('m', id) model_name",
                                        "'table' materialization", "concat('/a/m', id, '/') match_path")
    rules = spark.range(50).selectExpr("'p' project_name", "'d' database_name", "'user' identity_type",
                                       "concat('u', id) identity_name", "'/' rule_path", "'read' access_level")
    pairs = A._spread_join(nodes, rules.drop("rule_path"), ["project_name", "database_name"])
    assert pairs.count() == 15000
    assert pairs.selectExpr("spark_partition_id() p").distinct().count() >= 4
    assert A.access_matrix(nodes, rules).filter("access_level = 'read'").count() == 15000
