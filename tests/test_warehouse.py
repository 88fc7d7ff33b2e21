"""Configured access against what the warehouse holds, document by document and user by user."""

import datetime as dt
import json
import os
import re

import pytest

from veilkit import jobs
from veilkit.operators import access as A
from veilkit.operators import warehouse as W
from veilkit.plans import configure
from veilkit.sources import catalog, documents
from veilkit.sources.tables import SCHEMAS, Tables

STATEMENT = re.compile(r'(GRANT|REVOKE) (\S+) ON (SCHEMA )?([^ .]+)\.?(\S*) (?:TO|FROM) (?:(PUBLIC)|(?:(ROLE|GROUP) )?"(.*)");')


class Inputs:
    """Made-up tables of one small project, standing in for a folder of inputs."""

    def __init__(self, spark, **tables):
        self.spark = spark
        for name, schema in SCHEMAS.items():
            setattr(self, name, spark.createDataFrame(tables.get(name, []), schema))


def node(name, path):
    return (None, "p", f"model.p.{name}", "p", name, "db", "s", "table", path, None)


NODES = [node("a", "models/x/a.sql"), node("b", "models/x/b.sql"), node("c", "models/c.sql"), node("d", "models/y/d.py")]
OBJECTS = [("db", "s", name, "BASE TABLE") for name in "abcd"]
PEOPLE = [("ann", "user", None), ("bob", "user", None), ("crew", "role", None)]


def document(**users):
    return json.dumps({"databases": {"db": {"users": users}}})


def written(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def apply(held, plan):
    """The privileges held after a plan was carried out: revokes first, and revoking ALL takes every one on the table."""
    held = {(d, s, t, p.upper(), g, k) for d, s, t, p, g, k in held}
    for row in sorted(plan, key=lambda r: r["phase"] == "grant"):
        verb, privilege, on_schema, schema, table, public, kind, name = STATEMENT.fullmatch(row["statement"]).groups()
        at = (row["database_name"], schema, None if on_schema else table)
        who = ("public", "public") if public else (name, (kind or "user").lower())
        if verb == "GRANT":
            held.add((*at, privilege, *who))
        else:
            held = {h for h in held if not (h[:3] == at and h[4:] == who and privilege in ("ALL", h[3]))}
    return held


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reconciling_after_applying_the_plan_plans_nothing(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    state = configure.access_state(t)
    named = documents.document_databases(t.access_docs)
    tables = W.governed_tables(state.nodes, state.objects).join(named, ["project_name", "database_name"], "left_semi")
    wanted = A.expand_grants(state.live)

    def plan(held):
        return W.reconcile(wanted, tables, W.held_privileges(held), state.identities)

    first = plan(t.db_grants).collect()
    assert {r["phase"] for r in first} == {"revoke", "grant"}
    held = apply([(r.database_name, r.schema_name, r.table_name, r.privilege, r.grantee, r.grantee_type) for r in t.db_grants.collect()], first)
    assert plan(spark.createDataFrame(sorted(held, key=str), SCHEMAS["db_grants"])).count() == 0


def test_revoking_all_makes_other_grants_due_again(spark, scratch_dir):
    held = [("db", "s", "a", "all", "ann", "user"), ("db", "s", "a", "SELECT", "ann", "user"), ("db", "s", None, "usage", "ann", "user"),
            ("db", "s", "b", "DELETE", "public", "public"), ("db", "s", "b", "SELECT", "gone", "user"), ("db", "s", "c", "SELECT", "ann", "user")]
    root = written(spark, scratch_dir, manifest_nodes=NODES, db_objects=OBJECTS[:3], db_identities=PEOPLE, db_grants=held,
                   access_docs=[(1, "p", dt.datetime(2026, 1, 1), document(ann={"models": {"x": {"a": {"+access_level": "read"}}}}))])
    got = {(r["phase"], r["statement"]) for r in jobs.reconcile_warehouse_access(spark, root).collect()}
    assert got == {("revoke", 'REVOKE ALL ON s.a FROM "ann";'), ("revoke", "REVOKE DELETE ON s.b FROM PUBLIC;"),
                   ("revoke", 'REVOKE SELECT ON s.c FROM "ann";'), ("grant", 'GRANT SELECT ON s.a TO "ann";')}


def test_drift_finds_made_and_removed_grants(spark):
    grants = ['GRANT USAGE ON SCHEMA s TO \\"ann\\";', 'GRANT SELECT ON s.a TO \\"ann\\";', 'GRANT INSERT ON s.a TO \\"ann\\";']
    row = ("p", "db", "s", "a", "table", "user", "ann", grants, [], dt.datetime(2026, 1, 1))
    t = Inputs(spark, db_objects=OBJECTS, db_identities=PEOPLE,
               grant_snapshots=[row, (*row[:3], "b", *row[4:7], [], [], row[9])],
               db_grants=[("db", "s", "a", "select", "ann", "user"), ("db", "s", "b", "ALL", "public", "public"),
                          ("db", "s", "c", "ALL", "ann", "user"), ("db", "s", None, "USAGE", "bob", "user")])
    rows = W.grant_drift(t.grant_snapshots, W.held_privileges(t.db_grants), catalog.catalog_objects(t.db_objects), t.db_identities)
    assert {(r.table_name, r.grantee, r.privilege, r.drift) for r in rows.collect()} == {
        (None, "ann", "USAGE", "removed"), ("a", "ann", "INSERT", "removed"), ("b", "public", "ALL", "added")}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_drafted_documents_give_everyone_their_level_again(spark, data_dir, scratch_dir, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    rules = jobs.draft_access_docs(spark, root, publish_to=scratch_dir)
    stored = os.path.join(scratch_dir, os.listdir(scratch_dir)[0])
    drafts = spark.createDataFrame([(i, r.project_name, dt.datetime(2026, 1, 1), r.body) for i, r in enumerate(
        spark.read.parquet(f"{stored}/documents").collect())], SCHEMAS["access_docs"])
    flat, invalid = documents.parse_access_documents(drafts)
    assert invalid.count() == 0 and sorted(flat.select(*rules.columns).collect()) == sorted(rules.collect()) != []
    nodes = jobs.M.existing_with_expected_kind(catalog.match_paths(catalog.eligible_nodes(t.manifest_nodes)),
                                               catalog.catalog_objects(t.db_objects))
    key = [*catalog.NODE_KEY, *catalog.IDENTITY_KEY]
    levels = {tuple(r[c] for c in key): r["access_level"] for r in W.held_levels(
        nodes, W.held_privileges(t.db_grants), catalog.existing_identities(t.db_identities)).collect()}
    got = {tuple(r[c] for c in key): r["access_level"] for r in A.resolve_access(nodes, flat).collect()}
    assert got and all(levels.get(k) == level for k, level in got.items())
    left = {tuple(r[c] for c in key) for r in spark.read.parquet(f"{stored}/unexpressed").collect()}
    assert left == set(levels) - set(got)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_drafted_masking_documents_keep_all_masks(spark, data_dir, scratch_dir, folder):
    root = os.path.join(data_dir, folder)
    rules = jobs.draft_masking_docs(spark, root, publish_to=scratch_dir)
    stored = os.path.join(scratch_dir, os.listdir(scratch_dir)[0])
    t = Tables(spark, root)
    docs = spark.createDataFrame([(i, r.project_name, dt.datetime(2026, 1, 1), r.body) for i, r in enumerate(
        spark.read.parquet(f"{stored}/documents").collect())], SCHEMAS["masking_docs"])
    docs.write.parquet(f"{scratch_dir}/in/masking_docs.parquet")
    for table in ("manifest_nodes", "db_objects", "attached_masks"):
        os.symlink(os.path.join(root, f"{table}.parquet"), f"{scratch_dir}/in/{table}.parquet")
    drafted = f"{scratch_dir}/in"
    key = ["project_name", "model_name", "column_name"]
    assert rules.count() == jobs.masked_columns(spark, drafted).select(*key).distinct().count() > 0
    assert jobs.validate_masking_docs(spark, drafted).filter("not valid").count() == 0
    assert jobs.policies_to_attach(spark, drafted).count() == 0
    assert jobs.policies_to_detach(spark, drafted).join(rules, key, "left_semi").count() == 0
    left_out = spark.read.parquet(f"{stored}/left_out")
    kept = jobs.current_attachments(spark, drafted).distinct().exceptAll(left_out)
    assert kept.join(rules, key, "left_anti").count() == 0


def test_a_skipped_document_changes_nothing_in_a_replay(spark, scratch_dir):
    read, write = ({"models": {"x": {"+access_level": level}}} for level in ("read", "write"))
    bodies = [document(ann=read), document(ann=write, nobody=write), '{"databases": {"db": {"users": {"ann": {"m": 1}}}}}',
              document(ann=read), document(ann=write), document()]
    docs = [(i, "p", dt.datetime(2026, 1, 1 + i), body) for i, body in enumerate(bodies)]
    root = written(spark, f"{scratch_dir}/in", manifest_nodes=NODES[:1], db_objects=OBJECTS, db_identities=PEOPLE, access_docs=docs + docs[:1])
    got = sorted((r.doc_id, r.phase, r.statement) for r in jobs.replay_access_history(spark, root, publish_to=f"{scratch_dir}/out").collect())
    assert got == [
        (0, "grant", 'GRANT SELECT ON s.a TO "ann";'), (0, "grant", 'GRANT USAGE ON SCHEMA s TO "ann";'),
        (4, "grant", 'GRANT INSERT ON s.a TO "ann";'), (4, "grant", 'GRANT UPDATE ON s.a TO "ann";'),
        (4, "revoke", 'REVOKE SELECT ON s.a FROM "ann";'),
        (5, "revoke", 'REVOKE INSERT ON s.a FROM "ann";'), (5, "revoke", 'REVOKE UPDATE ON s.a FROM "ann";')]
    skipped = spark.read.parquet(f"{scratch_dir}/out/*/skipped").collect()
    assert {r.doc_id: r.reason.split(":")[0] for r in skipped} == {1: "unknown identities", 2: "folder key 'm' at / holds a number"}

def test_an_emptied_project_is_planned_once_and_reports_are_stored(spark, scratch_dir):
    grants, revokes = ['GRANT SELECT ON s.a TO "ann";'], ['REVOKE SELECT ON s.a FROM "ann";']
    root = written(
        spark, f"{scratch_dir}/in", manifest_nodes=NODES, db_objects=OBJECTS, db_identities=PEOPLE,
        access_docs=[(7, "p", dt.datetime(2026, 2, 1), '{"databases": {}}')],
        masking_docs=[(8, "p", dt.datetime(2026, 2, 1), '{"configuration": [{"a": {"columns": [{"ghost": null}]}}]}')],
        grant_snapshots=[("p", "db", "s", "a", "table", "user", "ann", grants, revokes, dt.datetime(2026, 1, 1))])
    out = f"{scratch_dir}/published"
    first = jobs.configure_project(spark, root, publish_to=out, published_in=out)
    assert [r["statement"] for r in first.filter("half = 'access'").collect()] == revokes
    assert jobs.configure_project(spark, root, publish_to=out, published_in=out).filter("half = 'access'").count() == 0
    report = jobs.configure_run_report(spark, root, publish_to=out, published_in=out).collect()
    found = {r["finding"]: (r["subject"], r["blocking"]) for r in report}
    assert found["unmaskable_column"] == ("db.s.a.ghost", False) and set(found) == {"unmaskable_column", "missing_policy"}
    assert sum(r["finding"] == "missing_policy" for r in report) == 30
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
