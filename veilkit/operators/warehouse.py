"""Privileges really held in the warehouse, against those that projects configure.

``held`` is an export of grants: ``database_name, schema_name, table_name``
(null for a privilege on the schema), ``privilege, grantee, grantee_type``.
Privileges are compared in capitals, names exactly, and repeats count once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilkit.operators import access as A
from veilkit.operators.masking import existing_with_expected_kind
from veilkit.operators.privileges import PRIVILEGE_SET_LEVEL, clean_statement, latest_snapshot
from veilkit.sources.catalog import IDENTITY_KEY, NODE_KEY

TABLE = ["database_name", "schema_name", "table_name"]
GRANTEE = ["grantee", "grantee_type"]
RULE = ["project_name", "database_name", *IDENTITY_KEY]


def held_privileges(db_grants: DataFrame) -> DataFrame:
    """Distinct privileges, in capitals."""
    return db_grants.select(*TABLE, F.upper("privilege").alias("privilege"), *GRANTEE).distinct()


def _known_grantees(held: DataFrame, identities: DataFrame) -> DataFrame:
    """Privileges of identities that exist, and of everyone."""
    known = identities.select(F.col("identity_name").alias("grantee"), F.col("identity_type").alias("grantee_type")).distinct()
    return (held.filter("grantee_type <> 'public'").join(known, GRANTEE, "left_semi")
            .unionByName(held.filter("grantee_type = 'public'")))


def governed_tables(nodes: DataFrame, objects: DataFrame) -> DataFrame:
    """Tables of each project that exist with the expected kind."""
    return existing_with_expected_kind(nodes, objects).select(
        "project_name", "database_name", "schema_name", F.col("model_name").alias("table_name")).distinct()


def reconcile(wanted: DataFrame, tables: DataFrame, held: DataFrame, identities: DataFrame) -> DataFrame:
    """Revokes, then grants, that bring held privileges to the wanted ones.

    ``wanted`` has a row for each privilege of the new state (see
    :func:`veilkit.operators.access.expand_grants`); ``tables`` are those to
    bring in line. What others granted is revoked as well; usage of a schema
    never is. Revoking ALL takes every privilege on the table, so the wanted
    ones are granted again.
    """
    key = ["project_name", *TABLE, "privilege", *GRANTEE]
    wanted = wanted.select("project_name", "database_name", "schema_name", F.col("model_name").alias("table_name"), "privilege",
                           F.col("identity_name").alias("grantee"), F.col("identity_type").alias("grantee_type"), "statement").distinct()
    on_tables, on_schemas = wanted.filter("table_name is not null"), wanted.filter("table_name is null")
    present = tables.join(held, TABLE)
    revoked = _known_grantees(present, identities).select(*key).join(on_tables, key, "left_anti")
    lost = revoked.filter("privilege = 'ALL'").select("project_name", *TABLE, *GRANTEE)
    usage = held.filter("table_name is null").drop("table_name")
    grants = (on_tables.join(held, key[1:], "left_anti")
              .unionByName(on_tables.join(lost, lost.columns, "left_semi"))
              .unionByName(on_schemas.join(usage, [c for c in key[1:] if c != "table_name"], "left_anti")))
    grantee = A.grantee_sql(F.col("grantee_type"), F.col("grantee"))
    revokes = revoked.withColumn("statement", A.revoke_statement(
        F.col("privilege"), F.col("schema_name"), F.col("table_name"), grantee))
    columns = ["project_name", "database_name", "phase", "statement"]
    return (revokes.withColumn("phase", F.lit("revoke")).select(*columns)
            .unionByName(grants.withColumn("phase", F.lit("grant")).select(*columns)).distinct())


def grant_drift(snapshots: DataFrame, held: DataFrame, objects: DataFrame, identities: DataFrame) -> DataFrame:
    """Published privileges that are no longer held (``removed``), and held ones never published (``added``).

    Only tables of the latest snapshots that exist with the expected kind are
    compared. Usage of a schema that nobody published is no drift, as it is
    never revoked.
    """
    key = [*TABLE, *GRANTEE, "privilege"]
    latest = latest_snapshot(snapshots)
    live = A.live_rows(latest, objects, identities)
    privilege = F.regexp_extract("statement", r"^GRANT (\S+) ON ", 1)
    on_schema = F.col("statement").startswith("GRANT USAGE ON SCHEMA ")
    published = (live.select("*", F.explode(F.transform("grants", clean_statement)).alias("statement"))
                 .select("database_name", "schema_name", F.when(~on_schema, F.col("model_name")).alias("table_name"),
                         F.col("identity_name").alias("grantee"), F.col("identity_type").alias("grantee_type"),
                         privilege.alias("privilege")).distinct())

    def missing(rows: DataFrame, others: DataFrame, drift: str) -> DataFrame:
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) if c == "table_name" else F.col(f"r.{c}") == F.col(f"o.{c}") for c in key]
        return rows.alias("r").join(others.alias("o"), same, "left_anti").select(*key, F.lit(drift).alias("drift"))

    tables = governed_tables(latest, objects).select(*TABLE).distinct()
    return missing(published, held, "removed").unionByName(
        missing(held.join(tables, TABLE, "left_semi"), published, "added"))


def held_levels(nodes: DataFrame, held: DataFrame, identities: DataFrame) -> DataFrame:
    """Per node and identity, the privileges held on the table and the access level that they make (or null).

    ``nodes`` exist in the warehouse and have ``unique_id`` and ``match_path``.
    """
    tables = nodes.select("project_name", "database_name", "schema_name", F.col("model_name").alias("table_name"),
                          "unique_id", "match_path")
    sets = (_known_grantees(held.filter("table_name is not null"), identities).groupBy(*TABLE, *GRANTEE)
            .agg(F.array_sort(F.collect_set("privilege")).alias("privileges")))
    levels = F.create_map(*[F.lit(x) for pair in PRIVILEGE_SET_LEVEL.items() for x in pair])
    level = F.when(F.array_contains("privileges", "ALL"), F.lit("all")).otherwise(
        F.element_at(levels, F.array_join("privileges", ",")))
    return (tables.join(sets, TABLE).select(
        "project_name", "database_name", "schema_name", F.col("table_name").alias("model_name"), "unique_id", "match_path",
        F.col("grantee_type").alias("identity_type"), F.col("grantee").alias("identity_name"), "privileges", level.alias("access_level")))


def draft_rules(nodes: DataFrame, levels: DataFrame) -> DataFrame:
    """The fewest folder rules that give each identity the levels that it holds, and no more.

    A folder is uniform for an identity if all the project's nodes below it
    have the same level. Each node counts once for every folder above it, and
    a folder is uniform if as many nodes with one level lie below it as there
    are nodes. The rules are the uniform folders that lie in no other one.
    """
    folder = F.explode(A.ancestor_paths(F.col("match_path"))).alias("rule_path")
    place = ["project_name", "database_name", "rule_path"]
    everything = nodes.select("project_name", "database_name", folder).groupBy(*place).agg(F.count("*").alias("nodes"))
    uniform = (levels.filter("access_level is not null and identity_type <> 'public'")
               .select(*RULE, "access_level", folder).groupBy(*RULE, "rule_path")
               .agg(F.count("*").alias("n"), F.min("access_level").alias("access_level"), F.max("access_level").alias("other"))
               .join(everything, place).filter("n = nodes and access_level = other").select(*RULE, "rule_path", "access_level"))
    parent = F.regexp_replace("rule_path", "[^/]*/$", "")
    above = uniform.select(*RULE, F.col("rule_path").alias("_parent"))
    return uniform.withColumn("_parent", parent).join(above, [*RULE, "_parent"], "left_anti").drop("_parent")


def unexpressed_privileges(levels: DataFrame, rules: DataFrame) -> DataFrame:
    """Held privileges that drafted rules can't give: those of everyone, unusual sets, and nodes without a folder of their own."""
    covered = (levels.select(*RULE, "unique_id", F.explode(A.ancestor_paths(F.col("match_path"))).alias("rule_path"))
               .join(rules, [*RULE, "rule_path"], "left_semi").select(*RULE, "unique_id"))
    return levels.join(covered, [*RULE, "unique_id"], "left_anti").select(*NODE_KEY, *IDENTITY_KEY, "privileges")


def _document(rules: list) -> str:
    """One project's rules as the JSON text of an access document."""
    databases: dict = {}
    for rule in sorted(rules):
        folder = databases.setdefault(rule["database_name"], {}).setdefault(
            f"{rule['identity_type']}s", {}).setdefault(rule["identity_name"], {})
        for name in rule["rule_path"][1:-1].split("/") if rule["rule_path"] != "/" else []:
            folder = folder.setdefault(name, {})
        folder["+access_level"] = rule["access_level"]
    return json.dumps({"databases": databases}, ensure_ascii=False)


def draft_documents(rules: DataFrame) -> DataFrame:
    """``project_name`` and ``body``: the rules of each project as one document."""
    body = F.udf(lambda rules: _document(rules), "string")(F.collect_list(F.struct(
        "database_name", "identity_type", "identity_name", "rule_path", "access_level")))
    return rules.groupBy("project_name").agg(body.alias("body"))
