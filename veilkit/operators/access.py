"""Resolve folder-scoped access rules and reconcile privileges.

Rules come from each project's current access document; nodes from its
manifest. A rule matches a node when the node's match path starts with the
rule path; the deepest match wins, even when it lowers access. Matching is
planned as an equi-join: every node is exploded into its ``/``-aligned
ancestor paths and joined to rules on ``(project, database, path)``, so
the work is a hash join instead of a nested-loop prefix test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.sources.catalog import (
    IDENTITY_KEY,
    NODE_KEY,
    OBJECT_KEY,
    expected_kind,
)

# Table privileges implied by each access level. Schema usage is granted
# with every level and never revoked.
LEVEL_PRIVILEGES: dict[str, tuple[str, ...]] = {
    "read": ("SELECT",),
    "write": ("INSERT", "UPDATE"),
    "read_write": ("SELECT", "INSERT", "UPDATE"),
    "all": ("ALL",),
}

RULE_KEY = ["project_name", "database_name", *IDENTITY_KEY]
MATRIX_KEY = [*NODE_KEY, *IDENTITY_KEY]


def level_privileges(level: Column) -> Column:
    """Array of table privileges for an access level; empty for NULL."""
    lookup = F.create_map(*[x for lvl, privs in LEVEL_PRIVILEGES.items()
                            for x in (F.lit(lvl), F.array(*[F.lit(p) for p in privs]))])
    return F.coalesce(F.element_at(lookup, level), F.array().cast("array<string>"))


def grantee_sql(identity_type: Column, identity_name: Column) -> Column:
    """Grantee as written in a statement: ``"u"``, ``ROLE "r"``, ``GROUP "g"`` or ``PUBLIC``."""
    quoted = F.concat(F.lit('"'), identity_name, F.lit('"'))
    return (F.when(identity_type == "role", F.concat(F.lit("ROLE "), quoted))
            .when(identity_type == "group", F.concat(F.lit("GROUP "), quoted))
            .when(identity_type == "public", F.lit("PUBLIC"))
            .otherwise(quoted))


def grant_statement(privilege: Column, schema: Column, model: Column, grantee: Column) -> Column:
    return F.concat(F.lit("GRANT "), privilege, F.lit(" ON "), schema, F.lit("."), model,
                    F.lit(" TO "), grantee, F.lit(";"))


def usage_statement(schema: Column, grantee: Column) -> Column:
    return F.concat(F.lit("GRANT USAGE ON SCHEMA "), schema, F.lit(" TO "), grantee, F.lit(";"))


def revoke_statement(privilege: Column, schema: Column, model: Column, grantee: Column) -> Column:
    return F.concat(F.lit("REVOKE "), privilege, F.lit(" ON "), schema, F.lit("."), model,
                    F.lit(" FROM "), grantee, F.lit(";"))


def normalised_rule_path(rule_path: Column) -> Column:
    """Rule path with a final ``/``, as the ancestor join needs."""
    return F.when(rule_path.endswith("/"), rule_path).otherwise(F.concat(rule_path, F.lit("/")))


def path_depth(path: Column) -> Column:
    """Number of ``/`` characters in a path."""
    return F.size(F.split(path, "/")) - 1


def ancestor_paths(match_path: Column) -> Column:
    """Every ``/``-terminated prefix of a match path, from ``/`` down."""
    parts = F.split(match_path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))


def configured_rules(rules: DataFrame) -> DataFrame:
    """Non-null rules with the normalised path used for matching."""
    return (rules.filter(F.col("rule_path").isNotNull())
            .select(*RULE_KEY, "rule_path", "access_level",
                    normalised_rule_path(F.col("rule_path")).alias("key_path")))


# Parts that the nodes of one project are dealt to in joins with its rules.
PROJECT_PARTS = 64


def _spread_join(nodes: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """Join a project's nodes to its rules in many tasks.

    The joined rows far outnumber the input, so a large project must not
    be one task. Nodes are dealt to parts by their key, and the (few) rules
    are repeated for each part. A given number of partitions keeps adaptive
    execution from merging them for their small input.
    """
    spark = nodes.sparkSession
    part = F.pmod(F.xxhash64(*NODE_KEY), F.lit(PROJECT_PARTS))
    dealt = nodes.withColumn("_part", part).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, "_part")
    repeated = rules.withColumn("_part", F.explode(
        F.sequence(F.lit(0), F.lit(PROJECT_PARTS - 1)).cast("array<bigint>")))
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")


def _rule_matches(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    ancestors = nodes.select(
        *NODE_KEY, "materialization",
        F.explode(ancestor_paths(F.col("match_path"))).alias("key_path"))
    return _spread_join(ancestors, configured_rules(rules),
                        ["project_name", "database_name", "key_path"])


def resolve_access(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """One access level per node and identity: the deepest matching rule.

    ``nodes`` are eligible nodes with ``match_path``; ``rules`` are rows of
    a flattened access document (``rule_path`` may be null for identities
    without rules). Pairs with no matching rule are absent.
    """
    matches = _rule_matches(nodes, rules)
    pick = F.max_by(F.struct("access_level", "rule_path"), path_depth(F.col("key_path")))
    return (matches.groupBy(*NODE_KEY, *IDENTITY_KEY)
            .agg(F.first("materialization").alias("materialization"), pick.alias("p"))
            .select(*NODE_KEY, "materialization", *IDENTITY_KEY,
                    F.col("p.access_level").alias("access_level"),
                    F.col("p.rule_path").alias("rule_path")))


def configured_identities(rules: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct identities per project and database, ruleless ones included.

    With ``nodes``, only databases that the project's nodes use are kept.
    """
    ids = rules.select(*RULE_KEY).distinct()
    if nodes is not None:
        used = nodes.select("project_name", "database_name").distinct()
        ids = ids.join(used, ["project_name", "database_name"], "left_semi")
    return ids


def with_statements(rows: DataFrame) -> DataFrame:
    """Add the grant and revoke statement sets implied by ``access_level``."""
    grantee = grantee_sql(F.col("identity_type"), F.col("identity_name"))
    privs = level_privileges(F.col("access_level"))
    grants = F.when(
        F.col("access_level").isNull(), F.array().cast("array<string>")
    ).otherwise(F.concat(
        F.array(usage_statement(F.col("schema_name"), grantee)),
        F.transform(privs, lambda p: grant_statement(
            p, F.col("schema_name"), F.col("model_name"), grantee))))
    revokes = F.transform(privs, lambda p: revoke_statement(
        p, F.col("schema_name"), F.col("model_name"), grantee))
    return (rows.withColumn("grants", F.array_sort(grants))
            .withColumn("revokes", F.array_sort(revokes)))


def access_matrix(nodes: DataFrame, rules: DataFrame,
                  resolved: DataFrame | None = None) -> DataFrame:
    """Every node against every configured identity of its database.

    Unmatched pairs keep a NULL level and empty statement sets. This is the
    dense matrix (nodes x identities); diffs use the sparse resolution,
    which can be passed in as ``resolved`` when it is already computed.
    """
    identities = configured_identities(rules)
    pairs = _spread_join(nodes.select(*NODE_KEY, "materialization"), identities,
                         ["project_name", "database_name"])
    if resolved is None:
        resolved = resolve_access(nodes, rules)
    resolved = resolved.select(*MATRIX_KEY, "access_level")
    dense = pairs.join(resolved, MATRIX_KEY, "left")
    return with_statements(dense).select(
        *NODE_KEY, "materialization", *IDENTITY_KEY, "access_level", "grants", "revokes")


def expand_grants(resolved: DataFrame) -> DataFrame:
    """One row per privilege to grant, plus a schema usage row per node."""
    grantee = grantee_sql(F.col("identity_type"), F.col("identity_name"))
    base = resolved.filter(F.col("access_level").isNotNull())
    table_rows = (base.select(*NODE_KEY, *IDENTITY_KEY, F.explode(
        level_privileges(F.col("access_level"))).alias("privilege"))
        .withColumn("statement", grant_statement(
            F.col("privilege"), F.col("schema_name"), F.col("model_name"), grantee)))
    usage_rows = base.select(
        "project_name", "database_name", "schema_name",
        F.lit(None).cast("string").alias("model_name"), *IDENTITY_KEY,
        F.lit("USAGE").alias("privilege"),
        usage_statement(F.col("schema_name"), grantee).alias("statement"))
    return table_rows.unionByName(usage_rows)


def expand_revokes(resolved: DataFrame) -> DataFrame:
    """One row per table privilege to revoke when access is withdrawn."""
    grantee = grantee_sql(F.col("identity_type"), F.col("identity_name"))
    return (resolved.filter(F.col("access_level").isNotNull())
            .select(*NODE_KEY, *IDENTITY_KEY,
                    F.explode(level_privileges(F.col("access_level"))).alias("privilege"))
            .withColumn("statement", revoke_statement(
                F.col("privilege"), F.col("schema_name"), F.col("model_name"), grantee)))


def live_rows(rows: DataFrame, objects: DataFrame, identities: DataFrame | None) -> DataFrame:
    """Keep rows whose object exists with the expected kind and identity exists.

    ``objects`` comes from :func:`veilkit.sources.catalog.catalog_objects`;
    the expected kind is ``view`` when the lower-cased materialization is
    ``view``, else ``table``. ``identities`` holds existing
    ``(identity_type, identity_name)`` pairs; ``None`` skips that test.
    """
    kinds = objects.select(*OBJECT_KEY, F.col("object_kind").alias("_kind")).distinct()
    kept = (rows.withColumn("_kind", expected_kind(F.col("materialization")))
            .join(kinds, [*OBJECT_KEY, "_kind"], "left_semi")
            .drop("_kind"))
    if identities is not None:
        kept = kept.join(identities.select(*IDENTITY_KEY).distinct(), IDENTITY_KEY, "left_semi")
    return kept


def tagged_statements(grants: Column, revokes: Column) -> Column:
    """Array of ``(kind, statement)`` over both statement arrays."""
    return F.concat(
        F.transform(grants, lambda g: F.struct(F.lit("grant").alias("kind"), g.alias("statement"))),
        F.transform(revokes, lambda r: F.struct(F.lit("revoke").alias("kind"),
                                                r.alias("statement"))))


def distinct_privileges(live: DataFrame) -> DataFrame:
    """Distinct grant and revoke statements per project and database."""
    return (live.select("project_name", "database_name",
                        F.inline(tagged_statements(F.col("grants"), F.col("revokes"))))
            .distinct())


def unknown_identities(rules: DataFrame, nodes: DataFrame, identities: DataFrame) -> DataFrame:
    """Configured identities missing from the warehouse (exact type and name)."""
    return (configured_identities(rules, nodes)
            .join(identities.select(*IDENTITY_KEY).distinct(), IDENTITY_KEY, "left_anti"))


def statements_to_add(new: DataFrame, previous: DataFrame) -> DataFrame:
    """Rows of ``new`` whose ``(project, database, statement)`` is not in ``previous``."""
    key = ["project_name", "database_name", "statement"]
    return new.select(*key).distinct().join(previous.select(*key), key, "left_anti")


def select_database(nodes: DataFrame, rules: DataFrame,
                    database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes and rules of one database, or of every database.

    A given name filters both sides, so a project whose nodes span several
    databases can still be configured one database at a time; with no
    name, every database is kept and an empty input stays empty.
    """
    if database is None:
        return nodes, rules
    keep = F.col("database_name") == database
    return nodes.filter(keep), rules.filter(keep)


class UnknownIdentitiesError(ValueError):
    """Configured identities that do not exist in the warehouse."""


def require_known(report: DataFrame, what: str, limit: int = 20) -> None:
    """Raise when a validation report has rows; names at most ``limit`` of them."""
    sample = report.limit(limit).collect()
    if sample:
        listed = ", ".join("/".join(str(v) for v in row) for row in sample)
        raise UnknownIdentitiesError(f"{what}: {listed}")


def grants_to_add(new: DataFrame, previous: DataFrame) -> DataFrame:
    """New grant statements that the previous state did not hold.

    Both inputs have ``project_name, database_name, kind, statement``.
    """
    return statements_to_add(new.filter(F.col("kind") == "grant"),
                             previous.filter(F.col("kind") == "grant"))


def revokes_to_apply(new: DataFrame, previous: DataFrame) -> DataFrame:
    """Previous revoke statements the new state no longer carries."""
    return statements_to_add(previous.filter(F.col("kind") == "revoke"),
                             new.filter(F.col("kind") == "revoke"))


def rules_for_database(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per project and database of its nodes: node, identity and rule counts."""
    per_db = (nodes.filter(F.col("database_name").isNotNull())
              .groupBy("project_name", "database_name")
              .agg(F.count(F.lit(1)).alias("nodes")))
    several = (per_db.groupBy("project_name")
               .agg((F.count(F.lit(1)) > 1).alias("several_databases")))
    config = (rules.groupBy("project_name", "database_name")
              .agg(F.count_distinct(*IDENTITY_KEY).alias("identities"),
                   F.count("rule_path").alias("rules")))
    return (per_db.join(several, "project_name")
            .join(config, ["project_name", "database_name"], "left")
            .select("project_name", "database_name", "nodes",
                    F.coalesce("identities", F.lit(0)).cast("bigint").alias("identities"),
                    F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
                    "several_databases"))


def shadowed_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that decide no node's level, with the reason.

    ``matches_none`` when no node of the project and database lies under
    the rule path, ``overridden`` when deeper rules always win.
    """
    rule_cols = [*RULE_KEY, "rule_path"]
    all_rules = configured_rules(rules).select(*rule_cols, "access_level").distinct()
    matched = _rule_matches(nodes, rules).select(*rule_cols).distinct()
    decided = resolve_access(nodes, rules).select(*rule_cols).distinct()
    matched_flag = matched.withColumn("_matched", F.lit(True))
    return (all_rules.join(decided, rule_cols, "left_anti")
            .join(matched_flag, rule_cols, "left")
            .select(*rule_cols, "access_level",
                    F.when(F.col("_matched"), F.lit("overridden"))
                    .otherwise(F.lit("matches_none")).alias("reason")))
