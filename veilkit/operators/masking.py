"""Resolve masking configuration against the warehouse and reconcile it.

The desired state is one attachment per configured column and grantee: a
mask for ``public`` and an unmask for each listed user and role. The
current state is what the catalog export says is attached. The attachment
key is ``(database, schema, model, column, grantee, grantee_type)``; the
policy name plays no part in the diff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.functions.masks import FAMILIES, family_of_type_name
from veilkit.sources.catalog import (
    NODE_KEY,
    OBJECT_KEY,
    expected_kind,
    node_kind,
)
from veilkit.sources.documents import COLUMN_RULE_TYPE, latest_document

ATTACH_KEY = [*NODE_KEY, "column_name", "grantee", "grantee_type"]
UNMASK_PRIORITY = 10
PUBLIC_PRIORITY = 0


def policy_name(project: Column, kind: str, family: Column) -> Column:
    """``<project>_mask_<family>`` or ``<project>_unmask_<family>``."""
    return F.concat(project, F.lit(f"_{kind}_"), family)


def current_masking_entries(entries: DataFrame) -> DataFrame:
    """Entries of each project's current masking document."""
    current = latest_document(entries.select("project_name", "doc_id", "submitted_at").distinct())
    return entries.join(current.select("doc_id"), "doc_id", "left_semi")


def masking_config_rows(nodes: DataFrame, entries: DataFrame) -> DataFrame:
    """Every node with its ordered column rules, or an empty list.

    The first entry (lowest ``entry_order``) whose model name equals the
    node's name wins, even when it has no columns; schema and database are
    not compared.
    """
    first = (current_masking_entries(entries)
             .groupBy("project_name", "model_name")
             .agg(F.min_by("columns", "entry_order").alias("masking_config")))
    return (nodes.join(first, ["project_name", "model_name"], "left")
            .select(*NODE_KEY, "materialization",
                    F.coalesce("masking_config", F.array().cast(COLUMN_RULE_TYPE))
                    .alias("masking_config")))


def existing_with_expected_kind(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Rows whose object exists with the kind its materialization calls for."""
    kinds = objects.select(*OBJECT_KEY, F.col("object_kind").alias("_kind")).distinct()
    return (rows.withColumn("_kind", expected_kind(F.col("materialization")))
            .join(kinds, [*OBJECT_KEY, "_kind"], "left_semi").drop("_kind"))


def masked_columns(config_rows: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per configured column of nodes that exist with the expected kind."""
    return (existing_with_expected_kind(config_rows, objects)
            .select(*NODE_KEY, F.posexplode("masking_config").alias("column_order", "rule"))
            .select(*NODE_KEY, F.col("column_order").cast("int"),
                    F.col("rule.column_name").alias("column_name"),
                    F.col("rule.users_with_access").alias("users_with_access"),
                    F.col("rule.roles_with_access").alias("roles_with_access")))


def grantee_entries(users: Column, roles: Column) -> Column:
    """Array of ``(grantee, grantee_type)``: users, roles, then public."""
    def tagged(names: Column, kind: str) -> Column:
        return F.transform(names, lambda n: F.struct(n.alias("grantee"),
                                                     F.lit(kind).alias("grantee_type")))
    public = F.array(F.struct(F.lit("public").alias("grantee"),
                              F.lit("public").alias("grantee_type")))
    return F.concat(tagged(users, "user"), tagged(roles, "role"), public)


def desired_attachments(columns: DataFrame) -> DataFrame:
    """A public mask per column plus an unmask per listed user and role.

    Each column row is expanded once through a single generator, so the
    input is read in one pass; repeats merge.
    """
    return (columns.select(*NODE_KEY, "column_name", F.inline(grantee_entries(
        F.col("users_with_access"), F.col("roles_with_access"))))
        .distinct())


def policies_to_detach(current: DataFrame, desired: DataFrame) -> DataFrame:
    """Current attachments whose key is not desired, with their policy names."""
    return (current.select(*ATTACH_KEY, "policy_name").distinct()
            .join(desired.select(*ATTACH_KEY), ATTACH_KEY, "left_anti"))


def policies_to_attach(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Desired attachments whose key has no current attachment."""
    return desired.join(current.select(*ATTACH_KEY), ATTACH_KEY, "left_anti")


def unknown_grantees(to_attach: DataFrame, identities: DataFrame) -> DataFrame:
    """Users and roles of new attachments that do not exist with that type."""
    ids = identities.select(F.col("identity_type").alias("grantee_type"),
                            F.col("identity_name").alias("grantee")).distinct()
    return (to_attach.filter(F.col("grantee_type").isin("user", "role"))
            .select("project_name", "grantee", "grantee_type").distinct()
            .join(ids, ["grantee", "grantee_type"], "left_anti"))


def classify_column_types(db_columns: DataFrame) -> DataFrame:
    """Each warehouse column with its masking family, NULL when unsupported."""
    return db_columns.select("table_catalog", "table_schema", "table_name", "column_name",
                             "data_type", family_of_type_name(F.col("data_type")).alias("family"))


def _typed_columns(db_columns: DataFrame) -> DataFrame:
    return (classify_column_types(db_columns)
            .select(F.col("table_catalog").alias("database_name"),
                    F.col("table_schema").alias("schema_name"),
                    F.col("table_name").alias("model_name"),
                    "column_name", "data_type", "family"))


def bind_attachments(to_attach: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Concrete policy and priority per attachment, from the column's real type.

    Public gets the family's mask at priority 0; users and roles get its
    unmask at priority 10. Missing or unsupported columns are dropped here
    and reported by :func:`unmaskable_columns`.
    """
    typed = _typed_columns(db_columns).filter(F.col("family").isNotNull())
    is_public = F.col("grantee_type") == "public"
    return (to_attach.join(typed, [*OBJECT_KEY, "column_name"])
            .select(*ATTACH_KEY,
                    F.when(is_public, policy_name(F.col("project_name"), "mask", F.col("family")))
                    .otherwise(policy_name(F.col("project_name"), "unmask", F.col("family")))
                    .alias("policy_name"),
                    F.when(is_public, F.lit(PUBLIC_PRIORITY))
                    .otherwise(F.lit(UNMASK_PRIORITY)).cast("int").alias("priority")))


def unmaskable_columns(to_attach: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Configured columns that are missing or of an unsupported type."""
    typed = _typed_columns(db_columns)
    cols = to_attach.select(*NODE_KEY, "column_name").distinct()
    return (cols.join(typed, [*OBJECT_KEY, "column_name"], "left")
            .filter(F.col("family").isNull())
            .select(*NODE_KEY, "column_name",
                    F.when(F.col("data_type").isNull(), F.lit("missing"))
                    .otherwise(F.lit("unsupported")).alias("reason"),
                    "data_type"))


def project_policies(projects: DataFrame) -> DataFrame:
    """The thirty mask and unmask policies of each project."""
    families = F.array(*[F.lit(f) for f in FAMILIES])
    kinds = F.array(F.lit("mask"), F.lit("unmask"))
    return (projects.select("project_name", F.explode(families).alias("family"))
            .select("project_name", "family", F.explode(kinds).alias("kind"))
            .select("project_name",
                    F.concat(F.col("project_name"), F.lit("_"), F.col("kind"), F.lit("_"),
                             F.col("family")).alias("policy_name"),
                    "family", "kind"))


def missing_policies(projects: DataFrame, registered: DataFrame) -> DataFrame:
    """Project policies whose name is not registered yet."""
    names = registered.select("policy_name").distinct()
    return project_policies(projects.select("project_name").distinct()).join(
        names, "policy_name", "left_anti").select("project_name", "policy_name", "family", "kind")


def tables_with_attachments(db_objects: DataFrame, attached_masks: DataFrame) -> DataFrame:
    """Every warehouse object with whether any policy is attached to it."""
    key = ["database_name", "schema_name", "table_name"]
    attached = attached_masks.select(*key).distinct().withColumn("_has", F.lit(True))
    objects = db_objects.select(F.col("table_catalog").alias("database_name"),
                                F.col("table_schema").alias("schema_name"), "table_name")
    return (objects.join(attached, key, "left")
            .select(*key, F.coalesce("_has", F.lit(False)).alias("has_attachments")))


def _build_nodes(build_runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Successful builds with their eligible node's table, when there is one."""
    node_cols = nodes.select("project_name", "unique_id",
                             F.col("database_name").alias("_db"),
                             F.col("schema_name").alias("_schema"),
                             F.col("model_name").alias("_model"))
    return (build_runs.filter(F.col("status") == "success")
            .join(node_cols, ["project_name", "unique_id"], "left"))


def _table_attached(rows: DataFrame, has_attachments: DataFrame) -> DataFrame:
    flags = has_attachments.groupBy(
        F.col("database_name").alias("_db"), F.col("schema_name").alias("_schema"),
        F.col("table_name").alias("_model")).agg(F.bool_or("has_attachments").alias("_attached"))
    return rows.join(flags, ["_db", "_schema", "_model"], "left")


def remask_decision(materialized: Column, full_refresh: Column, attached: Column) -> Column:
    """Whether a build calls for attaching masks again.

    ``ephemeral`` never; ``table`` and ``view`` always; incremental kinds
    and seeds only on full refresh; snapshots only when nothing is attached
    yet (or the table is missing); anything else never.
    """
    return (F.when(materialized == "ephemeral", F.lit(False))
            .when(materialized.isin("table", "view"), F.lit(True))
            .when(materialized.contains("incremental") | (materialized == "seed"), full_refresh)
            .when(materialized == "snapshot", ~F.coalesce(attached, F.lit(False)))
            .otherwise(F.lit(False)))


def needs_remask(build_runs: DataFrame, nodes: DataFrame, has_attachments: DataFrame) -> DataFrame:
    """Per successful build, whether masking policies must be attached again."""
    rows = _table_attached(_build_nodes(build_runs, nodes), has_attachments)
    return rows.select("run_row_id", "project_name", "unique_id", "materialized", "full_refresh",
                       remask_decision(F.col("materialized"), F.col("full_refresh"),
                                       F.col("_attached")).alias("remask"))


def reapply_masks(build_runs: DataFrame, nodes: DataFrame, config_rows: DataFrame,
                  db_columns: DataFrame, identities: DataFrame,
                  has_attachments: DataFrame) -> DataFrame:
    """Attachments the post-build step makes on each rebuilt table.

    Builds that pass :func:`needs_remask` get, per configured column present
    with a supported type, a public mask and an unmask per existing listed
    user and role. Unknown grantees and missing columns are skipped.
    """
    remask = needs_remask(build_runs, nodes, has_attachments).filter("remask")
    builds = remask.select("run_row_id", "project_name",
                           node_kind(F.col("unique_id")).alias("model_type"),
                           F.get(F.split("unique_id", r"\."), 2).alias("model_name"))
    node_rules = (nodes.select("project_name", "model_type", "model_name", "database_name",
                               "schema_name")
                  .join(config_rows.select(*NODE_KEY, "masking_config"), NODE_KEY))
    rules = (builds.join(node_rules, ["project_name", "model_type", "model_name"])
             .select("run_row_id", *NODE_KEY, F.explode("masking_config").alias("rule")))
    typed = _typed_columns(db_columns).filter(F.col("family").isNotNull())
    cols = (rules.select("run_row_id", *NODE_KEY, F.col("rule.column_name").alias("column_name"),
                         "rule.users_with_access", "rule.roles_with_access")
            .join(typed, [*OBJECT_KEY, "column_name"]))
    ids = identities.select(F.col("identity_type").alias("grantee_type"),
                            F.col("identity_name").alias("grantee")).distinct()
    base = ["run_row_id", "project_name", "schema_name", "model_name", "column_name", "family"]
    expanded = cols.select(*base, F.inline(grantee_entries(F.col("users_with_access"),
                                                           F.col("roles_with_access"))))
    kept = expanded.join(ids.withColumn("_exists", F.lit(True)), ["grantee", "grantee_type"], "left")
    kept = kept.filter((F.col("grantee_type") == "public") | F.col("_exists").isNotNull())
    is_public = F.col("grantee_type") == "public"
    return (kept
            .select("run_row_id", "project_name", "schema_name", "model_name", "column_name",
                    "grantee", "grantee_type",
                    F.when(is_public, policy_name(F.col("project_name"), "mask", F.col("family")))
                    .otherwise(policy_name(F.col("project_name"), "unmask", F.col("family")))
                    .alias("policy_name"),
                    F.when(is_public, F.lit(PUBLIC_PRIORITY))
                    .otherwise(F.lit(UNMASK_PRIORITY)).cast("int").alias("priority"))
            .dropDuplicates(["run_row_id", "column_name", "grantee", "grantee_type"]))


def masking_gap(build_runs: DataFrame, nodes: DataFrame, config_rows: DataFrame,
                has_attachments: DataFrame) -> DataFrame:
    """Incremental or seed builds that left configured tables unmasked."""
    skipped = (build_runs
               .filter((F.col("status") == "success") & ~F.col("full_refresh")
                       & (F.col("materialized").contains("incremental")
                          | (F.col("materialized") == "seed"))))
    # A node without a database is still a node, so keys are compared null-safely.
    rules = config_rows.filter(F.size("masking_config") > 0).select(
        "masking_config", *[F.col(k).alias(f"_{k}") for k in NODE_KEY])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in NODE_KEY]
    configured = (nodes.select(*NODE_KEY, "unique_id").join(rules, same)
                  .select("project_name", "unique_id",
                          F.col("database_name").alias("_db"),
                          F.col("schema_name").alias("_schema"),
                          F.col("model_name").alias("_model"),
                          F.size("masking_config").cast("bigint").alias("configured_columns")))
    rows = _table_attached(skipped.join(configured, ["project_name", "unique_id"]),
                           has_attachments)
    return (rows.filter(~F.coalesce("_attached", F.lit(False)))
            .select("run_row_id", "project_name", "unique_id", "finished_at",
                    "configured_columns"))


def mask_coverage(projects: DataFrame, nodes: DataFrame, columns: DataFrame,
                  db_columns: DataFrame, current: DataFrame) -> DataFrame:
    """Per project: columns of its existing tables, configured and publicly masked."""
    col_key = [*NODE_KEY, "column_name"]
    tables = nodes.select(*NODE_KEY).distinct()
    cols = (db_columns.select(F.col("table_catalog").alias("database_name"),
                              F.col("table_schema").alias("schema_name"),
                              F.col("table_name").alias("model_name"), "column_name")
            .join(tables, OBJECT_KEY))
    configured = columns.select(*col_key).distinct().withColumn("_configured", F.lit(True))
    masked = (current.filter(F.col("grantee_type") == "public").select(*col_key).distinct()
              .withColumn("_masked", F.lit(True)))
    per_col = cols.join(configured, col_key, "left").join(masked, col_key, "left")
    counts = (per_col.groupBy("project_name")
              .agg(F.count(F.lit(1)).alias("columns"),
                   F.count_distinct(F.when(F.col("_configured"), F.struct(*col_key)))
                   .alias("configured"),
                   F.count_distinct(F.when(F.col("_masked"), F.struct(*col_key)))
                   .alias("masked")))
    return (projects.select("project_name").distinct().join(counts, "project_name", "left")
            .select("project_name",
                    F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns"),
                    F.coalesce("configured", F.lit(0)).cast("bigint").alias("configured"),
                    F.coalesce("masked", F.lit(0)).cast("bigint").alias("masked"))
            .withColumn("coverage", F.when(F.col("columns") > 0,
                                           F.col("masked") / F.col("columns"))))


def policy_family_mismatch(current: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Attachments whose policy is not the one the column type and grantee call for."""
    typed = _typed_columns(db_columns).select(*OBJECT_KEY, "column_name", "family")
    expected = F.when(
        F.col("family").isNotNull(),
        F.when(F.col("grantee_type") == "public",
               policy_name(F.col("project_name"), "mask", F.col("family")))
        .otherwise(policy_name(F.col("project_name"), "unmask", F.col("family"))))
    return (current.join(typed, [*OBJECT_KEY, "column_name"], "left")
            .withColumn("expected_policy", expected)
            .filter(F.col("expected_policy").isNull()
                    | (F.col("policy_name") != F.col("expected_policy")))
            .select(*ATTACH_KEY, "policy_name", "expected_policy").distinct())


def draft_rules(attachments: DataFrame, nodes: DataFrame, objects: DataFrame) -> DataFrame:
    """Per masked column, who reads it in clear now: the rules that keep every mask as it is.

    Documents name models without their schema, so models that share a name
    within a project get no rules, nor do those missing in the warehouse.
    Columns that no mask hides from everyone stay out, as naming them would mask them.
    """
    single = nodes.groupBy("project_name", "model_name").agg(F.count("*").alias("n")).filter("n = 1").drop("n")
    table = ["project_name", "database_name", "schema_name", "model_name"]
    tables = (existing_with_expected_kind(nodes, objects).select(*table)
              .join(single, ["project_name", "model_name"], "left_semi"))

    def grantees(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("grantee_type") == kind, F.col("grantee"))))

    return (attachments.filter("column_name is not null").join(tables, table, "left_semi")
            .groupBy("project_name", "model_name", "column_name")
            .agg(F.max(F.col("grantee_type") == "public").alias("masked"),
                 grantees("user").alias("users_with_access"), grantees("role").alias("roles_with_access"))
            .filter("masked").drop("masked"))


def draft_documents(rules: DataFrame) -> DataFrame:
    """``project_name`` and ``body``: the rules of each project as one masking document."""
    access = F.struct("users_with_access", "roles_with_access")
    models = rules.groupBy("project_name", "model_name").agg(F.sort_array(F.collect_list(
        F.struct("column_name", access.alias("access")))).alias("columns"))
    columns = F.transform("columns", lambda c: F.create_map(c.column_name, c.access))
    entries = models.select("project_name", "model_name", columns.alias("columns")).select(
        "project_name", F.to_json(F.create_map("model_name", F.struct("columns"))).alias("entry"))
    return entries.groupBy("project_name").agg(F.concat(
        F.lit('{"configuration":['), F.array_join(F.array_sort(F.collect_list("entry")), ","), F.lit("]}")).alias("body"))
