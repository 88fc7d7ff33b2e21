"""Governed nodes from compiled manifests, and warehouse catalog exports.

A *node* is a table the project builds and governs: its own seeds,
snapshots and non-ephemeral models. The node key is
``(project_name, database_name, schema_name, model_name)``; carrying the
project and database in every key lets one job cover many projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_KEY = ["project_name", "database_name", "schema_name", "model_name"]
OBJECT_KEY = ["database_name", "schema_name", "model_name"]
IDENTITY_KEY = ["identity_type", "identity_name"]


def node_kind(unique_id: Column) -> Column:
    """The node kind: the text of ``unique_id`` before its first dot."""
    return F.substring_index(unique_id, ".", 1)


def eligible_nodes(manifest: DataFrame) -> DataFrame:
    """Keep each project's governable nodes from raw manifest rows.

    A node qualifies when its package is the project itself and its kind is
    seed, snapshot, or model with a materialization other than exactly
    ``ephemeral``. Tests, analyses and nodes of shared packages are dropped.
    Rows repeated whole count once; ``\\`` path separators become ``/``.
    """
    kind = node_kind(F.col("unique_id"))
    keep = ((F.col("package_name") == F.col("project_name"))
            & (kind.isin("seed", "snapshot")
               | ((kind == "model") & (F.col("materialized") != "ephemeral"))))
    return (manifest
            .filter(keep)
            .dropDuplicates(["project_name", "unique_id"])
            .select(
                "project_name", "database_name", "schema_name",
                F.col("name").alias("model_name"),
                kind.alias("model_type"),
                F.col("materialized").alias("materialization"),
                F.translate("original_file_path", "\\", "/").alias("path"),
                F.col("unique_id")))


def match_path(model_type: Column, path: Column) -> Column:
    """Folder-style path that access rules are matched against.

    ``/`` plus the file path, with every ``.sql`` (models, snapshots) or
    ``.csv`` (seeds) replaced by ``/`` so a rule can name one table. Other
    extensions such as ``.py`` stay as they are.
    """
    replaced = (F.when(model_type == "seed", F.regexp_replace(path, r"\.csv", "/"))
                .otherwise(F.regexp_replace(path, r"\.sql", "/")))
    return F.concat(F.lit("/"), replaced)


def match_paths(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("match_path", match_path(F.col("model_type"), F.col("path")))


def expected_kind(materialization: Column) -> Column:
    """Object kind a node should have in the warehouse: view or table."""
    return F.when(F.lower(materialization) == "view", F.lit("view")).otherwise(F.lit("table"))


def catalog_objects(db_objects: DataFrame) -> DataFrame:
    """Existing objects with their kind; only ``base table`` counts as a table."""
    return db_objects.select(
        F.col("table_catalog").alias("database_name"),
        F.col("table_schema").alias("schema_name"),
        F.col("table_name").alias("model_name"),
        F.when(F.lower("table_type") == "base table", F.lit("table"))
        .otherwise(F.lit("view")).alias("object_kind"))


def union_identities(users: DataFrame, roles: DataFrame, groups: DataFrame) -> DataFrame:
    """All identities tagged by type; duplicates are kept."""
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("identity_type"),
                         F.col(df.columns[0]).alias("identity_name"))
    return tagged(users, "user").unionByName(tagged(roles, "role")).unionByName(
        tagged(groups, "group"))


def identities_of_type(identities: DataFrame, identity_type: str) -> DataFrame:
    """The distinct names of one identity type."""
    return (identities.filter(F.col("identity_type") == identity_type)
            .select("identity_name").distinct())


def existing_identities(db_identities: DataFrame) -> DataFrame:
    """Distinct ``(identity_type, identity_name)`` pairs of the warehouse."""
    return db_identities.select(*IDENTITY_KEY).distinct()


def node_tables(nodes: DataFrame) -> DataFrame:
    """Distinct governed table keys per project."""
    return nodes.select(*NODE_KEY).distinct()


def first_input_column(input_columns: Column) -> Column:
    """The masked column of an attachment: element 0 of its JSON array."""
    return F.get(F.from_json(input_columns, "array<string>"), 0)


def current_attachments(attached_masks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attachments now present on each project's governed tables.

    One row per attachment row whose table is governed by the project,
    whether or not the project's configuration names it; repeated rows stay.
    """
    tables = node_tables(nodes).withColumnRenamed("model_name", "table_name")
    return (attached_masks
            .join(tables, ["database_name", "schema_name", "table_name"], "inner")
            .select("project_name", "database_name", "schema_name",
                    F.col("table_name").alias("model_name"),
                    first_input_column(F.col("input_columns")).alias("column_name"),
                    "grantee", "grantee_type", "policy_name", "priority"))


def orphan_attachments(attached_masks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attachments on tables that no project governs, with repeat counts."""
    tables = nodes.select("database_name", "schema_name",
                          F.col("model_name").alias("table_name")).distinct()
    return (attached_masks
            .join(tables, ["database_name", "schema_name", "table_name"], "left_anti")
            .withColumn("column_name", first_input_column(F.col("input_columns")))
            .groupBy("database_name", "schema_name", "table_name", "column_name",
                     "grantee", "grantee_type", "policy_name")
            .agg(F.count(F.lit(1)).alias("rows")))


def column_types(db_columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Column rows of just the tables listed in ``tables`` (by object key)."""
    cols = db_columns.select(
        F.col("table_catalog").alias("database_name"),
        F.col("table_schema").alias("schema_name"),
        F.col("table_name").alias("model_name"),
        "column_name", "ordinal_position", "data_type")
    return cols.join(tables.select(*OBJECT_KEY).distinct(), OBJECT_KEY, "left_semi")
