"""Read raw project files into the input tables.

Compiled manifests are JSON files whose ``nodes`` object maps node ids to
node records; many manifests (one per project and compile) are read in
parallel with one fixed schema and exploded into ``manifest_nodes`` rows.
Policy documents kept as JSON files become ``access_docs`` or
``masking_docs`` rows, one per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = (
    "metadata struct<project_name: string, generated_at: string>, "
    "nodes map<string, struct<unique_id: string, package_name: string, name: string, "
    "database: string, schema: string, original_file_path: string, "
    "config: struct<materialized: string>>>")


def read_manifests(spark: SparkSession, paths: str | list[str],
                   project_name: str | None = None) -> DataFrame:
    """``manifest_nodes`` rows from compiled manifest JSON files.

    The project is the manifest's ``metadata.project_name`` unless
    ``project_name`` is given. ``node_row_id`` is a stable hash of the
    manifest file and node id, so re-reading the same files gives the same
    ids and repeated rows stay recognisable.
    """
    raw = (spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").json(paths)
           .withColumn("_file", F.col("_metadata.file_path")))
    project = F.lit(project_name) if project_name else F.col("metadata.project_name")
    nodes = raw.select(project.alias("project_name"),
                       F.to_timestamp("metadata.generated_at").cast("timestamp_ntz")
                       .alias("generated_at"), "_file",
                       F.explode("nodes").alias("node_id", "node"))
    return nodes.select(
        F.xxhash64("_file", "node_id").alias("node_row_id"),
        "project_name",
        F.coalesce("node.unique_id", "node_id").alias("unique_id"),
        F.col("node.package_name").alias("package_name"),
        F.col("node.name").alias("name"),
        F.col("node.database").alias("database_name"),
        F.col("node.schema").alias("schema_name"),
        F.col("node.config.materialized").alias("materialized"),
        F.col("node.original_file_path").alias("original_file_path"),
        "generated_at")


def read_policy_files(spark: SparkSession, paths: str | list[str],
                      project_name: str) -> DataFrame:
    """One document row per JSON policy file (access or masking).

    ``submitted_at`` is the file's modification time and ``doc_id`` a
    stable hash of its path and content, so the newest file becomes the
    project's current document.
    """
    files = spark.read.format("binaryFile").load(paths)
    body = F.decode(F.col("content"), "UTF-8")
    return files.select(F.xxhash64("path", body).alias("doc_id"),
                        F.lit(project_name).alias("project_name"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("submitted_at"),
                        body.alias("body"))
