"""Fixed schemas for the governance input tables and a reader for them.

Every input is read with its declared schema, never an inferred one, so a
drifting export fails loudly at the scan instead of deep inside a join, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "manifest_nodes": (
        "node_row_id bigint, project_name string, unique_id string, package_name string, "
        "name string, database_name string, schema_name string, materialized string, "
        "original_file_path string, generated_at timestamp_ntz"),
    "access_docs": "doc_id bigint, project_name string, submitted_at timestamp_ntz, body string",
    "masking_docs": "doc_id bigint, project_name string, submitted_at timestamp_ntz, body string",
    "db_identities": "identity_name string, identity_type string, created_at timestamp_ntz",
    "role_members": "member_name string, member_type string, parent_name string, parent_type string",
    "db_objects": "table_catalog string, table_schema string, table_name string, table_type string",
    "db_columns": (
        "table_catalog string, table_schema string, table_name string, column_name string, "
        "ordinal_position int, data_type string"),
    "attached_masks": (
        "policy_name string, database_name string, schema_name string, table_name string, "
        "input_columns string, grantee string, grantee_type string, priority int"),
    "grant_snapshots": (
        "project_name string, database_name string, schema_name string, model_name string, "
        "materialization string, identity_type string, identity_name string, "
        "grants array<string>, revokes array<string>, created_timestamp timestamp_ntz"),
    "db_grants": (
        "database_name string, schema_name string, table_name string, privilege string, "
        "grantee string, grantee_type string"),
    "build_runs": (
        "run_row_id bigint, invocation_id string, project_name string, unique_id string, "
        "materialized string, full_refresh boolean, status string, finished_at timestamp_ntz"),
    "access_log": (
        "request_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, user_name string, "
        "database_name string, schema_name string, table_name string, action string, "
        "query_text string"),
    "member_records": (
        "record_id bigint, email string, full_name string, country_code string, age smallint, "
        "loyalty_points int, account_no bigint, balance decimal(12,2), risk_score float, "
        "lifetime_value double, is_vip boolean, birth_date date, signed_up_at timestamp_ntz, "
        "last_login_at timestamp, call_time string, call_time_tz string, profile_json string, "
        "ingested_at timestamp_ntz"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
