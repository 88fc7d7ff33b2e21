"""Reading compiled manifests and policy files."""

import json
import os

from veilkit.sources.catalog import eligible_nodes
from veilkit.sources.documents import parse_access_documents
from veilkit.sources.files import read_manifests, read_policy_files


def test_manifests_become_node_rows(spark, scratch_dir):
    # A made-up compiled manifest with a model, a test and a vendor node.
    manifest = {"metadata": {"project_name": "shop", "generated_at": "2026-01-02T03:04:05Z"},
                "nodes": {
                    "model.shop.orders": {"unique_id": "model.shop.orders", "package_name": "shop",
                                          "name": "orders", "database": "dw", "schema": "core",
                                          "original_file_path": "models\\core\\orders.sql",
                                          "config": {"materialized": "table"}},
                    "test.shop.not_null": {"unique_id": "test.shop.not_null",
                                           "package_name": "shop", "name": "not_null",
                                           "database": "dw", "schema": "core",
                                           "original_file_path": "tests/x.sql",
                                           "config": {"materialized": "test"}},
                    "model.vendor.util": {"unique_id": "model.vendor.util",
                                          "package_name": "vendor", "name": "util",
                                          "database": "dw", "schema": "core",
                                          "original_file_path": "models/util.sql",
                                          "config": {"materialized": "view"}}}}
    os.makedirs(f"{scratch_dir}/m")
    with open(f"{scratch_dir}/m/manifest.json", "w") as f:
        json.dump(manifest, f)
    rows = read_manifests(spark, f"{scratch_dir}/m")
    assert rows.count() == 3
    nodes = eligible_nodes(rows).collect()
    assert [(n["model_name"], n["path"], n["materialization"]) for n in nodes] == [
        ("orders", "models/core/orders.sql", "table")]


def test_policy_files_become_documents(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/p")
    body = {"databases": {"dw": {"users": {"ana": {"models": {"+access_level": "read"}}}}}}
    with open(f"{scratch_dir}/p/access.json", "w") as f:
        json.dump(body, f)
    docs = read_policy_files(spark, f"{scratch_dir}/p", "shop")
    flat, quarantine = parse_access_documents(docs)
    assert [(r["identity_name"], r["rule_path"]) for r in flat.collect()] == [("ana", "/models/")]
    assert quarantine.count() == 0
