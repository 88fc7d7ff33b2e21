"""How access and masking rules settle on the models of a small made-up project."""

import datetime as dt

import pytest

from veilkit.operators import access, masking
from veilkit.sources.catalog import match_paths
from veilkit.sources.documents import COLUMN_RULE_TYPE

PATHS = {
    "regions": "seeds/regions.csv",
    "prices": "models/market/prices.sql",
    "harvest": "models/field/harvest.sql",
    "crates": "models/field/cold/crates.sql",
}
RULES = [
    ("user", "ana", "/", "read"),
    ("user", "ana", "/models/field/", "write"),
    ("user", "ana", "/models/field/cold/crates/", "all"),
    ("role", "packers", "/models/field/cold/", "read"),
    ("group", "buyers", "/models/market/prices/", "write"),
]
#: The level each identity ends with: the rule nearest to the model decides.
LEVELS = {
    "ana": {"regions": "read", "prices": "read", "harvest": "write", "crates": "all"},
    "packers": {"regions": None, "prices": None, "harvest": None, "crates": "read"},
    "buyers": {"regions": None, "prices": "write", "harvest": None, "crates": None},
}


@pytest.fixture(scope="module")
def orchard(spark):
    rows = [("orchard", "farm", "produce", name, "seed" if path.endswith("csv") else "model", "table", path, f"id.orchard.{name}")
            for name, path in PATHS.items()]
    return match_paths(spark.createDataFrame(
        rows, "project_name string, database_name string, schema_name string, model_name string, "
              "model_type string, materialization string, path string, unique_id string"))


def ruled(spark, rows):
    return spark.createDataFrame(
        [("orchard", "farm", *row) for row in rows],
        "project_name string, database_name string, identity_type string, identity_name string, "
        "rule_path string, access_level string")


@pytest.mark.parametrize("order", [1, -1])
def test_nearest_rule_decides_in_any_order(spark, orchard, order):
    found = {name: {} for name in LEVELS}
    for row in access.access_matrix(orchard, ruled(spark, RULES[::order])).collect():
        found[row.identity_name][row.model_name] = row.access_level
        if row.access_level is None:
            assert list(row.grants) == list(row.revokes) == []
    assert found == LEVELS


def test_statements_name_each_kind_of_identity(spark, orchard):
    rows = [(kind, "x", "/models/market/", "read") for kind in ("user", "role", "group")]
    found = {r.identity_type: (set(r.grants), set(r.revokes))
             for r in access.access_matrix(orchard, ruled(spark, rows)).collect() if r.model_name == "prices"}
    assert found == {kind: (
        {f"GRANT USAGE ON SCHEMA produce TO {who};", f"GRANT SELECT ON produce.prices TO {who};"},
        {f"REVOKE SELECT ON produce.prices FROM {who};"},
    ) for kind, who in {"user": '"x"', "role": 'ROLE "x"', "group": 'GROUP "x"'}.items()}


def test_lowered_level_takes_all_back_and_grants_reading(spark, orchard):
    before, after = (access.resolve_access(orchard, ruled(spark, [("user", "ana", "/models/field/harvest/", level)]))
                     for level in ("all", "read"))
    assert [r.statement for r in access.expand_revokes(before).collect()] == ['REVOKE ALL ON produce.harvest FROM "ana";']
    assert 'GRANT SELECT ON produce.harvest TO "ana";' in {r.statement for r in access.expand_grants(after).collect()}


def test_masked_columns_keep_their_order_and_readers(spark, orchard):
    columns = [("weight", ["ana", "ben"], ["packers"]), ("buyer", [], []), ("field_no", [], ["packers", "audit:eu"]), ("cost", ["ben"], [])]
    entries = spark.createDataFrame(
        [(7, "orchard", dt.datetime(2026, 5, 4), 0, "crates", columns)],
        f"doc_id bigint, project_name string, submitted_at timestamp_ntz, entry_order int, model_name string, columns {COLUMN_RULE_TYPE}")
    found = {r.model_name: [(c.column_name, list(c.users_with_access), list(c.roles_with_access)) for c in r.masking_config]
             for r in masking.masking_config_rows(orchard, entries).collect()}
    assert found == {"regions": [], "prices": [], "harvest": [], "crates": columns}
