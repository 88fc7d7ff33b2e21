"""Identity lists and column types of the catalog, on made-up rows."""

from veilkit.jobs import PUBLISH_SETTING, _publish_folder
from veilkit.sources import catalog


def test_identities_are_tagged_by_type_and_listed_once(spark):
    users = spark.createDataFrame([("ana",), ("ben",), ("ana",)], "usename string")
    roles = spark.createDataFrame([("ana",), ("loader",)], "role_name string")
    groups = spark.createDataFrame([], "groname string")
    everyone = catalog.union_identities(users, roles, groups)
    assert sorted(map(tuple, everyone.collect())) == [
        ("role", "ana"), ("role", "loader"), ("user", "ana"), ("user", "ana"), ("user", "ben")]
    assert sorted(r[0] for r in catalog.identities_of_type(everyone, "user").collect()) == ["ana", "ben"]
    assert catalog.identities_of_type(everyone, "group").count() == 0


def test_column_types_of_listed_tables_only(spark):
    columns = spark.createDataFrame(
        [("db", "s", "t", "id", 1, "integer"), ("db", "s", "t", "name", 2, "character varying"),
         ("db", "s", "other", "id", 1, "bigint"), ("db2", "s", "t", "id", 1, "bigint")],
        "table_catalog string, table_schema string, table_name string, column_name string, "
        "ordinal_position int, data_type string")
    tables = spark.createDataFrame([("db", "s", "t")] * 2, "database_name string, schema_name string, model_name string")
    found = catalog.column_types(columns, tables).select("column_name", "data_type")
    assert sorted(map(tuple, found.collect())) == [("id", "integer"), ("name", "character varying")]


def test_published_output_has_a_folder_of_its_own(spark):
    spark.conf.set(PUBLISH_SETTING, "/shared/published/")
    try:
        assert _publish_folder(spark, "access") == "/shared/published/veilkit/access"
    finally:
        spark.conf.unset(PUBLISH_SETTING)
