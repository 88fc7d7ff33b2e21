"""Privileges of many users: right results, and no more rows moved than needed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from veilkit.operators import privileges as P
from veilkit.operators.history import PERIOD_SCHEMA, authorize_at
from veilkit.sources.tables import SCHEMAS

GRANTS = [("db", "s", None, "USAGE", "role", "crew"), ("db", "s", "t", "SELECT", "role", "crew"), ("db", "s", "t", "SELECT", "user", "ann"),
          ("db", "s", "t", "INSERT", "user", "ann"), ("db", "s", "u", "ALL", "group", "all"), ("db", "s", "t", "UPDATE", "role", "other")]


@pytest.fixture()
def granted(spark):
    return spark.createDataFrame(GRANTS, "database_name string, schema_name string, table_name string, privilege string, "
                                         "grantee_type string, grantee_name string")


@pytest.fixture()
def closure(spark):
    return spark.createDataFrame([("ann", "user", "crew", "role", 1), ("bob", "user", "crew", "role", 1), ("bob", "user", "all", "group", 1)],
                                 f"{SCHEMAS['role_members']}, depth int")


@pytest.fixture()
def log(spark, scratch_dir):
    rows = [(1, "ann", "t", "select"), (1, "ann", "t", "select"), (2, "bob", "u", "delete"), (3, "bob", "t", "INSERT"), (4, "eve", "t", "SELECT")]
    spark.createDataFrame([(i, dt.datetime(2026, 1, i), u, "db", "s", t, a) for i, u, t, a in rows],
                          "request_id long, requested_at timestamp_ntz, user_name string, database_name string, schema_name string, "
                          "table_name string, action string").write.parquet(f"{scratch_dir}/log")
    return spark.read.parquet(f"{scratch_dir}/log")


def plan(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_users_take_the_place_of_grantees_after_the_last_exchange(spark, granted, closure, log, capsys):
    users = spark.createDataFrame([("ann",), ("bob",), ("eve",)], "user_name string")
    grantees = P.grantees_of(users, closure)
    held = P.effective_user_privileges(granted, grantees)
    assert {(r.user_name, r.table_name, tuple(r.privileges), r.via_roles) for r in held.collect()} == {
        ("ann", "t", ("INSERT", "SELECT"), False), ("bob", "t", ("SELECT",), True), ("bob", "u", ("ALL",), True)}
    unused = P.unused_privileges(granted, grantees, log)
    assert {(r.user_name, r.table_name, r.privilege) for r in unused.collect()} == {("ann", "t", "INSERT"), ("bob", "t", "SELECT")}
    for df in (held, unused):
        lines = plan(df, capsys)
        join = next(i for i, line in enumerate(lines) if "Join" in line)
        assert not any("Exchange" in line for line in lines[:join])


def test_requests_are_read_once_and_never_paired_with_memberships(granted, closure, log, capsys):
    periods = granted.withColumns({"valid_from": F.lit(dt.datetime(2026, 1, 2)).cast("timestamp_ntz"),
                                   "valid_to": F.lit(None).cast("timestamp_ntz")})
    assert periods.columns == [f.split()[0] for f in PERIOD_SCHEMA.split(", ")]
    for decided, allowed in ((P.authorize(log, granted, closure), {1, 2}), (authorize_at(log, periods, closure), {2})):
        assert sum("FileScan" in line for line in plan(decided, capsys)) == 1
        rows = decided.collect()
        assert sorted(r.request_id for r in rows) == [1, 2, 3, 4]
        assert {r.request_id for r in rows if r.allowed} == allowed


def test_denied_requests_are_counted_where_they_were_decided(spark, granted, closure, log, capsys):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with more grants than can be broadcast
    try:
        denied = P.denied_by_table_daily(P.authorize(log, granted, closure, [P.PART]))
        lines = plan(denied, capsys)
        above = lines[:next(i for i, line in enumerate(lines) if "FileScan" in line)]
        assert sum("Exchange" in line for line in above) == 1
        assert {(r.table_name, r.day.day, r.requests, r.denied, r.denied_users) for r in denied.collect()} == {
            ("t", 1, 1, 0, 0), ("u", 2, 1, 0, 0), ("t", 3, 1, 1, 1), ("t", 4, 1, 1, 1)}
    finally:
        spark.conf.set(setting, before)
