"""Privileges over time: when each published grant was in force.

Every snapshot version of a project holds until its next one. A grant that
consecutive versions repeat is one period, so a long history of small changes
stays small, and requests are judged by the grants of their own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilkit.operators.privileges import decide, explode_clean, parse_grants

PERIOD_SCHEMA = (
    "database_name string, schema_name string, table_name string, privilege string, grantee_type string, "
    "grantee_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")


def version_digests(snapshots: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """``project_name``, ``created_timestamp`` and a ``digest`` of the rows of every version."""
    row = F.xxhash64("database_name", "schema_name", "model_name", "identity_type", "identity_name", "grants")
    digests = snapshots.groupBy("project_name", "created_timestamp").agg(
        F.sum(row.cast("decimal(38,0)")).alias("digest"))
    if versions is None:
        return digests
    return versions.select("project_name", "created_timestamp").distinct().join(
        digests, ["project_name", "created_timestamp"], "left")


def changed_since(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row: the earliest time ``since`` which two lists of version digests differ (null: they don't)."""
    key = ["project_name", "created_timestamp", "digest"]
    before, now = before.select(*key), now.select(*key)
    return before.exceptAll(now).unionByName(now.exceptAll(before)).agg(F.min("created_timestamp").alias("since"))


def grant_periods(snapshots: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Structured privileges with the time from which, and before which, they held.

    ``versions`` lists ``project_name`` and ``created_timestamp`` of every
    version, empty ones included, which have no rows in ``snapshots``; without
    it, the versions are those of the rows. ``valid_to`` is null for what
    still holds. Versions of a project that share a time count as one.
    """
    project = Window.partitionBy("project_name").orderBy("created_timestamp")
    times = ((snapshots if versions is None else versions).select("project_name", "created_timestamp").distinct()
             .withColumn("number", F.row_number().over(project))
             .withColumn("next", F.lead("created_timestamp").over(project)))
    statements = snapshots.select("project_name", "created_timestamp", "database_name",
                                  explode_clean("grants").alias("statement")).distinct()
    key = ["project_name", "database_name", "statement"]
    # Versions in a row that repeat a statement differ from its place among its own versions by the same number.
    place = F.row_number().over(Window.partitionBy(*key).orderBy("number"))
    periods = (statements.join(times, ["project_name", "created_timestamp"])
               .withColumn("run", F.col("number") - place)
               .groupBy(*key, "run").agg(F.min("created_timestamp").alias("valid_from"),
                                         F.max_by("next", "number").alias("valid_to")))
    return parse_grants(periods, ["valid_from", "valid_to"]).distinct()


def _holds(period: Column, at: Column) -> Column:
    return (period.valid_from <= at) & (period.valid_to.isNull() | (at < period.valid_to))


def authorize_at(requests: DataFrame, periods: DataFrame, closure: DataFrame,
                 keep: list[str] | None = None) -> DataFrame:
    """Allow or deny every request by the grants in force when it was made.

    As :func:`veilkit.operators.privileges.authorize`, with ``periods`` from
    :func:`grant_periods`: usage of the schema and the privilege on the table
    must both hold at ``requested_at``. Columns named in ``keep`` stay.
    """
    return decide(requests, periods, closure, lambda grant: _holds(grant, F.col("requested_at")), keep)
