"""Versioned, restart-safe snapshot tables.

A snapshot version is stamped with a caller-given ``as_of``. Each publish
writes into a fresh attempt folder and becomes visible only when its
commit record (a one-row table written last) exists:

``<base>/rows/<version>/<attempt>``      the rows, in parallel
``<base>/projects/<version>/<attempt>``  every project the version covers
``<base>/<name>/<version>/<attempt>``    tables that belong to it, such as reports
``<base>/commits/<version>/<attempt>``   one row, written after all others

A stop at any point leaves at most an uncommitted attempt, which readers
ignore; a restart with the same ``as_of`` writes a new attempt that
supersedes it for the projects that it covers. Nothing is deleted, and earlier versions stay readable. A
project listed in a version with no rows has published an empty version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

_EPOCH = dt.datetime(1970, 1, 1)


def _as_datetime(as_of: dt.datetime | str) -> dt.datetime:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of


def version_name(as_of: dt.datetime | str) -> str:
    """Folder name of a version: microseconds since the epoch, zero-padded."""
    micros = (_as_datetime(as_of) - _EPOCH) // dt.timedelta(microseconds=1)
    return f"v{micros:020d}"


def publish_snapshot(rows: DataFrame, projects: DataFrame, base: str,
                     as_of: dt.datetime | str, beside: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write ``rows`` as the version ``as_of`` of every project in ``projects``.

    Tables in ``beside`` are stored under their names and the same commit
    record, so they exist exactly if the version does.

    ``rows`` must have ``project_name``; ``created_timestamp`` is set to
    ``as_of``. Returns exactly the rows of this committed attempt.
    """
    spark = rows.sparkSession
    stamp = _as_datetime(as_of)
    version = version_name(stamp)
    attempt = f"a{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:8]}"
    base = base.rstrip("/")
    stamped_at = F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")
    stamped = rows.withColumn("created_timestamp", stamped_at)
    rows_path = f"{base}/rows/{version}/{attempt}"
    stamped.write.mode("errorifexists").parquet(rows_path)
    (projects.select("project_name").distinct().withColumn("created_timestamp", stamped_at)
     .write.mode("errorifexists").parquet(f"{base}/projects/{version}/{attempt}"))
    for name, table in (beside or {}).items():
        table.write.mode("errorifexists").parquet(f"{base}/{name}/{version}/{attempt}")
    commit = spark.createDataFrame(
        [(version, attempt, stamp)], "version string, attempt string, as_of timestamp_ntz")
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{base}/commits/{version}/{attempt}")
    return spark.read.schema(stamped.schema).parquet(rows_path)


def committed_versions(spark: SparkSession, base: str) -> DataFrame:
    """All committed ``(version, attempt)`` pairs."""
    base = base.rstrip("/")
    try:
        commits = (spark.read.schema("version string, attempt string, as_of timestamp_ntz")
                   .parquet(f"{base}/commits/*/*"))
    except AnalysisException:
        return spark.createDataFrame([], "version string, attempt string, as_of timestamp_ntz")
    return commits.distinct()


def read_beside(spark: SparkSession, base: str, name: str, schema: StructType | str) -> DataFrame:
    """The table ``name`` that was stored with the newest version, in its latest attempt."""
    newest = committed_versions(spark, base).agg(F.max(F.struct("version", "attempt")).alias("at")).select("at.*").first()
    if newest["version"] is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}/{newest['version']}/{newest['attempt']}")


def read_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every project, in its latest committed attempt.

    ``project_name, created_timestamp, version, attempt``; versions that give a
    project no rows are listed too. An attempt that covers some projects only
    leaves the others as they were.
    """
    base = base.rstrip("/")
    commits = committed_versions(spark, base).collect()
    schema = "project_name string, created_timestamp timestamp_ntz"
    if not commits:
        return spark.createDataFrame([], f"{schema}, version string, attempt string")
    path = F.col("_metadata.file_path")
    listed = spark.read.schema(schema).parquet(*[f"{base}/projects/{r['version']}/{r['attempt']}" for r in commits])
    return (listed.select("*", F.regexp_extract(path, r"/projects/(v\d+)/", 1).alias("version"),
                          F.regexp_extract(path, r"/projects/v\d+/(a\w+)/", 1).alias("attempt"))
            .groupBy("project_name", "created_timestamp", "version").agg(F.max("attempt").alias("attempt")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each project's newest version, one without rows included."""
    return versions.groupBy("project_name").agg(
        F.max(F.struct("version", "attempt", "created_timestamp")).alias("at")).select("project_name", "at.*")


def read_rows(spark: SparkSession, base: str, schema: StructType, versions: DataFrame) -> DataFrame:
    """The rows of the given ``versions`` of projects.

    Only the short list of attempts is collected, to choose which folders to
    read; the rows themselves are read in parallel.
    """
    base = base.rstrip("/")
    attempts = versions.select("version", "attempt").distinct().collect()
    if not attempts:
        return spark.createDataFrame([], schema)
    path = F.col("_metadata.file_path")
    rows = (spark.read.schema(schema).parquet(*[f"{base}/rows/{r['version']}/{r['attempt']}" for r in attempts])
            .select("*", F.regexp_extract(path, r"/rows/(v\d+)/", 1).alias("version"),
                    F.regexp_extract(path, r"/rows/v\d+/(a\w+)/", 1).alias("attempt")))
    return (rows.join(versions, ["project_name", "version", "attempt"], "left_semi")
            .select(*schema.fieldNames()))


def read_latest(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """Rows of each project's latest committed version, in its latest attempt."""
    return read_rows(spark, base, schema, latest_versions(read_versions(spark, base)))
