"""Streaming jobs over landing folders of Parquet files.

Sources are file streams read with the tables' fixed schemas. Every job
keeps its progress in a checkpoint folder, so a stopped job restarted from
the same checkpoint resumes where it left off:

* masking appends masked rows through the file sink, which commits each
  micro-batch exactly once;
* authorisation decides each micro-batch against privileges read as tables,
  or against the grants in force when each request was made, and commits it to
  a batch ledger; repeated deliveries are told apart when decisions are read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veilkit.operators.history import (
    PERIOD_SCHEMA,
    authorize_at,
    changed_since,
    grant_periods,
    version_digests,
)
from veilkit.operators.privileges import authorize
from veilkit.operators.protect import mask_by_time, mask_table, masked_view
from veilkit.sources import ledger
from veilkit.sources.tables import SCHEMAS

DECISION_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, user_name string, database_name string, "
    "schema_name string, table_name string, action string, allowed boolean")


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source`` with the fixed schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


def start_mask_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      columns: list[str], families: Mapping[str, str] | None = None,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Mask ``member_records`` rows as they land and append them to ``output``.

    Masking is a stateless projection, so late rows are masked like any
    other; the file sink's commit log makes the output exactly-once.
    """
    records = read_stream(spark, source, "member_records", max_files_per_trigger)
    masked = mask_table(records, columns, families)
    writer = (masked.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return _trigger(writer, available_now, processing_time).start()


def start_mask_history_stream(
        spark: SparkSession, source: str, output: str, checkpoint: str, published: Callable[[], DataFrame],
        families: Mapping[str, str] | None = None, available_now: bool = True,
        processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Mask ``member_records`` rows by the policies in force when they arrived.

    ``published`` returns the versions of the masking policy that exist now:
    ``since`` (null: from the beginning) and ``columns``, all that are masked
    from then on. It is asked before each micro-batch, so a version that is
    published while the stream runs masks later rows without a restart. A row
    follows its own ``ingested_at``, however late it is read. Read the output
    with :func:`read_masked`.
    """
    records = read_stream(spark, source, "member_records", max_files_per_trigger)

    def mask(batch: DataFrame, batch_id: int) -> None:
        versions = [(r["since"], r["columns"]) for r in published().select("since", "columns").distinct().collect()]
        rows = mask_by_time(batch, versions, "ingested_at", families) if versions else batch
        ledger.write_batch(rows, output, batch_id)

    writer = records.writeStream.foreachBatch(mask).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_masked(spark: SparkSession, output: str) -> DataFrame:
    """The rows that a masking stream over a history of policies has committed."""
    return ledger.read_batches(spark, output, SCHEMAS["member_records"]).drop(ledger.BATCH)


def masked_stream(stream: DataFrame, attachments: DataFrame, principal: str,
                  held_roles: DataFrame, families: Mapping[str, str] | None = None) -> DataFrame:
    """A streaming table as one principal sees it.

    The per-column decisions come from the (static) attachments and are
    fixed when the query starts; rows that arrive later, late ones
    included, are masked by the same projection. To follow policy changes,
    restart the query from its checkpoint after publishing new attachments,
    or use :func:`start_mask_history_stream`.
    """
    return masked_view(stream, attachments, principal, held_roles, families)


def start_authorize_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           privileges: DataFrame, closure: DataFrame, available_now: bool = True,
                           processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decide every arriving request and commit decisions per micro-batch.

    The stream keeps no state, so no request is ever too late. Repeated
    deliveries are decided again and told apart when decisions are read.
    """
    requests = read_stream(spark, source, "access_log", max_files_per_trigger)

    def decide(batch: DataFrame, batch_id: int) -> None:
        ledger.write_batch(authorize(batch, privileges, closure), output, batch_id)

    writer = (requests.writeStream.foreachBatch(decide)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


class GrantHistory:
    """The published grants as periods, brought up to date while a stream runs.

    ``published`` returns the snapshot rows and the versions that exist now
    (``None`` where the rows tell them). Periods are worked out only after the
    files behind the rows have changed, and written under ``folder``. A note
    says which periods a batch used, so that a restart knows it too.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 published: Callable[[], tuple[DataFrame, DataFrame | None]]) -> None:
        self.spark, self.folder, self.published = spark, folder, published

    def refresh(self, note: str | None) -> tuple[str, DataFrame, object]:
        """The new note, the periods, and since when they differ from those of ``note`` (or ``None``)."""
        rows, versions = self.published()
        listed = sorted(rows.inputFiles()) + sorted(versions.inputFiles() if versions is not None else [])
        files = hashlib.sha1("\n".join(listed).encode()).hexdigest()
        known = json.loads(note) if note else None
        if known is not None and known["files"] == files:
            return note, self._read(known["at"]), None
        at = f"{self.folder}/{uuid4().hex}"
        version_digests(rows, versions).write.parquet(f"{at}/versions")
        grant_periods(rows, versions).write.parquet(f"{at}/periods")
        since = None if known is None else changed_since(*[
            self.spark.read.parquet(f"{folder}/versions") for folder in (known["at"], at)]).first()["since"]
        return json.dumps({"files": files, "at": at}), self._read(at), since

    def _read(self, at: str) -> DataFrame:
        return self.spark.read.schema(PERIOD_SCHEMA).parquet(f"{at}/periods")


def start_authorize_history_stream(
        spark: SparkSession, source: str, output: str, checkpoint: str,
        published: Callable[[], tuple[DataFrame, DataFrame | None]], closure: DataFrame,
        available_now: bool = True, processing_time: str | None = None,
        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decide every arriving request by the grants in force when it was made.

    ``published`` is asked before each micro-batch, so versions that are
    published or withdrawn while the stream runs take effect without a
    restart. A version may become known only after requests that it governs
    were decided: those since its time are then decided again, and the ones
    that change are written beside the batch. Read the results with
    ``read_decisions(..., newest=True)``; they don't depend on the order in
    which requests and versions arrived.
    """
    requests = read_stream(spark, source, "access_log", max_files_per_trigger)
    history = GrantHistory(spark, f"{output.rstrip('/')}/grants", published)

    def decide(batch: DataFrame, batch_id: int) -> None:
        note, periods, since = history.refresh(ledger.last_note(spark, output, batch_id))
        decided = authorize_at(batch, periods, closure)
        if since is not None:
            earlier = (_decisions(ledger.read_batches(spark, output, DECISION_SCHEMA).filter(
                (F.col("requested_at") >= F.lit(since)) & (F.col(ledger.BATCH) < batch_id)), newest=True)
                .withColumnRenamed("allowed", "before"))
            again = authorize_at(earlier, periods, closure, ["before"])
            decided = decided.unionByName(again.filter("allowed <> before").drop("before"))
        ledger.write_batch(decided, output, batch_id, note)

    writer = (requests.writeStream.foreachBatch(decide)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def _decisions(rows: DataFrame, newest: bool) -> DataFrame:
    """One decision per request: that of its first batch, or of its newest one."""
    fields = [f.split()[0] for f in DECISION_SCHEMA.split(", ")]
    pick = F.max_by if newest else F.min_by
    return rows.groupBy("request_id").agg(pick(F.struct(*fields), ledger.BATCH).alias("d")).select("d.*")


def read_decisions(spark: SparkSession, output: str, newest: bool = False) -> DataFrame:
    """Committed decisions of an authorisation stream, one for each request.

    The first one stands, or with ``newest`` the last, which streams over a
    history of grants need.
    """
    return _decisions(ledger.read_batches(spark, output, DECISION_SCHEMA), newest)


def read_denied_hourly(spark: SparkSession, output: str) -> DataFrame:
    """Requests and denials per user and hour, for users with a denial.

    They are counted from the stored decisions, so late and repeated requests
    each count once, in the hour in which they were made. Only what is counted
    is moved, once, to its user and hour.
    """
    at = F.col("requested_at")
    hour_start = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at),
                                      F.lit(0), F.lit(0))
    window = ["window_start", "user_name"]
    return (ledger.read_batches(spark, output, DECISION_SCHEMA)
            .select(hour_start.alias("window_start"), "user_name", "request_id", "allowed", ledger.BATCH)
            .repartition(*window).groupBy(*window, "request_id").agg(F.min_by("allowed", ledger.BATCH).alias("allowed"))
            .groupBy(*window)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum((~F.col("allowed")).cast("bigint")).alias("denied"))
            .filter(F.col("denied") > 0))
