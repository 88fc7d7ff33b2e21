"""An append-only ledger of micro-batch outputs with commit records.

``foreachBatch`` may run a batch again after a failure. Each run writes
its rows into a fresh attempt folder and then a one-row commit record;
readers take the latest committed attempt. A replayed batch recomputes the
same rows from the same offsets, so whichever committed attempt is read,
every batch counts exactly once, and nothing is deleted.

Every 16 batches are merged into one run of the next level, every 16 of those
into one of the level above, and so on. Readers open the largest runs that
together hold all batches, so their number grows with the logarithm of the
batches, and each row is copied once per level:

``<base>/rows/L<level>/<parent>/<number>/<attempt>``     rows of a batch or run
``<base>/commits/L<level>/<parent>/<number>/<attempt>``  one row, written after them
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from pyspark.errors import AnalysisException

#: Runs that are merged into one of the next level, and the number of levels.
FAN, LEVELS = 16, 8
#: The column that tells a row's batch.
BATCH = "_batch_id"
_COMMIT = "number bigint, attempt string, note string"


class Run(NamedTuple):
    """A committed batch (level 0) or several merged ones."""

    level: int
    number: int
    attempt: str
    note: str | None

    def folder(self, base: str, kind: str) -> str:
        return f"{base}/{kind}/L{self.level}/{self.number // FAN:012d}/{self.number:012d}/{self.attempt}"


def _commit(rows: DataFrame, base: str, level: int, number: int, note: str | None) -> None:
    attempt = f"a{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:8]}"
    run = Run(level, number, attempt, note)
    rows.write.mode("errorifexists").parquet(run.folder(base, "rows"))
    (rows.sparkSession.createDataFrame([(number, attempt, note)], _COMMIT)
     .coalesce(1).write.mode("errorifexists").parquet(run.folder(base, "commits")))


def _committed(spark: SparkSession, base: str, level: int, parent: int) -> list[Run]:
    """The latest attempts of the runs that will be merged into run ``parent`` of the next level."""
    try:
        rows = spark.read.schema(_COMMIT).parquet(f"{base}/commits/L{level}/{parent:012d}/*/*").collect()
    except AnalysisException:
        return []
    latest = {r.number: r for r in sorted(rows, key=lambda r: r.attempt)}
    return [Run(level, n, r.attempt, r.note) for n, r in sorted(latest.items())]


def committed_runs(spark: SparkSession, base: str) -> list[Run]:
    """The fewest runs that together hold every committed batch, oldest first."""
    runs, parent = [], 0
    for level in reversed(range(LEVELS)):
        found = _committed(spark, base.rstrip("/"), level, parent)
        runs += found
        parent = found[-1].number + 1 if found else parent * FAN
    return runs


def _rows(spark: SparkSession, base: str, runs: list[Run], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[run.folder(base, "rows") for run in runs])


def write_batch(rows: DataFrame, base: str, batch_id: int, note: str | None = None) -> None:
    """Write one micro-batch's rows, then its commit record; merge when a run is full.

    ``note`` is kept with the commit, for what a later batch must know.
    """
    base, rows = base.rstrip("/"), rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    _commit(rows, base, 0, batch_id, note)
    level, number = 0, batch_id
    while (number + 1) % FAN == 0 and level + 1 < LEVELS:
        parts = _committed(rows.sparkSession, base, level, number // FAN)
        level, number = level + 1, number // FAN
        _commit(_rows(rows.sparkSession, base, parts, rows.schema), base, level, number, note)


def read_batches(spark: SparkSession, base: str, schema: StructType | str) -> DataFrame:
    """Rows of all committed batches, each with the number of its batch in ``_batch_id``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType(schema.fields).add(BATCH, LongType())
    runs = committed_runs(spark, base)
    return _rows(spark, base.rstrip("/"), runs, schema) if runs else spark.createDataFrame([], schema)


def last_note(spark: SparkSession, base: str, before: int) -> str | None:
    """The note of the last batch before batch ``before``."""
    notes = [run.note for run in committed_runs(spark, base) if (run.number + 1) * FAN ** run.level <= before]
    return notes[-1] if notes else None
