"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veilkit.session import written

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
#: Texts are handled in slices of about this many bytes, so a worker's memory
#: follows the slice (or the longest text), not the Arrow batch.
SLICE_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MIX1, MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def map_texts(docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` in batches of about ``SLICE_BYTES``.

    Spark holds a batch several times over on its way to a worker and back, so
    batches of long texts would fill an executor. The limit is a setting of the
    session, as Spark reads it when the rows are computed; it stays set
    afterwards. A limit that the session already has is kept.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, f"{SLICE_BYTES}b")
    return docs.mapInArrow(function, schema)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split an Arrow text column into ``(first row, bytes, offsets)`` slices.

    ``offsets`` has one entry more than the slice has rows; nulls are empty.
    """
    texts = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


_BASE = 0x5851F42D4C957F2D
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Odd multipliers that keep hashes of different kinds apart.
SALTS = mix(np.arange(11, 19, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(bits: int) -> np.ndarray:
    """The powers of an odd number and of its inverse modulo 2**64, 2**bits of each."""
    factors = np.repeat(np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64), 1 << bits, axis=1)
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)


def release() -> None:
    """Give back the memory that this process keeps for hashing more texts."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()


class Runs:
    """Hashes of any runs of a sequence, each by one subtraction of prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        # Two sizes serve nearly all slices; each power takes 16 bytes of a worker's memory.
        bits = len(values).bit_length()
        self.up, self.down = _powers(20 if bits <= 20 else max(22, bits))
        self.total = np.zeros(len(values) + 1, np.uint64)
        known = _VALUES[values] if values.dtype == np.uint8 else mix(values + np.uint64(1))
        np.cumsum(known * self.up[:len(values)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of all words: runs of bytes that ``between`` (by byte) doesn't mark."""
    inside = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside & first[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & first[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def held_out() -> Column:
    """Whether a document's label is kept from learning: one id in five."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pa.Table:
    """``text`` and ``label`` of up to ``most`` documents of each class, never held-out ones.

    The choice follows a hash of the ids. Rows without an id, a label or a text
    teach nothing; an id with several labels counts with the highest.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()).groupBy(
        "doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    return docs.select("doc_id", "text").filter("text is not null").join(
        F.broadcast(picked[0].union(picked[1])), "doc_id").orderBy("doc_id").select("text", "label").toArrow()


def span_text(spans: Column) -> Column:
    """Render sorted spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def span_report(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Per text: a count for each base kind, a digest of the base spans, all spans as text.

    ``found`` has ``doc_id`` and ``spans`` sorted by start, then kind.
    """
    base = F.filter("spans", lambda s: s.kind.isin(base_kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base_kinds), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
