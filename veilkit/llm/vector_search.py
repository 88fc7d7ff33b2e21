"""Exact top-k inner products over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilkit.llm.common import read, written

SCALE = 1024
#: Vectors in one block of the index, and queries that visit a block together.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 16, 512


def _slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps of a column of non-negative integers, lowest bit first."""
    bits = max(1, int(values.max()).bit_length())
    rows = np.zeros((bits, -(-len(values) // 64) * 64), np.uint8)
    rows[:, :len(values)] = (values >> np.arange(bits)[:, None]) & 1
    return np.packbits(rows, axis=1, bitorder="little").view(np.uint64)


def _add(heaps: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps, given by weight, into the slices of their sum.

    A full adder turns three bitmaps of one weight into one of that weight and
    one of the next; many run at once.
    """
    out, place = [], 0
    while heaps:
        bitmaps = heaps.pop(place, None)
        if bitmaps is None:
            out.append(None)
            place += 1
            continue
        now, carry = np.concatenate(bitmaps), heaps.get(place + 1, [])
        while len(now) > 1:
            n = max(1, len(now) // 3)
            a, b = now[:n], now[n:2 * n]
            c = now[2 * n:3 * n] if len(now) >= 3 else np.zeros_like(a)
            half = a ^ b
            carry.append((a & b) | (half & c))
            now = np.concatenate([half ^ c, now[3 * n:]])
        if carry:
            heaps[place + 1] = carry
        out.append(now[0])
        place += 1
    return out


def top_k(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
          k: int) -> Iterator[tuple[int, int, int]]:
    """``(query, vector, score)`` of each query's ``k`` best vectors in one block; ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low, high = vectors.min(0), vectors.max(0)
    up = [_slices(vectors[:, d] - low[d]) for d in range(vectors.shape[1])]
    down = [_slices(high[d] - vectors[:, d]) for d in range(vectors.shape[1])]
    everyone = _slices(np.ones(len(ids), np.int64))[0]
    for query, own in zip(queries.tolist(), query_ids.tolist()):
        heaps: dict[int, list[np.ndarray]] = {}
        base = 0
        for d, weight in enumerate(query):
            # A negative weight takes from the highest value what lies above the vector's.
            part, base = (up[d], base + weight * int(low[d])) if weight > 0 else (down[d], base + weight * int(high[d]))
            for bit in range(abs(weight).bit_length()):
                if abs(weight) >> bit & 1:
                    for i in range(len(part)):
                        heaps.setdefault(bit + i, []).append(part[i:i + 1])
        total = _add(heaps)
        maybe = everyone.copy()
        at = int(np.searchsorted(ids, own))
        while at < len(ids) and ids[at] == own:
            maybe[at // 64] &= ~np.uint64(1 << at % 64)
            at += 1
        sure = np.zeros_like(maybe)
        for bits in reversed(total):
            if bits is None:
                continue
            reach = sure | (maybe & bits)
            n = int(np.bitwise_count(reach).sum())
            if n > k:
                maybe = maybe & bits
            else:
                sure, maybe = reach, maybe & ~bits
                if n == k:
                    maybe = np.zeros_like(maybe)
                    break
        places = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, maybe)]
        # Those left at the boundary have equal scores; the smallest ids come first.
        best = np.concatenate([places[0], places[1][:k - len(places[0])]])
        score = sum((((bits[best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << i
                     for i, bits in enumerate(total) if bits is not None), np.full(len(best), base))
        yield from zip([own] * len(best), ids[best].tolist(), score.tolist())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the best ``k`` vectors for each query.

    Both inputs have ``vec_id`` and ``embedding``. Components are floored
    after scaling by 1024, and the score is the integer inner product. Every
    block of the index meets every block of queries as a group of its own, so
    a worker holds one pair of blocks at a time, however many there are; each
    pair gives its own best, and the best of those remain. A query never finds
    its own id.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id or components beyond two million (their products
    would not fit 64 bits). Missing components of shorter vectors are 0;
    repeated rows are vectors of their own. Other columns are ignored.
    """
    def ints(df: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2e6))
        return df.filter("vec_id is not null and embedding is not null").filter(fine).select(
            F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))

    def blocks(df: DataFrame, rows: int) -> tuple[Column, int]:
        n = 1 + df.count() // rows
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)), n

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    index, asked = written(ints(vectors), "vectors"), written(ints(queries), "queries")
    (v_block, v_count), (q_block, q_count) = blocks(index, BLOCK_ROWS), blocks(asked, BLOCK_QUERIES)
    pair = ["v_block", "q_block"]

    def search(block: pa.Table, visitors: pa.Table) -> pa.Table:
        width = max([1, *(pc.max(pc.list_value_length(t["v"])).as_py() or 0 for t in (block, visitors))])

        def matrix(table: pa.Table) -> np.ndarray:
            lists = table["v"].combine_chunks()
            out = np.zeros((len(lists), width), np.int64)
            out[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = lists.flatten().to_numpy()
            return out

        found = []
        if block.num_rows and visitors.num_rows:
            found = list(top_k(matrix(block), block["vec_id"].to_numpy(), matrix(visitors), visitors["vec_id"].to_numpy(), k))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    found = (index.select("*", v_block.alias("v_block"), every(q_count).alias("q_block")).groupBy(*pair)
             .cogroup(asked.select("*", every(v_count).alias("v_block"), q_block.alias("q_block")).groupBy(*pair))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
