"""Cluster vectors around centroids, looking again only at those that may have moved.

Vectors are packed into blocks that stay where they are. Each round, a block
meets its own small state and the new centroids. For every cluster the state
holds the vectors in order of how far the centroids may still drift before the
vector could belong elsewhere: all whose margin is used up come first, and only
they are compared with every centroid again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import read, written
from veilkit.session import checkpoint_root

SCALE = 1024
#: Vectors in a block, and the most that a task handles, on average.
BLOCK_ROWS, TASK_ROWS = 1 << 12, 1 << 18
#: Components beyond this could make squared distances that don't fit 64 bits.
LARGEST = 1 << 27
#: Taken off every margin, as it is worked out in floating point.
SLACK = 1e-4

STATE = "block string, members binary, margins binary, counts array<bigint>, sums array<bigint>"


def _pack(width: int):
    """Turn rows of ``vec_id`` and ``v`` into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors = part.column(1).flatten().to_numpy(zero_copy_only=False)
                if np.abs(vectors.astype(np.float64)).max() > LARGEST:
                    raise ValueError(f"a component is beyond {LARGEST // SCALE}: distances would not fit 64 bits")
                yield pa.RecordBatch.from_pydict({
                    "block": [f"{task}-{number}"], "ids": [part.column(0).to_numpy().tobytes()],
                    "vectors": [vectors.reshape(-1, width).astype(np.int32).tobytes()]})
                number += 1
    return pack


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids, in whole numbers."""
    return np.stack([np.square(vectors - c).sum(1) for c in centroids], 1)


class Block:
    """One block's vectors, and for each cluster its members in order of their margins.

    The sorted margins serve as a heap: what has expired is its beginning.
    Margins count from the start of the run, like the drift that each cluster
    has seen (``spent``), so the ones that stay need no change.
    """

    def __init__(self, row: dict, width: int, k: int) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, width).astype(np.int64)
        fresh = row.get("members") is None
        self.members = np.arange(len(self.ids), dtype=np.int32) if fresh else np.frombuffer(row["members"], np.int32)
        self.margins = np.full(len(self.ids), -np.inf) if fresh else np.frombuffer(row["margins"], np.float64)
        self.counts = np.array([len(self.ids)] + [0] * (k - 1) if fresh else row["counts"], np.int64)
        self.sums = np.zeros((k, width), np.int64)
        if fresh:
            self.sums[0] = self.vectors.sum(0)
        else:
            self.sums[:] = np.reshape(row["sums"], (k, width))

    def settle(self, centroids: np.ndarray, spent: np.ndarray) -> int:
        """Bring every vector to its nearest centroid; return how many had to be compared."""
        ends = np.cumsum(self.counts)
        starts = ends - self.counts
        expired = [a + np.searchsorted(self.margins[a:b], s, "right") for a, b, s in zip(starts, ends, spent)]
        again = np.concatenate([self.members[a:e] for a, e in zip(starts, expired)])
        before = np.repeat(np.arange(len(spent)), [e - a for a, e in zip(starts, expired)])
        vectors = self.vectors[again]
        near = distances(vectors, centroids)
        now = near.argmin(1)
        two = np.sqrt(np.partition(np.column_stack([near, np.full(len(near), np.iinfo(np.int64).max)]), 1, 1)[:, :2].astype(np.float64))
        margins = two[:, 1] - two[:, 0] - SLACK + spent[now]
        moved = before != now
        members, kept = [], []
        for c in range(len(spent)):
            self.sums[c] += vectors[moved & (now == c)].sum(0) - vectors[moved & (before == c)].sum(0)
            own = np.concatenate([self.members[expired[c]:ends[c]], again[now == c]])
            margin = np.concatenate([self.margins[expired[c]:ends[c]], margins[now == c]])
            order = np.argsort(margin, kind="stable")
            members.append(own[order])
            kept.append(margin[order])
        self.counts = np.array([len(m) for m in members], np.int64)
        self.members, self.margins = np.concatenate(members), np.concatenate(kept)
        return len(again)

    def state(self, name: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": [name], "members": [self.members.tobytes()], "margins": [self.margins.tobytes()],
            "counts": [self.counts.tolist()], "sums": [self.sums.ravel().tolist()]})

    def assigned(self, centroids: np.ndarray) -> pa.RecordBatch:
        cluster = np.repeat(np.arange(len(centroids), dtype=np.int32), self.counts)
        far = np.square(self.vectors[self.members] - centroids[cluster]).sum(1)
        return pa.RecordBatch.from_pydict({"vec_id": self.ids[self.members], "cluster": cluster, "distance": far})


class Tables:
    """Tables dealt by ``block``, which are joined to each other without a shuffle."""

    def __init__(self, spark: SparkSession, buckets: int) -> None:
        self.spark, self.buckets, self.names = spark, buckets, []

    def write(self, df: DataFrame) -> DataFrame:
        self.names.append(f"veilkit_blocks_{uuid4().hex}")
        df.write.bucketBy(self.buckets, "block").option(
            "path", f"{checkpoint_root(self.spark)}/corpus/{self.names[-1]}").saveAsTable(self.names[-1])
        return self.spark.table(self.names[-1])

    def forget(self) -> None:
        """Take the tables' names out of the catalogue; their files stay in the shared folder."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3,
            width: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """Lloyd's algorithm in whole numbers: ``vec_id``, ``cluster`` and squared ``distance``, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are floored after
    scaling by 1024. The first centroids are the vectors whose ids come first
    in an order shuffled by ``seed``; each round assigns every vector to the
    nearest centroid (the first of equals) and moves centroids to the floored
    mean of theirs. Centroids without vectors stay. At last, vectors are
    assigned once more.

    Vectors that are null, hold null or non-finite components or aren't of
    ``width`` components take no part, nor do rows without an id. Repeated
    rows are vectors of their own. With fewer vectors than ``k`` there are as
    many clusters as vectors. A component beyond 131,072 is an error, as
    distances might not fit 64 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    fine = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.filter("vec_id is not null and embedding is not null").filter(fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.v for r in kept.orderBy(first, "vec_id", "v").limit(k).select("v").collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), []
    k = len(centroids)
    rows = kept.count()
    tables = Tables(spark, 1 + max(rows // TASK_ROWS, min(rows // BLOCK_ROWS, 2 * spark.sparkContext.defaultParallelism)))
    blocks = tables.write(kept.mapInArrow(_pack(width), "block string, ids binary, vectors binary"))
    now, spent = blocks, np.zeros(k)

    def step(centroids: np.ndarray, spent: np.ndarray, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    block = Block(row, width, k)
                    block.settle(centroids, spent)
                    yield block.assigned(centroids) if last else block.state(row["block"])
        return run

    for _ in range(rounds):
        state = tables.write(now.mapInArrow(step(centroids, spent, False), STATE))
        now = blocks.join(state.hint("shuffle_hash"), "block")
        total = dict(state.select(F.posexplode(F.concat("counts", "sums"))).groupBy("pos").agg(
            F.sum(F.col("col").cast("decimal(38,0)"))).collect())
        moved = np.array([[int(total[k + c * width + i]) // int(total[c]) for i in range(width)] if total[c] else centroids[c]
                          for c in range(k)], np.int64)
        drift = np.sqrt(np.square(moved - centroids).sum(1).astype(np.float64))
        others = np.array([max(np.delete(drift, c), default=0.0) for c in range(k)])
        centroids, spent = moved, spent + drift + others
        if not drift.any():
            break
    assigned = written(now.mapInArrow(step(centroids, spent, True), "vec_id bigint, cluster int, distance bigint"), "clusters")
    tables.forget()
    return assigned, centroids.tolist()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, how far it lies from the centroid, and how tight clusters are."""
    assigned, centroids = cluster(read(spark, folder, "embeddings"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, v)).encode()).hexdigest())
             for c, v in enumerate(centroids)]
    return assigned.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
