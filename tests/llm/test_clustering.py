"""Clusters against the plain algorithm over all vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from veilkit.llm import clustering


def plain(vectors, k, rounds, seed=3):
    """Clusters and distances by comparing every vector with every centroid each round."""
    points = np.array([v for _, v in vectors])
    first = sorted(range(len(vectors)), key=lambda n: (hashlib.sha256(f"{seed}:{vectors[n][0]}".encode()).hexdigest(), *vectors[n][1]))
    centroids = points[first[:k]]
    for turn in range(rounds + 1):
        near = ((points[:, None] - centroids) ** 2).sum(2)
        own = near.argmin(1)
        if turn < rounds:
            centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return sorted((vectors[n][0], int(own[n]), int(near[n, own[n]])) for n in range(len(vectors))), centroids.tolist()


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, block string")


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 4), (1, 2)])
def test_clusters_equal_the_plain_algorithm(spark, monkeypatch, k, rounds):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 64)
    draw = random.Random(k)
    middles = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(middles)]) for i in range(700)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)] + [rows[3], rows[3]]
    odd = [(2000, None), (2001, [None] * 5), (2002, [math.nan] * 5), (2003, [math.inf] * 5), (2004, [1.0] * 4), (None, [1.0] * 5)]
    got, centroids = clustering.cluster(table(spark, rows + odd), k, rounds, width=5)
    want = plain([(i, [math.floor(x * 1024) for x in v]) for i, v in rows], k, rounds)
    assert (sorted(map(tuple, got.collect())), centroids) == want


def test_few_or_no_vectors_and_too_large_ones(spark):
    got, centroids = clustering.cluster(table(spark, []), width=2)
    assert got.count() == 0 and centroids == []
    got, centroids = clustering.cluster(table(spark, [(1, [0.0, 0.5]), (2, [3.0, 0.0])]), width=2)
    assert sorted(r.distance for r in got.collect()) == [0, 0] and len(centroids) == 2
    with pytest.raises(Exception, match="would not fit 64 bits"):
        clustering.cluster(table(spark, [(1, [1e300, 0.0])]), width=2)


def test_only_vectors_without_margin_are_compared_again():
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.integers(0, 50, (500, 3)), draw.integers(1000, 1050, (500, 3))]).astype(np.int32)
    block = clustering.Block({"ids": np.arange(1000).tobytes(), "vectors": points.tobytes()}, 3, 2)
    centroids = np.array([[25] * 3, [1025] * 3])
    assert block.settle(centroids, np.zeros(2)) == 1000
    assert block.settle(centroids + 1, np.full(2, 4.0)) == 0
    assert block.counts.tolist() == [500, 500] and block.sums.tolist() == [points[:500].sum(0).tolist(), points[500:].sum(0).tolist()]
    assert block.settle(centroids, np.full(2, 1e9)) == 1000


def test_blocks_meet_their_state_without_a_shuffle(spark):
    tables = clustering.Tables(spark, 4)
    one = tables.write(spark.range(100).selectExpr("cast(id as string) as block", "id"))
    two = tables.write(spark.range(100).selectExpr("cast(id as string) as block", "id as other"))
    joined = one.join(two.hint("shuffle_hash"), "block")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 100
    tables.forget()
    assert not any(t.name in tables.names for t in spark.catalog.listTables())
