"""Mix texts of several sources to target weights by a min-cost flow."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import read, written

#: Weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)
#: How often a text can be taken at most.
REPEATS = 3
#: Texts of one pattern are chosen in groups of about this many.
GROUP_ROWS = 4096
SEED = 17


def source_targets(sizes: dict, weights: tuple = WEIGHTS, repeats: int = REPEATS) -> dict:
    """Share the sum of ``sizes`` by weight; no source gets more than ``repeats`` times its size.

    What a source can't take is shared among the others by weight. Sources
    count in order of code points, null last.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_ = {}, sum(sizes.values()), list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > repeats * sizes[s]]
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= repeats * sizes[s]
        open_ = [s for s in open_ if s not in targets]
        if not full:
            targets |= {s: weight[s] * unit for s in open_}
            break
    return targets


def route(supply: dict[tuple, int], quota: dict, repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take from each membership pattern so that all sources get their quota.

    A min-cost flow: a pattern's words go to any of its sources; each further
    copy of them costs more than the one before. Successive shortest paths
    open one repetition after the other, so no word is repeated while a fresh
    one can serve, if need be by passing other words on to another source.
    """
    taken = dict.fromkeys(supply, 0)
    flow: dict[tuple, int] = {}
    need = {s: round(q) for s, q in quota.items()}
    users: dict = {s: set() for s in quota}
    for copies in range(1, repeats + 1):
        while True:
            queue = deque(p for p in supply if taken[p] < copies * supply[p])
            came: dict = dict.fromkeys(queue)
            end = None
            while queue and end is None:
                pattern = queue.popleft()
                for source in pattern:
                    node = ("source", source)
                    if node in came:
                        continue
                    came[node] = pattern
                    if need[source] > 0:
                        end = node
                        break
                    for other in users[source]:
                        if other not in came and flow[other, source] > 0:
                            came[other] = node
                            queue.append(other)
            if end is None:
                break
            steps, node = [], end
            while node is not None:
                pattern = came[node]
                steps.append((pattern, node[1], came[pattern]))
                node = came[pattern]
            first = steps[-1][0]
            amount = min([need[end[1]], copies * supply[first] - taken[first],
                          *(flow[p, back[1]] for p, _, back in steps[:-1])])
            for p, s, back in steps:
                flow[p, s] = flow.get((p, s), 0) + amount
                users[s].add(p)
                if back is not None:
                    flow[p, back[1]] -= amount
            taken[first] += amount
            need[end[1]] -= amount
    return taken


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    """Take every text ``rate`` times, rounded so that the words taken stay on course.

    Large texts come first; the small ones after them make up for what
    rounding left over.
    """
    group = group.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        owed += rate * size
        whole = int(rate)
        n = whole + (rate > whole and owed - whole * size >= size / 2)
        copies.append(n if size else 0)
        owed -= n * size
    group["taken"] = group["size"] * copies
    return group[["doc_id", "size", "sources", "taken"]]


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, repeats: int = REPEATS,
                seed: int = SEED) -> tuple[DataFrame, dict, dict]:
    """Choose texts so that each source gives its share of the words.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, the sources that hold the
    text. Returns the texts with their ``size`` in words and the words
    ``taken`` (0 to ``repeats`` whole copies), and the sizes and targets of the
    sources. A text counts towards the size of all its sources.

    Only a total for each pattern of memberships reaches the driver, a table
    as long as the catalogue of sources. A null text has size 0 and is never
    taken; a null source is a source, rows without an id or repeated take part
    like any other, and an empty table gives an empty result. The choice
    depends on the rows and the seed alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sized = written(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.sort_array("sources").alias("sources")), "sizes")
    patterns = [(tuple(r.sources), r.words, r.n) for r in sized.groupBy("sources").agg(
        F.sum("size").alias("words"), F.count("*").alias("n")).collect()]
    sizes: dict = {}
    for pattern, words, _ in patterns:
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, repeats)
    taken = route({p: words for p, words, _ in patterns}, targets, repeats)
    rates = docs.sparkSession.createDataFrame(
        [(list(p), taken[p] / words if words else 0.0, 1 + n // GROUP_ROWS) for p, words, n in patterns],
        "sources array<string>, rate double, parts int")
    draw = F.xxhash64("doc_id", "size", F.lit(seed))
    chosen = (sized.join(F.broadcast(rates), "sources").withColumn("draw", draw)
              .groupBy("sources", F.pmod("draw", "parts").alias("part"))
              .applyInPandas(_choose, f"doc_id {id_type}, size bigint, sources array<string>, taken bigint"))
    return chosen, sizes, targets


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read(spark, folder, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    chosen, sizes, targets = mix_sources(docs)
    sources = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sizes],
                                    "sources array<string>, source_size bigint, target double")
    return chosen.join(F.broadcast(sources), "sources").select("doc_id", "size", "source_size", "target", "taken")
