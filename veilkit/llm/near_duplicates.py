"""Near-duplicate texts by BagMinHash signatures of their word shingles.

A text is the bag of its runs of five words (as many as it has, if fewer),
without regard to case and white space. Two texts are near duplicates if the
weighted Jaccard similarity of their bags is 0.8 or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import SALTS, SPACE, Runs, map_texts, mix, read, text_slices, words, written
from veilkit.llm.components import components

WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share no band with a chance of 3 in a million.
BANDS, ROWS = 24, 4
PARTS = BANDS * ROWS
#: One bit of each part makes a sketch. Those of texts of similarity 0.8 differ in
#: 10 bits on average, and in more than this many once in 100,000 pairs.
SKETCH_BITS = 24
#: Texts of a group are compared in blocks of about so many, by this many of the
#: smallest items of their bags (all, if a bag has fewer).
BLOCK, ITEMS = 1024, 1024
#: Bags of similarity 0.8 share fewer of those items once in three million pairs.
SHARED_ITEMS = SIMILARITY * ITEMS - 5 * (SIMILARITY * (1 - SIMILARITY) * ITEMS) ** 0.5
#: Bytes of text that are cut into shingles at once: each takes some 60 bytes of a worker's memory meanwhile.
SHINGLED_BYTES = 1 << 18
#: Items are counted in slices of this many, which bounds a worker's memory.
SLICE_ITEMS = 8192


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bags of several texts: ``(text, shingle hash, count)``, sorted by text."""
    starts, ends, text = words(data, offsets, SPACE)
    word = Runs(data)(starts, ends)
    n = np.bincount(text, minlength=len(offsets) - 1)
    place = np.arange(len(word)) - (np.cumsum(n) - n)[text]
    left = n[text] - place  # words from this one to the text's end
    hashes = np.zeros(len(word), np.uint64)
    for i in range(WORDS):
        inside = np.flatnonzero(left > i)
        hashes[inside] += word[inside + i] * SALTS[i]
    whole = (left >= WORDS) | (place == 0)
    text, hashes = text[whole], mix(hashes[whole])
    key = mix(hashes + text.astype(np.uint64) * SALTS[0])
    order = np.argsort(key)
    new = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])[:len(key)])
    count = np.diff(np.append(new, len(key)))
    text, hashes = text[order[new]], hashes[order[new]]
    order = np.argsort(text, kind="stable")
    return text[order], hashes[order], count[order]


def signatures(text: np.ndarray, hashes: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash: ``PARTS`` values for each text; two are equal as often as the bags are similar.

    A shingle's weights are cut into the levels 0-1, 1-2, 2-4, 4-8 and so on.
    Each level has its own Poisson process, as dense as the level is wide; its
    points fall on random parts and weights, and count if the weight is below
    the shingle's. Points come in rising order, so a level stops once its next
    point can't lower any part of the text's signature.
    """
    signature = np.full(texts * PARTS, np.inf)
    level, low, wide = [], [], []
    todo, at, size = np.arange(len(text)), 0, 1
    while len(todo):
        level.append(todo)
        low.append(np.full(len(todo), at))
        wide.append(np.full(len(todo), size))
        at, size = at + size, max(1, at + size)
        todo = todo[count[todo] > at]
    if not level:
        return signature.reshape(texts, PARTS)
    level, low, wide = map(np.concatenate, (level, low, wide))
    text, seed, share = text[level], mix(hashes[level] + low.astype(np.uint64) * SALTS[1]), (count[level] - low) / wide
    at = np.zeros(len(text))
    while len(text):
        seed = seed + SALTS[2]
        draw = mix(seed)
        at += -np.log(((draw >> np.uint64(32)).astype(np.float64) + 1) / 4294967296.0) / wide
        part = (draw & np.uint64(0xFFFFFFFF)) * np.uint64(PARTS) >> np.uint64(32)
        slot = text * PARTS + part.astype(np.int64)
        if (partial := share < 1).any():
            fits = ~partial | ((mix(draw) >> np.uint64(11)).astype(np.float64) / (1 << 53) < share)
            np.minimum.at(signature, slot[fits], at[fits])
        else:
            np.minimum.at(signature, slot, at)
        going = np.flatnonzero(at < signature.reshape(texts, PARTS).max(1)[text])
        text, seed, share, wide, at = (x[going] for x in (text, seed, share, wide, at))
    return signature.reshape(texts, PARTS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, two hashes that name the bag, its size, a hash for each band, and a sketch."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1), SHINGLED_BYTES):
            n = len(offsets) - 1
            text, hashes, count = shingles(data, offsets)
            bands, parts = np.zeros((n, BANDS), np.uint64), signatures(text, hashes, count, n).view(np.uint64)
            sketch = np.zeros((n, 128), np.uint8)
            sketch[:, :PARTS] = mix(parts) & np.uint64(1)
            sketch = np.packbits(sketch, axis=1).view(np.int64)
            for i, values in enumerate(parts.reshape(n, BANDS, ROWS).transpose(2, 0, 1)):
                bands = mix(bands + values + np.arange(BANDS, dtype=np.uint64) * SALTS[i])
            names = np.zeros((2, n), np.uint64)
            for name, salt in zip(names, SALTS):
                np.add.at(name, text, mix((hashes ^ salt) + count.astype(np.uint64) * salt))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), *(pa.array(x.view(np.int64)) for x in names),
                 pa.array(np.bincount(text, count, n).astype(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                          pa.array(bands.ravel().view(np.int64))),
                 pa.array(sketch[:, 0].copy()), pa.array(sketch[:, 1].copy())],
                ["doc_id", "name1", "name2", "size", "bands", "sketch1", "sketch2"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and its bag as a set: the second copy of a shingle is another element."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1), SHINGLED_BYTES):
            n = len(offsets) - 1
            text, hashes, count = shingles(data, offsets)
            copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            items = mix(np.repeat(hashes, count) + copy.astype(np.uint64) * SALTS[3])
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, count, n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.ListArray.from_arrays(ends, pa.array(items.view(np.int64)))],
                ["doc_id", "bag"])


def _links(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The ``pairs`` of texts ``a`` and ``b`` whose exact similarity is high enough."""
    left = bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return written(pairs.join(left, "a").join(right, "b").filter(
        shared / (F.size("bag_a") + F.size("bag_b") - shared) >= SIMILARITY).select("a", "b"), "links")


def _alike(left: str, right: str) -> Column:
    """Whether the sizes and sketches of two texts leave room for a link."""
    sizes = [F.col(f"{side}.size") for side in (left, right)]
    return (F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (sum(
        F.bit_count(F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))) for s in ("sketch1", "sketch2")) <= SKETCH_BITS)


def _shared(items: pa.ListArray) -> np.ndarray:
    """How many items each two of the lists have in common."""
    owner = np.repeat(np.arange(len(items)), np.diff(items.offsets.to_numpy()))
    _, item, owners = np.unique(items.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = owners > 1
    owner, item = owner[common[item]], (np.cumsum(common) - 1)[item[common[item]]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    shared = np.zeros((len(items), len(items)), np.float32)
    for low in range(0, int(common.sum()), SLICE_ITEMS):
        part = slice(*np.searchsorted(item, [low, low + SLICE_ITEMS]))
        has = np.zeros((len(items), SLICE_ITEMS), np.float32)
        has[owner[part], item[part] - low] = 1
        shared += has @ has.T
    return shared


def _join_classes(cell: pa.Table) -> pa.Table:
    """Links that join classes of the texts in one block or two: ``a``, ``b``, and whether whole bags were seen."""
    cell = cell.combine_chunks()
    size, block = cell["size"].to_numpy(), cell["block"].to_numpy()
    shared = _shared(cell["items"].combine_chunks())
    whole = np.maximum(size[:, None], size) <= ITEMS
    near = np.where(whole, shared / (size[:, None] + size - shared) >= SIMILARITY, (shared >= SHARED_ITEMS) & (
        np.minimum(size[:, None], size) >= SIMILARITY * np.maximum(size[:, None], size)))
    one_block = cell["low"][0] == cell["high"][0]
    near &= np.triu(np.ones_like(near), 1) if one_block else block[:, None] < block
    kind = cell["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    joined, links = np.arange(kind.max() + 1), []
    for exact in (True, False):
        for x, y in zip(*np.nonzero(near & (whole == exact) & (kind[:, None] != kind))):
            one, other = joined[kind[x]], joined[kind[y]]
            if one != other:
                links.append((x, y, exact))
                if exact:
                    joined[joined == other] = one
    x, y, exact = zip(*links) if links else ((), (), ())
    rep = cell["rep"]
    return pa.table({"a": rep.take(pa.array(x, pa.int64())), "b": rep.take(pa.array(y, pa.int64())),
                     "exact": pa.array(exact, pa.bool_())})


def _links_between_classes(groups: DataFrame, label: DataFrame, bags: DataFrame) -> DataFrame:
    """Links that join classes which meet in a group.

    The group's first text has been compared with all others. These are dealt
    to blocks, and each two blocks meet in a task of their own, which returns
    no more links than it takes to join their classes.
    """
    id_type = groups.schema["rep"].dataType.simpleString()
    placed = (groups.filter("rep > head").select("band", "rep", "size")
              .join(label.withColumnRenamed("node", "rep"), "rep", "left").withColumn("label", F.coalesce("label", "rep")))
    mixed = placed.groupBy("band").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("label").alias("first"),
        F.max("label").alias("last")).filter("first < last").select("band", "blocks")
    items = bags.select(F.col("doc_id").alias("rep"), F.slice(F.array_sort("bag"), 1, ITEMS).alias("items"))
    cells = (placed.join(mixed, "band").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
             .join(items, "rep").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "rep", "label", "size", "items"))
    found = written(cells.groupBy("band", "low", "high").applyInArrow(
        _join_classes, f"a {id_type}, b {id_type}, exact boolean"), "joins")
    return found.filter("exact").select("a", "b").union(
        _links(found.filter("not exact").select("a", "b").distinct(), bags)).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``kept`` for every text of ``docs``.

    Texts joined by links of near duplicates, directly or through others,
    form a class, named by its smallest ``doc_id``; that text is ``kept``.
    ``n_links`` counts the links found from the text's bag to other bags.

    Texts with equal bags are one text from the start. Of the others, each
    band's group is compared with its first text, if sketches leave them a
    chance. Where texts of a group are still in different classes, its blocks
    are compared with each other, and only links that join classes come out.
    So no class is missed that a group holds together, yet a large group never
    forms all its pairs.

    Null texts and texts without words are no one's duplicates. Rows without a
    ``doc_id`` are left out; rows that repeat one are taken as one text (the
    first in order of text). Columns other than ``doc_id`` and ``text`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.filter("doc_id is not null").select("doc_id", F.lower("text").alias("text"))
    signed = written(map_texts(
        docs, _sign, f"doc_id {id_type}, name1 bigint, name2 bigint, size bigint, bands array<bigint>, "
              "sketch1 bigint, sketch2 bigint"), "signatures")
    name = ["name1", "name2", "size"]
    firsts = signed.filter("size > 0").groupBy(*name).agg(F.min("doc_id").alias("rep"))
    member = written(signed.join(firsts, name, "left").withColumn("rep", F.coalesce("rep", "doc_id")).select(
        "doc_id", "rep", "size", F.expr("if(doc_id = rep, bands, null)").alias("bands"), "sketch1", "sketch2"), "members")
    rows = member.filter("size > 0 and doc_id = rep").select(F.explode("bands").alias("band"), "rep", "size", "sketch1", "sketch2")
    heads = rows.groupBy("band").agg(F.min("rep").alias("head"), F.max("rep").alias("last")).filter("head < last").drop("last")
    groups = written(rows.join(heads, "band"), "groups")
    bags = written(map_texts(docs.join(groups.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi"),
                             _bags, f"doc_id {id_type}, bag array<bigint>"), "bags")
    stars = written(groups.filter("rep = head").alias("x").join(
        groups.filter("rep > head").alias("y"), F.expr("x.band = y.band") & _alike("x", "y"))
                    .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct(), "stars")
    links = _links(stars, bags)
    label = components(links)
    more = written(_links_between_classes(groups, label, bags), "links")
    if more.head(1):
        links = links.union(more)
        label = components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").agg(F.count("*").alias("n_links"))
    classes = label.withColumnRenamed("node", "rep").join(degree, "rep")
    return (member.select("doc_id", "rep").join(classes, "rep", "left").groupBy("doc_id")
            .agg(F.min(F.coalesce("label", "rep")).alias("class_id"),
                 F.max(F.coalesce("n_links", F.lit(0))).alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, folder, "documents"))
