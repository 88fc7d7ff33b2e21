"""How far the sources of a corpus differ in the words that they use.

Every group of documents (a source within a language) has a share for each
word. Two groups, or a group and its language, are compared by the squares of
the differences between their shares, over those of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilkit.llm.common import read, text_slices, words, written

#: Shares are whole numbers of billionths.
BILLION = 1_000_000_000
#: Places of words in groups that a task compares at once, on average.
CHUNK = 1 << 17

_ASCII = np.arange(256)
#: Bytes that are no letters; all bytes of non-ASCII characters count as letters.
BETWEEN = (_ASCII < 0x80) & ~np.isin(_ASCII | 0x20, list(b"abcdefghijklmnopqrstuvwxyz"))
_SMALL = np.where((_ASCII >= 0x41) & (_ASCII <= 0x5A), _ASCII + 0x20, _ASCII).astype(np.uint8)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of their values, and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    totals = np.add.reduceat(values[order], first) if len(keys) else values
    return keys[first], totals, np.diff(np.r_[first, len(keys)])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group and term: ``n`` occurrences in ``docs`` documents.

    Every group also has a row for the empty term, so that groups without
    words aren't lost.
    """
    for batch in batches:
        langs, sources = (batch.column(i).fill_null("") for i in (0, 1))
        pairs = pa.StructArray.from_arrays([langs, sources], ["lang", "source"])
        for first, data, offsets in text_slices(batch.column(2)):
            rows = slice(first, first + len(offsets) - 1)
            lang, source = (x[rows].dictionary_encode() for x in (langs, sources))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            starts, ends, doc = words(data, offsets, BETWEEN)
            letters = _SMALL[data[~BETWEEN[data]]]
            terms = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(np.r_[0, np.cumsum(ends - starts)].astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
            n = max(1, len(terms.dictionary))
            seen, often, _ = _summed(doc * n + terms.indices.to_numpy(), np.ones(len(doc), np.int64)) if len(doc) else [np.zeros(0, np.int64)] * 3
            key, often, docs = _summed(group[seen // n] * n + seen % n, often)
            groups = np.unique(group)
            at = np.r_[key // n, groups]
            names = pa.concat_arrays([terms.dictionary.take(pa.array(key % n)), pa.array([""] * len(groups), pa.large_string())])
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(at // len(source.dictionary))), source.dictionary.take(pa.array(at % len(source.dictionary))),
                names.cast(pa.string()), pa.array(np.r_[often, groups * 0]), pa.array(np.r_[docs, groups * 0])],
                ["lang", "source", "term", "n", "docs"])


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(a billion times (count + 1) / total), three digits at a time so that nothing overflows."""
    rest, out = np.broadcast_to(count + 1, np.broadcast_shapes(np.shape(count), np.shape(total))), 0
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _rows(lang: str, source, part: str, item, value: np.ndarray) -> pa.Table:
    """A table of results; ``source`` and ``item`` are names, or one for all rows."""
    def column(x) -> pa.Array:
        return pa.array([x] * len(value), pa.string()) if isinstance(x, str) else x.cast(pa.string())

    return pa.table({"lang": column(lang), "source": column(source), "part": column(part), "item": column(item), "value": value})


def compare(key: tuple, index: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Compare all groups of a language over some of its terms.

    ``index`` lists for each term the groups that have it. Terms that a group
    lacks have a share too, so a pair's sum starts as if no term were in both:
    that needs only each group's own shares. Then every group scatters its
    terms through the index into one sum for each peer, which puts right the
    terms that both have. No pair of entries is kept.
    """
    lang, names = key[0].as_py(), groups.column("source").combine_chunks()
    if not len(index):
        return pa.concat_tables([_rows(lang, name, "pair", names, np.zeros(len(names), np.int64)) for name in names.to_pylist()])
    index = index.take(pc.sort_indices(index.column("term")))
    terms, postings = (index.column(c).combine_chunks() for c in ("term", "postings"))
    ends = postings.offsets.to_numpy().astype(np.int64) - postings.offsets[0].as_py()
    entries, size = postings.flatten(), groups.column("size").to_numpy()
    peer = pc.index_in(entries.field("source"), names).to_numpy().astype(np.int64)
    held = share(entries.field("n").to_numpy(), size[peer])
    term = np.repeat(np.arange(len(index)), np.diff(ends))
    usual = share(index.column("total").to_numpy(), groups.column("in_lang")[0].as_py())
    none = share(np.zeros(len(names), np.int64), size)
    by_group = np.argsort(peer, kind="stable")
    bounds = np.searchsorted(peer[by_group], np.arange(len(names) + 1))
    out = []
    for g, name in enumerate(names.to_pylist()):
        own = by_group[bounds[g]:bounds[g + 1]]
        p, t = held[own], term[own]
        zero = apart(none[g], none)
        values, times = (x[:, None] for x in np.unique(p, return_counts=True))
        sums = len(index) * zero + (times * (apart(values, none) - zero)).sum(0)
        length = ends[t + 1] - ends[t]
        at = np.repeat(ends[t] - np.cumsum(length) + length, length) + np.arange(length.sum())
        to, theirs, ours = peer[at], held[at], np.repeat(p, length)
        np.add.at(sums, to, apart(ours, theirs) + zero[to] - apart(ours, none[to]) - apart(none[g], theirs))
        out.append(_rows(lang, name, "pair", names, sums))
        # What the others' sums need of this group's terms.
        out.append(_rows(lang, names, "pair", name, (times * (apart(none, values) - apart(none, none[g]))).sum(0)))
        more = np.flatnonzero(p > usual[t])
        value = apart(p[more], usual[t[more]])
        best = np.lexsort((t[more], -value))[:top]
        out.append(_rows(lang, name, "term", terms.take(pa.array(t[more[best]])), value[best]))
    return pa.concat_tables(out)


def divergence(docs: DataFrame, top: int = 200, least_docs: int = 3) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for all groups of ``docs``.

    Part ``pair`` tells how far a source lies from each other source of its
    language; part ``term`` names the ``top`` words that it uses most above
    the language's own share. Words are runs of letters, with A to Z in small
    ones; a language keeps those in ``least_docs`` of its documents or more.
    A word that occurs ``count`` times among the ``n`` kept ones of a group has
    the share (count + 1) / (n + words kept), in whole billionths.

    Null languages, sources and texts count as empty ones. A group without
    words is compared like any other; without any kept word, all values are 0.
    Repeated rows count as documents of their own. Other columns are ignored.

    The result has a row for each pair of sources of a language, so a
    language's sources fit a task; its words are dealt to as many as needed.
    """
    counts = written(docs.select("lang", "source", "text").mapInArrow(
        count_terms, "lang string, source string, term string, n bigint, docs bigint").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    index = written(counts.filter("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("postings"))
        .filter(F.col("docs") >= least_docs).drop("docs"), "term-index")
    sizes = index.select("lang", F.inline("postings")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("n_lang"))
    groups = counts.filter("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.coalesce(F.coalesce("n", F.lit(0)) + F.col("terms"), F.lit(0)).alias("size"),
        F.coalesce(F.col("n_lang") + F.col("terms"), F.lit(0)).alias("in_lang"))
    entries = index.agg(F.sum(F.size("postings"))).first()[0] or 0
    chunks = 1 + entries // CHUNK
    dealt = index.withColumn("chunk", F.pmod(F.xxhash64("term"), F.lit(chunks)))
    everywhere = groups.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<bigint>")))
    parts = dealt.groupBy("lang", "chunk").cogroup(everywhere.groupBy("lang", "chunk")).applyInArrow(
        lambda key, terms, peers: compare(key, terms, peers, top),
        "lang string, source string, part string, item string, value bigint")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.filter("part = 'term' or source <> item").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best)).filter((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of every language lie apart, and by which words."""
    return divergence(read(spark, folder, "documents"))
