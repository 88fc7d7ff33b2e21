"""Exact duplicates by naming blocks of text with integers, pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import read, written

BLOCK_CHARS = 4096


def _named(rows: DataFrame, key: list[str]) -> DataFrame:
    """Give each distinct ``key`` of ``rows`` an integer ``name``, in sorted order.

    The names are written before they are used, so they can't change later.
    """
    names = written(rows.select(*key).distinct().orderBy(*key)
                    .withColumn("name", F.monotonically_increasing_id()), "names")
    return rows.join(names, key).drop(*key)


def name_texts(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``name``: one integer for each distinct text of ``texts``.

    Fixed-size blocks are named first, then pairs of neighbouring names, until
    one name stands for the whole text. Names come from comparing content, so
    different texts never share one.
    """
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / BLOCK_CHARS).cast("int")),
                      lambda i: F.substring("text", i * BLOCK_CHARS + 1, F.lit(BLOCK_CHARS)))
    blocks = texts.select("doc_id", F.posexplode(cut).alias("place", "block"))
    named = written(_named(written(blocks, "blocks"), ["block"]), "blocks")
    while named.filter("place > 0").head(1):
        pairs = named.groupBy("doc_id", F.shiftright("place", 1).alias("half")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        named = written(_named(pairs.withColumnRenamed("half", "place"), ["left", "right"]), "blocks")
    return named.drop("place")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every text.

    Texts are equal if they are identical once each run of ASCII white space
    is one space. The smallest ``doc_id`` of a group stays. Only texts that
    share their length and a 64-bit checksum with another can be equal, so
    only those are named; every other text is a group of its own.

    A null text counts as empty. Rows without a ``doc_id`` are left out. Rows
    that repeat both ``doc_id`` and text are one row; an id with different texts
    takes part with its smallest digest. Other columns are ignored.
    """
    plain = docs.filter("doc_id is not null").select(
        "doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("text"))
    summed = written(plain.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("size"), F.xxhash64("text").alias("sum"))
        .groupBy("doc_id").agg(F.min_by(F.struct("text_sha256", "size", "sum"), "text_sha256").alias("x"))
        .select("doc_id", "x.*"), "checksums")
    shared = summed.groupBy("size", "sum").count().filter("count > 1").drop("count")
    maybe = summed.join(shared, ["size", "sum"], "left_semi").select("doc_id", "text_sha256")
    texts = plain.join(maybe, "doc_id").filter(F.sha2("text", 256) == F.col("text_sha256"))
    named = written(name_texts(texts.select("doc_id", "text").dropDuplicates(["doc_id"])), "named")
    groups = named.groupBy("name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = named.join(groups, "name").drop("name")
    return summed.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-duplicate group of every document."""
    return exact_duplicates(read(spark, folder, "documents"))
