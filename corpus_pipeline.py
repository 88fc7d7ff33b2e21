"""From raw documents to token ids: clean, deduplicate, mix, encode.

Each stage takes ``(spark, docs, folder)`` and works on all that the one
before it kept. All but the last return the columns of ``documents``. Null
texts count as empty; rows repeated whole stay repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.bpe import RANK_FILE, encode_texts
from veilkit.llm.common import read, written
from veilkit.llm.exact_duplicates import exact_duplicates
from veilkit.llm.mixing import mix_sources
from veilkit.llm.near_duplicates import near_duplicates
from veilkit.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    Rows without an id go too, as later stages couldn't tell them apart.
    """
    return without_toxic(docs.filter("doc_id is not null"), read(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it; rows that share an id are taken alike."""
    chosen, _, _ = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    copies = chosen.filter("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"), F.max("size").alias("size")).select("doc_id", F.explode(
        F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))).alias("copy"))
    return docs.join(copies, "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(docs, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
