"""Text quality by the labels of the nearest texts in a latent space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import SPACE, Runs, held_out, labelled_sample, read, text_slices, words

#: Labelled texts of each class that vote at most (one short vector each).
VOTERS = 2000
DIMENSIONS, NEIGHBOURS = 24, 15
TERMS = 4096

#: 0 other bytes (lower case and letters beyond ASCII), 1 capitals, 2 digits, 3 punctuation.
_KIND = np.array([1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if 32 < b < 127 and not chr(b).isalnum() else 0
                  for b in range(256)])


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has words of each form.

    A form is the kind of a word's first two and last two bytes, its rough
    length, and whether it repeats the word before.
    """
    n = len(offsets) - 1
    starts, ends, text = words(data, offsets, SPACE)
    kind, size = _KIND[data], ends - starts
    hashes = Runs(data)(starts, ends)
    again = np.zeros(len(starts), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    form = again
    for part in (kind[starts], kind[np.minimum(starts + 1, ends - 1)], kind[ends - 1], kind[np.maximum(ends - 2, starts)]):
        form = form * 4 + part
    form = form * 8 + np.minimum(size // 3, 7)
    return np.bincount(text * TERMS + form, minlength=n * TERMS).reshape(n, TERMS)


@dataclass
class Voters:
    """Labelled texts as unit vectors in the latent space, and the way there."""

    project: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts; a text without words is at the origin."""
        share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
        out = share @ self.project
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """The neighbours' mean label, weighted by similarity."""
        near = vectors @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1).astype(np.float64), 1e-6) ** 8
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def fit(texts: pa.Array, labels: np.ndarray) -> Voters:
    """Latent semantic analysis of the labelled texts' forms of words."""
    if not len(texts):
        return Voters(np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5))
    counts = np.concatenate([term_counts(data, offsets).astype(np.float32) for _, data, offsets in text_slices(texts)])
    rare = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * rare
    used = np.flatnonzero(counts.any(0))
    _, axes = np.linalg.eigh(share[:, used].T @ share[:, used])
    project = np.zeros((TERMS, min(DIMENSIONS, max(1, len(used)))), np.float32)
    if len(used):
        project[used] = axes[:, -project.shape[1]:] * rare[used, None]
    voters = Voters(project, np.empty(0), labels.astype(np.float64))
    voters.vectors = voters.place(counts)
    return voters


def quality(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every text of ``docs``.

    Every text is compared with all of the up to ``voters`` labelled texts of
    each class by exact cosines, a block at a time. Null texts count as empty; texts without words lie at the origin, equally
    far from all voters. Without labels all scores are 0.5. Other columns are
    ignored.
    """
    sample = labelled_sample(docs, labels, "quality", voters)
    shared = docs.sparkSession.sparkContext.broadcast(
        fit(sample["text"].combine_chunks(), sample["label"].to_numpy()))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for row, data, offsets in text_slices(batch.column(1)):
                for at in range(0, len(offsets) - 1, 512):
                    part = offsets[at:at + 513]
                    counts = term_counts(data[part[0]:part[-1]], part - part[0])
                    out[row + at:row + at + len(counts)] = shared.value.vote(shared.value.place(counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {id_type}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, and whether its label was kept from learning."""
    return quality(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
