"""Toxicity scores from a small bidirectional recurrent network, trained here in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import SALTS, Runs, held_out, labelled_sample, map_texts, mix, read, release, text_slices, words

#: Words in a window, and from one window to the next.
WINDOW, STEP = 64, 48
#: Rows of the table of inputs: one half for words, one for runs of characters.
INPUTS, WIDTH, HIDDEN = 1 << 16, 12, 8
CHARS = (3, 5)
#: Labelled texts of each class that are learned from at most, windows in one pass, steps in all.
TRAIN_TEXTS, TRAIN_WINDOWS, TRAIN_STEPS = 2500, 12_000, 240
CLEAN_COUNTS = 4

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts and their inputs.

    Returns the number of each word in reading order and its text, then the
    inputs of the distinct words, one after the other, and where each word's
    start. A word has one input for itself and one for each run of 3 and of 5
    bytes; runs that open the word have inputs of their own.
    """
    starts, ends, text = words(data, offsets, _BETWEEN)
    run = Runs(data)
    hashes, pick, number = np.unique(run(starts, ends), return_index=True, return_inverse=True)
    starts, size = starts[pick], (ends - starts)[pick]
    owner, inputs = [np.arange(len(hashes))], [hashes % (INPUTS // 2)]
    for n in CHARS:
        at, held = 0, np.flatnonzero(size >= n)
        while len(held):
            opens = SALTS[n] if at == 0 else np.uint64(0)
            owner.append(held)
            inputs.append(mix(run(starts[held] + at, starts[held] + at + n) ^ opens) % (INPUTS // 2) + INPUTS // 2)
            at += 1
            held = held[size[held] >= at + n]
    owner, inputs = np.concatenate(owner), np.concatenate(inputs).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return number.ravel(), text, inputs[order], np.searchsorted(owner[order], np.arange(len(hashes)))


def windows(text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word and number of words of every window; a text without words has one."""
    n = np.bincount(text, minlength=texts)
    count = np.maximum(1, -(-(n - (WINDOW - STEP)) // STEP))
    owner = np.repeat(np.arange(texts), count)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return owner, (np.cumsum(n) - n)[owner] + place, np.minimum(WINDOW, n[owner] - place)


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Word vectors, one gated recurrent unit for each direction, attention pooling, one score."""

    def __init__(self, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)

        def some(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"inputs": some(INPUTS, WIDTH) * 25, "into": some(2, WIDTH, 3 * HIDDEN) * 1.4, "bias": np.zeros((2, 3 * HIDDEN), np.float32),
                  "gates": some(2, HIDDEN, 2 * HIDDEN) * 1.4, "new": some(2, HIDDEN, HIDDEN) * 1.4,
                  "look": some(2 * HIDDEN) * 0.3, "out": some(2 * HIDDEN), "rest": np.full(1, -1, np.float32)}

    def vectors(self, inputs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """A vector for each distinct word, and a last one of zeros."""
        out = np.zeros((len(firsts) + 1, WIDTH), np.float32)
        if len(firsts):
            count = np.diff(np.append(firsts, len(inputs)))
            out[:-1] = np.add.reduceat(self.p["inputs"][inputs], firsts) / np.sqrt(count)[:, None]
        return out

    def forward(self, ready: list[np.ndarray], ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores before the logistic function. ``ready``: each direction's gate inputs by word."""
        p, (rows, size) = self.p, ids.shape
        there = ids < len(ready[0]) - 1
        states = np.zeros((size, rows, 2 * HIDDEN), np.float32)
        for side in (0, 1):
            h = np.zeros((rows, HIDDEN), np.float32)
            for t in range(size) if side == 0 else range(size - 1, -1, -1):
                x, old = ready[side][ids[:, t]], h
                gate = _squash(x[:, :2 * HIDDEN] + h @ p["gates"][side])
                z, r = gate[:, :HIDDEN], gate[:, HIDDEN:]
                back = h @ p["new"][side]
                n = np.tanh(x[:, 2 * HIDDEN:] + r * back)
                h = n + z * (h - n)
                if not (on := there[:, t, None]).all():
                    h = np.where(on, h, old)
                states[t, :, side * HIDDEN:(side + 1) * HIDDEN] = h
                if keep is not None:
                    keep.append((side, t, old, z, r, n, back, on))
        look = np.where(there.T, states @ p["look"], -1e9)
        look = np.exp(look - look.max(0))
        look /= look.sum(0)
        pooled = np.einsum("tb,tbh->bh", look, states)
        if keep is not None:
            keep.append((states, look, pooled))
        return pooled @ p["out"] + p["rest"][0]

    def ready(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors @ self.p["into"][side] + self.p["bias"][side] for side in (0, 1)]

    def gradients(self, inputs: np.ndarray, firsts: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> dict:
        """Back-propagate the log loss of a batch of windows over distinct words."""
        p, keep = self.p, []
        g = {k: np.zeros_like(v) for k, v in p.items()}
        vectors = self.vectors(inputs, firsts)
        error = (_squash(self.forward(self.ready(vectors), ids, keep)) - labels) / len(labels)
        states, look, pooled = keep.pop()
        g["out"], g["rest"][0] = error @ pooled, error.sum()
        d_pool = error[:, None] * p["out"]
        d_look = np.einsum("bh,tbh->tb", d_pool, states)
        d_look = look * (d_look - (look * d_look).sum(0))
        g["look"] = np.einsum("tb,tbh->h", d_look, states)
        d_states = look[:, :, None] * d_pool + d_look[:, :, None] * p["look"]
        d_ready = np.zeros((2, len(vectors), 3 * HIDDEN), np.float32)
        carry = [np.zeros((len(ids), HIDDEN), np.float32) for _ in (0, 1)]
        for side, t, old, z, r, n, back, on in reversed(keep):
            d = carry[side] + d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
            live = d * on
            d_n = live * (1 - z) * (1 - n * n)
            d_back = d_n * r
            d_gate = np.concatenate([live * (old - n) * z * (1 - z), d_n * back * r * (1 - r)], 1)
            g["gates"][side] += old.T @ d_gate
            g["new"][side] += old.T @ d_back
            carry[side] = d * ~on + live * z + d_gate @ p["gates"][side].T + d_back @ p["new"][side].T
            np.add.at(d_ready[side], ids[:, t], np.concatenate([d_gate, d_n], 1))
        d_vectors = np.zeros_like(vectors)
        for side in (0, 1):
            g["into"][side], g["bias"][side] = vectors.T @ d_ready[side], d_ready[side].sum(0)
            d_vectors += d_ready[side] @ p["into"][side].T
        count = np.diff(np.append(firsts, len(inputs)))
        spread = np.repeat(d_vectors[:-1] / np.sqrt(count)[:, None], count, axis=0)
        for i in range(WIDTH):
            g["inputs"][:, i] = np.bincount(inputs, spread[:, i], INPUTS)
        return g


def calibrate(net: Network, texts: pa.Array, labels: np.ndarray) -> None:
    """Move the scores so that 0.5 parts the labelled texts best, in the middle of the gap.

    As most texts are clean, a clean text taken for toxic counts as much as
    ``CLEAN_COUNTS`` toxic ones that are missed.
    """
    found = highest(net, texts)
    order = np.argsort(found)
    found, toxic = found[order], labels[order] > 0
    wrong = np.append(0, np.cumsum(toxic)) / max(1, toxic.sum()) + CLEAN_COUNTS * (
        (~toxic).sum() - np.append(0, np.cumsum(~toxic))) / max(1, (~toxic).sum())
    best = int(np.argmin(wrong))
    if 0 < best < len(found):
        net.p["rest"] -= (found[best - 1] + found[best]) / 2


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Learn from labelled texts, window by window; one text in four is kept to calibrate.

    A toxic text need not be toxic throughout, so after the first pass only
    its more suspicious half of windows counts as toxic, the rest not at all.
    """
    net, draw = Network(), np.random.default_rng(seed)
    if not len(texts):
        return net
    kept = draw.random(len(texts)) < 0.25
    tests, answers = texts.filter(pa.array(kept)), labels[kept]
    texts, labels = texts.filter(pa.array(~kept)), labels[~kept]
    parts, seen_words, seen_inputs = [], 0, 0
    for row, data, offsets in text_slices(texts):  # words are numbered by slice, which bounds the memory
        number, text, inputs, firsts = word_inputs(data, offsets)
        parts.append((number + seen_words, text + row, inputs.astype(np.int32), firsts + seen_inputs))
        seen_words, seen_inputs = seen_words + len(firsts), seen_inputs + len(inputs)
    number, text, inputs, firsts = map(np.concatenate, zip(*parts))
    owner, start, size = windows(text, len(texts))
    label, seen = labels[owner].astype(np.float32), np.full(len(owner), np.inf)
    count = np.diff(np.append(firsts, len(inputs)))
    mean = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    steps = turn = 0
    while steps < TRAIN_STEPS and size.any():
        middle = {t: np.median(seen[owner == t]) for t in np.unique(owner[(label > 0) & np.isfinite(seen)])}
        use = np.array([i for i in np.flatnonzero(size > 0)
                        if not label[i] or not np.isfinite(seen[i]) or seen[i] >= middle[owner[i]]], np.int64)
        toxic, clean = use[label[use] > 0], use[label[use] == 0]
        chosen = np.concatenate([draw.permutation(x)[:TRAIN_WINDOWS // 2] for x in (toxic, clean)])
        for batch in np.array_split(draw.permutation(chosen), max(1, len(chosen) // 256)):
            if not len(batch):
                continue
            place = np.arange(WINDOW)
            inside = place < size[batch, None]
            known, ids = np.unique(number[np.where(inside, start[batch, None] + place, 0)], return_inverse=True)
            ids = np.where(inside, ids.reshape(inside.shape), len(known))
            n = count[known]
            at = np.cumsum(n) - n
            own = inputs[np.repeat(firsts[known] - at, n) + np.arange(n.sum())]
            grads = net.gradients(own, at, ids, label[batch])
            steps += 1
            for k, g in grads.items():
                m, v = mean[k]
                m += 0.1 * (g - m)
                v += 0.005 * (g * g - v)
                net.p[k] -= 0.01 * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.995 ** steps)) + 1e-7)
            seen[batch] = net.forward(net.ready(net.vectors(own, at)), ids) if turn else seen[batch]
        turn += 1
    calibrate(net, tests, answers)
    return net


#: Bytes of text that are scored at once: each takes some 60 bytes of a worker's memory meanwhile.
SCORED_BYTES = 1 << 18


def highest(net: Network, texts: pa.Array) -> np.ndarray:
    """The highest score of each text's windows, before the logistic function."""
    out = np.zeros(len(texts))
    for row, data, offsets in text_slices(texts, SCORED_BYTES):
        number, text, inputs, firsts = word_inputs(data, offsets)
        owner, start, size = windows(text, len(offsets) - 1)
        ready, best = net.ready(net.vectors(inputs, firsts)), np.full(len(offsets) - 1, -np.inf)
        number = np.append(number, len(firsts))
        for at in range(0, len(owner), 2048):
            part = slice(at, at + 2048)
            place = np.arange(WINDOW)
            ids = number[np.where(place < size[part, None], start[part, None] + place, len(number) - 1)]
            np.maximum.at(best, owner[part], net.forward(ready, ids))
        out[row:row + len(best)] = best
    return out


def _learned(docs: DataFrame, labels: DataFrame, train_texts: int) -> Broadcast[Network]:
    sample = labelled_sample(docs, labels, "toxic", train_texts)
    net = train(sample["text"].combine_chunks(), sample["label"].to_numpy())
    release()
    return docs.sparkSession.sparkContext.broadcast(net)


def toxicity(docs: DataFrame, labels: DataFrame, train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every text of ``docs``.

    The network reads overlapping windows of 64 words over the whole
    text; the highest window's score is the text's. It learns from up to
    ``train_texts`` labelled texts of each class; without any, scores mean
    nothing. Null texts count as empty, and empty texts have a low score of
    their own. Other columns are ignored.
    """
    shared = _learned(docs, labels, train_texts)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_squash(highest(shared.value, batch.column(1))))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", F.lower("text")), scores, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, cut: float = 0.5, train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """The rows of ``docs`` whose texts score below ``cut``, with all their columns.

    Scores are those of :func:`toxicity`. Rows are kept or dropped as they are
    scored, so no text is shuffled to be matched with its score. Repeated rows
    and rows without an id are treated like any other.
    """
    shared = _learned(docs, labels, train_texts)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _squash(highest(shared.value, batch.column(0)))
            yield pa.RecordBatch.from_arrays(batch.columns[1:], names=batch.schema.names[1:]).filter(pa.array(score < cut))

    return map_texts(docs.select(F.lower("text").alias("_small"), "*"), clean, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, and whether its label was kept from learning."""
    return toxicity(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
