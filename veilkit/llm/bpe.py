"""Byte-level BPE: encode texts into token ids by joining encoded halves, and decode them."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import map_texts, read, text_slices

#: How texts are split before encoding; each match is encoded by itself. Most matches are words, so they are tried first.
SPLIT = regex.compile(r""" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")
#: The same for texts of the first 256 characters, in less than half the time.
_LETTERS, _NUMBERS, _SPACES = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_SPLIT = re.compile(
    f" ?[{_LETTERS}]++|'(?:s|t|re|ve|m|ll|d)| ?[{_NUMBERS}]++| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]++"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 16
KEPT_PIECES = KEPT_PAIRS = 1 << 17
#: Texts are encoded in slices of about so many bytes, and runs of up to ``LEAF_BYTES`` in blocks of so many.
ENCODED_BYTES, BLOCK = 1 << 18, 4096


class Vocabulary:
    """Tokens by rank: lower ranks merge first."""

    def __init__(self, content: bytes) -> None:
        pairs = [line.split() for line in content.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.none = max(self.tokens) + 1
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)])
        # Every two tokens that make another, as one number each, in order.
        made = sorted((self.ranks[token[:i]] * self.none + self.ranks[token[i:]], rank)
                      for token, rank in self.ranks.items() for i in range(1, len(token))
                      if token[:i] in self.ranks and token[i:] in self.ranks)
        self.made_of, self.made = np.array([*made, (1 << 62, self.none)]).T.copy()
        # Short runs and neighbours recur in nearly all words.
        self.short = lru_cache(maxsize=1 << 16)(self.merge)
        self.pairs = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode directly: merge the pairs of lowest rank until none is left."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < none:
            if pairs.count(low) > 1:  # all equal pairs in one pass, so that long repeats stay cheap
                merged, i = [], 0
                while i < len(parts):
                    wide = i < len(pairs) and pairs[i] == low
                    merged.append(parts[i] + parts[i + 1] if wide else parts[i])
                    i += 1 + wide
                parts = merged
                pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
                continue
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def merge_all(self, runs: list[bytes]) -> list[list[int]]:
        """``merge`` for many short runs: each round merges one pair in every run."""
        found, order = [[]] * len(runs), np.argsort([len(run) for run in runs], kind="stable").tolist()
        for start in range(0, len(runs), BLOCK):
            block = order[start:start + BLOCK]
            for i, ids in zip(block, self._merge_block([runs[i] for i in block])):
                found[i] = ids
        return found

    def _merge_block(self, runs: list[bytes]) -> Iterator[list[int]]:
        """Each run is a column, with an empty row above and below; ``first`` orders its pairs by rank, then place."""
        size = np.array([len(run) for run in runs])
        height, none = size.max() + 2, self.none
        column = np.repeat(np.arange(len(runs)), size)
        row = np.arange(len(column)) - np.repeat(np.cumsum(size) - size, size) + 1
        token = np.full((height, len(runs)), none)
        token[row, column] = self.bytes[np.frombuffer(b"".join(runs), np.uint8)]
        first = np.full(token.shape, none * height)
        first[row, column] = self._made(token[row, column], token[row + 1, column]) * height + row
        below = np.repeat(np.arange(1, height + 1)[:, None], len(runs), axis=1)
        above = below - 2
        column = np.arange(len(runs))
        while True:
            low = first[:, column].min(axis=0)
            going = low < none * height
            column, low = column[going], low[going]
            if not len(column):
                break
            new, row = np.divmod(low, height)
            gone, before = below[row, column], above[row, column]
            after = below[gone, column]
            token[row, column], token[gone, column], first[gone, column] = new, none, none * height
            below[row, column], above[after, column] = after, row
            first[before, column] = self._made(token[before, column], new) * height + before
            first[row, column] = self._made(new, token[after, column]) * height + row
        kept = token.T != none
        ids, ends = token.T[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return (ids[start:end] for start, end in zip([0, *ends], ends))

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that two neighbours make, or ``none``."""
        pair = np.where(right == self.none, -1, left * self.none + right)
        at = np.searchsorted(self.made_of, pair)
        return np.where(self.made_of[at] == pair, self.made[at], self.none)

    def pair(self, a: int, b: int) -> list[int] | None:
        """What two neighbouring tokens become, or None if they stay as they are.

        An encoding is the right one exactly if all its neighbours stay.
        """
        if (a, b) not in self.pairs:
            self._learn([(a, b)], [self.merge(self.tokens[a] + self.tokens[b])])
        return self.pairs[a, b]

    def _learn(self, pairs: list[tuple[int, int]], merged: list[list[int]]) -> None:
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        self.pairs.update((pair, None if ids == [*pair] else ids) for pair, ids in zip(pairs, merged))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Join two encodings by encoding a growing window over their border anew."""
        window = self.pair(left[-1], right[0])
        if window is None:
            return left + right
        i = j = 1
        while True:
            left_holds = i == len(left) or self.pair(left[-i - 1], window[0]) is None
            right_holds = j == len(right) or self.pair(window[-1], right[j]) is None
            if left_holds and right_holds:
                return left[:len(left) - i] + window + right[j:]
            i, j = min(len(left), i * (1 if left_holds else 2)), min(len(right), j * (1 if right_holds else 2))
            border = self.decode(left[len(left) - i:] + right[:j])
            window = self.short(border) if len(border) <= LEAF_BYTES else self.merge(border)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode each piece: halves first, then their border. All halves of one depth are encoded at once."""
        whole = {piece: self.ranks.get(piece) for piece in pieces}
        found = {piece: [rank] for piece, rank in whole.items() if rank is not None}
        short = [piece for piece, rank in whole.items() if rank is None and len(piece) <= LEAF_BYTES]
        found.update(zip(short, self.merge_all(short)))
        if long := [piece for piece in whole if piece not in found]:
            halves = self.encode([half for x in long for half in (x[:len(x) // 2], x[len(x) // 2:])])
            borders = list({(a[-1], b[0]) for a, b in zip(halves[::2], halves[1::2])} - self.pairs.keys())
            self._learn(borders, self.merge_all([self.tokens[a] + self.tokens[b] for a, b in borders]))
            found.update(zip(long, map(self.join, halves[::2], halves[1::2])))
        return [found[piece] for piece in pieces]

    def decode(self, ids: list[int]) -> bytes:
        """Decode: the bytes of neighbours joined."""
        return b"".join(map(self.tokens.__getitem__, ids))


class _Pieces(dict):
    """Encoded pieces as ``(ids as little-endian bytes, decoded bytes)``; when full, forgets those not in use."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def learn(self, pieces: set[str]) -> None:
        """Encode those of the ``pieces`` that aren't known yet."""
        if len(self) >= KEPT_PIECES:
            used = {piece: self[piece] for piece in pieces & self.keys()}
            self.clear()
            self.update(used)
        new = list(pieces - self.keys())
        found = self.vocabulary.encode([piece.encode() for piece in new])
        flat = list(chain.from_iterable(found))
        tokens = list(map(self.vocabulary.tokens.__getitem__, flat))
        ends = np.cumsum([0, *map(len, found)])
        places = np.cumsum([0, *map(len, tokens)])[ends].tolist()
        ids, decoded, ends = np.array(flat, "<u4").tobytes(), b"".join(tokens), (4 * ends).tolist()
        self.update(zip(new, zip([ids[i:j] for i, j in pairwise(ends)], [decoded[i:j] for i, j in pairwise(places)])))


def split(text: str) -> list[str]:
    """The pieces of a text, which are encoded each by itself."""
    latin = text.isascii() or len(text.encode("latin-1", "ignore")) == len(text)
    return (LATIN_SPLIT if latin else SPLIT).findall(text)


@lru_cache(maxsize=1)
def _pieces(content: bytes) -> _Pieces:
    """One store of pieces for each worker process, kept from task to task."""
    return _Pieces(Vocabulary(content))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, the token ``ids`` and the bytes ``decoded`` from them, for every text.

    ``rank_file`` is read once by the driver (it holds one short line for each
    token) and sent to the tasks. ``ids`` is binary: little-endian unsigned
    32-bit integers. Null and empty texts give no ids and no bytes; repeated
    rows and rows without an id are encoded like any other. Other columns are
    ignored.
    """
    with open(rank_file, "rb") as lines:
        content = docs.sparkSession.sparkContext.broadcast(lines.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(content.value)
        for batch in batches:
            for start, _, offsets in text_slices(batch.column(1), ENCODED_BYTES):
                part = batch.slice(start, len(offsets) - 1)
                texts = [split(text or "") for text in part.column(1).to_pylist()]
                pieces.learn(set(chain.from_iterable(texts)))
                ids, decoded = [], []
                for text in texts:
                    found = list(map(pieces.__getitem__, text))
                    ids.append(b"".join([x[0] for x in found]))
                    decoded.append(b"".join([x[1] for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), encode, f"doc_id {id_type}, ids binary, decoded binary")


def token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's
    ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(read(spark, folder, "documents"), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
