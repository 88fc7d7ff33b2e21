"""Find credentials in texts with one deterministic automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from veilkit.llm.automaton import Automaton, compile_rules
from veilkit.llm.common import SPAN_TYPE, read, span_report, text_slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret found by ``pattern``.

    Matches are dropped if what follows ``before`` in them is shorter than
    ``least``. A count in a pattern multiplies the automaton's states, so only
    a rule that would match everywhere without one has it.
    """

    kind: str
    pattern: str
    least: int = 0
    before: str = ""


def _any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_any_case, ["password", "passwd", "secret", "token", "api_?key"]))
_ASSIGN = f"({_NAMES})[\"']?\\x20*[:=]\\x20*[\"']?"
BASE_RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=\\x2d]+", 12, _ASSIGN),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 24),
    Rule("url_login", "://[A-Za-z0-9._]+:[^\\x00-\\x20@/:]+@"),
)


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, ...]]]:
    """The automaton of all rules, and each rule's own: anywhere, from a start, from an end."""
    return compile_rules([r.pattern for r in rules]), [
        (compile_rules([r.pattern]), compile_rules([r.pattern], anywhere=False),
         compile_rules([r.pattern], anywhere=False, backwards=True)) for r in rules]


def _matches(data: np.ndarray, ends: np.ndarray, stop: int, own: tuple[Automaton, ...],
             start: int) -> Iterator[tuple[int, int]]:
    """Leftmost, longest, non-overlapping matches, from the places where matches end."""
    anywhere, forwards, backwards = own
    free, i = start, 0
    while i < len(ends):
        end = int(ends[i])
        begin = backwards.farthest(data, end, free - 1)
        if begin is None:
            # The match began inside the one before: look again from behind that one.
            end = anywhere.first(data, free, stop)
            if end == stop:
                return
            begin = backwards.farthest(data, end, free - 1)
        free = forwards.farthest(data, begin, stop) + 1
        yield begin, free
        i = int(np.searchsorted(ends, free))


def scan_texts(column: pa.Array, rules: tuple[Rule, ...]) -> list[list[dict]]:
    """Sorted spans of every text, in code points."""
    combined, single = _compiled(rules)
    out: list[list[dict]] = [[] for _ in range(len(column))]
    for row, data, offsets in text_slices(column):
        places, bits = combined.scan(data, offsets)
        for r, rule in enumerate(rules):
            ends = places[(bits >> r) & 1 == 1]
            owner = np.searchsorted(offsets, ends, "right") - 1
            for text in np.unique(owner).tolist():
                start, stop = int(offsets[text]), int(offsets[text + 1])
                # Code points before a place: bytes that don't continue a character.
                before = np.concatenate([[0], np.cumsum((data[start:stop] & 0xC0) != 0x80)])
                for a, b in _matches(data, ends[owner == text], stop, single[r], start):
                    if rule.least:
                        found = data[a:b].tobytes().decode()
                        if len(found) - re.match(rule.before, found).end() < rule.least:
                            continue
                    out[row + text].append({"kind": rule.kind, "start": int(before[a - start]),
                                            "end": int(before[b - start])})
    order = {rule.kind: i for i, rule in enumerate(rules)}
    return [sorted(spans, key=lambda s: (s["start"], order[s["kind"]])) for spans in out]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in every text of ``docs``.

    All rules are compiled into one transition table, so each byte is read
    once however many rules there are; only around hits do the rules' own
    tables settle where a match starts and ends. Null and empty texts have no
    spans; repeated rows and rows without an id are scanned like any other.
    Other columns are ignored.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scan_texts(batch.column(1), rules), kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(spans, f"doc_id {id_type}, spans {SPAN_TYPE}")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic kinds, all spans."""
    return span_report(find_secrets(read(spark, folder, "documents")), [r.kind for r in BASE_RULES])
