"""Divergence of sources against plain sums over all words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from veilkit.llm import divergence

PARTS = ["the", "The", "of", "été", "ÉTÉ", "x", "a1b", "don't", "中文", ",", "\n", "rare", "word-word", "_", "9"]


def plain(docs, top):
    terms, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        group = (lang or "", source or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add(group)
        terms[group].update(found)
        seen[group[0]].update(set(found))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        sources = [s for other, s in groups if other == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return [1 + 10 ** 9 * (counts[t] + 1) // total for t in kept]

        p = {s: shares(terms[lang, s]) for s in sources}
        usual = shares(sum((terms[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((a - b) ** 2 // b for a, b in zip(p[s], p[r])), r.encode()) for r in sources if r != s)
            words = sorted((-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(kept, p[s], usual) if terms[lang, s][t] and a > b)
            for part, found in (("pair", pairs), ("term", words[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("chunk", [1 << 17, 20])
def test_values_equal_plain_sums(spark, monkeypatch, chunk):
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    draw = random.Random(4)
    words = PARTS + ["".join(draw.choice("abcdé") for _ in range(3)) for _ in range(60)]
    docs = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "b", "b", "é", "Z", None]),
             " ".join(draw.choice(words[:draw.randint(3, 75)]) for _ in range(draw.randint(0, 40)))) for _ in range(250)]
    docs += [("en", "silent", None), ("xx", "alone", "once only"), ("yy", "p", "1 2"), ("yy", "q", ""), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, source string, text string, term string, n int")
    rows = divergence.divergence(table, top=12).collect()
    assert {tuple(r) for r in rows} == plain(docs, 12) and len(rows) == len({tuple(r)[:4] for r in rows})
    assert divergence.divergence(table.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact():
    draw = random.Random(1)
    for _ in range(200):
        total = draw.randint(1, 10 ** 15)
        count = draw.randint(0, total - 1)
        assert divergence.share(np.array([count]), total)[0] == 1 + 10 ** 9 * (count + 1) // total
