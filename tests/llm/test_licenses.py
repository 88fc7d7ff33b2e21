"""Licence signatures against plain searches over lists of words."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from veilkit.llm.license_rules import STEMS, Rule, rules
from veilkit.llm.licenses import find_licenses

# Pieces of licence notices and made-up words in random order.
PIECES = ["MIT", "License", "license", "Apache", "General Public License", "GNU Lesser General Public License", "v3",
          "Version 2.0", "under the GPL", "CC BY-NC 4.0", "CC-BY", "word", "é", "\n * ", ", ", "licensed under the",
          "SPDX-License-Identifier: Apache-2.0", "permission", "Mit-License", "K", "license9"]
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def split(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, found int, licenses string")


def test_phrases_equal_a_search_over_words(spark):
    draw = random.Random(1)
    texts = {i: " ".join(draw.choice(PIECES) for _ in range(draw.randint(0, 15))) for i in range(400)}
    texts |= {500: None, 501: "", 502: " .", 503: "mit license " * 20_000}
    rows = find_licenses(frame(spark, [*texts.items(), (7, texts[7]), (None, "MIT license")])).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = split("MIT license" if row.doc_id is None else texts[row.doc_id])
        want = sorted((i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        assert row.n_words == len(words) and sorted((p.start, p.label) for p in row.phrases) == want
    assert find_licenses(frame(spark, [])).count() == 0


def test_matches_within_higher_ones_do_not_count(spark):
    draw = random.Random(2)
    texts = list(enumerate(" ".join(draw.choice(PIECES) for _ in range(draw.randint(0, 25))) for _ in range(150)))
    every = {r.pattern: r for r in rules() if r.keyword in " ".join(PIECES).lower() or r.kind == "phrase"}
    # Each kind of rule alone suppresses nothing, so together they give all matches.
    alone = {i: [] for i, _ in texts}
    for kind in {r.kind for r in every.values()}:
        for row in find_licenses(frame(spark, texts), [r for r in every.values() if r.kind == kind]).collect():
            alone[row.doc_id] += [tuple(s) for s in row.licenses]
    held = 0
    for row in find_licenses(frame(spark, texts), list(every.values())).collect():
        spans = alone[row.doc_id]
        want = [s for s in spans if not any(o[2] > s[2] and o[0] <= s[0] and o[1] >= s[1] for o in spans)]
        held += len(spans) - len(want)
        assert sorted(map(tuple, row.licenses)) == sorted(want)
    assert held > 50


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_has_its_keyword_and_a_stem(data):
    for rule in rules():
        pattern = rule.pattern.replace("[^ #]+", "[a-z]+")
        text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdefghijklmnopqrstuvwxyz0123456789 "))
        assert rule.keyword in text.split(), (rule, text)
        assert any(stem in f" {text} " for stem in STEMS), (rule, text)


def test_known_notices(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache-2.0",
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0",
        "it under the terms of the GNU Lesser General Public License v3": "lgpl-3.0",
        "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated "
        "documentation\n# files": "mit",
        "This is free and unencumbered software released into the public domain.": "unlicense"}
    rows = find_licenses(frame(spark, enumerate(notices))).collect()
    for row, label in zip(sorted(rows), notices.values()):
        assert label in {s.label for s in row.licenses}, label
    own = [Rule("title", "acme", "acme", "acme licen[sc]e")]
    assert [s.label for s in find_licenses(frame(spark, [(1, "ACME licence, MIT license")]), own).first().licenses] == ["acme"]
