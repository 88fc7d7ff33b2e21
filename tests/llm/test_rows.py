"""Operators that treat each text by itself: secrets, personal data, tokens, classifiers."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from veilkit.llm import bpe, personal_data, quality, secrets, toxicity
from veilkit.llm.common import BATCH_SETTING, SLICE_BYTES, map_texts, span_report

SCHEMA = "doc_id long, text string, kind string, start int, spans string"


def frame(spark, texts):
    """Documents with the given texts and columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def joined(parts, n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(n)]


# Made-up texts: pieces of credentials and contacts in random order.
SECRET_PARTS = ["token", "secret", "API_KEY", "apikey", "passwd", ":", "=", " ", "'", '"', "abcdefghijkl", "x", "é",
                "\n", "AKIA", "ABCDEFGHIJ1234", "0123456789abcdef", ",", "a.b-c"]
PRIVATE_PARTS = ["a.b", "@", "x-1", ".com", "_", " ", "1.2.3.4", ".5", "300", "é", "+", "(", ")", "-", "12",
                 "4111 1111 1111 1111", "+1 (017) 555-7713", "\n", "0", "%"]


def luhn(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


SECRET_RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m[1]) >= 12),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
PRIVATE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)]


def expected(text, rules):
    found = sorted((m.start(), i, m.end()) for i, (_, pattern, holds) in enumerate(rules)
                   for m in re.finditer(pattern, text or "") if holds(m))
    return [(rules[i][0], start, end) for start, i, end in found]


@pytest.mark.parametrize("find, parts, rules", [
    (secrets.find_secrets, SECRET_PARTS, SECRET_RULES), (personal_data.find_personal_data, PRIVATE_PARTS, PRIVATE_RULES)])
def test_spans_equal_plain_patterns(spark, find, parts, rules):
    texts = dict(enumerate([None, "", "1" * 20_000, "a" * 20_000 + "@b.c", *joined(parts, 1500, 4)]))
    texts[None] = "token=abcdefghijklmn"
    rows = find(frame(spark, [*texts.items(), (7, texts[7])])).collect()
    assert len(rows) == len(texts) + 1
    kinds = [r[0] for r in rules]
    for row in rows:
        assert [tuple(s) for s in row.spans if s.kind in kinds] == expected(texts[row.doc_id], rules)


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up staff numbers stand where addresses usually do.
    texts = [(i, f"reach me under user{i}@mail.example and so on") for i in range(12)]
    texts += [(50, "reach me under STAFF-90210 please"), (51, "version build-20240 of it")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert found[50] == [("context", 15, 26)] and found[51] == []


def test_span_report_of_no_rows(spark):
    report = span_report(secrets.find_secrets(frame(spark, [])), ["hex"])
    assert report.columns == ["doc_id", "n_hex", "base_sha256", "spans"] and report.count() == 0


#: The vocabulary's split pattern as published.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@given(st.text(st.sampled_from("aZ09 '\t\n\r\x0b\x1c\x1f\x7f_.-s'tdlvem") | st.characters(exclude_categories=["Cs"])))
def test_splits_equal_the_plain_pattern(text):
    assert bpe.split(text) == regex.findall(PLAIN_SPLIT, text)
    plain = text.encode("ascii", "ignore").decode()
    assert bpe.split(plain) == regex.findall(PLAIN_SPLIT, plain)
    latin = "".join(chr(ord(char) % 256) for char in text)
    assert bpe.split(latin) == regex.findall(PLAIN_SPLIT, latin)


def test_splits_know_the_kind_of_each_latin_character():
    for char in map(chr, range(256)):
        for text in (f"a{char}a", f"1{char}1", f" {char} ", f".{char}."):
            assert bpe.split(text) == regex.findall(PLAIN_SPLIT, text)


def test_tokens_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = bpe.Vocabulary(lines.read()).ranks
    library = tiktoken.Encoding("own", pat_str=PLAIN_SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", None, "a" * 5000, " " * 3001 + "x", "é" * 999, "中文" * 300, "thethe" * 300, "!?" * 500, "<|endoftext|>"]
    texts += ["".join(draw.choice("abcdetnrsé ") for _ in range(draw.randint(20, 400))) for _ in range(300)]
    for row in bpe.encode_texts(frame(spark, enumerate(texts)), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_words_are_merged_together_not_one_by_one(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as lines:
        vocabulary = bpe.Vocabulary(lines.read())
    draw, merge, alone = random.Random(2), vocabulary.merge, []
    made_up = {"".join(draw.choice("abcdetnrsé") for _ in range(draw.randint(1, 14))) for _ in range(3000)}
    expected = {word: merge(word.encode()) for word in made_up}
    monkeypatch.setattr(vocabulary, "merge", lambda data: alone.append(data) or merge(data))
    pieces = bpe._Pieces(vocabulary)
    pieces.learn(made_up)
    assert {word: np.frombuffer(pieces[word][0], "<u4").tolist() for word in made_up} == expected
    assert all(pieces[word][1] == word.encode() for word in made_up)
    assert len(alone) < len(made_up) / 10


def made_up_corpus(n=2000):
    """Texts of invented words; every fourth is toxic (a marked word), every fifth is poor (shouting)."""
    draw = random.Random(9)
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        text = [draw.choice(words) for _ in range(draw.randint(30, 200))]
        if i % 4 == 0:
            for _ in range(4):
                text[draw.randrange(len(text))] = "zgruk" + draw.choice(words)
        text = " ".join(text)
        docs.append((i, text.upper() + "!!" if i % 5 == 0 else text))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0)))
    return docs, labels


@pytest.mark.parametrize("score, column, cut", [(toxicity.toxicity, 2, 0.5), (quality.quality, 1, 0.3)])
def test_classifiers_on_held_out_texts(spark, score, column, cut):
    from veilkit.llm.common import held_out

    docs, labels = made_up_corpus()
    odd = [(None, None, None), (None, 1, 1), (3, None, None), (10_000, 1, 1)]
    table = spark.createDataFrame(labels + odd, "doc_id long, quality int, toxic int")
    rows = score(frame(spark, [*docs, (100_000, None), (100_001, ""), (100_002, " \n")]), table).withColumn("held", held_out()).collect()
    assert len(rows) == len(docs) + 3 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held and r.doc_id < len(docs)]
    right = sum((r.score >= cut) == bool(labels[r.doc_id][column]) for r in held)
    assert len(held) > 300 and right / len(held) > 0.9
    nothing = score(frame(spark, docs[:3]), table.limit(0)).collect()
    assert len(nothing) == 3


def test_network_gradients_equal_differences():
    net = toxicity.Network()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    data = np.frombuffer(b"abc de fghij abc kl", np.uint8)
    number, _, inputs, firsts = toxicity.word_inputs(data, np.array([0, len(data)]))
    ids = np.array([[*number[:3], len(firsts)], [number[3], number[4], number[0], number[1]]])
    labels = np.array([1.0, 0.0])

    def loss():
        p = toxicity._squash(net.forward(net.ready(net.vectors(inputs, firsts)), ids))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = net.gradients(inputs, firsts, ids, labels)
    for name in ("into", "gates", "new", "look", "out", "rest", "bias"):
        flat, at = net.p[name].reshape(-1), net.p[name].size // 2
        old = flat[at]
        flat[at] = old + 1e-3
        up = loss()
        flat[at] = old - 1e-3
        down = loss()
        flat[at] = old
        assert abs((up - down) / 2e-3 - grads[name].reshape(-1)[at]) < 1e-3, name


@pytest.mark.parametrize("limit", [None, "1m"])
def test_long_texts_reach_workers_in_small_batches(spark, limit):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    session = spark.newSession()
    if limit:
        session.conf.set(BATCH_SETTING, limit)
    docs = session.range(0, 400, 1, 1).selectExpr("repeat('x', 100000) as text")
    seen = map_texts(docs, sizes, "rows long, size long").toArrow()
    assert sum(seen["rows"].to_pylist()) == 400
    assert max(seen["size"].to_pylist()) <= (1 << 20 if limit else SLICE_BYTES) + 200_000


def test_texts_are_cut_into_slices():
    from veilkit.llm.common import text_slices

    texts = pa.array(["ab", None, "c" * 50, "", "é"]).slice(1)
    back = [bytes(data[a:b]).decode() for _, data, ends in text_slices(texts, 10) for a, b in zip(ends, ends[1:])]
    assert back == ["", "c" * 50, "", "é"]
