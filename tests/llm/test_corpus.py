"""Operators over whole corpora: duplicates, lines, mixing, search, and the pipeline."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from veilkit.llm import exact_duplicates, lines, mixing, near_duplicates, vector_search


def classes(items, linked):
    """Brute-force classes: the smallest member of each item's connected component."""
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: find(i) for i in items}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, name string, size int")


def test_exact_duplicates_equal_grouping_by_text(spark):
    long = "some words " * 2000
    texts = {1: "a  b", 2: "a b", 3: None, 4: "", 5: long, 6: long, 7: long + "x", 8: "x" + long, 9: "a\n b", 10: "\x0b", 11: " "}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    rows = exact_duplicates.exact_duplicates(frame(spark, [*texts.items(), (2, "a b"), (None, "a b")])).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows}
    assert len(rows) == len(texts) and got == {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert exact_duplicates.exact_duplicates(frame(spark, [])).count() == 0


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = {}
    for group in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([3, 40, 150]))]
        for _ in range(8):
            own = [draw.choice(words) if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in base]
            texts[len(texts)] = " ".join(own + own * (group % 2))
    texts |= {200: None, 201: "", 202: " \n", 203: "one", 204: "One ", 205: "a " * 5000}
    bags = {i: bag(t) for i, t in texts.items()}

    def linked(a, b):
        both = (bags[a] & bags[b]).total()
        return both and both >= 0.8 * (bags[a].total() + bags[b].total() - both)

    rows = near_duplicates.near_duplicates(frame(spark, [*texts.items(), (1, texts[1]), (None, "w1")])).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes(list(texts), linked) and len(rows) == len(texts)
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_blocks_of_a_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(1500)]
    texts = {}
    for i in range(60):
        changed = draw.choice([0.005, 0.015, 0.03])
        texts[i] = " ".join(f"{w}x{i}" if draw.random() < changed else w for w in base[:120 if i % 2 else 1500])
    bags = {i: bag(t) for i, t in texts.items()}

    def linked(a, b):
        both = (bags[a] & bags[b]).total()
        return both >= 0.8 * (bags[a].total() + bags[b].total() - both)

    want = classes(list(texts), linked)
    assert 2 < len(set(want.values())) < 60
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(frame(spark, texts.items())).collect()} == want


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    draw = np.random.default_rng(2)
    hashes = draw.integers(0, 1 << 63, 300).astype(np.uint64)
    one, two = draw.integers(1, 9, 300), draw.integers(1, 9, 300)
    equal = []
    for salt in range(30):
        keys = np.tile(hashes + np.uint64(salt), 2)
        parts = near_duplicates.signatures(np.repeat([0, 1], 300), keys, np.concatenate([one, two]), 2)
        equal.append((parts[0] == parts[1]).mean())
    assert abs(np.mean(equal) - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def few_words_apart(a, b):
    a, b = a.split(), b.split()
    n = min(len(a), len(b))
    return n >= 4 and distance(a, b) <= min(3, 1 + n // 40)


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_brute_force(spark, edits):
    draw = random.Random(edits)
    for _ in range(3000):
        a, b = ("".join(draw.choice("ab") for _ in range(draw.randint(0, 7))) for _ in "ab")
        assert lines.within(a, b, edits) == (distance(a, b) <= edits)
    made = []
    for _ in range(160):
        line = list(draw.choice(["une ligne assez longue pour être lue", "another line that is long enough", "short", "", "é" * 25]))
        for _ in range(draw.randint(0, 3)):
            line[draw.randint(0, len(line)):draw.randint(0, len(line))] = draw.choice(["", "x", "é"])
        made.append("".join(line))
    texts = [(i, "\n".join(made[i * 4:i * 4 + 4])) for i in range(40)] + [(50, None), (51, ""), (52, "a\n"), (53, "\n"), (54, " \t\na\n \t")]
    flat = [(i, n, line) for i, t in texts for n, line in enumerate((t or "").split("\n"))]
    label = classes(sorted({x for _, _, x in flat}),
                    lambda a, b: min(len(a), len(b)) >= 20 and (distance(a, b) <= edits or few_words_apart(a, b)))
    first = {}
    for i, n, line in flat:
        first.setdefault(label[line], (i, n))
    rows = lines.repeated_lines(frame(spark, texts), edits).collect()
    assert {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in rows} == {
        (i, n): first[label[line]] for i, n, line in flat}
    assert {(r.doc_id, r.line_no): r.kept for r in rows} == {
        (i, n): not line.strip() or first[label[line]] == (i, n) for i, n, line in flat}


def test_only_segments_of_several_lines_are_kept_however_rows_are_batched():
    draw = random.Random(4)
    for _ in range(300):
        rows = sorted({(draw.randint(0, 12), draw.randint(0, 4), -draw.choice([0, 2])) for _ in range(draw.randint(0, 40))})
        names = ["segment", "line", "room"]
        table = pa.table([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], names)
        found = lines._shared(iter(table.to_batches(max_chunksize=draw.randint(1, 9))))
        held = {}
        for segment, line, room in rows:
            held.setdefault((segment, line), room)
        assert [tuple(row.values()) for batch in found for row in batch.to_pylist()] == [
            (*key, room) for key, room in held.items() if any(s == key[0] and n != key[1] for s, n in held)]


def test_many_alike_lines_never_form_all_their_pairs(spark, monkeypatch):
    written, sizes = lines.written, []

    def counted(frame, name):
        rows = written(frame, name)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(lines, "written", counted)
    monkeypatch.setattr(lines, "BLOCK", 32)
    texts = [f"one character of this line, {chr(0x4E00 + i)}, is its own" for i in range(200)]
    rows = lines.repeated_lines(frame(spark, enumerate(texts))).collect()
    assert {(r.doc_id, r.keep_doc_id, r.n_links) for r in rows} == {(i, 0, 199) for i in range(200)}
    assert max(sizes) < 200 * 199 / 4


def test_links_count_once_where_ids_repeat(spark):
    texts = [(1, "a line that is long enough to link"), (1, "another text under the same id"), (2, "a line that is long enough to lint")]
    rows = lines.repeated_lines(frame(spark, texts + texts)).collect()
    assert sorted((r.doc_id, r.n_links) for r in rows) == [(1, 0), (1, 0), (1, 1), (1, 1), (2, 1), (2, 1)]


def test_lines_that_differ_in_one_word_repeat(spark):
    texts = ["the committee will meet on Wednesday", "the committee will meet on Sunday", "the committee will meet  on",
             "the whole committee will meet on Sunday", "a committee may meet again on Friday", "meet on Wednesday evening", "meet on Wednesday"]
    rows = lines.repeated_lines(frame(spark, enumerate(texts))).collect()
    assert {r.doc_id: (r.keep_doc_id, r.n_links) for r in rows} == {
        0: (0, 2), 1: (0, 3), 2: (0, 2), 3: (0, 1), 4: (4, 0), 5: (5, 0), 6: (6, 0)}


def test_more_words_may_differ_in_longer_lines(spark):
    draw = random.Random(7)
    texts = []
    for size in [4, 12, 39, 40, 41, 79, 80, 82, 130] * 2:
        base = [draw.choice(["lorem", "ipsum", "dolor", "sit", "amet", "né"]) + str(draw.randint(0, 9)) for _ in range(size)]
        for _ in range(9):
            line = base[:]
            for _ in range(draw.randint(0, 3)):
                at = draw.randint(0, len(line))
                line[at:at + draw.randint(0, 1)] = draw.choice([[], ["changed"], ["lorem1"]])
            texts.append(" ".join(line))
    want = classes(sorted(set(texts)), lambda a, b: min(len(a), len(b)) >= 20 and few_words_apart(a, b))
    first = {}
    for i, text in enumerate(texts):
        first.setdefault(want[text], i)
    rows = lines.repeated_lines(frame(spark, enumerate(texts))).collect()
    assert {r.doc_id: r.keep_doc_id for r in rows} == {i: first[want[text]] for i, text in enumerate(texts)}


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 300), [draw.choice(["a", "b", "c", None])]) for i in range(900)] + [(None, None, ["b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>")
    chosen, sizes, targets = mixing.mix_sources(docs)
    got = chosen.collect()
    assert len(got) == len(rows) and set(targets) == {"a", "b", "c", None}
    for source, target in targets.items():
        taken = sum(r.taken for r in got if r.sources == [source])
        assert abs(taken - target) <= 0.01 * target and target <= 3 * sizes[source]
    assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size for r in got if r.size)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5))[0].collect()))


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets({"a": 100, "b": 10, None: 90}) == {"a": 42.5, "b": 30.0, None: 127.5}


def test_flow_prefers_fresh_words():
    # The words that both sources hold go to b, as a has enough of its own.
    assert mixing.route({("a",): 20, ("a", "b"): 20}, {"a": 20, "b": 20}) == {("a",): 20, ("a", "b"): 20}
    assert mixing.route({("a", "b"): 20, ("a",): 20, ("b",): 1}, {"a": 30, "b": 13}) == {("a", "b"): 22, ("a",): 20, ("b",): 1}


def test_search_equals_sorting_all_products(spark):
    draw = random.Random(5)
    vectors = {i: [draw.choice([-0.5, 0.25, 0.1, draw.gauss(0, 1)]) for _ in range(6)] for i in range(300)}
    vectors |= {300: vectors[1], 301: vectors[1]}
    odd = [(400, None), (401, [None] * 6), (402, [math.nan] * 6), (403, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    ints = {i: [math.floor(x * 1024) for x in v] for i, v in vectors.items()}
    want = set()
    for q in range(0, 302, 50):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.nearest(table, table.filter("vec_id % 50 = 0")).collect()} == want
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_no_row_holds_a_block_of_vectors(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 2)
    table = spark.createDataFrame([(i, [(i + 1) / 64, 1.0]) for i in range(60)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.filter("vec_id % 10 = 0"), 2)
    assert {(r.query_id, r.rank, r.vec_id) for r in found.collect()} == {
        (q, rank, 60 - rank) for q in range(0, 60, 10) for rank in (1, 2)}
    capsys.readouterr()
    found.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_pipeline_on_repeated_odd_and_missing_rows(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(900)}" for _ in range(40)) for _ in range(60)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    odd = [rows[3], (100, None, None, None, None), (101, "", "en", "a", 0), (102, texts[4], "en", "b", 1), (None, texts[5], "en", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, given in (("odd", rows + odd), ("none", [])):
        docs = spark.createDataFrame(given, schema)
        for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = sorted(r.doc_id for r in docs.collect())
        assert kept == (sorted([*range(60), 3, 100]) if name == "odd" else [])
        mixed = Counter(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).collect())
        assert max(mixed.values(), default=0) <= 6 and mixed[3] % 2 == 0 and set(mixed) <= set(kept)


def test_pipeline_encodes_what_the_stages_keep(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {r.doc_id for r in rows} <= docs and all(len(r.ids) == 4 * r.n_tokens for r in rows)
