"""Repeated lines, also those a few characters or words apart, by a segment-partition join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import SALTS, SLICE_BYTES, Runs, mix, read, text_slices, words, written
from veilkit.llm.components import components

#: Characters that may differ between two lines that count as one.
EDITS = 1
#: Shorter lines repeat only if they are equal.
LEAST_CHARS = 20
#: One word may differ in lines of at least so many words, and one more for
#: every so many words of the shorter line, up to a most: probes grow with its cube.
LEAST_WORDS, WORDS_A_CHANGE, MOST_CHANGES = 4, 40, 3
#: Lines that share a segment are compared in blocks of about so many, and so many pairs at once.
BLOCK, PAIRS = 1024, 1 << 18
#: By code point, whether ``str.split`` parts words there; the last entry stands for all that follow.
_BETWEEN = np.array([chr(point).isspace() for point in range(0x3002)])


def changes(n_words: np.ndarray) -> np.ndarray:
    """How many words may differ between two lines, of which the shorter has ``n_words``."""
    return np.where(n_words < LEAST_WORDS, 0, np.minimum(1 + n_words // WORDS_A_CHANGE, MOST_CHANGES))


class _Lines:
    """The lines of some texts: where each starts, its size and hash, and the text that it is in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        breaks = np.flatnonzero(self.points == 10)
        # An empty text has one line; a break that ends a text opens an empty line in it.
        starts = np.concatenate([offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
        order = np.lexsort((starts, text))
        self.starts, self.text = starts[order], text[order]
        first = np.searchsorted(self.text, np.arange(len(offsets) - 1))
        ends = np.append(self.starts[1:] - 1, len(self.points))
        ends[np.append(first[1:], len(starts)) - 1] = offsets[1:]
        self.number = np.arange(len(starts)) - first[self.text]
        self.size = ends - self.starts
        self.run = Runs(self.points)
        self.line = (self.run(self.starts, ends) + self.size.astype(np.uint64)).view(np.int64)
        self.kinds = np.minimum(self.points, len(_BETWEEN) - 1)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every word, and how many words each line has."""
        starts, ends, owner = words(self.kinds, np.append(self.starts, len(self.points)), _BETWEEN)
        return self.run(starts, ends), np.bincount(owner, minlength=len(self.line))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of every text, by its hash."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            found = _Lines(data, offsets)
            seen = np.concatenate([[0], np.cumsum(~_BETWEEN[found.kinds])])
            blank = seen[found.starts] == seen[found.starts + found.size]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1).take(pa.array(found.text)),
                 pa.array(found.number.astype(np.int32)), pa.array(found.line), pa.array(blank)],
                ["doc_id", "line_no", "line", "blank"])


def _segments(edits: int, least: int):
    """The segments by which lines of ``least`` characters or more find each other, once for equal lines of a slice."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found = _Lines(data, offsets)
                chosen = np.unique(found.line, return_index=True)[1]
                chosen = chosen[found.size[chosen] >= least]
                word, n_words = found.words()
                yield from _cut(found.line, found.points, found.run, found.starts, found.size, chosen,
                                lambda n: np.full(len(n), edits), edits)
                yield from _cut(found.line, word, Runs(word), np.cumsum(n_words) - n_words, n_words, chosen,
                                changes, MOST_CHANGES)
    return segments


def _cut(names: np.ndarray, values: np.ndarray, run: Runs, starts: np.ndarray, size: np.ndarray, chosen: np.ndarray,
         allowed, most: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the ``chosen`` lines' own segments, and of those that they may share with shorter lines.

    ``allowed`` gives the edits by the size of the shorter line, which is cut
    into one segment more. Of the segments that stay whole, one has moved no
    further than the edits to its left, and those to its right, let it.
    Of 31 kinds of values, ``odd`` marks those that a line holds an odd number of
    times; two lines may differ in ``room`` of them. Segments of others have no room.
    """
    before = np.zeros(len(values) + 1, np.uint32)
    np.bitwise_xor.accumulate(np.uint32(1) << (values % 31).astype(np.uint32), out=before[1:])
    odd = (before[starts] ^ before[starts + size]).view(np.int32)
    for shorter in range(most + 1):
        room = np.where(size[chosen] > shorter, allowed(size[chosen] - shorter), 0)
        for edits in range(max(1, shorter), most + 1):
            line = chosen[room == edits]
            target = size[line] - shorter  # the size of the lines that a probe looks for
            for i in range(edits + 1):
                left, right = target * i // (edits + 1), target * (i + 1) // (edits + 1)
                for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                    at = starts[line] + shift
                    key = mix(run(at + left, at + right) + target.astype(np.uint64) * SALTS[1] ^ SALTS[2 + i])
                    own = not (shorter or shift)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(names[line]), pa.array(odd[line]),
                         pa.array(np.full(len(line), 2 * edits if own else 0, np.int8))], ["segment", "line", "odd", "room"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by segment, line and room (most first), those whose segment another line has too; a line once.

    Each row is judged by the rows beside it, so one row is held back between batches.
    """
    held, joined = None, False  # the last row so far, and whether an earlier line has its segment
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()
        if not rows:
            continue
        segment, line = (rows[0].column(name).to_numpy() for name in ("segment", "line"))
        same = segment[1:] == segment[:-1]
        kept = np.flatnonzero(np.append(True, ~same | (line[1:] != line[:-1])))
        same = segment[kept][1:] == segment[kept][:-1]
        earlier = np.append(joined, same)
        yield rows[0].take(pa.array(kept[:-1][earlier[:-1] | same]))
        held, joined = rows[0].take(pa.array(kept[-1:])), bool(earlier[-1])
    if held is not None and joined:
        yield held


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of lines with texts, those whose text it is: rows that repeat a ``doc_id`` may hold others."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            part = batch.slice(row, len(offsets) - 1)
            yield part.filter(pa.array(_Lines(data, offsets).line == part.column(0).to_numpy()))


class _Sequences:
    """Sequences of characters or words, one after the other in ``run``."""

    def __init__(self, run: Runs, starts: np.ndarray, size: np.ndarray) -> None:
        self.run, self.starts, self.size = run, starts, size

    def _slide(self, x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How far ``x`` from ``i`` on equals ``y`` from ``j`` on, found by halving."""
        most = np.minimum(self.size[x] - i, self.size[y] - j)
        i, j, same = self.starts[x] + i, self.starts[y] + j, np.zeros(len(x), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            more = np.flatnonzero(same + (1 << bit) <= most)
            at = same[more]
            equal = self.run(i[more] + at, i[more] + at + (1 << bit)) == self.run(j[more] + at, j[more] + at + (1 << bit))
            same[more[equal]] += 1 << bit
        return same

    def within(self, x: np.ndarray, y: np.ndarray, edits: np.ndarray) -> np.ndarray:
        """Whether the edit distance of each ``x`` and ``y`` is at most ``edits``.

        ``reach[d]`` is how much of ``x`` can be matched with the edits so far
        if ``d - most`` more of ``y`` is; each edit lets all of them go further.
        """
        near, most = np.zeros(len(x), bool), int(edits.max(initial=0))
        todo = np.flatnonzero(np.abs(self.size[x] - self.size[y]) <= edits)
        reach = np.full((2 * most + 3, len(todo)), -2)  # with an empty row at both ends
        for edit in range(most + 1):
            a, b = x[todo], y[todo]
            if edit:
                reach[1:-1] = np.maximum(np.maximum(reach[1:-1], reach[2:]) + 1, reach[:-2])
            else:
                reach[most + 1] = 0
            for d in range(-edit, edit + 1):
                row = reach[d + most + 1]
                row[:] = np.minimum(row, np.minimum(self.size[a], self.size[b] - d))
                go = np.flatnonzero((row >= 0) & (row + d >= 0))
                row[go] += self._slide(a[go], b[go], row[go], row[go] + d)
            end = reach[self.size[b] - self.size[a] + most + 1, np.arange(len(todo))] == self.size[a]
            near[todo[end]] = True
            going = ~end & (edits[todo] > edit)
            todo, reach = todo[going], reach[:, going]
        return near


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``."""
    points = np.frombuffer((a + b).encode("utf-32-le"), np.uint32)
    both = _Sequences(Runs(points), np.array([0, len(a)]), np.array([len(a), len(b)]))
    return bool(both.within(np.array([0]), np.array([1]), np.array([edits]))[0])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Of rows sorted by cell, slices of whole cells: some ``SLICE_BYTES`` of text, or one cell."""
    held = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch]).combine_chunks()
        if not len(rows):
            continue
        starts = _starts(rows)
        before = np.append(0, np.cumsum(pc.binary_length(rows["text"]).to_numpy(), dtype=np.int64))[starts]
        at = 0
        while at < len(starts) - 1:
            last = min(max(at + 1, int(np.searchsorted(before, before[at] + SLICE_BYTES, "right")) - 1), len(starts) - 1)
            yield rows[starts[at]:starts[last]]
            at = last
        held = rows[starts[-1]:].to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _starts(rows: pa.Table) -> np.ndarray:
    """Where each cell starts."""
    cell = np.stack([rows[name].to_numpy() for name in ("segment", "low", "high")])
    return np.flatnonzero(np.append(True, (cell[:, 1:] != cell[:, :-1]).any(axis=0)))


class _Shares:
    """The segments of the lines in some cells, by which two lines may be linked."""

    def __init__(self, rows: pa.Table) -> None:
        self.odd, self.room = rows["odd"].to_numpy().view(np.uint32), rows["room"].to_numpy()
        shares = rows["shares"].combine_chunks()
        owner = np.repeat(np.arange(len(rows)), pc.list_value_length(shares).to_numpy())
        segment, odd, room = (x.to_numpy() for x in shares.flatten().flatten())
        # Two lines are compared in the cell of the first segment that lets them; these come before the row's own.
        first = np.flatnonzero(segment < rows["segment"].to_numpy()[owner])
        names, code = np.unique(segment[first], return_inverse=True)
        self.codes, self.key = len(names), owner[first] * len(names) + code
        order = np.argsort(self.key)
        first, self.key, self.code = first[order], self.key[order], code[order]
        self.first_odd, self.first_room = odd[first].view(np.uint32), room[first]
        self.count = np.bincount(owner[first], minlength=len(rows))
        self.start = np.cumsum(self.count) - self.count

    @staticmethod
    def _fit(odd: np.ndarray, room: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        most = np.maximum(room[x], room[y])
        return (most > 0) & (np.bitwise_count(odd[x] ^ odd[y]) <= most)

    def meet_here(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which pairs of rows of one cell may be linked, and can't be by an earlier segment."""
        fit = np.flatnonzero(self._fit(self.odd, self.room, x, y))
        if self.codes:
            count = self.count[x[fit]]
            pair = np.repeat(np.arange(len(fit)), count)
            one = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + self.start[x[fit]][pair]
            key = y[fit][pair] * self.codes + self.code[one]
            other = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            both = np.flatnonzero(self.key[other] == key)
            both = both[self._fit(self.first_odd, self.first_room, one[both], other[both])]
            fit = np.delete(fit, np.unique(pair[both]))
        return fit


def _join(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels by class, after the classes of each ``x`` and ``y`` are joined."""
    while len(apart := np.flatnonzero(label[x] != label[y])):
        x, y = x[apart], y[apart]
        np.minimum.at(label, np.maximum(label[x], label[y]), np.minimum(label[x], label[y]))
        while (label[label] != label).any():
            label = label[label]
    return label


def _links(edits: int):
    """For each line of a cell that is linked there: a line of its class, and the number of its links."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            _, data, offsets = next(text_slices(rows["text"].combine_chunks(), 1 << 62))
            found, shares = _Lines(data, offsets), _Shares(rows)
            word, n_words = found.words()
            by_char = _Sequences(found.run, found.starts, found.size)
            by_word = _Sequences(Runs(word), np.cumsum(n_words) - n_words, n_words)
            block, one_block = rows["block"].to_numpy(), rows["low"].to_numpy() == rows["high"].to_numpy()
            starts = np.append(_starts(rows), len(rows))
            others = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(rows)) - 1  # rows that follow in the cell
            before = np.append(0, np.cumsum(others))
            n_links, label, at = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
            while at < len(rows):
                last = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS, "right")) - 1)
                x = np.repeat(np.arange(at, last), others[at:last])
                y = x + 1 + np.arange(before[at], before[last]) - before[x]
                at = last
                met = np.flatnonzero(one_block[x] | (block[x] != block[y]))
                met = met[shares.meet_here(x[met], y[met])]
                x, y = x[met], y[met]
                near = by_char.within(x, y, np.full(len(x), edits))
                rest = np.flatnonzero(~near)
                room = changes(np.minimum(n_words[x[rest]], n_words[y[rest]]))
                near[rest] = (room > 0) & by_word.within(x[rest], y[rest], room)
                x, y = x[near], y[near]
                n_links += np.bincount(x, minlength=len(rows)) + np.bincount(y, minlength=len(rows))
                label = _join(label, x, y)
            linked, line = np.flatnonzero(n_links), rows["line"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[linked]), pa.array(line[label[linked]]), pa.array(n_links[linked])], ["a", "b", "n_links"])
    return links


def repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS) -> DataFrame:
    """One row for every line: ``doc_id``, ``line_no``, ``keep_doc_id``, ``keep_line_no``, ``n_links``, ``kept``.

    Lines that differ in at most ``edits`` characters are linked, and so are
    lines in which a word was changed, added or dropped (in long lines, up to
    ``MOST_CHANGES`` words), whatever its length and the white space between words. Linked
    lines form a class, of which the first (by ``doc_id``, then number) stays.
    ``n_links`` counts the different lines that a line is linked to. Lines under
    ``least`` characters are linked only to equal ones; lines of white space
    always stay, as they part paragraphs.

    A line is cut into one segment more than edits are allowed, once by
    characters and once by words; a line within that distance holds one of them
    unchanged, hardly shifted. Segments that only one line has are dropped first.
    Lines that share a segment's hash, place and length are then compared, after
    a test that the parities of their character or word counts allow it; equal
    lines count once. Many such lines are dealt to blocks, and each two blocks meet
    in a cell of their own, which returns one row for each linked line, however
    many links it has. Null texts are empty lines;
    rows without a ``doc_id`` are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    lines = written(docs.mapInArrow(_places, f"doc_id {id_type}, line_no int, line bigint, blank boolean"), "lines")
    segments = docs.select("text").mapInArrow(_segments(edits, least), "segment bigint, line bigint, odd int, room tinyint")
    shared = written(segments.repartition("segment").sortWithinPartitions("segment", "line", F.desc("room")).mapInArrow(
        _shared, segments.schema), "segments")
    shares = shared.join(shared.filter("room > 0").select("segment").distinct(), "segment", "left_semi").groupBy("line").agg(
        F.collect_list(F.struct("segment", "odd", "room")).alias("shares"))
    needed = lines.join(shares.select("line"), "line", "left_semi").groupBy("line").agg(
        F.min(F.struct("doc_id", "line_no")).alias("at"))
    texts = (docs.join(needed.select("line", "at.*").groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "line_no")).alias("wanted")), "doc_id")
        .withColumn("lines", F.split("text", "\n")).select(F.explode("wanted").alias("w"), "lines")
        .select("w.line", F.get("lines", F.col("w.line_no")).alias("text"))
        .mapInArrow(_own, "line bigint, text string").dropDuplicates(["line"]))
    rows = written(texts.join(shares, "line"), "texts").withColumn("share", F.explode("shares")).select(
        "share.*", "line", "text", "shares")
    large = written(rows.groupBy("segment").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum(F.octet_length("text")) / SLICE_BYTES)).cast("int").alias("blocks")).filter("blocks > 1"), "large")
    cells = (rows.join(large, "segment", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod("line", "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("segment", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "line", "odd", "room", "text", "shares"))
    cell = ["segment", "low", "high"]
    links = written(cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(
        _links(edits), "a bigint, b bigint, n_links bigint"), "links")
    degree = links.groupBy(F.col("a").alias("line")).agg(F.sum("n_links").alias("n_links"))
    classes = components(links.filter("a != b")).withColumnRenamed("node", "line").join(degree, "line")
    placed = lines.select("doc_id", "line_no", "line", "blank").join(classes, "line", "left").select(
        "doc_id", "line_no", "blank", F.coalesce("label", "line").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    firsts = placed.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("keep"))
    return placed.join(firsts, "class").select(
        "doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"),
        "n_links", (F.col("blank") | (F.struct("doc_id", "line_no") == F.col("keep"))).alias("kept"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, with the line that stands for it."""
    return repeated_lines(read(spark, folder, "documents"))
