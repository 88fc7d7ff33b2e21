"""Find the licences that texts name, by ordered signatures.

Only DataFrame functions run here; texts never leave the JVM, and nothing is
shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import read
from veilkit.llm.license_rules import KINDS, STEMS, Rule, rules

#: Runs of ASCII characters other than letters and digits part words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SMALL = "abcdefghijklmnopqrstuvwxyz"
SPAN = "struct<start:int,end:int,rank:int,label:string,certainty:double>"


def numbered_pattern(pattern: str) -> str:
    """A rule's pattern for texts whose every word is followed by ``#`` and its number."""
    spaced = "(?:#[0-9]+ )?".join(part.replace(" ", "#[0-9]+ ") for part in pattern.split(" ?"))
    return f"(?<![^ ])(?:{spaced})#[0-9]+"


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _matches(words: Column, signatures: list[Rule]) -> Column:
    """Spans of all rules whose keyword is among the words, sorted so that wider and higher ones come first."""
    # As SQL, hundreds of rules become one constant at once.
    known = F.expr("array({})".format(", ".join(
        f"named_struct('keyword', '{r.keyword}', 'label', '{r.label}', 'pattern', r'{numbered_pattern(r.pattern)}', "
        f"'rank', {KINDS[r.kind][0]}, 'certainty', {KINDS[r.kind][1]}D)" for r in signatures)))
    keywords = F.expr("array({})".format(", ".join(f"'{k}'" for k in sorted({r.keyword for r in signatures}))))
    text = F.array_join(F.transform(words, lambda word, i: F.concat(word, F.lit("#"), i.cast("string"))), " ")

    def spans(rule: Column, numbered: Column) -> Column:
        # The order of fields makes the order of spans: by start, then the widest, then the highest rank.
        return F.transform(F.regexp_extract_all(numbered, rule.pattern, F.lit(0)), lambda m: F.struct(
            F.regexp_extract(m, "#([0-9]+)", 1).cast("int").alias("start"),
            (-1 - F.substring_index(m, "#", -1).cast("int")).alias("before"), (-rule.rank).alias("below"),
            rule.label.alias("label"), rule.certainty.alias("certainty")))

    found = _let(F.array_intersect(words, keywords), lambda present: _let(text, lambda numbered: F.flatten(F.transform(
        F.filter(known, lambda r: F.array_contains(present, r.keyword)), lambda r: spans(r, numbered)))))
    return F.transform(F.array_sort(found), lambda s: F.struct(
        s.start.alias("start"), (-s.before).alias("end"), (-s.below).alias("rank"), s.label.alias("label"),
        s.certainty.alias("certainty")))


def _outermost(spans: Column) -> Column:
    """The sorted spans that don't lie within one of a higher rank.

    One pass keeps, for each rank, how far the spans of higher ranks reach.
    Spans are handled in groups of about the square root of their number, as
    an array is copied for each addition to it.
    """
    ranks = 1 + max(rank for rank, _ in KINDS.values())
    none = F.array().cast(f"array<{SPAN}>")
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(spans))).cast("int"))

    def add(state: Column, span: Column) -> Column:
        reach = F.transform(state.reach, lambda far, i: F.when(i < span.rank, F.greatest(far, span.end)).otherwise(far))
        kept = F.when(F.get(state.reach, span.rank) >= span.end, state.kept).otherwise(F.array_append(state.kept, span))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    def group(state: Column, first: Column) -> Column:
        part = F.aggregate(F.slice(spans, first, size), F.struct(state.reach.alias("reach"), none.alias("kept")), add)
        return _let(part, lambda p: F.struct(p.reach.alias("reach"), F.array_append(state.groups, p.kept).alias("groups")))

    start = F.struct(F.array_repeat(F.lit(0), ranks).alias("reach"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"))
    firsts = F.when(F.size(spans) > 0, F.sequence(F.lit(1), F.size(spans), size)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(firsts, start, group, lambda state: F.flatten(state.groups))


def find_licenses(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``licenses`` of every text of ``docs``.

    Words are numbered from 0. ``phrases`` holds every place of a plain
    licence name (rules of kind ``phrase``). ``licenses`` holds what all rules
    found, but for matches within one of a higher rank: "GNU Lesser General
    Public License" doesn't count as the GPL too. Each has ``start``, ``end``,
    ``rank``, ``label`` and ``certainty``, in order of start. A rule runs only
    on texts that hold its keyword, and only texts with a stem that all
    matches share are looked at more closely.

    Null and empty texts have no words; repeated rows and rows without an id
    are searched like any other. Other columns are ignored.
    """
    signatures = signatures or rules()
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")), BETWEEN, " ")
    texts = docs.select("doc_id", spaced.alias("spaced")).select("*", F.lower("spaced").alias("small"))
    hint = reduce(or_, [F.col("small").contains(stem) for stem in STEMS])
    words = F.split(F.trim(F.translate("spaced", SMALL.upper(), SMALL)), " ")
    found = F.when(hint, _let(words, lambda w: _matches(w, signatures))).otherwise(F.array().cast(f"array<{SPAN}>"))
    phrases = F.filter("found", lambda s: s.rank == KINDS["phrase"][0])
    return texts.select(
        "doc_id", (F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        found.alias("found")).select("doc_id", "n_words", phrases.alias("phrases"), _let(F.col("found"), _outermost).alias("licenses"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: places of plain names, all labels, and how sure they are."""
    def labels(*spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(F.concat(*spans), lambda s: s.label))), ",")

    return find_licenses(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda s: s.start)).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda s: s.start)).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s.certainty)), F.lit(0.0)).alias("score"))
