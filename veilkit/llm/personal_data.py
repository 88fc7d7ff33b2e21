"""Find personal data: by its form, and by the words that tend to stand before it.

Only DataFrame functions run here; texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm.common import read, span_report, written


@dataclass(frozen=True)
class Form:
    """A kind of personal data with a form of its own.

    Patterns match what plain greedy ones would, but never try a run of
    characters from its middle and never go back, so long runs cost no more
    than short ones.
    """

    kind: str
    pattern: str

    def holds(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.kind == "ip":
            return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
        if self.kind == "card":
            return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(9, 15) if self.kind == "phone" else F.lit(True)


FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Form("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
#: What else may be an identifier: six or more letters, digits, - and _, with a digit among them.
TOKEN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
#: The last word, and the last two, before a place.
LEADS = (r"(\p{L}+)[^\p{L}]*$", r"(\p{L}+[^\p{L}]+\p{L}+)[^\p{L}]*$")
LEAD_CHARS = 60
ROUNDS = 3
CONFIDENT = 0.8


def _places(pattern: str) -> Column:
    """Every match of ``pattern`` in the column ``text``: start, end, value and the words before it.

    The pieces between matches give the places, in code points.
    """
    steps = F.zip_with(F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), 0),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"),
                                                   F.right(gap, F.lit(LEAD_CHARS)).alias("lead")))
    kind = "array<struct<start:int,end:int,value:string,lead:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(done: Column, step: Column) -> Column:
        begin = done.at + step.gap
        end = begin + F.length(step.value)
        place = F.struct(begin.alias("start"), end.alias("end"), step.value.alias("value"), step.lead.alias("lead"))
        return F.struct(end.alias("at"), F.concat(done.found, F.array(place)).alias("found"))

    return F.when(F.col("text").rlike(pattern), F.aggregate(
        F.filter(steps, lambda s: s.value.isNotNull()), start, add, lambda done: done.found)).otherwise(F.array().cast(kind))


def _learn(mentions: DataFrame) -> DataFrame:
    """The ``value`` of every unknown token that confident contexts reveal.

    Contexts and values form a graph. A value is trusted fully if its form
    makes it personal data, else as much as its best context. A context is
    trusted by the share of its different values that are, with two doubtful
    ones added so that rare contexts stay weak. Rounds pass trust along.
    """
    edges = written(mentions.select("value", "known", F.explode(F.array(
        *[F.lower(F.regexp_extract("lead", lead, 1)) for lead in LEADS])).alias("context"))
        .filter("context <> ''").groupBy("context", "value").agg(F.max("known").alias("known")), "contexts")
    edges = edges.withColumn("trust", F.col("known").cast("double"))
    for turn in range(ROUNDS):
        contexts = edges.groupBy("context").agg((F.sum("trust") / (F.count("*") + 2)).alias("sure"))
        found = edges.filter("not known").join(contexts.filter(F.col("sure") >= CONFIDENT), "context").groupBy(
            "value").agg(F.max("sure").alias("sure"))
        found = written(found, "discovered")
        edges = edges.drop("sure").join(found, "value", "left").select(
            "context", "value", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("sure", F.lit(0.0))).alias("trust"))
    return found.select("value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted ``spans`` of personal data in every text of ``docs``.

    E-mail and IP addresses, card and phone numbers are found by their form.
    They are the seeds for the rest: the words before them become contexts,
    and tokens that stand in contexts where nearly all values are personal
    data are found too, as kind ``context``, wherever they occur.

    Null and empty texts have no spans; repeated rows and rows without an id
    are searched like any other. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", *[_places(f.pattern).alias(f.kind) for f in FORMS], _places(TOKEN).alias("token"))

    def held(place: int, form: Form) -> Column:
        return F.transform(F.filter(form.kind, lambda p: form.holds(p.value)), lambda p: F.struct(
            p.start.alias("start"), F.lit(place).alias("place"), p.end.alias("end"), F.lit(form.kind).alias("kind"),
            p.value.alias("value"), p.lead.alias("lead")))

    kept = [held(i, form) for i, form in enumerate(FORMS)]
    found = found.select("doc_id", "token", F.array_sort(F.concat(*kept)).alias("base"))
    free = F.filter("token", lambda t: ~F.exists("base", lambda b: (b.start < t.end) & (t.start < b.end)))
    found = written(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", free.alias("token")), "found")
    mentions = found.select(F.explode("base").alias("m"), F.lit(True).alias("known")).select("m.value", "m.lead", "known").union(
        found.select(F.explode("token").alias("m"), F.lit(False).alias("known")).select("m.value", "m.lead", "known"))
    more = (found.select("row", F.explode("token").alias("t")).withColumn("value", F.col("t.value"))
            .join(_learn(mentions), "value").groupBy("row").agg(F.collect_list(F.struct(
                F.col("t.start").alias("start"), F.lit(len(FORMS)).alias("place"), F.col("t.end").alias("end"),
                F.lit("context").alias("kind"))).alias("more")))
    base = F.transform("base", lambda b: F.struct(b.start.alias("start"), b.place.alias("place"), b.end.alias("end"), b.kind.alias("kind")))
    spans = F.when(F.col("more").isNull(), base).otherwise(F.array_sort(F.concat(base, "more")))
    return found.join(more, "row", "left").select("doc_id", F.transform(
        spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of what has a form, all spans."""
    return span_report(find_personal_data(read(spark, folder, "documents")), [f.kind for f in FORMS])
