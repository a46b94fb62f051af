"""Find personal data by fixed patterns, then by the contexts those patterns reveal.

Addresses, numbers and the like that match a fixed format are certain finds and serve as
seeds. The words before a seed are a lexical pattern. Patterns and the values they introduce
form a graph, on which two scores are computed in turn: a pattern is as reliable as the
values known to be of its kind outweigh those that cannot be, and a value is as likely of
that kind as the patterns that introduce it are reliable. Values that may or may not be of
the kind do not count, however many there are. Reliable patterns then mark values that no
fixed format matches, such as a phone number without its country code.

All of it is Spark SQL functions. Texts are read once; what follows works on the finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its characters does, so no run is scanned again from within.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Digits joined by marks and brackets within a word.
_GROUP = r"\(?[0-9]++(?:[()./-]++[0-9]++)*+\)?+(?![^\x20\x09-\x0D,.;:!?)])"
#: What an identifier of unknown format looks like: such groups joined by spaces, or else a word with four
#: or more digits or an at sign. A first group of ten digits is whole, and one of seven if a short number follows.
OTHER = (r"(?<![^\x20\x09-\x0D])(?:"
         r"(?=\(?[0-9])(?=(?:[\x20()./-]*+[0-9]){7})(?!(?:[()./-]*+[0-9]){10})"
         r"(?!(?:[()./-]*+[0-9]){7}[0-9()./-]*+\x20[0-9]{1,2}(?![0-9()./-]))" + _GROUP + r"(?:\x20(?:[/-]\x20)?+" + _GROUP + r")++"
         r"|(?=[^\x20\x09-\x0D@]*+@|(?:[^\x20\x09-\x0D0-9]*+[0-9]){4})[^\x20\x09-\x0D]++)")

#: A date written in digits, which has as many of them as a short phone number.
DATE = (r"^(?:(?:19|20)[0-9]{2}([\x20./-])[01]?[0-9]\1[0-3]?[0-9]"
        r"|[0-3]?[0-9]([\x20./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})[,.;]?$")

ROUNDS = 3
#: A reliable pattern: this share of its values that speak for or against a kind is of that kind, with so many seeds.
MIN_SHARE, MIN_SEEDS = 0.9, 3
#: Before the last round, patterns with this share pass their scores on, so that one stray value stops none.
PASSING_SHARE = 0.5
#: Characters before a value that may hold the words of its pattern.
CONTEXT_CHARS = 60
#: The two words before a value, or the only one between it and the start of its line.
CONTEXT = (r"((?:[^\x20\x09-\x0D]++[\x20\x09]++|(?<=[\x0A-\x0D][\x20\x09]{0,40}))[^\x20\x09-\x0D]++)"
           r"[\x20\x09]*$")

_SPAN = "struct<start:long,end:long,kind:string,value:string,context:string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(
            "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, possible: Column) -> Column:
    """All matches with their places in code points, by the lengths of what lies between."""
    nothing = F.array().cast(f"array<{_SPAN}>")
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        line = F.when(state["at"] == 0, F.concat(F.lit("\n"), x["gap"])).otherwise(x["gap"])
        before = F.lower(F.regexp_extract(F.right(line, F.lit(CONTEXT_CHARS)), CONTEXT, 1))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        x["value"].alias("value"), before.alias("context"))
        kept = F.when(F.coalesce(_valid(kind, x["value"]) & x["value"].isNotNull(), F.lit(False)),
                      F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.cast("long").alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans"))
    return F.when(possible, F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(nothing)


def fixed_format_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, row, base, other): certain finds by place, and words that may be identifiers.

    A null text has neither. `row` keeps rows apart that repeat an id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digit = text.rlike("[0-9]")
    possible = {"email": text.contains("@"), "ip": digit, "card": digit, "phone": text.contains("+")}
    base = F.concat(*[_spans(text, kind, PATTERNS[kind], possible[kind]) for kind in KINDS])
    return docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), base.alias("base"),
                       _spans(text, "other", OTHER, digit | text.contains("@")).alias("other"))


def _fits(kind: Column, value: Column) -> Column:
    """Whether a value of unknown format could be of a kind at all."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    plain = value.rlike(r"^[\x200-9().+/-]+[,.;]?$") & ~value.rlike(DATE)
    return (F.when(kind == "email", value.contains("@"))
            .when(kind == "phone", plain & digits.between(7, 15))
            .when(kind == "card", plain & digits.between(12, 19))
            .otherwise(F.lit(False)))


def _speaks_against(kind: str) -> Column:
    """Whether a value found as `kinds` is known to be of another kind or cannot be of this one."""
    unknown = F.size(F.array_remove("kinds", "other")) == 0
    return ~F.array_contains("kinds", kind) & ~(unknown & _fits(F.lit(kind), F.col("value")))


def reliable_patterns(finds: DataFrame) -> DataFrame:
    """(context, kind) of patterns that introduce one kind of data almost only.

    `finds` has context, value and kind, which is `other` where it is unknown.
    """
    edges = stored(finds.where("context != ''").distinct(), "pattern-edges")
    against = edges.groupBy("context", "value").agg(F.collect_set("kind").alias("kinds")).groupBy("context").agg(
        F.create_map(*[x for k in KINDS for x in (F.lit(k), F.count_if(_speaks_against(k)))]).alias("against"))
    against = stored(against, "pattern-counts")
    seeds = edges.where("kind != 'other'").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    known = seeds
    for left in range(ROUNDS, 0, -1):
        scored = edges.select("context", "value").distinct().join(known, "value").groupBy("context", "kind").agg(
            F.sum("score").alias("score"), F.count(F.when(F.col("score") == 1.0, 1)).alias("seeds"))
        share = F.col("score") / (F.col("score") + F.col("against")[F.col("kind")])
        patterns = scored.join(against, "context").withColumn("share", F.least(share, F.lit(0.999)))
        least = PASSING_SHARE if left > 1 else MIN_SHARE
        patterns = stored(patterns.where((F.col("share") >= least) & (F.col("seeds") >= MIN_SEEDS)), "patterns")
        if left > 1:
            likely = edges.where("kind = 'other'").select("context", "value").join(patterns, "context").where(
                _fits(F.col("kind"), F.col("value"))).groupBy("value", "kind").agg(
                (1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("score"))
            known = seeds.unionByName(likely)
    return patterns.select("context", "kind")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id_col, base (certain spans) and spans (with those found by context).

    Spans are sorted by start and then by kind in the order of KINDS. A span has start and end
    in code points (end exclusive), kind, value and context. Spans found by context never
    overlap certain ones. A null text has no spans.
    """
    found = stored(fixed_format_spans(docs, id_col, text_col), "private-data")
    free = F.filter("other", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    found = found.withColumn("free", free)
    each = found.select("row", F.explode(F.concat("base", "free")).alias("s")).select("row", "s.*")
    patterns = reliable_patterns(each.select("context", "value", "kind"))
    new = each.where("kind = 'other'").drop("kind").join(patterns, "context").where(_fits(F.col("kind"), F.col("value")))
    new = new.groupBy("row", "start", "end", "value", "context").agg(F.min("kind").alias("kind"))
    by_row = new.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind", "value", "context")).alias("new"))
    nothing = F.array().cast(f"array<{_SPAN}>")
    return found.join(by_row, "row", "left").select(
        F.col(id_col), in_order(F.col("base")).alias("base"),
        in_order(F.concat("base", F.coalesce("new", nothing))).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of KINDS."""
    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank[s["kind"]].alias("b"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
