"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Each rule bounds one measure of a text. Adding a rule means adding a row to RULES; the
measures are columns of `measure_texts`, and no user function runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on are this from at or have "
    "der die und den von zu das mit sich des auf für ist dem nicht ein eine im "
    "le la les de et en un une du que qui dans pour par sur au "
    "el los las y del se por con su para es al lo como").split()

#: Rule, measure, least and most allowed value (None: no bound).
RULES = [
    ("word_length", "mean_word_chars", 2.0, 12.0),
    ("symbols", "symbols_per_word", None, 0.1),
    ("exclamations", "exclamations_per_word", None, 0.3),
    ("stop_words", "stop_words_per_word", 0.05, None),
    ("repeated_lines", "repeated_line_share", None, 0.3),
]


def _count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def _repeat_words() -> Column:
    """Words in windows that occur more than once, from `sorted`, the windows by hash.

    A window repeats if a neighbour in that order has its hash. The windows' words are then
    counted from left to right, each once.
    """
    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x["hash"] == other["hash"], F.lit(False))

    repeated = F.filter("sorted", lambda x, i: same(x, F.get("sorted", i - 1)) | same(x, F.get("sorted", i + 1)))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        starts, F.struct(zero.alias("words"), zero.alias("end")),
        lambda s, at: F.struct((s["words"] + at + WINDOW - F.greatest(at.cast("long"), s["end"])).alias("words"),
                               (at + WINDOW).cast("long").alias("end")),
        lambda s: s["words"])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs` with the counts and ratios of its whole text.

    A null text has no words; ratios without words are 0. Repeated word windows are found by
    64-bit hashes within one text, where a false match is out of practical reach.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_col), text.alias("text"), words.alias("words"), lines.alias("lines"))
    last = F.size("words") - WINDOW
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<long>"))
    hashed = split.withColumn("windows", windows)
    # Only texts with a repeated window need the windows in order.
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = hashed.withColumn("sorted", F.when(some_repeat, in_order))
    counts = ordered.select(
        F.col(id_col), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeat_words(), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), _count_of(F.col("text"), "!").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return counts.withColumns({
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stop_words_per_word": ratio("n_stop_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines")})


def failed_rules(rules: Sequence[tuple] = RULES) -> Column:
    """The names of the rules that a measured text breaks, in the table's order."""
    def broken(measure: str, least: float | None, most: float | None) -> Column:
        value = F.col(measure)
        return (F.lit(False) if least is None else value < least) | (F.lit(False) if most is None else value > most)

    return F.array_compact(F.array(*[F.when(broken(*rule[1:]), F.lit(rule[0])) for rule in rules]))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: Sequence[tuple] = RULES) -> DataFrame:
    """`measure_texts` with base_failed, failed (names of broken rules) and kept.

    A text fails the base rule if it has under 10 words or over a fifth of them in repeated
    windows. It is kept if it passes that and every rule of the table.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measure_texts(docs, id_col, text_col).withColumns({"base_failed": base, "failed": failed_rules(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
