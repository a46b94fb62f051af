"""Find license notices and texts inside documents.

Templates and documents are compared by their shingles of five words. Overlapping windows of a
document retrieve the templates that may be in it: each window has a few MinHash values, and
one that equals a value of some window of a template retrieves it. The exact share of a
template's shingles is then counted for the retrieved templates alone.

Licenses and their versions differ in few words. A template therefore names the phrases that
tell it from others, such as its title with the version, and is found only with all of them.
"""

from __future__ import annotations

import json
from hashlib import blake2b
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored

SHINGLE, MIN_CONTAINMENT = 5, 0.8
#: Lengths of windows in shingles; a template uses the longest that fits in the share it must have.
WINDOWS = (1, 4, 16)
#: MinHash values of a window of 16, each a band of its own. Where a template is found, such a window
#: shares at least half of its shingles with one of the template, so all bands miss it with a chance of
#: 0.5 ** 16. The shorter windows lie in unchanged wording, where one value is sure to be equal.
BANDS = [int.from_bytes(blake2b(bytes([i]), digest_size=8).digest(), signed=True) for i in range(16)]
#: Full texts and notices with their phrases, and the openings and names that make short grants.
LIBRARY = Path(__file__).with_name("licenses.json")


def license_templates() -> list[tuple[str, str, list[str]]]:
    """License, wording and the phrases it must have; a short grant must be there as a whole."""
    library = json.loads(LIBRARY.read_text(encoding="utf-8"))
    grants = [(name, f"{opening} {form}") for name, forms in library["names"].items()
              for form in forms for opening in library["openings"]]
    return [*[(t["license"], t["text"], t["phrases"]) for t in library["texts"]],
            *[(name, grant, [grant]) for name, grant in grants]]


def _shingles(text: Column) -> Column:
    """Hashes of the text's shingles in order; letters and digits count, without case."""
    words = F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))))[0]


def _short_values(shingles: Column) -> Column:
    """The smallest shingle of every window of WINDOWS[1] shingles, in numbers that no other window uses."""
    return F.transform(F.sequence(F.lit(0), F.size(shingles) - 1), lambda at: F.least(
        *[F.get(shingles, at + k) for k in range(WINDOWS[1])]).bitwiseXOR(F.lit(BANDS[0] ^ 1)))


def _long_values(shingles: Column, step: int) -> Column:
    """One value for each band and window of WINDOWS[2] shingles; windows begin every `step` shingles.

    A window is two neighbouring halves, so that each half is hashed once for both windows that have it.
    """
    half, seeds = WINDOWS[2] // 2, F.array(*[F.lit(b) for b in BANDS])
    starts = F.sequence(F.lit(1), F.size(shingles), F.lit(step))
    halves = F.transform(starts, lambda at: F.transform(F.array(F.slice(shingles, at, half)), lambda part: F.transform(
        seeds, lambda seed: F.array_min(F.transform(part, lambda shingle: shingle.bitwiseXOR(seed)))))[0])
    # The last windows lack their second half.
    return F.transform(F.array(halves), lambda h: F.flatten(F.zip_with(
        h, F.slice(h, half // step + 1, F.size(h)), lambda one, other: F.zip_with(
            one, F.coalesce(other, one), lambda a, b: F.least(a, b)))))[0]


def _retrieved(texts: DataFrame, wording: DataFrame) -> DataFrame:
    """(id, text_hash, candidates): the templates that windows of a text share a MinHash value with."""
    need = F.ceil(F.size("all") * MIN_CONTAINMENT)
    own = F.when(need >= WINDOWS[2], _long_values(F.col("all"), 1)).when(
        need >= WINDOWS[1], _short_values(F.col("all"))).otherwise(F.col("all"))
    bands = stored(wording.select("template", F.explode(own).alias("value")).groupBy("value").agg(
        F.collect_set("template").alias("templates")), "license-bands")
    windows = F.concat("all", _short_values(F.col("all")), _long_values(F.col("all"), WINDOWS[2] // 2))
    met = texts.select("id", "text_hash", _shingles(F.col("text")).alias("all")).select(
        "id", "text_hash", F.explode(windows).alias("value")).join(F.broadcast(bands), "value")
    return met.select("id", "text_hash", F.explode("templates").alias("template")).groupBy("id", "text_hash").agg(
        F.collect_set("template").alias("candidates"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str, list[str]]] | None = None) -> DataFrame:
    """One row per document and license found: id_col, license, containment, first_word.

    containment is the best share of a template's shingles, at least MIN_CONTAINMENT, and
    first_word where in the text that window's first shared shingle is. Null texts and texts
    under five words have none. Rows that repeat an id give one row per license, the best of
    their texts. `templates` is as `license_templates` gives it, which is the default; their
    number and length bound what is broadcast.
    """
    rows = [(i, *t) for i, t in enumerate(templates or license_templates())]
    wording = docs.sparkSession.createDataFrame(
        rows, "template int, license string, text string, phrases array<string>").select(
        "template", "license", _shingles(F.col("text")).alias("all"),
        F.array_distinct(F.flatten(F.transform("phrases", _shingles))).alias("telling")).where("all is not null")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    # Stored, so that the planner knows how few these are when it brings their texts.
    retrieved = stored(_retrieved(texts, wording), "license-candidates").withColumnsRenamed({"id": "__id", "text_hash": "__hash"})

    each = wording.select("template", "license", F.size("all").alias("step"), F.array_distinct("all").alias("wanted"), "telling")
    each = each.withColumn("shingle", F.explode("wanted")).select("shingle", F.struct(
        "template", "license", "step", F.size("wanted").alias("wanted"), F.size("telling").alias("telling"),
        F.array_contains("telling", F.col("shingle")).alias("tells")).alias("t"))
    known = stored(each.groupBy("shingle").agg(F.collect_list("t").alias("templates")), "license-shingles")
    same = texts["id"].eqNullSafe(retrieved["__id"]) & (texts["text_hash"] == retrieved["__hash"])
    hashed = texts.join(retrieved, same).select(
        "id", "text_hash", "candidates", F.posexplode(_shingles(F.col("text"))).alias("at", "shingle"))
    shared = hashed.join(F.broadcast(known), "shingle").select("id", "text_hash", "at", "shingle", F.explode(F.filter(
        "templates", lambda t: F.array_contains("candidates", t["template"]))).alias("t")).select(
        "id", "text_hash", "at", "shingle", "t.*")
    # Windows of twice a template's length, each beginning in the middle of the last one.
    place = F.floor(F.col("at") / F.col("step"))
    windows = shared.withColumn("window", F.explode(F.array(place, place - 1))).groupBy(
        "id", "text_hash", "template", "license", "wanted", "telling", "window").agg(
        F.size(F.collect_set("shingle")).alias("held"), F.min("at").alias("first_word"),
        F.size(F.collect_set(F.when(F.col("tells"), F.col("shingle")))).alias("told"))
    found = windows.withColumn("containment", F.col("held") / F.col("wanted")).where(
        (F.col("containment") >= MIN_CONTAINMENT) & (F.col("told") == F.col("telling")))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("at")))
    return found.groupBy("id", "license").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "license", F.col("best.containment").alias("containment"), (-F.col("best.at")).alias("first_word"))
