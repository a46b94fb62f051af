"""Language identification by compression.

A text is compressed once for each language, with a dictionary of plain passages in that
language. The dictionary of the text's own language saves the most, so the smallest result
names the language. When the two best results are nearly the same size the text is rejected.

Texts are reduced to lower-case letters and single spaces and compressed in blocks, so that
all parts of a long text count, not only those near the dictionary. Each block starts with a
run of spaces, without which the compressor would store a very short text as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import in_parts

UNKNOWN = "und"
DICTIONARY_BYTES = 65536
BLOCK_CHARS = 4096
MIN_MARGIN = 0.004
#: The fit reads about this many labelled passages of each language, of this many characters.
SAMPLE_PASSAGES, PASSAGE_CHARS = 256, 1000

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_RUN_IN = b" " * 64
_DRAWS = 1 << 30


def letters(text: str | None) -> str:
    """Lower-case letters, with one space for whatever lies between words."""
    return _NOT_LETTERS.sub(" ", text or "").strip().lower()


def held_out(id_col: str) -> Column:
    """Rows never learned from: one in five, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, bytes]:
    """A dictionary of passages for each language in `lang_col`.

    Fits on a bounded sample: by a hash of the id, about SAMPLE_PASSAGES rows of each
    language, however many there are, each with one passage from a place that the hash
    picks. Rows without text or language are left out.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = known.groupBy(F.col(lang_col).alias("lang")).count().collect()
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("passage")), F.lit(_DRAWS))
    chosen = F.lit(False)
    for row in counts:
        share = min(1.0, SAMPLE_PASSAGES / row["count"])
        chosen = chosen | ((F.col(lang_col) == row["lang"]) & (draw < int(share * _DRAWS)))
    room = F.greatest(F.length(text_col) - PASSAGE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.col(id_col), F.lit("place")), room) + 1).cast("int")
    passages = known.where(chosen).select(
        F.col(lang_col).alias("lang"), draw.alias("draw"),
        F.col(text_col).substr(start, F.lit(PASSAGE_CHARS)).alias("passage"))
    found: dict[str, dict[str, None]] = {row["lang"]: {} for row in counts}
    for row in sorted(passages.collect(), key=lambda r: (r["lang"], r["draw"], r["passage"])):
        found[row["lang"]][letters(row["passage"])] = None
    return {lang: " ".join(texts).encode()[:DICTIONARY_BYTES] for lang, texts in sorted(found.items())}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for lang, passages in dictionaries:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=4,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False)
        own = zstandard.ZstdCompressionDict(passages or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(compression_params=settings)
        found.append((lang, zstandard.ZstdCompressor(dict_data=own, compression_params=settings)))
    return found


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Language of a whole text and the margin, 0 to 1, by which it beats the next best."""
    plain = letters(text)
    if not any(map(str.isalpha, plain)) or not dictionaries:  # signs such as ½ are no letters
        return UNKNOWN, 0.0
    blocks = [_RUN_IN + plain[k:k + BLOCK_CHARS].encode() + b" " for k in range(0, len(plain), BLOCK_CHARS)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in _compressors(dictionaries))
    next_best = sizes[1][0] if len(sizes) > 1 else max(sizes[0][0], sum(map(len, blocks)))
    return sizes[0][1], 1 - sizes[0][0] / next_best


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """One row per row of `docs`: id_col, lang_pred, score, rejected.

    Only the text decides. A text that is null or has no letter is `und`, with score 0, and
    rejected; so is every text if no language was learned.
    """
    known = tuple(dictionaries.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [identify(t, known) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[1] < min_margin for f in found], pa.bool_())],
                ["id", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double, rejected boolean"
                             ).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                    min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of `docs`, with all their columns, whose language is clear."""
    known, at = tuple(dictionaries.items()), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            clear = [identify(t, known)[1] >= min_margin for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clear, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
