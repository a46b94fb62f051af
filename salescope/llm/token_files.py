"""Token files: Parquet with one list of ids per document, for selective reads.

Documents are stored in ascending order of id, so that the page indexes of the id column
lead to the few pages that hold a document or a range of them. Row groups are small enough
for a reader to hold one at a time. Ids are bit-packed through a dictionary where a row
group repeats them and delta-encoded otherwise; offsets and lengths are delta-encoded.
Reading only metadata columns skips the token pages altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import in_parts
from salescope.llm.tokens import id_checksums, tokenizer_definition, word_tokenizer

#: Version 2 pages encode integers as deltas where a dictionary does not pay.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def _encode(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(definition).encode
        part, start = TaskContext.get().partitionId(), 0
        for batch in in_parts(batches):
            ids = encode([t or "" for t in batch.column(1).to_pylist()], end_id)
            lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            ends = start + np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part), pa.int32()), pa.array(ends - lengths),
                 pa.array(lengths), ids], ["id", "part", "place", "n_tokens", "tokens"])
            start = int(ends[-1]) if len(ends) else start
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add `end_id` to each, and write a new table at `path`.

    Columns: id, part (the file's place in order), place (ids before the document in its
    file), n_tokens, tokens. A null text counts as empty; null ids come first. No rows give
    an empty table.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    encoded = source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _encode(tokenizer_definition(tokenizer_file), end_id),
        f"id {kind}, part int, place long, n_tokens long, tokens array<int>")
    encoded.write.options(**FILE_OPTIONS).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.array(id_checksums(batch.column("tokens")), pa.int64())
        yield batch.drop_columns(["tokens"]).append_column("ids_crc32", sums)


def with_starts(documents: DataFrame, files: DataFrame) -> DataFrame:
    """`documents` with `start`, counted over all files, for their part and place.

    Only the files' metadata is read for it, no token pages.
    """
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return documents.join(offsets, "part").withColumn("start", F.col("before") + F.col("place")).drop("before", "place")


def token_digests(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id_col, start, n_tokens, ids_crc32 of the ids as read."""
    kind = files.schema["id"].dataType.simpleString()
    summed = files.select("id", "part", "place", "n_tokens", "tokens").mapInArrow(
        _checksums, f"id {kind}, part int, place long, n_tokens long, ids_crc32 long")
    return with_starts(summed, files).select(F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")
