"""Web archives: WARC files written by Spark, and the index of what they hold.

Archives are gzip files in which every record is compressed on its own, so that it can be
read by its offset and length alone. Spark's text writer makes them, so they can lie in any
store that Spark reaches: a row is a compressed record, and the line separator is the blank
lines that end one, compressed as well. Pages with equal content are stored once and
otherwise as revisits.

The index lists captures by address and time over all archives. Every archive, read back,
gives a run of captures sorted on its own. Ranges of the key are then dealt to tasks, and each
merges its part of all runs with a loser tree, so that the parts follow each other in order.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.common import in_parts, stored, text_bytes

#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
#: Bounds an archive's size, since a task reads one as a whole.
RECORDS_PER_FILE = 4000

_END = b"\r\n\r\n"
_PACKED_END = gzip.compress(_END, mtime=0)
_LEVEL = 3
#: Compressed bytes handed to the decompressor at once.
_READ_BYTES = 16384
_INDEX = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("record", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_INDEX_DDL = ("url_key string, captured_at string, record string, record_type string, refers_to string, "
              "payload_bytes long, payload_digest string, file string, offset long, length long")
_KEY = ("url_key", "captured_at", "record")


def find_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """(id, digest, refers_to) for pages whose payload equals that of a page with a larger id.

    Only payloads of at least MIN_REVISIT_BYTES count. Null ids and payloads never match.
    """
    payload = F.col(payload_col)
    digests = stored(pages.where(F.octet_length(payload) >= MIN_REVISIT_BYTES).select(
        F.col(id_col).alias("id"), F.sha2(payload.cast("binary"), 256).alias("digest")), "page-digests")
    largest = stored(digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").drop("n"), "page-groups")
    return digests.join(largest, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        records = [gzip.compress(record, _LEVEL, mtime=0) for record in text_bytes(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, captured_at: str, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC record for each row of `pages` to a new folder at `path`.

    A null payload counts as empty and a null address is left out. White space in an address
    is escaped. Pages that share an id each have their own record. No rows give no records.
    """
    revisits = find_revisits(pages, id_col, payload_col).select(
        F.col("id").alias("__id"), F.col("digest").alias("__digest"), "refers_to")
    marked = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    # Pages may share an id, so the payload has to match as well.
    same = (F.col("id") == F.col("__id")) & (F.sha2(F.col("payload").cast("binary"), 256) == F.col("__digest"))
    marked = marked.join(revisits, same, "left")
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, *value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">")),
        line("WARC-Date", F.lit(captured_at)), line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.sha1(F.col("payload").cast("binary"))),
        line("WARC-Refers-To", F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.when(revisit, line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    packed = marked.withColumn("block", block).select(record.alias("value")).mapInArrow(_packed, "value binary")
    # Latin-1 has a character for every byte, so the separator is written as it is.
    (packed.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("encoding", "ISO-8859-1").option("lineSep", _PACKED_END.decode("latin-1")).text(path))


def url_key(url: str | None) -> str:
    """An address as its host's names in reverse, then path and query, all in lower case."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _unpack(data: memoryview, at: int) -> tuple[bytes, int]:
    """What the compressed member at a place holds, and where the next one begins."""
    unpack, parts = zlib.decompressobj(wbits=31), []
    while not unpack.eof:
        if at >= len(data):
            raise ValueError("the archive ends within a record")
        some = data[at:at + _READ_BYTES]
        parts.append(unpack.decompress(some))
        at += len(some)
    return b"".join(parts), at - len(unpack.unused_data)


def read_records(data: bytes, file: str) -> Iterator[tuple]:
    """The captures of one archive, in its order; a payload that fails its digest is an error."""
    at, view = 0, memoryview(data)
    while at < len(data):
        record, record_end = _unpack(view, at)
        head_end = record.index(_END)
        fields = _fields(record[:head_end])
        http_end = record.index(_END, head_end + 4)
        size = int(_fields(record[head_end + 4:http_end])["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response":
            payload = record[http_end + 4:]
            if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record at {at} of {file}")
        name = [fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") or None
                for k in ("warc-record-id", "warc-refers-to")]
        after = record_end + len(_PACKED_END)
        yield (url_key(fields.get("warc-target-uri")), fields["warc-date"], name[0], fields["warc-type"], name[1],
               size, digest, file, at, after - at)
        at = after


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] or ""


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures for each archive."""
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            if rows := sorted(read_records(content.as_buffer().to_pybytes(), path.rpartition("/")[2]), key=_order):
                yield _record_batch(rows)


def merge_runs(runs: list[list], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison a level for each row.

    Every inner node remembers the run that lost there; the winner's next row only has to
    play against the losers on its way up.
    """
    count = len(runs)
    places = [0] * count
    heads = [(0, key(run[0]), i) if run else (1, None, i) for i, run in enumerate(runs)]

    def beats(i: int, j: int) -> bool:
        one, two = heads[i], heads[j]
        return one[0] < two[0] or one[0] == two[0] == 0 and one[1:] < two[1:]

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        i, j = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (i, j) if beats(i, j) else (j, i)
    best = winners[1] if count > 1 else 0
    while count and not heads[best][0]:
        run = runs[best]
        yield run[places[best]]
        places[best] += 1
        heads[best] = (0, key(run[places[best]]), best) if places[best] < len(run) else (1, None, best)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs that arrive one after another; a smaller key than the last begins a new one."""
    runs, last = [], None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or _order(row) < last:
                runs.append([])
            runs[-1].append(row)
            last = _order(row)
    merged, rows = merge_runs(runs, _order), []
    for row in merged:
        rows.append(row)
        if len(rows) == 10_000:
            yield _record_batch(rows)
            rows = []
    if rows:
        yield _record_batch(rows)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives at `path`, in order of address key, time and record.

    Columns: url_key, captured_at, record, record_type, refers_to, payload_bytes and
    payload_digest (of the full payload, for revisits too), and the record's file, offset and
    length. An address with very many captures is spread over tasks by time and record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInArrow(_runs, _INDEX_DDL), "capture-runs")
    return runs.repartitionByRange(*_KEY).mapInArrow(_merge, _INDEX_DDL)
