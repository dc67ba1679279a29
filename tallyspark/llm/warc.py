"""WARC archives of web pages and their merged capture index.

Pages are written as WARC/1.1 records, one gzip file per task. A page whose
payload another page has already is stored as a revisit without it. Reading the archives back
gives one sorted run of captures per archive. Runs are cut into the same ranges of
(url key, time), and a range's runs are merged by a loser tree, which
compares each capture with the losers on its way up only. So the ranges in turn
list every url's captures in order of time.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.session import job_folder

#: Records in one archive, at most.
ARCHIVE_RECORDS = 20_000
LINE = "\r\n"
#: Five bits each, as `conv` and as RFC 4648 write them.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CAPTURES = ("url_key string, captured_at timestamp, page_id long, url string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, archive string, offset long")
PAGE = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html, captured_at) as WARC files to the new ``folder``.

    Of equal payloads the one with the smallest page_id is a response and all
    others revisit it. Null html is an empty payload. Line breaks in a url are
    percent-encoded; a null url has no header.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", body.alias("html"), payload_digest(body.cast("binary")).alias("digest"),
                         F.octet_length(body).alias("bytes"))
    firsts = stored(pages.groupBy("digest", "bytes").agg(F.min("page_id").alias("first")), "payloads")
    pages = pages.join(firsts, ["digest", "bytes"])
    again = F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))
    page = lambda column: F.concat(F.lit(f"<{PAGE}"), F.col(column).cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(2 * LINE))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"), header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", page("page_id")), header("WARC-Target-URI", url),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(again, page("first"))),
        header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    # a record ends with two line breaks, which the text writer puts after each row
    (pages.select(record).write.option("lineSep", 2 * LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record of a gzipped archive; offsets are those of the plain bytes."""
    with gzip.GzipFile(fileobj=BytesIO(content)) as file:
        while True:
            offset, headers = file.tell(), {}
            if not file.readline():
                return
            while line := file.readline().decode().rstrip(LINE):
                name, _, value = line.partition(": ")
                headers[name.lower()] = value
            yield offset, headers, file.read(int(headers["content-length"]))
            file.read(2 * len(LINE))


def url_key(url: str) -> str:
    """The url with its host's labels reversed, so that a domain's urls stand together; scheme and fragment go."""
    host, slash, rest = url.partition("://")[2].partition("#")[0].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def page_number(value: str | None) -> int | None:
    return int(value.strip("<>").removeprefix(PAGE)) if value else None


def captures(content: bytes, archive: str) -> list[tuple]:
    """The captures of an archive in order of url key, time and page. The payload's digest is computed anew."""
    from datetime import datetime

    found = []
    for offset, headers, block in records(content):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "response" and (
                len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"the record at {offset} of {archive} is damaged")
        url, date = headers.get("warc-target-uri"), headers.get("warc-date")
        found.append((url_key(url or ""), datetime.fromisoformat(date) if date else None, page_number(headers.get("warc-record-id")),
                      url, headers["warc-type"], page_number(headers.get("warc-refers-to")), size, digest, archive, offset))
    return sorted(found, key=order_of)


def order_of(capture: tuple) -> tuple:
    """Url key, time and page, nulls first, then the place in the archives."""
    key, date, page, *_, archive, offset = capture
    return key, date is not None, date, page is not None, page, archive, offset


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All captures of the sorted ``runs`` in order, by a loser tree.

    Each inner node holds the run that lost there; the winner is replaced from its own
    run and plays only against the losers on its way to the root.
    """
    count = len(runs)
    heads = [iter(run) for run in runs]
    now = [next(head, None) for head in heads]
    keys = [(0, order_of(x)) if x else (1,) for x in now]
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    winner = winners[1] if count > 1 else 0
    while count and now[winner] is not None:
        yield now[winner]
        now[winner] = next(heads[winner], None)
        keys[winner] = (0, order_of(now[winner])) if now[winner] else (1,)
        node = (winner + count) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    from itertools import batched

    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), schema.types)], schema=schema)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder`` in order of url key, time and page."""
    types = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
             pa.string(), pa.int64()]
    schema = pa.schema(list(zip([x.split()[0] for x in CAPTURES.split(", ")], types)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from _batches(captures(content.as_py(), path.as_py()), schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[-2], []).append(row)
        for run in runs.values():
            run.sort(key=order_of)  # in order but for the seams between fetched blocks
        yield from _batches(merge(list(runs.values())), schema)

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = stored(archives.mapInArrow(read, CAPTURES), "runs")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = runs.repartitionByRange(parts, "url_key", "captured_at", "page_id")
    return ranges.mapInArrow(merged, CAPTURES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found in the archives written of them, in the order of the capture index.

    ``pages`` have no time of capture. The last nine digits of their number serve as one, in seconds.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").withColumn("captured_at", F.timestamp_seconds(F.pmod("page_id", F.lit(10**9))))
    archives = f"{job_folder(spark, 'warc')}/archives"
    write_archives(pages, archives)
    return capture_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
