"""WARC archives of web pages, and capture histories merged from their indexes.

Pages are written as standard WARC/1.1 records into gzipped archives. Each
archive gives an index of its captures, sorted by URL key and time: a run. The
runs are merged range by range with a loser tree into one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import fresh_folder, ship_package

#: Payloads of fewer bytes are always stored, never replaced by a reference.
MIN_REVISIT_BYTES = 100
#: Records per archive; bounds what one task reads back.
RECORDS_PER_ARCHIVE = 20_000
#: Rows sent back at once.
BATCH_ROWS = 5_000

CAPTURE = (
    "url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, record int"
)
_PAGE = "urn:page:"


def _header(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; line breaks can't end it early."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def archive_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """One WARC record per page as text; equal payloads are stored once.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others are revisits that refer to it. A
    null payload is empty; pages without an id or URL lack that header.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("bytes"),
    )
    shared = (
        known.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    joined = known.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first_page"), F.lit(False))
    page = lambda c: F.concat(F.lit(f"<{_PAGE}"), c.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", page(F.col("page_id"))),
        _header("WARC-Refers-To", F.when(revisit, page(F.col("first_page")))),
        _header("WARC-Profile", F.when(
            revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.lit(captured_at)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
    )
    return joined.select(F.concat(head, F.lit("\r\n"), block).alias("record"))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) as gzipped WARC files; a record ends with two line breaks."""
    archive_records(pages, captured_at).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE
    ).text(folder)


def url_key(url: str | None) -> str:
    """Host names from the top down, then path and query, so that a site's captures sort together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed host
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record, by its stated length."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            headers[name.lower()] = value
        yield headers, stream.read(int(headers["content-length"]))


def _captures(archive: str, content: bytes) -> list[tuple]:
    """The sorted run of one archive: digests are taken from the payloads themselves."""
    number = lambda name: int(name.strip("<>").removeprefix(_PAGE)) if name else None
    run = []
    for record, (headers, block) in enumerate(read_records(gzip.GzipFile(fileobj=io.BytesIO(content)))):
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if headers["warc-type"] == "revisit":
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = headers["warc-payload-digest"].removeprefix("sha256:")
        url = headers.get("warc-target-uri")
        run.append((
            url_key(url), headers["warc-date"], number(headers.get("warc-record-id")), url, headers["warc-type"],
            number(headers.get("warc-refers-to")), size, digest, archive, record,
        ))
    return sorted(run, key=_order)


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    k = len(runs)
    if not k:
        return
    sources = [iter(r) for r in runs]
    end = (True,)
    keys: list[tuple] = []
    heads: list[tuple | None] = []

    def advance(i: int) -> None:
        heads[i] = next(sources[i], None)
        keys[i] = end if heads[i] is None else (False, *_order(heads[i]))

    for i in range(k):
        keys.append(end), heads.append(None)
        advance(i)
    # losers[n] is the run that lost at inner node n; leaves are nodes k to 2k - 1.
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for n in range(k - 1, 0, -1):
        a, b = winners[2 * n], winners[2 * n + 1]
        winners[n], losers[n] = (a, b) if keys[a] <= keys[b] else (b, a)
    winner = winners[1] if k > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        advance(winner)
        n = (winner + k) // 2
        while n:
            if keys[losers[n]] < keys[winner]:
                winner, losers[n] = losers[n], winner
            n //= 2


def _batches(captures: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for capture in captures:
        rows.append(capture)
        if len(rows) == BATCH_ROWS:
            yield _batch(rows, schema)
            rows = []
    if rows:
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    return pa.schema([(n, kinds[t]) for n, t in (f.split() for f in CAPTURE.split(", "))])


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in all archives of a folder, ordered by URL key, time and page.

    Partitions follow each other in that order, and a busy URL may span
    several. A task holds the index entries of its range, not the payloads.
    """
    ship_package(spark)
    schema = _schema()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                yield from _batches(_captures(path.as_py(), content.as_py()), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(capture[8], []).append(capture)
        # Spark keeps the order inside a run; sorting costs one pass then, and is right if it ever doesn't.
        yield from _batches(merge_runs([sorted(r, key=_order) for r in runs.values()]), schema)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    # Each archive is unpacked once; the range boundaries are then found from its short index.
    index_folder = fresh_folder(spark, "warc_index")
    archives.mapInArrow(index, CAPTURE).write.parquet(index_folder)
    return spark.read.parquet(index_folder).repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return their captures as read back and merged."""
    folder = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "record",
    )
