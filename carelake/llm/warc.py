"""WARC archives with an index: written record by record, read back by byte range.

Every page becomes one gzip member of an archive.  Pages with equal payloads
share one response record, and the others revisit it.  The index says where each
record lies, so readers fetch only the records they want: ranges are sorted by
file and offset, neighbours are joined to one read, and no archive is scanned.

Archives are written to the shared folder under names of their own per attempt;
the index lists only those of attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import table_path
from carelake.sources.sinks import store_work_table

#: An archive is closed and the next one opened at this size.
ARCHIVE_BYTES = 1 << 30
#: Ranges at most this far apart are read together, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of records that a task reads, about.
TASK_BYTES = 16 << 20
#: Date of the records: a fixed one keeps repeated runs alike.
RECORD_DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arrow_uri(uri: str) -> str:
    """A Hadoop folder as Arrow names it: ``s3a`` and ``s3n`` are ``s3``, local folders have three slashes."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", uri))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path there."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label their payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which has the HTTP head but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", RECORD_DATE), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, str, int | None, int, str, bytes | None]:
    """Page id, type, referred page, payload length, payload digest and payload (revisit: None) of a record."""
    lines, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    head, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> int | None:
        number = fields[name][len("<urn:page:"):-1]
        return None if number == "None" else int(number)

    if fields["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), "revisit", page("WARC-Refers-To"), length, said, None
    if len(payload) != length or payload_digest(payload) != said:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), "response", None, length, said, payload


def write_archives(pages: DataFrame, folder: str, *, least_revisit: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` and return the stored index.

    The index has the id, ``url``, ``archive``, ``offset``, ``length`` and
    ``digest`` of every record.  Of equal payloads of at least ``least_revisit``
    bytes, the row with the largest id is the response and the others revisit
    it.  A NULL page is an empty payload; a NULL url is left out of the record.
    Repeated rows with the largest id are all responses.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    source = source.withColumn("sha1", F.sha1("html"))
    keepers = source.groupBy("sha1").agg(F.max("id").alias("keeper"))
    repeats = (F.octet_length("html") >= least_revisit) & (F.coalesce("id", F.lit(-1)) != F.col("keeper"))
    told = source.join(keepers, "sha1").select("id", "url", "html", F.when(repeats, F.col("keeper")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        store.create_dir(top)
        file, name, offset = None, "", 0
        try:
            for batch in batches:
                places = []
                for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if file is None or offset >= ARCHIVE_BYTES:
                        if file is not None:
                            file.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        file = store.open_output_stream(posixpath.join(top, name), compression=None)
                    payload = text.encode("utf-8", "replace")
                    packer = zlib.compressobj(1, wbits=31)
                    member = packer.compress(warc_record(page_id, url, payload, refers_to)) + packer.flush()
                    file.write(member)
                    places.append((name, offset, len(member), payload_digest(payload)))
                    offset += len(member)
                columns = [pa.array(x, t) for x, t in zip(zip(*places), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
                if places:
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                                     ["id", "url", "archive", "offset", "length", "digest"])
        finally:
            if file is not None:
                file.close()

    return store_work_table(told.mapInArrow(
        write, "id long, url string, archive string, offset long, length long, digest string"), "warc-index")


def read_archives(records: DataFrame, folder: str) -> DataFrame:
    """The records that the given index rows point to: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (both of the full payload) and ``payload`` (NULL for a revisit).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            for archive, group in groupby(places, key=lambda place: place[0]):
                with store.open_input_file(posixpath.join(top, archive)) as file:
                    for run in joined_ranges([(offset, length) for _, offset, length in group]):
                        start = run[0][0]
                        data = file.read_at(run[-1][0] + run[-1][1] - start, start)
                        found = [parse_record(zlib.decompress(data[a - start:a - start + n], wbits=31)) for a, n in run]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                                         pa.string(), pa.binary()))],
                            ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    # Index rows are tiny, what they point to is not: the bytes to read decide the number of tasks.
    tasks = -(-(records.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    stretch = (F.col("offset") / READ_BYTES).cast("long")
    return (records.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, "
                              "payload_digest string, payload binary"))


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) ranges in runs that are read at once."""
    run: list[tuple[int, int]] = []
    for offset, length in ranges:
        if run and (offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def run_warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    folder = table_path(spark, "_work", f"warc-{uuid.uuid4().hex}")
    index = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
