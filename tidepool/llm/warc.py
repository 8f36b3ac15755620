"""Web archives in WARC format, written and read in parallel.

An archive is a row of gzip members, one per record. A reader can therefore start anywhere: it looks
for the bytes that begin a member, checks that a record header comes out, and reads on from there.
Tasks share out a file by byte ranges, and each reads the records that begin in its range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20
#: Tasks that read archives; with more ranges, each takes several.
MOST_TASKS = 20_000
#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that all tasks share, and the path in it."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}")]
    headers += [("WARC-Target-URI", target)] if target else []
    headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)] if revisit else []
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write one archive per task. A task that is run again writes another file; only that of the
    attempt that succeeded is listed."""
    where, path = _open_store(folder)
    context = TaskContext.get()
    name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
    size = 0
    where.create_dir(path, recursive=True)
    with where.open_output_stream(f"{path}/{name}", compression=None) as out:
        for batch in batches:
            for row in zip(*[batch.column(k) for k in range(batch.num_columns)]):
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = packer.compress(_record(*[v.as_py() for v in row], date)) + packer.flush()
                out.write(member)
                size += len(member)
    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())],
                                     names=["path", "size"])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page and return the archives as ``path, size``.

    The payload is ``html`` in UTF-8. Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is a response record, and the others are revisits that refer to it. Rows that
    repeat that page are responses too. ``folder`` has to be in a store that all executors can write.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url"), content.alias("payload"),
                        F.sha2(content, 256).alias("digest"))
    long = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = long.join(firsts, "digest").where("page_id <> refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    records = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest",
                                                                       "refers_to")
    return store(records.mapInArrow(partial(_write, folder=folder, date=date), "path string, size long"), "archives")


class _Bytes:
    """A file read forwards from any offset."""

    def __init__(self, file: pa.NativeFile, at: int) -> None:
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        data = self.file.read(READ_BYTES)
        self.held += data
        return bool(data)

    def skip(self, count: int) -> None:
        self.held, self.at = self.held[count:], self.at + count

    def find_member(self, end: int) -> bool:
        """Go to the next member that begins before ``end`` and holds a record."""
        while self.at < end:
            found = self.held.find(MAGIC)
            if found < 0:
                self.skip(max(0, len(self.held) - len(MAGIC) + 1))
                if not self.more():
                    return False
                continue
            self.skip(found)
            if self.at < end and self._begins_record():
                return True
            self.skip(1)
        return False

    def _begins_record(self) -> bool:
        while len(self.held) < 4096 and self.more():
            pass
        try:
            return zlib.decompressobj(31).decompress(self.held[:4096], 5) == b"WARC/"
        except zlib.error:
            return False

    def read_member(self) -> bytes | None:
        """The whole member that begins here, or None if it is broken."""
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not unpacker.eof:
                if used == len(self.held) and not self.more():
                    return None
                parts.append(unpacker.decompress(self.held[used:]))
                used = len(self.held)
        except zlib.error:
            return None
        self.skip(used - len(unpacker.unused_data))
        return b"".join(parts)


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    headers = pa.map_(pa.string(), pa.string())

    def records(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), headers, headers, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                          names=["path", "position", "headers", "http_headers", "payload"])

    for batch in batches:
        for path, begin, end in zip(*[c.to_pylist() for c in batch.columns]):
            where, name = _open_store(path)
            out, held = [], 0
            with where.open_input_file(name) as file:
                data = _Bytes(file, begin)
                while data.find_member(end):
                    position, member = data.at, data.read_member()
                    if member is None:
                        data.skip(1)
                        continue
                    head, _, rest = member.partition(b"\r\n\r\n")
                    fields = _parse(head)
                    block = rest[:int(fields.get("content-length", len(rest)))]
                    http, payload = b"", block
                    if fields.get("content-type", "").startswith("application/http"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                    out.append((path, position, list(fields.items()), list(_parse(http).items()), payload))
                    held += len(payload)
                    if held > READ_BYTES:
                        yield records(out)
                        out, held = [], 0
            if out:
                yield records(out)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives listed as ``path, size``.

    Files are shared out in ranges of ``split_bytes``. Returns ``path, position`` (of the record in the
    file), ``headers`` and ``http_headers`` with names in lower case, and ``payload``. Damaged members are
    passed over.
    """
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)))
    ranges = archives.select("path", "size", begin.alias("begin"))
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + split_bytes, "size").alias("end"))
    # With a number given, Spark doesn't merge the short list of ranges into one task.
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)), "path", "begin").mapInArrow(
        _read, "path string, position long, headers map<string, string>, http_headers map<string, string>, "
               "payload binary")


def archive_pages(pages: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Archive all pages in the work folder, read the archives back and describe each record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. For a revisit, size and digest
    are those that its record states for the payload that it refers to.
    """
    archives = write_archives(pages, new_work_dir(pages.sparkSession, "warc"))
    records = read_archives(archives, split_bytes)
    kind = F.col("headers")["warc-type"]

    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    stored = kind == "response"
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_headers")["content-length"].cast("long"))
        .cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(
            F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), page("warc-refers-to").alias("refers_to"))
