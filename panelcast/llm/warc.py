"""Write and read web archives (WARC 1.1) in Zstandard files with a shared dictionary.

A file starts with a skippable frame that holds the dictionary; each record is
one frame after it. Payloads that repeat are stored once: later records are
revisits that name the first one.

Spark's text writer makes the files, so they land on any file system that
Spark knows, and lost tasks are repeated without half-written archives. Its
line separator is an empty skippable frame, which Zstandard readers pass over.
The files have Spark's names; ``.warc.zst`` is the usual ending for them.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import fresh_dir

DICTIONARY_FRAME, EMPTY_FRAME = 0x184D2A5D, 0x184D2A50
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_BYTES = 32 << 10
# Pages that the dictionary is trained on.
DICTIONARY_PAGES = 400
# Smallest payload that is worth a revisit record.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, error string"


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def record_bytes(page_id: object, url: str | None, payload: bytes, digest: str, first: object | None, date: str) -> bytes:
    """One WARC record with the page as an HTTP response; with ``first``, a revisit of that page without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Profile": REVISIT_PROFILE if first is not None else None,
        "WARC-Refers-To": f"<urn:page:{first}>" if first is not None else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def headers_of(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line and the fields, by lower-case name."""
    first, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """A row of ``RECORD_SCHEMA`` from one record; raises ValueError where it breaks the format."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, fields = headers_of(head)
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    if not fields["content-length"].isdigit() or int(fields["content-length"]) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"content length {fields['content-length']} in a block of {len(rest) - 4} bytes")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = headers_of(http)[1].get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (length != str(len(payload)) or digest != hashlib.sha256(payload).hexdigest()):
        raise ValueError("the payload doesn't match its length or digest")
    return fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, int(length), None if revisit else payload, None


def frames(data: bytes) -> Iterator[bytes]:
    """Each record frame of an archive, decompressed with the dictionary from its first frame."""
    view, at, reader = memoryview(data), 0, None
    while at < len(data):
        magic, size = struct.unpack_from("<II", view, at) if len(data) - at >= 8 else (0, 0)
        if magic in SKIPPABLE:
            if at + 8 + size > len(data):
                raise ValueError("the archive ends inside a frame")
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(view[8 : 8 + size])
                content = zstandard.decompress(content) if content[:4] == zstandard.FRAME_HEADER else content
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, out = (reader or zstandard.ZstdDecompressor()).decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a frame")
            piece = view[at : at + (64 << 10)]
            out.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(out)


def read_records(data: bytes) -> Iterator[tuple]:
    """Rows of ``RECORD_SCHEMA``; a damaged record gives a row with ``error`` only, a damaged frame ends the archive."""
    try:
        for record in frames(data):
            try:
                yield parse_record(record)
            except ValueError as e:
                yield (*[None] * 7, str(e))
    except (ValueError, zstandard.ZstdError) as e:
        yield (*[None] * 7, str(e))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from up to ``DICTIONARY_PAGES`` pages; with too few of them, their common record header."""
    sample = [record_bytes(0, r["url"], (r["html"] or "").encode("utf-8", "surrogatepass"), "", None, "") for r in pages.select("url", "html").take(DICTIONARY_PAGES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return record_bytes(0, None, b"", "", None, "")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives, one for each partition.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is stored and the others revisit it; rows that repeat that id
    are all stored. A null html is an empty payload, a null url leaves its
    field out. ``date`` is the time that records give for the visit.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(repeated.where("n > 1").drop("n"), "digest", "left")
    dictionary = train_dictionary(pages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        yield pd.DataFrame({"frame": [skippable_frame(DICTIONARY_FRAME, dictionary)]})
        for batch in batches:
            records = zip(batch["page_id"], batch["url"], batch["payload"], batch["digest"], batch["first"])
            yield pd.DataFrame({"frame": [writer.compress(record_bytes(i, url, data, digest, None if first == "" or first == i else first, date)) for i, url, data, digest, first in records]})

    rows = rows.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("page_id", "first")})
    frames_ = rows.mapInPandas(run, "frame binary").select(F.col("frame").cast("string"))
    frames_.write.mode("append").option("lineSep", skippable_frame(EMPTY_FRAME).decode("ascii")).option("maxRecordsPerFile", 0).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``archive`` and the columns of ``RECORD_SCHEMA`` for every record of the archives in a folder.

    What breaks the format has a row with the archive and ``error``. A revisit
    has the digest and length of its payload, but not the payload.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["archive", *(field.split()[0] for field in RECORD_SCHEMA.split(", "))]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for record in read_records(content):
                    rows.append((path, *record))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(run, f"archive string, {RECORD_SCHEMA}")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the work folder and read them back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
