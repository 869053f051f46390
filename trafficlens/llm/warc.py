"""Web archives (WARC 1.1): one gzip member per record, written and read back by Spark tasks.

Pages with equal payloads are stored once; the others are ``revisit`` records
that refer to it.  The reader streams: it inflates a member at a time, frames
the block by its content length and checks each digest.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tables import written
from trafficlens.llm.words import slices
from trafficlens.session import run_folder

SHORTEST_REVISIT = 100  # payload bytes below which equal payloads are all stored
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, refers_to string, record_type string, url string, payload_bytes long, payload_digest string, payload binary"


def _one_line(text: str | None) -> str:
    """A header value: white space that could end the line becomes percent escapes."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The inflated content of each gzip member of a stream, one at a time."""
    inflate, parts, data = zlib.decompressobj(31), [], file.read(CHUNK)
    while data:
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
        data = data or file.read(CHUNK)
    if parts:
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the block that the content length frames."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a record: {version[:40]!r}")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('warc-record-id')}: the block is not {length} bytes long")
    return fields, rest[:length]


def read_record(member: bytes) -> dict:
    """One row of ``RECORDS``; a digest that does not match is an error."""
    fields, block = parse(member)
    if (digest := hashlib.sha256(block).hexdigest()) != fields["warc-block-digest"].removeprefix("sha256:"):
        raise ValueError(f"{fields['warc-record-id']}: block digest {digest} differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    kept = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != kept:
        raise ValueError(f"{fields['warc-record-id']}: payload digest differs")
    name = lambda value: value and value.removeprefix("<urn:page:").removesuffix(">")
    return {
        "record_id": name(fields["warc-record-id"]), "refers_to": name(fields.get("warc-refers-to")), "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"], "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": kept,
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that a folder's address names, and the folder's path there."""
    local = re.fullmatch("(?:file:/*)?/(.*)", folder)
    return (fs.LocalFileSystem(), f"/{local[1]}") if local else fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record per page into ``folder``; returns the archives: path, records and bytes.

    A null page is an empty payload.  The record with the smallest id among
    equal payloads is the response, which those without an id revisit too.
    Repeated ids and null ids keep a record each.  A task writes its archive under a name of its own attempt and then
    renames it, so a repeated task replaces its file as a whole.
    """
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (
        rows.where(F.octet_length("html") >= SHORTEST_REVISIT).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    joined = rows.join(first, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "html",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        name, made, size = f"{root}/pages-{task.partitionId():06d}.warc.gz", 0, 0
        with store.open_output_stream(own := f"{name}.{task.taskAttemptId()}", compression=None) as file:
            for batch in slices(batches, "html"):
                for row in batch.to_pylist():
                    member = record(row["id"], row["url"], row["html"].encode(), row["refers_to"])
                    file.write(member)
                    made, size = made + 1, size + len(member)
        store.move(own, name)
        yield pa.RecordBatch.from_pylist([{"path": name, "records": made, "bytes": size}])

    return written(joined.mapInArrow(write, "path string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives at ``path``, as ``RECORDS``; ``folder`` names their file system."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    rows, size = [], 0
                    for member in members(file):
                        row = read_record(member)
                        rows.append(row if with_payload else row | {"payload": None})
                        size += len(row["payload"] or b"") * with_payload
                        if len(rows) >= 5000 or size > 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split(" ") for x in RECORDS.split(", "))])
    # A path is a small row that stands for a whole archive: each gets a task.
    count = max(1, archives.where("records > 0").count())
    return archives.where("records > 0").select("path").repartition(count, "path").mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Write all pages to archives in a new folder and describe the records as they are read back."""
    folder = run_folder(pages.sparkSession, "warc")
    kind = pages.schema[id_column].dataType
    records = read_archives(write_archives(pages, folder, id_column), folder, with_payload=False)
    page = F.when(F.col("record_id") != "", F.col("record_id")).cast(kind)
    return records.select(page.alias(id_column), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url")
