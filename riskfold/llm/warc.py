"""Web archives (WARC 1.1): write pages as compressed records, and read records back one at a time.

An archive is a series of gzip members, one per record. The reader decompresses a member piece by piece,
frames the record by its declared length and checks its digests, so it never holds more than one record.
Archives are written and read by Spark tasks through ``pyarrow.fs``, so the folder may be on any store
that Arrow knows, and must be one that all executors share.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import chunks
from riskfold.session import ensure_checkpoint_dir

READ_BYTES = 1 << 16
#: Shorter payloads are always stored in full, as a reference would save nothing.
LEAST_REVISIT_BYTES = 1000
RECORD_COLUMNS = (
    "archive string, position long, record_id string, record_type string, written_at string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)
_MEMBER = b"\x1f\x8b\x08"
_RECORD_ID = "urn:page:"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add to (page_id, url, html) the payload's size and SHA-1, and for repeated payloads the page that stores it.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the largest page_id stores it; for the
    others ``refers_to`` is that page. NULL html counts as empty. Copies are joined by digest, where
    adaptive execution can split a very common page over tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest")
    )
    stored = (
        pages.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_by"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "stored_by")
    )
    return pages.join(stored, "payload_digest", "left").select(
        *pages.columns, F.when(F.col("stored_by") != F.col("page_id"), F.col("stored_by")).alias("refers_to")
    )


def _line_safe(text: str) -> str:
    """Percent-encode control characters and spaces, which would break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def format_record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, written_at: datetime) -> bytes:
    """One record as a gzip member: the page as an HTTP response, or its HTTP header alone for a revisit. ``written_at`` is in UTC."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {written_at:%Y-%m-%dT%H:%M:%SZ}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {_line_safe(url)}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>")
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages of ``with_revisits`` as archives in ``folder``; returns (archive, records), one row per file.

    Each task writes a file of its own under a new name. A task that is repeated after a lost executor
    writes another; only files listed in the result belong to the archive set, so read those. All records are dated
    with the time of this call, as pages don't say when they were fetched.
    """
    now = datetime.now(UTC)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count = None, 0
        for batch in chunks(batches, "html"):
            if out is None:
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                name = f"pages-{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(posixpath.join(base, name), compression=None)
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "payload_digest", "refers_to")), strict=True):
                out.write(format_record(*row, now))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"], "records": [count]})

    ensure_checkpoint_dir(pages.sparkSession)
    return pages.mapInArrow(write, "archive string, records long").checkpoint()


def members(stream) -> Iterator[tuple[int, bytes, str | None]]:
    """(position, content, error) of each gzip member of a binary stream, decompressed piece by piece.

    After damage the reader goes on at the next place that looks like the start of a member.
    """
    data, position = stream.read(READ_BYTES), 0
    while data:
        unpack, start, parts, error = zlib.decompressobj(wbits=31), position, [], None
        try:
            while not unpack.eof:
                if not data:
                    raise zlib.error("the archive ends within a record")
                parts.append(unpack.decompress(data))
                position += len(data) - len(unpack.unused_data)
                data = unpack.unused_data or stream.read(READ_BYTES)
        except zlib.error as e:
            error = str(e)
            data, position = data[1:], position + 1
            while data and (at := data.find(_MEMBER)) != 0:
                skip = at if at > 0 else max(1, len(data) - len(_MEMBER) + 1)
                data, position = data[skip:], position + skip
                if at < 0:
                    more = stream.read(READ_BYTES)
                    data = data + more if more else b""
        yield start, b"".join(parts), error


def parse_record(content: bytes) -> dict:
    """The fields of one record; ``error`` says what is wrong with it, if anything."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    found = {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "written_at": fields.get("warc-date"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
    }
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdigit():
        return found | {"error": "not a WARC record"}
    block = rest[: int(length)]
    if len(block) < int(length) or rest[int(length) :] != b"\r\n\r\n":
        return found | {"error": "the record's length is not the declared one"}
    stated = fields.get("warc-block-digest")
    if stated and stated != f"sha1:{hashlib.sha1(block).hexdigest()}":
        return found | {"error": "the block's digest differs"}
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        size = int(declared[1]) if declared else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    found |= {"payload_bytes": size, "payload_digest": digest}
    if found["record_type"] != "revisit":
        own = hashlib.sha1(payload).hexdigest()
        if digest not in (None, own):
            return found | {"error": "the payload's digest differs"}
        found |= {"payload": payload, "payload_digest": own}
    return found


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed in column ``archive``, in RECORD_COLUMNS.

    A revisit has the size and digest of the page it repeats, but no payload. Damaged records come with
    an ``error`` and the fields that could be read. With ``payloads`` false the payload is checked but left out.
    """
    kind = pa.schema(
        [("archive", pa.string()), ("position", pa.int64())]
        + [(c, pa.string()) for c in ("record_id", "record_type", "written_at", "target_uri", "refers_to")]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("archive").to_pylist() if p is not None):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for position, content, error in members(stream):
                    row = {"archive": path, "position": position} | parse_record(content)
                    row["error"] = error or row.get("error")
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) >= 1000 or held > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kind)

    return archives.select("archive").mapInArrow(read, RECORD_COLUMNS)


def archived_pages(archives: DataFrame) -> DataFrame:
    """What the archives say of each page: page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri, error."""
    number = lambda c: F.col(c).substr(F.lit(len(_RECORD_ID) + 1), F.length(c)).try_cast("long")
    return read_archives(archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "target_uri", "error"
    )
