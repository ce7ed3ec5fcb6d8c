"""Web archives in ZIP packages: writing pages into them, and reading records without unpacking.

A package holds `archive/data.warc.gz`, stored as it is, in which every record is compressed by
itself, and `indexes/index.cdxj`, which says where each record begins. So a reader needs the package's
directory, the index and the byte ranges that it wants, from any store with random access. A page
whose content another one has is a short record that refers to the other.
"""

from __future__ import annotations

import datetime
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import broadcast_if_small, checkpointed, row_groups

_ARCHIVE, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f-\xa0]")
_CHUNK = 2**20


# --- writing --------------------------------------------------------------------


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", least_bytes: int = 1000) -> DataFrame:
    """One package per task in `folder`, one record per row of `pages` (an id, url and html).

    Returns the packages: path and records, the number in it. Only these count; a task that was run
    again may leave another one. Of pages with equal content of at least `least_bytes` bytes, the one
    with the largest id is a response, the others revisit it. A null html is empty, a null url `-`.
    """
    content = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages[id_column].cast("string").alias("id"), pages[id_column].alias("order"), "url", content.alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "n_bytes": F.octet_length("html")})
    copied = rows.where(F.col("n_bytes") >= least_bytes).groupBy("digest", "n_bytes")
    copied = checkpointed(copied.agg(F.max_by("id", "order").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = rows.join(broadcast_if_small(copied), ["digest", "n_bytes"], "left")
    marked = marked.select("id", "url", "html", "digest", F.when(F.col("original") != F.col("id"), F.col("original")).alias("refers_to"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def package(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        store, place = pyarrow.fs.FileSystem.from_uri(path)
        store.create_dir(place.rsplit("/", 1)[0], recursive=True)
        index: list[str] = []
        with store.open_output_stream(place) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as packed:
            with packed.open(_ARCHIVE, "w", force_zip64=True) as archive:
                offset = 0
                for group in row_groups(batches):
                    for page in group.to_pylist():
                        record = _gzip(_record(page, date))
                        archive.write(record)
                        entry = {"offset": offset, "length": len(record), "digest": f"sha1:{page['digest']}"}
                        index.append(f"{_address(page['url'])} {date} {json.dumps(entry)}\n")
                        offset += len(record)
            packed.writestr(_INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], names=["path", "records"])

    return checkpointed(marked.mapInArrow(package, "path string, records long"))


def _address(url: str | None) -> str:
    return _UNSAFE.sub(lambda found: "".join(f"%{byte:02X}" for byte in found[0].encode()), url or "") or "-"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = ["WARC-Type: response"]
    if page["refers_to"] is not None:
        kind = ["WARC-Type: revisit", f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    else:
        block += payload
    head = [
        "WARC/1.1",
        *kind,
        f"WARC-Record-ID: <urn:page:{page['id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_address(page['url'])}",
        f"WARC-Payload-Digest: sha1:{page['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# --- reading --------------------------------------------------------------------


class Member(NamedTuple):
    """A file in a ZIP package: its name, how it is compressed, and where its header and data lie."""

    name: str
    method: int
    size: int
    header: int

    def data_at(self, file) -> int:
        """Where the data begins, behind the member's own header."""
        file.seek(self.header)
        signature, name, extra = struct.unpack("<4s22xHH", file.read(30))
        if signature != b"PK\3\4":
            raise ValueError(f"no member begins at byte {self.header}")
        return self.header + 30 + name + extra


def members(file, size: int) -> list[Member]:
    """The central directory of a ZIP package of `size` bytes, which may be a ZIP64 one."""
    tail_at = max(0, size - 65_557)  # the longest comment, and the record before it
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = tail_at + end - 20
        file.seek(locator)
        signature, at = struct.unpack("<4s4xQ4x", file.read(20))
        if signature != b"PK\6\7":
            raise ValueError("the ZIP64 end of central directory is missing")
        file.seek(at)
        count, length, start = struct.unpack("<32xQQQ", file.read(56))
    file.seek(start)
    directory, found, at = file.read(length), [], 0
    for _ in range(count):
        method, packed, whole, names, extras, comments, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, long = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # 64-bit values stand here, in this order, for the fields that are all ones
                values = iter(struct.unpack(f"<{long // 8}Q", extra[4 : 4 + long // 8 * 8]))
                whole = next(values) if whole == 0xFFFFFFFF else whole
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + long :]
        found.append(Member(name, method, packed, header))
        at += 46 + names + extras + comments
    return found


def _ranges(file, size: int, target: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about `target` bytes that hold whole records, by the index if there is one."""
    inside = {member.name: member for member in members(file, size)}
    archives = [m for m in inside.values() if m.name.startswith("archive/") and m.name.endswith(".warc.gz")]
    for archive in archives:
        if archive.method:
            raise ValueError(f"{archive.name} is compressed in the package, so its records cannot be read by range")
        start = archive.data_at(file)
        index = inside.get(_INDEX) if len(archives) == 1 else None
        cuts = {0, archive.size}
        if index:
            file.seek(index.data_at(file))
            text = file.read(index.size)
            lines = (text if not index.method else zlib.decompress(text, -15)).splitlines()
            offsets = sorted(json.loads(line.split(b" ", 2)[2])["offset"] for line in lines)
            last = 0
            for offset in offsets:
                if offset - last >= target:
                    cuts.add(offset)
                    last = offset
        edges = sorted(cuts)
        yield from ((start + a, b - a) for a, b in zip(edges, edges[1:]))


def _unpacked(file, start: int, length: int) -> Iterator[bytes]:
    """The records in a byte range, each compressed by itself."""
    file.seek(start)
    unpacker, parts, data = zlib.decompressobj(31), [], b""
    while length or data:
        if not data:
            data = file.read(min(_CHUNK, length))
            if not data:
                raise ValueError("the archive ends within a record")
            length -= len(data)
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_archives(packages: DataFrame, range_bytes: int = 2**22) -> DataFrame:
    """The records of the packages whose `path` is given, a row each.

    Columns: path, record_id, record_type, url, refers_to (another record_id, or null), payload_digest
    as written, payload_bytes as the HTTP header says, and payload, null where the record revisits
    another. A first pass reads directories and indexes; the records are then read in ranges of about
    `range_bytes`, dealt out over all tasks.
    """

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    rows = [{"path": path, "start": a, "length": n} for a, n in _ranges(file, file.size(), range_bytes) if n]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = pyarrow.fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(place) as file:
                    records = [_parsed(row["path"], record) for record in _unpacked(file, row["start"], row["length"])]
                yield pa.RecordBatch.from_pylist(records, schema=_SCHEMA)

    ranges = packages.select("path").mapInArrow(locate, "path string, start long, length long")
    # with a number given, Spark does not merge the partitions, which look small before they are read
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, _COLUMNS)


_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("path", "record_id", "record_type", "url", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
_COLUMNS = (
    "path string, record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _parsed(path: str, record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    return {
        "path": path,
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": int(_fields(http).get("content-length", len(payload))),
        "payload": None if kind == "revisit" else payload,
    }
