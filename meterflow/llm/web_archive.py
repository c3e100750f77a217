"""Web archives packaged as ZIP files: write them, and read records by range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import materialize, shared_folder

#: Payload bytes after which a task begins its next archive.
ARCHIVE_BYTES = 256_000_000

_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, url string"


def open_store(uri: str):
    """The file system of a URI or path, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (fs.LocalFileSystem(), uri)


def sort_key(url: str) -> str:
    """The key that indexes of web archives are sorted by: the host from its end, then the path."""
    address = url.partition("://")[2].lower()
    host, slash, path = address.partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + f"){slash or '/'}{path}".replace(" ", "%20")


class ArchiveWriter:
    """One ZIP file with a stored member of gzipped WARC records and a stored index of them.

    Sizes are written as ZIP64 fields throughout, so members may pass 4 GB.
    """

    MEMBERS = ("archive/data.warc.gz", "indexes/index.cdxj")

    def __init__(self, out: BinaryIO):
        self.out, self.at, self.index, self.directory = out, 0, [], []
        self._begin(self.MEMBERS[0])

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _begin(self, name: str) -> None:
        self.member = (name.encode(), self.at)
        self.crc = 0
        # Bit 3: checksum and sizes follow the data, as they are not known yet.
        self._write(struct.pack("<4s5H3I2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, 0xFFFFFFFF, 0xFFFFFFFF, len(name), 20) + name.encode() + struct.pack("<2H2Q", 1, 16, 0, 0))
        self.data_start = self.at

    def _end(self) -> None:
        size = self.at - self.data_start
        self._write(struct.pack("<4sI2Q", b"PK\7\x08", self.crc, size, size))
        self.directory.append((*self.member, self.crc, size))

    def add(self, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> None:
        """A response with the payload, or a revisit of the page `refers_to` without it."""
        kind = "response" if refers_to is None else "revisit"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http + payload * (kind == "response")
        target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
        fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
        if refers_to is not None:
            fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))]) + "\r\n"
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        record = pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()
        entry = {"url": target, "digest": f"sha1:{digest}", "filename": self.MEMBERS[0].rpartition("/")[2], "offset": str(self.at - self.data_start), "length": str(len(record))}
        self.index.append(f"{sort_key(target)} 19700101000000 {json.dumps(entry)}\n".encode())
        self.crc = zlib.crc32(record, self.crc)
        self._write(record)

    def close(self) -> None:
        self._end()
        self._begin(self.MEMBERS[1])
        for line in sorted(self.index):
            self.crc = zlib.crc32(line, self.crc)
            self._write(line)
        self._end()
        start = self.at
        for name, offset, crc, size in self.directory:
            self._write(struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, 0xFFFFFFFF, 0xFFFFFFFF, len(name), 28, 0, 0, 0, 0, 0xFFFFFFFF) + name + struct.pack("<2H3Q", 1, 24, size, size, offset))
        size, end = self.at - start, self.at
        self._write(struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, len(self.directory), len(self.directory), size, start))
        self._write(struct.pack("<4sIQI", b"PK\6\7", 0, end, 1))
        self._write(struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0))
        self.out.close()


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Name to (first byte, size) of a ZIP file's stored members, from its central directory."""

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    length = file.size()
    tail = read(max(0, length - 65_557), min(length, 65_557))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, size, start = struct.unpack("<H2I", tail[end + 10 : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        count, size, start = struct.unpack("<3Q", read(struct.unpack("<Q", locator[8:16])[0] + 32, 24))
    directory, at, members = read(start, size), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain, name_size, extra_size, note_size = struct.unpack("<2I3H", directory[at + 20 : at + 34])
        offset, = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<2H", extra[:4])
            if kind == 1:  # ZIP64: the values whose 32-bit fields are full, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + width :]
        if method == 0:
            local_name, local_extra = struct.unpack("<2H", read(offset + 26, 4))
            members[name] = (offset + 30 + local_name + local_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return members


def indexed_ranges(file, members: dict[str, tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """First byte and length of every record that the archive's indexes list.

    Index lines end in a JSON object with offset, length and, where there are several
    members with records, filename.
    """
    archives = {name.rpartition("/")[2]: at for name, (at, _) in members.items() if is_archive(name)}
    for name, (at, size) in members.items():
        if not name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
            continue
        file.seek(at)
        lines = file.read(size)
        for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
            if (start := line.find(b"{")) >= 0 and "offset" in (entry := json.loads(line[start:])):
                first = archives[entry["filename"]] if "filename" in entry else min(archives.values())
                yield first + int(entry["offset"]), int(entry["length"])


def scanned_records(file, at: int, size: int) -> Iterator[bytes]:
    """Every record of a gzipped member without an index, one gzip stream each."""
    file.seek(at)
    unread, rest = size, b""
    while unread or rest:
        stream, record = zlib.decompressobj(31), []
        while not stream.eof:
            if not rest:
                rest = file.read(min(unread, 1 << 20))
                unread -= len(rest)
                if not rest:
                    raise ValueError("a record ends before its gzip stream does")
            record.append(stream.decompress(rest))
            rest = stream.unused_data
        yield b"".join(record)


def is_archive(name: str) -> bool:
    return name.endswith((".warc.gz", ".warc"))


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and HTTP message of each record that holds or revisits a page.

    Records are read by their ranges alone where the archive has an index, and one after
    the other where it has none.
    """
    members = stored_members(file)

    def ranges() -> Iterator[bytes]:
        for at, length in found:
            file.seek(at)
            data = file.read(length)
            yield zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data

    found = sorted(set(indexed_ranges(file, members)))
    scanned = (record for name, place in members.items() if name.endswith(".warc.gz") for record in scanned_records(file, *place))
    for record in ranges() if found else scanned:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        if fields["WARC-Type"] in ("response", "revisit"):
            yield fields, block[: int(fields["Content-Length"])]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a WARC record per row of `pages` into ZIP-packaged archives under `folder`.

    Of records whose equal payloads (the html in UTF-8, NULL: empty) have at least
    `least_bytes` bytes, the one with the smallest page_id holds the payload and the
    others refer to it.  Returns the archives' paths.  `folder` is shared by all
    executors, as a path or a URI that pyarrow opens; a task that runs again writes new
    files, and only those of finished tasks are returned.

    Rows with a NULL page_id always hold their payload, repeated rows give a record
    each, and columns other than page_id, url and html are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    digests = materialize(pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest")), "digests")
    shared = digests.where(F.col("page_id").isNotNull() & (F.col("bytes") >= least_bytes))
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to").drop("last")
    # Rows may share a page_id and differ in html, so a revisit is known by both.
    revisits = shared.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    records = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    rows = records.join(revisits, ["page_id", "digest"], "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, paths = None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.select(["page_id", "url", "payload", "refers_to"]).columns):
                if archive is None:
                    paths.append(f"{folder}/{uuid.uuid4().hex}.wacz")
                    store, path = open_store(paths[-1])
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    archive = ArchiveWriter(store.open_output_stream(path))
                data = payload.as_py()
                archive.add(page_id.as_py(), url.as_py(), data, payload_digest(data), refers_to.as_py())
                if archive.at > ARCHIVE_BYTES:
                    archive.close()
                    archive = None
        if archive is not None:
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return materialize(rows.mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives at `paths`, one task per group of files.

    Returns page_id, payload_bytes and payload_digest of the full payload, record_type,
    refers_to, the payload itself, which is NULL for revisits, and its url.  Archives from
    elsewhere can be read too: their records have no page_id, and a revisit that does not
    tell its payload's length has none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "url"]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()])))
        number = lambda field: int(field[len("<urn:page:") : -1]) if field and field.startswith("<urn:page:") and field != "<urn:page:>" else None
        for path in (value.as_py() for batch in batches for value in batch.column(0)):
            store, place = open_store(path)
            rows = []
            with store.open_input_file(place) as file:
                for fields, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    held = fields["WARC-Type"] == "response"
                    told = re.search(rb"(?im)^content-length: *(\d+)", http)
                    size = len(payload) if held else int(told[1]) if told else None
                    digest = payload_digest(payload) if held else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload if held else None, fields.get("WARC-Target-URI")))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    count = max(1, paths.count())
    return paths.repartition(count, "path").mapInArrow(read, _RECORDS)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """All pages, written to archives and read back from them."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), shared_folder(spark, "web-archives"))
    return read_archives(archives).drop("payload", "url")
