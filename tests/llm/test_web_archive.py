"""Web archives: a round trip, foreign ZIP tools, revisits and odd rows."""

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from meterflow.llm.storage import shared_folder
from meterflow.llm.web_archive import ArchiveWriter, open_store, read_archives, read_records, stored_members, write_archives


class Kept(io.BytesIO):
    def close(self):
        self.data = self.getvalue()


def test_other_zip_tools_read_what_is_written_and_the_reverse():
    out = Kept()
    archive = ArchiveWriter(out)
    archive.add(1, "http://a.example/", b"<p>x\r\n\r\ny</p>", "D", None)
    archive.close()
    with zipfile.ZipFile(io.BytesIO(out.data)) as z:
        assert z.testzip() is None and z.namelist() == list(ArchiveWriter.MEMBERS)
    (fields, block), = read_records(pa.BufferReader(out.data))
    assert fields["WARC-Target-URI"] == "http://a.example/" and block.endswith(b"\r\n\r\n<p>x\r\n\r\ny</p>")
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as z:
        z.writestr("stored.txt", b"range")
        z.writestr("packed.txt", b"r" * 99, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    data = plain.getvalue()
    assert {name: data[at : at + size] for name, (at, size) in stored_members(pa.BufferReader(data)).items()} == {"stored.txt": b"range"}


@pytest.mark.parametrize("indexed", [True, False])
def test_archives_from_elsewhere(spark, indexed):
    # A made-up archive as crawlers write it: an information record, two members, a revisit without a length.
    http = b"HTTP/1.1 200 OK\r\ncontent-length: 5\r\nServer: x\r\n\r\n"
    def record(kind, number, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Target-URI: http://h.example/{number}\r\nWARC-Payload-Digest: sha1:D{number}\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")
    members = {"rec-1.warc.gz": [record("warcinfo", 0, b"software: x"), record("response", 1, http + b"hello")], "rec-2.warc.gz": [record("revisit", 2, b"HTTP/1.1 200 OK\r\n\r\n"), record("response", 3, http + b"again")]}
    lines = []
    for name, records in members.items():
        for at, data in enumerate(records):
            lines.append(f'example,h)/{at} 20240101000000 {{"filename": "{name}", "offset": "{sum(map(len, records[:at]))}", "length": "{len(data)}"}}')
    folder = shared_folder(spark, "test-archives")
    store, path = open_store(folder)
    store.create_dir(path)
    with zipfile.ZipFile(f"{path}/crawl.wacz", "w") as z:
        z.writestr("datapackage.json", "{}")
        for name, records in members.items():
            z.writestr(f"archive/{name}", b"".join(records))
        if indexed:
            z.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
    rows = read_archives(spark.createDataFrame([(f"{folder}/crawl.wacz",)], "path string")).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    assert sorted((r.url[-1], r.page_id, r.record_type, r.payload_bytes, r.payload_digest) for r in rows) == [
        ("1", None, "response", 5, digest(b"hello")), ("2", None, "revisit", None, "D2"), ("3", None, "response", 5, digest(b"again"))]


def test_pages_come_back_with_revisits(spark):
    html = {1: "same é", 2: None, 3: "same é", 4: "", 5: "other", 6: "same é", 7: "x" * 200_000}
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", t, "clash") for i, t in html.items()] + [(None, None, "other", "")], "page_id long, url string, html string, payload string").repartition(3)
    rows = read_archives(write_archives(pages, shared_folder(spark, "test-archives"))).collect()
    refers = {2: None, 4: 2, 3: 1, 6: 1}
    expected = {(i, len((t or "").encode()), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(), "revisit" if refers.get(i) else "response", refers.get(i)) for i, t in [*html.items(), (None, "other")]}
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == 8
    assert all((r.payload is None) == (r.record_type == "revisit") for r in rows)
    assert {bytes(r.payload).decode() for r in rows if r.page_id == 1} == {"same é"}
    assert read_archives(write_archives(pages.limit(0), shared_folder(spark, "test-archives"))).count() == 0


def test_rows_that_share_a_page_id_keep_their_own_payloads(spark):
    html = [(1, "first"), (2, "second"), (3, "first"), (3, "found here only"), (4, "first"), (4, "second")]
    pages = spark.createDataFrame([(i, "http://h/", t) for i, t in html], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, shared_folder(spark, "test-archives"))).collect()
    found = sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in rows)
    assert found == [(1, 0, "first"), (2, 0, "second"), (3, 0, "found here only"), (3, 1, ""), (4, 1, ""), (4, 2, "")]
