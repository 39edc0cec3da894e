"""Packages as other programs write them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile

from orepass.llm import web_archive

BODY = b"<p>made up for this test</p>"


def _record(kind: str, n: int, block: bytes, *more: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{n}>", *more, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_records_of_all_types_are_read(spark, tmp_path):
    digest = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(BODY).digest()).decode()
    url = "warc-target-uri: http://a.b/"
    plain = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [_record("warcinfo", 1, b"software: x\r\n"), _record("request", 2, b"GET / HTTP/1.1\r\n\r\n", url),
               _record("response", 3, plain + BODY, url, digest), _record("revisit", 4, plain, url, digest, "WARC-Refers-To: <urn:uuid:3>")]
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as z:
        z.writestr("archive/rec-0.warc.gz", b"".join(records))  # no index speaks of it
        z.writestr("archive/rec-1.warc.gz", b"".join(records))
        line = json.dumps({"filename": "rec-1.warc.gz", "offset": str(sum(map(len, records[:2]))), "length": str(len(records[2]))})
        z.writestr("indexes/index.cdx.gz", gzip.compress(f"!meta 0 {{}}\nb,a)/ 2024 {line}\n".encode()))
    packages = spark.createDataFrame([(str(tmp_path / "a.wacz"),)], "path string")
    got = sorted((r["id"], r["record_type"], r["payload_digest"], r["refers_to"], r["payload"]) for r in web_archive.read_packages(packages).collect() if r["id"] > "urn:uuid:2")
    sha1 = hashlib.sha1(BODY).hexdigest()
    page = ("urn:uuid:3", "response", sha1, None, BODY)
    assert got == [page, page, ("urn:uuid:4", "revisit", sha1, "urn:uuid:3", None)]
    kinds = sorted(r["record_type"] for r in web_archive.read_packages(packages).collect())
    assert kinds == ["request", "response", "response", "revisit", "warcinfo"]
