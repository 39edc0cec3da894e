"""Web archive packages: ZIP files that store WARC records and their index, read without extraction.

A package is a ZIP file with stored (uncompressed) members: `archive/data.warc.gz`
holds WARC records, each a gzip member of its own, and `indexes/index.cdxj` says
where each record lies. Readers take the ZIP directory from the file's end,
ZIP64 entries included, find where the members start, and fetch records by byte
range. Files are opened through Arrow's file systems, so packages may lie in any
store those reach. Packages from elsewhere may have several archives and indexes, records
of other types, and digests in base 32.

A payload that occurs several times is archived once: the record with the
largest id is the response, all others are revisits that refer to it.

Defined results: a NULL payload counts as empty, a NULL url as the record's own
id; repeated rows give one record each; control characters and spaces in urls
are percent-encoded; an empty table gives no packages and no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orepass.llm.files import create, locate, open_file
from orepass.llm.graph import materialize

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

# Groups of copies up to this number (about 70 bytes each) are sent to all tasks.
_BROADCAST_GROUPS = 100_000
# Bytes of consecutive records that are fetched at once.
_RANGE_BYTES = 8 << 20
_UNPACKED_BYTES = 1 << 14


# Writing

def _record(id_: str, url: str, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """One WARC record with its HTTP header; a revisit leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{id_}>",
        f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if original is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{original}>"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _url(url: str | None, id_: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:record:{id_}"


class _Package:
    """A package being written to a stream; the index is added when it is closed."""

    def __init__(self, folder: str, date: str):
        self.path, self.date, self.at, self.lines = f"{folder}/{uuid.uuid4().hex}.wacz", date, 0, []
        self.out = create(self.path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)

    def add(self, id_: str, url: str | None, payload: bytes, digest: str, original: str | None) -> None:
        url = _url(url, id_)
        packed = gzip.compress(_record(id_, url, payload, digest, original, self.date), 1, mtime=0)
        self.data.write(packed)
        self.lines.append(f"{url} {re.sub('[^0-9]', '', self.date)} " + json.dumps({"offset": self.at, "length": len(packed), "digest": digest}))
        self.at += len(packed)

    def close(self) -> tuple[str, int]:
        self.data.close()
        self.zip.writestr(INDEX, "\n".join(self.lines).encode("utf-8", "surrogatepass"))
        self.zip.writestr("datapackage.json", json.dumps({"profile": "data-package", "resources": [{"path": DATA}, {"path": INDEX}]}))
        self.zip.close()
        self.out.close()
        return self.path, len(self.lines)


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, package_bytes: int = 256 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of `pages` (`id, url, payload`); returns `path, records` of the packages.

    Payloads under `min_revisit_bytes` are always stored. A repeated task writes
    under a new name, and only the files of tasks that succeeded are returned.
    """
    locate(folder)  # fails here, before any task, if the store is out of reach
    rows = pages.select("id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    groups = materialize(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                         .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original"))
    if groups.count() <= _BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    named = rows.join(groups, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(F.col("original") != F.col("id"), F.col("original")).cast("string").alias("original"))

    def run(batches):
        package, done = None, []
        for b in batches:
            for i in range(b.num_rows):
                package = package or _Package(folder, date)
                package.add(*(c[i].as_py() for c in b.columns))
                if package.at >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return materialize(named.mapInArrow(run, "path string, records long"))


# Reading

def members(file) -> dict[str, tuple[int, int]]:
    """Name -> (start, length) of the stored members of an open ZIP file, from its directories alone."""
    size = file.size()
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        file.seek(tail_at + end - 20)
        mark, _, at, _ = struct.unpack("<4sIQI", file.read(20))
        if mark != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        file.seek(at)
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, out = file.read(length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        method, packed, full = *struct.unpack_from("<H", directory, at + 10), *struct.unpack_from("<II", directory, at + 20)
        name_n, extra_n, comment_n = struct.unpack_from("<HHH", directory, at + 28)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_n].decode()
        extra, x = directory[at + 46 + name_n:at + 46 + name_n + extra_n], 0
        while x + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, x)
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, x + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            x += 4 + n
        if method == 0:
            file.seek(header + 26)
            out[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_n + extra_n + comment_n
    return out


def _ranges(path: str):
    """Byte ranges of consecutive records in a package: (start, length).

    An archive that no index speaks of is one range.
    """
    with open_file(path) as f:
        where = members(f)
        archives = {n.rpartition("/")[2]: at for n, at in where.items() if n.startswith("archive/") and n.endswith(".warc.gz")}
        records: dict[str, list[tuple[int, int]]] = {}
        for name, (start, length) in where.items():
            if not name.startswith("indexes/"):
                continue
            f.seek(start)
            text = f.read(length)
            text = gzip.decompress(text) if name.endswith(".gz") else text
            for line in text.decode("utf-8", "surrogatepass").split("\n"):
                if " {" in line:
                    x = json.loads(line[line.index(" {") + 1:])
                    if "offset" in x:
                        records.setdefault(x.get("filename", DATA).rpartition("/")[2], []).append((int(x["offset"]), int(x["length"])))
    for name, (start, whole) in archives.items():
        first = length = 0
        for offset, n in sorted(set(records.get(name, [(0, whole)] if whole else []))):
            if length and first + length != offset or length >= _RANGE_BYTES:
                yield start + first, length
                length = 0
            first, length = (first if length else offset), length + n
        if length:
            yield start + first, length


def _bare(record_id: str | None) -> str | None:
    """The id within `<urn:record:...>`; of other records the whole URI."""
    return record_id and record_id.strip("<>").removeprefix("urn:record:")


def _hex_digest(digest: str) -> str:
    """A SHA-1 digest in hexadecimal, from base 32 or hexadecimal; others stay as they are, with their algorithm."""
    name, _, value = digest.rpartition(":")
    if name.lower() not in ("", "sha1"):
        return digest
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record. The payload is the body of an HTTP response, or the whole block of other records."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])}
    kind, block = fields["warc-type"], rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") and block.startswith(b"HTTP/") else (b"", b"", block)
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    size = int(stated[1]) if stated else len(payload)
    digest = _hex_digest(fields["warc-payload-digest"]) if "warc-payload-digest" in fields else None
    if kind != "revisit":
        own = hashlib.sha1(payload).hexdigest()
        # Payloads sent in chunks may have their digest taken without the marks between them.
        whole = http and not re.search(rb"(?i)\r\ntransfer-encoding:", http)
        if whole and (len(payload) != size or (digest and ":" not in digest and own != digest)):
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        digest, size = digest or own, len(payload)
    return {"id": _bare(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": _bare(fields.get("warc-refers-to")),
            "payload": None if kind == "revisit" else payload}


_FIELDS = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the packages in column `path`: `id, url, record_type, payload_bytes, payload_digest, refers_to, payload`.

    Packages are split into ranges of records, which are dealt to the tasks anew.
    """
    def locate(batches):
        for b in batches:
            for path in b.column(0).to_pylist():
                at = list(_ranges(path))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(at), pa.string()), pa.array([a for a, _ in at], pa.int64()),
                                                  pa.array([n for _, n in at], pa.int64())], ["path", "start", "length"])

    def fetch(batches):
        for b in batches:
            for path, start, length in zip(*(c.to_pylist() for c in b.columns)):
                with open_file(path) as f:
                    f.seek(start)
                    data = io.BytesIO(f.read(length))
                rows, size = [], 0
                for record in _gzip_members(data):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= _RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    spark: SparkSession = packages.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = packages.select("path").mapInArrow(locate, "path string, start long, length long")
    return places.repartition(tasks, "path", "start").mapInArrow(
        fetch, "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def _gzip_members(data: io.BytesIO):
    """Each gzip member of `data`, unpacked."""
    view, at = data.getbuffer(), 0
    while at < len(view):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof and at < len(view):
            piece = view[at:at + _UNPACKED_BYTES]  # what follows the member is copied, so take little at a time
            parts.append(unpack.decompress(piece))
            at += len(piece) - len(unpack.unused_data)
        yield b"".join(parts)
