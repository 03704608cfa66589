"""Web archives in ZIP packages: WARC records of pages, written and read in place.

A package is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz``
with one gzip member per record, and ``indexes/index.cdxj`` with a line per record. To read
it, a task fetches the directory at the end of the file (in its ZIP64 form where the file
needs one), finds where the members lie, and reads the index. Runs of neighbouring records
are then dealt to all tasks, each of which fetches only its own byte ranges. No package is
unpacked or read as a whole.

A payload that several pages share is stored once. The other pages have a revisit record,
which names the page that has it.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import saved
from sensorlake.session import work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed at this size, so that its index stays small.
PACKAGE_BYTES = 256 << 20
#: Neighbouring records that are fetched at once.
RANGE_BYTES = 4 << 20
#: Shorter payloads are stored again for each page.
LEAST_SHARED = 100
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


# ------------------------------------------------------------------ writing


def share_payloads(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, digest and ``refers_to``: the smallest page_id with an equal
    payload of LEAST_SHARED bytes or more, null for that page itself and for all others.

    Rows without page_id refer to others but are never referred to.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    folder = work_dir(pages.sparkSession, "shared-payloads")
    (keyed.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
     .where("n > 1").select("digest", "first").write.parquet(folder))
    shared = pages.sparkSession.read.parquet(folder)
    return keyed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def _record(page: dict, date: str) -> tuple[str, bytes]:
    """The URL as it stands in the record, and the record."""
    payload, url = page["payload"], re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    name = "<urn:page:{}>".format
    shared = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if shared else http + payload
    fields = {
        "WARC-Type": "revisit" if shared else "response",
        "WARC-Record-ID": name("" if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    } | ({"WARC-Profile": REVISIT, "WARC-Refers-To": name(page["refers_to"])} if shared else {})
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
    return url, f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Package:
    """A package being written, in one pass from start to end."""

    def __init__(self, folder: str, date: str):
        store, root = open_store(folder)
        store.create_dir(root)
        # Each attempt at a task writes files of its own. Only those of the attempt that counts are listed.
        self.name, self.date = f"{uuid.uuid4().hex}.wacz", date
        self.path = f"{folder}/{self.name}"
        self.file = store.open_output_stream(f"{root}/{self.name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.at, self.index = 0, []

    def add(self, page: dict) -> None:
        url, record = _record(page, self.date)
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.records.write(packed)
        self.index.append(f"{url or '-'} {re.sub('[^0-9]', '', self.date)} " + json.dumps(
            {"offset": self.at, "length": len(packed), "digest": f"sha256:{page['digest']}"}))
        self.at += len(packed)

    def close(self) -> dict:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return {"package": self.path, "records": len(self.index), "bytes": self.at}


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record per page (page_id, url, html) into packages under ``folder``, which all
    tasks must reach. Returns package (its path), records and bytes.

    Null html counts as empty. Blanks and control characters in a URL are percent-encoded.
    Files that the result doesn't list are left from attempts that failed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, schema = None, pa.schema([("package", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        for batch in batches:
            for row in range(batch.num_rows):
                package = package or _Package(folder, date)
                package.add({name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns)})
                if package.at >= package_bytes:
                    yield pa.RecordBatch.from_pylist([package.close()], schema)
                    package = None
        if package:
            yield pa.RecordBatch.from_pylist([package.close()], schema)

    return saved(share_payloads(pages).mapInArrow(write, "package string, records long, bytes long"))


# ------------------------------------------------------------------ reading


def _fetch(file: pa.NativeFile, at: int, size: int) -> bytes:
    file.seek(at)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the package is cut off")
    return data


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member begins, and its size, from the ZIP directory."""
    size = file.size()
    tail = _fetch(file, max(0, size - 65_557), min(size, 65_557))  # the end record and the longest comment
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # a ZIP64 file
        length, begin = struct.unpack_from("<QQ", _fetch(file, *struct.unpack_from("<Q", tail, end - 12), 56), 40)
    directory, at, members = _fetch(file, begin, length), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        start, = struct.unpack_from("<I", directory, at + 42)
        more = io.BytesIO(directory[at + 46 + name:at + 46 + name + extra])
        while field := more.read(4):
            kind, n = struct.unpack("<HH", field)
            value = more.read(n)
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", value[:n // 8 * 8]))
                full, packed, start = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, start))
        if method == zipfile.ZIP_STORED:
            before = sum(struct.unpack("<HH", _fetch(file, start + 26, 4)))
            members[directory[at + 46:at + 46 + name].decode()] = (start + 30 + before, packed)
        at += 46 + name + extra + comment
    return members


def find_records(packages: DataFrame) -> DataFrame:
    """Runs of neighbouring records: package, ``begin`` (byte in the file) and ``sizes`` of the records."""
    schema = pa.schema([("package", pa.string()), ("begin", pa.int64()), ("sizes", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for batch in batches for p in batch.column("package").to_pylist()):
            store, path = open_store(package)
            with store.open_input_file(path) as file:
                members = stored_members(file)
                if RECORDS not in members or INDEX not in members:
                    raise ValueError(f"{package} lacks stored records or their index")
                lines = _fetch(file, *members[INDEX]).decode().splitlines()
            runs, after = [], None
            for entry in sorted((e["offset"], e["length"]) for e in (json.loads(x[x.index(" {"):]) for x in lines)):
                if entry[0] != after or sum(runs[-1]["sizes"]) >= RANGE_BYTES:
                    runs.append({"package": package, "begin": members[RECORDS][0] + entry[0], "sizes": []})
                runs[-1]["sizes"].append(entry[1])
                after = sum(entry)
            yield pa.RecordBatch.from_pylist(runs, schema)

    return packages.select("package").mapInArrow(find, "package string, begin long, sizes array<long>")


def parse_record(record: bytes) -> dict:
    """A record as a row of READ. The payload of a revisit is null."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"record_id": fields["WARC-Record-ID"], "record_type": kind, "url": fields.get("WARC-Target-URI"),
            "refers_to": fields.get("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if kind == "response" else None}


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages (package: path), as READ has them. A damaged one is an error."""
    schema = pa.schema([*((c, pa.string()) for c in ("record_id", "record_type", "url", "refers_to", "payload_digest")),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for batch in batches for r in batch.to_pylist()):
            store, path = open_store(run["package"])
            with store.open_input_file(path) as file:
                data, at, rows, held = _fetch(file, run["begin"], sum(run["sizes"])), 0, [], 0
            for size in run["sizes"]:
                rows.append(parse_record(zlib.decompress(data[at:at + size], 31)))
                at, held = at + size, held + len(rows[-1]["payload"] or b"")
                if held >= RANGE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    runs = saved(find_records(packages))
    # The runs are few short rows, but each stands for much work.
    tasks = max(2 * packages.sparkSession.sparkContext.defaultParallelism, runs.count() // 32)
    return runs.repartition(tasks).mapInArrow(read, READ)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back: what each page's record says of its payload."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_packages(write_packages(pages, work_dir(spark, "web-archives")))
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d*)>", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
