"""Pages written to packages and read back. All pages are made up."""

import gzip
import hashlib
import zipfile

import pytest
from pyarrow import fs

from sensorlake.llm import web_archives
from sensorlake.llm.web_archives import read_packages, stored_members, write_packages

LONG = "<p>é</p>" * 40
PAGES = [(5, "http://a/1", LONG), (3, "http://a/2", LONG), (9, None, LONG), (None, "http://b/\r\nX: 1", LONG), (1, "http://c", "short"),
         (2, "http://c", "short"), (4, "http://d", None), (6, "http://e", ""), (7, "http://f", "\r\n\r\nWARC/1.1\r\n" * 50_000)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as payload")


def read(packages):
    return sorted(read_packages(packages).collect(), key=lambda r: r.record_id)


@pytest.mark.parametrize("limit", [1, web_archives.PACKAGE_BYTES])
def test_round_trip(pages, tmp_path, limit):
    records = read(write_packages(pages, str(tmp_path), limit))
    assert len(records) == len(PAGES)
    for k, url, html in sorted(PAGES, key=lambda p: f"<urn:page:{'' if p[0] is None else p[0]}>"):
        r, payload = records.pop(0), (html or "").encode()
        shared = html == LONG and k != 3
        assert r.record_id == f"<urn:page:{'' if k is None else k}>" and r.refers_to == ("<urn:page:3>" if shared else None)
        assert (r.record_type, r.payload) == (("revisit", None) if shared else ("response", payload))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.url == (url and url.replace("\r\n", "%0D%0A").replace(" ", "%20"))


def test_other_tools_can_read_the_packages(pages, tmp_path):
    packages = write_packages(pages, str(tmp_path)).collect()
    found = b"".join(gzip.decompress(zipfile.ZipFile(p.package.removeprefix("file:")).read(web_archives.RECORDS)) for p in packages)
    assert found.count(b"WARC-Record-ID: ") == len(PAGES)


@pytest.mark.parametrize("limit", [10, zipfile.ZIP64_LIMIT])
def test_directories_with_and_without_zip64(tmp_path, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = {f"é{k}": bytes([k]) * 100 * k for k in range(20)}
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
        z.writestr("packed", b"0" * 999, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    data = (tmp_path / "x.zip").read_bytes()
    assert (b"PK\6\6" in data) == (limit == 10)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x.zip")) as file:
        assert {k: data[at:at + n] for k, (at, n) in stored_members(file).items()} == members


def test_damage_is_an_error(spark, pages, tmp_path):
    (tmp_path / "no.zip").write_bytes(b"made up, not an archive")
    with pytest.raises(Exception, match="not a ZIP file"):
        read(spark.createDataFrame([(str(tmp_path / "no.zip"),)], "package string"))


def test_no_pages(pages, tmp_path):
    assert read(write_packages(pages.limit(0), str(tmp_path))) == []
