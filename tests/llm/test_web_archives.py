import base64
import hashlib
import io
import zipfile

from postmart.llm import queries, web_archives


class Source(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_directory_finds_members_in_plain_and_zip64_files(monkeypatch):
    for limit in (None, 10):  # above a tiny limit, zipfile writes the ZIP64 structures of files over 4 GB
        if limit:
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        out = Source()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.comment = b"made for a test"
            for name, data in (("a.txt", b"first member"), ("dir/b", b""), ("c", b"third member here")):
                package.writestr(name, data)
        members = web_archives.directory(out)
        assert set(members) == {"a.txt", "dir/b", "c"}
        out.seek(web_archives.member_start(out, members["c"]))
        assert out.read(members["c"].size) == b"third member here"


def test_archives_round_trip_and_link_equal_payloads(spark):
    rows = [(1, "http://a.example/x y", b"same"), (2, None, b"same"), (3, "http://b.example/\n", b"other \r\n\r\n text"),
            (9, "u", b"same"), (4, "u", b""), (5, "u", b""), (6, "u", "é\u0000".encode() * 3000)]
    captures = spark.createDataFrame(rows, "record_id long, url string, payload binary").repartition(3)
    marked = web_archives.mark_revisits(captures)
    index = web_archives.read_index(web_archives.write_packages(marked))
    got = {int(r.record_id.split(":")[-1]): r for r in web_archives.read_records(index).collect()}
    assert len(got) == len(rows)
    responses = {b"same": 9, b"": 5}
    for number, _, payload in rows:
        record, first = got[number], responses.get(payload, number)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.payload_bytes == len(payload)
        assert record.record_type == ("response" if first == number else "revisit")
        assert record.refers_to == (None if first == number else f"urn:capture:{first}")
        assert record.payload == (payload if first == number else None)
    only = web_archives.read_records(index.where("record_type = 'revisit'"))
    assert only.count() == 3


def test_small_payloads_can_be_exempt_from_revisits(spark):
    captures = spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abcd"), (4, "u", b"abcd")],
                                     "record_id long, url string, payload binary")
    marked = {r.record_id: r.refers_to for r in web_archives.mark_revisits(captures, 4).collect()}
    assert marked == {1: None, 2: None, 3: 4, 4: None}


def test_page_archive_query(spark, tiny):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    got = {r.page_id: r for r in queries.archive_pages(spark, tiny).collect()}
    assert {k: r.payload_bytes for k, r in got.items()} == {k: len(v) for k, v in pages.items()}
