import base64
import gzip
import hashlib

from carelake.llm import warc


def test_round_trip(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", "html")
    pages = pages.union(spark.createDataFrame(
        [(9001, None, None), (9002, "http://x.example/a b\r\nc", ""), (9003, "u", "same"), (9004, "u", "same")], pages.schema))
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    rows = pages.collect()
    keeper = {}
    for r in rows:
        keeper[r.html or ""] = max(keeper.get(r.html or "", -1), r.page_id)
    assert len(got) == len(rows)
    for r in rows:
        payload, record = (r.html or "").encode(), got[r.page_id]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = keeper[r.html or ""]
        assert (record.record_type, record.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert record.payload == (payload if first == r.page_id else None)
    one = index.where("id = 9004")
    assert [r.page_id for r in warc.read_archives(one, folder).collect()] == [9004]
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archives").iterdir())
    assert text.count(b"WARC/1.1\r\n") == len(rows)


def test_least_revisit_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abcd", 0), (4, "u", "abcd", 0)],
                                  "page_id long, url string, html string, offset int")
    index = warc.write_archives(pages, str(tmp_path), least_revisit=3)
    got = {r.page_id: r.refers_to for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}
    assert warc.write_archives(pages.limit(0), str(tmp_path)).collect() == []


def test_ranges_are_joined():
    near, far = (100, 50), (10_000_000, 5)
    assert list(warc.joined_ranges([(0, 100), near, far])) == [[(0, 100), near], [far]]


def test_folders_are_named_as_arrow_expects():
    assert [warc.arrow_uri(u) for u in ("s3a://b/a s3a://x", "s3n://b", "s3://b", "file:/tmp/x", "hdfs://h:1/x", "/tmp/x")] == [
        "s3://b/a s3a://x", "s3://b", "s3://b", "file:///tmp/x", "hdfs://h:1/x", "/tmp/x"]
