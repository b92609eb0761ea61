"""Archived pages come back whole, one copy of each large payload is stored, and other tools can read it."""

import hashlib
import io

import pytest
import zstandard

from logloom.llm import warc

LONG = "<p>é</p>\r\n\r\n" * 200
PAGES = [(1, "http://a.test/x", LONG), (2, "http://b.test/ü?q=a b%20\r\nX: y", LONG), (9, None, LONG), (3, "u", "short"),
         (4, "u", "short"), (5, "u", None), (6, "", ""), (None, "u", LONG), (None, None, None), (7, "u", "x" * 300_000),
         (8, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "\r\n\r\n" + "y" * 996), (12, "u", "\r\n\r\n" + "y" * 996), (1, "u", "other page, same id")]


@pytest.mark.parametrize(("frame_bytes", "bundle_bytes"), [(1, 1), (3000, 5000), (1 << 20, 1 << 28)])
def test_round_trip(spark, tmp_path, frame_bytes, bundle_bytes):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id bigint, url string, html string, refers_to int")
    index = warc.write_bundles(pages.repartition(3), str(tmp_path), frame_bytes=frame_bytes, bundle_bytes=bundle_bytes)
    found = warc.read_records(index, str(tmp_path)).collect()
    refers = {(1, LONG): 9, (2, LONG): 9, (11, PAGES[12][2]): 12}
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        expected.append((page_id, url, len(payload), hashlib.sha1(payload).hexdigest(),
                         "revisit" if (page_id, html) in refers else "response", refers.get((page_id, html)),
                         None if (page_id, html) in refers else payload))
    assert sorted(map(str, map(tuple, found))) == sorted(
        str((*e[:-1], None if e[-1] is None else bytearray(e[-1]))) if isinstance(found[0].payload, bytearray) else str(e)
        for e in expected)


def test_bundles_are_plain_zstandard_files(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "text " * i) for i in range(50)], "page_id bigint, url string, html string")
    index = warc.write_bundles(pages.coalesce(1), str(tmp_path), frame_bytes=1000)
    bundle, = tmp_path.glob("*.warc.zst")
    with bundle.open("rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 50
    assert index.where("frame > 5").count() > 0
    stream = io.BytesIO(whole)
    for r in sorted(index.collect(), key=lambda r: (r.frame, r.offset)):
        assert warc.parse(stream.read(r.length))[0] == r.page_id


def test_damage_is_noticed():
    data = warc.record(1, "u", b"payload", None, warc.CAPTURED)
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(data.replace(b"payload", b"payl0ad"))


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    index = warc.write_bundles(pages, str(tmp_path))
    assert warc.read_records(index, str(tmp_path)).count() == 0
