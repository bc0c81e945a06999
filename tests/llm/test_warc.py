"""Archives: exact round trip, revisits and the dictionary frame."""

import base64
import hashlib
import io
import os
import struct

import pytest

from starforge.llm import warc


def test_round_trip(spark, tmp_path):
    html = [f"<html><body>page {i} {'text ' * 50}</body></html>" for i in range(40)]
    rows = [(i, f"http://x/{i}", h, "extra") for i, h in enumerate(html)]
    rows += [(100, None, html[3], ""), (2000, "http://x\r\nbad: 1", html[3], ""), (101, "u", None, ""), (102, "u", "", ""), (None, "u", html[5], ""),
             (103, "u", "é\r\n\r\n漢字" * 9000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _first string").repartition(3)
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder, archive_bytes=5000)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, _, h, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        body, r = (h or "").encode(), got[i]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload_bytes == len(body)
        assert (r.record_type, r.refers_to) == (("revisit", first[body]) if body in first else ("response", None))
        assert r.payload == (None if body in first else body)
        first.setdefault(body, i)
    names = [n for n in os.listdir(folder) if n.endswith(".warc.zst")]
    assert len(names) > 3
    with open(os.path.join(folder, names[0]), "rb") as f:
        assert struct.unpack("<I", f.read(4))[0] == warc.DICTIONARY_FRAME


def test_small_payloads_are_all_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), min_payload=3)
    got = {r.page_id: r.record_type for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_archive_is_refused():
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(b"not an archive")))


def test_files_of_lost_attempts_are_not_read(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    folder = tmp_path / "archives"
    warc.write_archives(pages, str(folder))
    whole = next(folder.glob("*.warc.zst")).read_bytes()
    (folder / "part-000000-999-0000.warc.zst").write_bytes(whole)  # an attempt that ended before Spark committed it
    (folder / "part-000000-999-0001.warc.zst").write_bytes(whole[:100])
    assert sorted(r.page_id for r in warc.read_archives(spark, str(folder)).collect()) == list(range(20))


def test_every_record_has_a_date_and_an_id_of_its_own(spark, tmp_path):
    rows = [(1, "u", "same")] * 3 + [(2, "v", "same"), (2, "v", "other")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), str(tmp_path / "a"))
    fields = []
    for name in (tmp_path / "a").glob("*.warc.zst"):
        with open(name, "rb") as f:
            fields += [fields for fields, _ in warc.read_archive(f)]
    assert len({f["WARC-Record-ID"] for f in fields}) == len(rows)
    assert all(f["WARC-Date"].endswith("Z") for f in fields)
    assert [f["WARC-Refers-To-Target-URI"] for f in fields if f["WARC-Type"] == "revisit"] == ["u"]
