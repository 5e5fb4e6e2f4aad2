from __future__ import annotations

import hashlib
import random

from fleetcast.llm.warc import read_archives, write_archives


def pages(count):
    rng = random.Random(3)
    body = lambda n: "".join(f"<p class='entry'>{rng.randrange(10**6)} é</p>\n" for _ in range(n))
    rows = [(i, f"http://site.example/{i}?q=ü x", "<html><head><title>x</title></head>" + body(rng.randint(1, 90))) for i in range(count)]
    rows += [(1000 + i, None, rows[3][2] + "x" * 1000) for i in range(9)]
    return rows + [(2000, "u\r\nX: y", None), (2001, "", ""), (2002, "a", "short"), (2003, "b", "short")]


def check(spark, folder, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, revisited string").repartition(3)
    files = write_archives(table, folder)
    got = read_archives(spark, folder, files).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    html = {i: text or "" for i, _, text in rows}
    last = {}
    for i, text in html.items():
        if len(text.encode()) >= 1000:
            last[text] = max(i, last.get(text, i))
    for row in got:
        payload = html[row.page_id].encode()
        stored_by = last.get(html[row.page_id], row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.record_type == ("response" if stored_by == row.page_id else "revisit")
        assert row.refers_to == (None if stored_by == row.page_id else stored_by)
        assert row.html == (html[row.page_id] if stored_by == row.page_id else None)
    return files


def test_round_trip_with_and_without_dictionary(spark, tmp_path):
    files = check(spark, f"file://{tmp_path}/many", pages(400)).collect()
    with open(files[0].path, "rb") as file:
        assert file.read(4) == b"\x5d\x2a\x4d\x18"
    check(spark, f"file://{tmp_path}/few", pages(5)[:3])
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(empty, f"file://{tmp_path}/none").count() == 0


def test_pages_that_share_an_id_lose_nothing(spark, tmp_path):
    one, two = "<p>" + "a" * 1200, "<p>" + "b" * 1200
    pages = spark.createDataFrame([(5, None, one), (5, None, two), (9, None, one), (None, None, one)], "page_id long, url string, html string")
    files = write_archives(pages, str(tmp_path / "shared_ids"))
    rows = {(r.page_id, r.payload_digest, r.record_type, r.refers_to, r.html) for r in read_archives(spark, str(tmp_path / "shared_ids"), files).collect()}
    digest = lambda html: hashlib.sha1(html.encode()).hexdigest()
    assert rows == {
        (5, digest(one), "revisit", 9, None), (5, digest(two), "response", None, two),
        (9, digest(one), "response", None, one), (None, digest(one), "response", None, one),
    }
