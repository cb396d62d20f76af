"""Archives give back every page, and equal payloads are stored once."""

import base64
import hashlib
from collections import defaultdict

from pulseboard.llm.archive import archived_pages, parse_record, read_archive, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, kept string"


def want(rows):
    groups = defaultdict(list)
    for page_id, html in rows:
        groups[html or ""].append(page_id)
    out = []
    for html, ids in groups.items():
        first = max(ids, key=lambda x: -1 if x is None else x)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        left = list(ids)
        left.remove(first)
        out += [(first, len(html.encode()), digest, "response", None)]
        out += [(i, len(html.encode()), digest, "revisit", first) for i in left]
    return sorted(out, key=str)


def test_odd_pages_round_trip(spark, tmp_path):
    # Made-up pages: nulls, an empty page, a long one, repeats, and clashing extra columns.
    pages = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/ b\r\nX: y", None), (4, "", ""),
             (5, "http://a/5", "x\r\n\r\n" * 200_000), (5, "http://a/5", "same"), (5, "http://a/5", "same"),
             (None, "http://a/6", "same"), (None, None, None)]
    df = spark.createDataFrame([(*p, "clash", "clash") for p in pages], SCHEMA).repartition(2).checkpoint()
    manifest = write_archives(df, str(tmp_path / "w"))
    got = read_archives(manifest)
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted((tuple(r) for r in got.select(fields).collect()), key=str) == want([(p[0], p[2]) for p in pages])
    payloads = {parse_record(x)[6] for m in manifest.collect() for x in read_archive(m["archive"])}
    assert payloads == {(p[2] or "").encode() for p in pages}


def test_empty_table(spark, tmp_path):
    manifest = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert read_archives(manifest).count() == 0


def test_whole_table(spark, sf001):
    got = archived_pages(spark, sf001).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()
    assert sorted((tuple(r) for r in got.collect()), key=str) == want([tuple(p) for p in pages])
