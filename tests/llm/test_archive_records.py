"""Records of repeated pages against a plain computation."""

import base64
import hashlib
import tempfile

from airq.llm import archives


def test_one_page_of_equal_ones_is_the_response(spark):
    # Made-up pages: copies, rows that repeat, null ids and pages, and an empty page.
    pages = [(5, "u5", "same"), (2, "u2", "same"), (2, "u2", "same"), (9, "u9", "same"), (None, "n", "only nulls"), (None, "n", "only nulls"), (None, None, "same"), (7, "u7", None), (8, "u8", ""), (1, "u1", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for least in (0, 5):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
        archives.write_archives(frame, path, least)
        found = archives.read_archives(spark, path).collect()
        wanted, groups = [], {}
        for page, _, html in pages:
            groups.setdefault(html or "", []).append(page)
        for html, ids in groups.items():
            ids.sort(key=lambda i: (i is None, i or 0))
            digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
            wanted += [(i, "revisit" if place and len(html.encode()) >= least else "response", digest) for place, i in enumerate(ids)]
        assert sorted(((r.page_id, r.record_type, r.digest) for r in found), key=str) == sorted(wanted, key=str)
        assert {bytes(r.payload).decode() for r in found if r.record_type == "response"} == set(groups)
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    archives.write_archives(frame.limit(0), empty)
    assert archives.read_archives(spark, empty).count() == 0
