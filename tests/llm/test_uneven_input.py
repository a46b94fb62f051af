"""Long documents among short ones, pages that share an id, and large groups of copies."""

from collections import defaultdict

from salescope.llm import exact
from salescope.llm.archives import capture_index, write_archives
from salescope.llm.exact import exact_duplicates
from salescope.llm.mixing import mixture


def test_short_documents_fill_what_long_ones_leave(spark):
    rows = [(0, "w " * 9000, "long")] + [(i, "w " * 40, "long") for i in range(1, 151)]
    rows += [(i, "w " * (i % 90 + 1), "mixed") for i in range(1000, 1400)] + [(5000, "w " * 5000, "one"), (5001, "w", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sums, sizes = defaultdict(int), defaultdict(list)
    for r in mixture(docs).collect():
        assert len(r.shards) <= 3
        sums[r.key, r.target] += r.size * len(r.shards)
        sizes[r.key].append(r.size)
    for (key, target), taken in sums.items():
        assert taken <= target
        if key != "=one":  # a source may be too coarse for its target
            assert target - taken <= max(min(sizes[key]), 0.001 * target)


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch_dir):
    # Made-up pages: the second holds an id that another page, a copy of page 9, has as well.
    copy, own = "<p>" + "copy " * 400, "<p>" + "own " * 400
    pages = spark.createDataFrame([(9, "http://a.example/", copy), (3, "http://b.example/", copy), (3, "http://c.example/", own)],
                                  "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/w", "2020-01-01T00:00:00Z")
    found = {r.url_key[-8:]: (r.record_type, r.refers_to) for r in capture_index(spark, f"{scratch_dir}/w").collect()}
    assert sorted(found.values(), key=str) == [("response", None), ("response", None), ("revisit", "9")]


def test_large_groups_of_copies(spark, monkeypatch):
    monkeypatch.setattr(exact, "LARGE_SHARE", 4)
    docs = spark.createDataFrame([(i, "copy" if i % 2 else f"text {i // 4}") for i in range(40)], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {i: (39, 20, i == 39) if i % 2 else (i // 4 * 4 + 2, 2, i % 4 == 2) for i in range(40)}
