"""Source mixes, URL lists and page archives against plain Python."""

from collections import Counter, defaultdict

import pytest

from riskfold.llm import mixing, url_filter, warc
from tests.llm.rows import empty_docs, odd_docs


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if target[s] > most * sizes[s]} - full
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), ["hot", "b", "c", None][min(i % 10, 3)]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, [3.0, 1.0, 2.0], 1.5, 2).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    target = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs, [3.0, 1.0, 2.0], 1.5, 2).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got}
    mixed = Counter(r["doc_id"] for r in mixing.mixed_documents(docs, [3.0, 1.0, 2.0], 1.5, 2).collect())
    assert mixed == Counter({i: n for i, n in again.items() if n})


def test_small_sources_come_near_their_targets(spark):
    """They miss the nearest possible sum by less than their shortest document, here with few and uneven ones."""
    lengths = {"a": [3000, 700, 350, 120, 90, 40, 30, 11, 5, 2], "b": [900, 880, 20], "c": [500], "d": [9000, 10, 10, 10]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s in lengths for n in lengths[s])]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3.0, 1.0, 2.0], 0.7, 2).collect()
    for source, words in lengths.items():
        target = next(r["target"] for r in got if r["source"] == source)
        taken = sum(r["size"] * r["copies"] for r in got if r["source"] == source)
        sums = {0}
        for n in words:
            sums = {total + n * copies for total in sums for copies in (0, 1, 2)}
        assert abs(taken - target) <= min(abs(t - target) for t in sums) + min(words)


def test_mix_of_odd_rows(spark):
    docs = odd_docs(spark)
    assert mixing.mix(docs, [1.0, 2.0]).count() == 10
    assert mixing.mixed_documents(docs, [1.0, 2.0]).columns == docs.columns
    assert mixing.mix(empty_docs(spark), [1.0]).count() == 0
    assert mixing.mixed_documents(empty_docs(spark), [1.0]).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/ok", "allow"), ("com", "/x", "block")]
URLS = [
    None, "", "no scheme/es/", "http://example.org/es/1", "https://WWW.Example.ORG/es/2?q=/x", "http://a.example.org/es/ok#f",
    "http://a.example.org/es/o", "http://badexample.org/es/1", "http://example.org", "http://example.org?es/", "ftp://x.com/xyz",
    "http://com/x", "http://x.com/y://z", "http://org./", "http://é.org/ü", "http://example.org/es/1",
]


def test_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, RULES)).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        before = rest.split("#")[0].split("?")[0]
        host, slash, path = before.partition("/")
        fitting = [(len(h + p), h + p, v) for h, p, v in RULES
                   if (host.lower() == h or host.lower().endswith("." + h)) and (slash + path).startswith(p)]
        expected = max(fitting)[1:] if fitting else (None, "allow")
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host.lower(), slash + path, *expected), url


def test_cascade_is_exact_over_its_corpus(spark):
    keys = spark.range(20_000).selectExpr("concat('key', id) as key")
    listed = keys.where("crc32(cast(key as binary)) % 50 = 0")
    cascade = url_filter.build_cascade(listed, keys, 20_000)
    assert len(cascade.levels) > 1
    accepted = keys.where(cascade.has(keys["key"]))
    assert accepted.count() == listed.count() and accepted.exceptAll(listed).count() == 0


def test_url_rules_without_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = url_filter.rule_table(spark, RULES)
    assert [r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


PAGES = [(3, "http://a/ b", "<p>é</p>"), (1, "http://a/1", "<p>é</p>"), (2, None, None), (4, "http://a/4", ""), (5, "u", "x" * 200_000),
         (6, "http://a/6", "other\r\n\r\nlines"), (None, "http://a/7", "no key"), (6, "http://a/6", "other\r\n\r\nlines")]


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    files = [{r["file"]: r["sha256"] for r in warc.write_warc(pages.repartition(n), f"{scratch}/{n}", file_bytes=300, shards=3).collect()}
             for n in (1, 4)]
    assert files[0] == files[1] and len(files[0]) > 3  # the same pages give the same files
    got = defaultdict(list)
    for r in warc.read_warc(spark, f"{scratch}/4", with_payload=True).collect():
        got[r["key"]].append(r)
    first = {}
    for key, _, html in sorted(PAGES, key=lambda p: p[0] or 0):
        payload = (html or "").encode()
        first.setdefault(payload, key)
        assert {r["payload_digest"] for r in got[key]} == {warc.payload_digest(payload)}
        assert {r["payload_bytes"] for r in got[key]} == {len(payload)}
        kinds = sorted((r["record_type"], r["refers_to"], r["payload"]) for r in got[key])
        if first[payload] == key:
            assert kinds[0] == ("response", None, payload)
            assert all(k == ("revisit", key, None) for k in kinds[1:])
        else:
            assert kinds == [("revisit", first[payload], None)]
    assert sum(map(len, got.values())) == len(PAGES)


def test_small_payloads_and_no_pages(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/small", least_revisit=1000, shards=2)
    assert {r["record_type"] for r in warc.read_warc(spark, f"{scratch}/small").collect()} == {"response"}
    warc.write_warc(pages.limit(0), f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").count() == 0
