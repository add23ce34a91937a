"""Operators on pages, vectors and personal data. All URLs, names and numbers are made up for the tests."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from darkstore.llm.links import connected_components
from darkstore.llm.personal_data import Normalised, disguised_spans, find_personal_data, plain_spans
from darkstore.llm.reputation import host_reputation, judge_pages, registered_domain
from darkstore.llm.scratch import Scratch
from darkstore.llm.vector_duplicates import Settings, link_similar_vectors
from darkstore.llm.web_archives import members, read_packages, write_packages


def test_archived_pages_come_back_whole(spark):
    long, other = "é" * 600, "<p>" + "x" * 3000
    pages = {1: long, 2: "short", 3: None, 4: long, 5: "short", 6: other, 7: long, 8: ""}
    table = spark.createDataFrame([(i, f"http://example.org/{i}\r\nX: 1" if i % 2 else None, h) for i, h in pages.items()],
                                  "page_id bigint, url string, html string").repartition(3)
    found = {r.page_id: r for r in read_packages(write_packages(table, Scratch(spark, "archive-test").path("packages"))).collect()}
    assert len(found) == len(pages)
    for i, html in pages.items():
        body = (html or "").encode()
        first = 7 if html == long else i
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if first == i else ("revisit", 7))
        assert found[i].payload == (body if first == i else None)


def test_versions_of_a_page_are_archived_each_by_its_payload(spark):
    a, b, c = ("<p>" + x * 2000 for x in "abc")
    table = spark.createDataFrame([(1, a), (1, b), (1, c), (2, a), (3, b)], "page_id bigint, html string").selectExpr("*", "'u' url")
    found = read_packages(write_packages(table, Scratch(spark, "archive-test").path("packages"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.payload_digest, (r.payload or b"").decode()) for r in found) == sorted(
        (page, refers_to, hashlib.sha1(html.encode()).hexdigest(), "" if refers_to else html)
        for page, refers_to, html in ((1, 2, a), (1, 3, b), (1, 0, c), (2, 0, a), (3, 0, b)))


def test_members_of_zip_files_with_and_without_zip64(monkeypatch):
    for wide in (False, True):
        if wide:  # as if everything were beyond 4 GB
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as file:
            for name in ("a", "b"):
                with file.open(name, "w", force_zip64=wide) as member:
                    member.write(name.encode() * 9)
            file.comment = b"a comment"
        found = members(pa.BufferReader(data.getvalue()))
        assert [data.getvalue()[a:b] for a, b in found.values()] == [b"a" * 9, b"b" * 9]
    with pytest.raises(ValueError):
        members(pa.BufferReader(data.getvalue()[:40]))


@pytest.mark.parametrize("block_rows", [1024, 4])
def test_similar_vectors_match_brute_force(spark, block_rows):
    random = np.random.default_rng(1)
    rows = []
    for _ in range(12):
        base = random.standard_normal(24)
        for k in range(6):
            rows.append((len(rows), (base + random.standard_normal(24) * random.choice([0, 0.05, 0.15])).tolist(), k % 5 // 4))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None), (201, rows[0][1], 0)]
    good = [(i, np.array(v), label) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for a, x, p in good:
        for b, y, q in good:
            if a != b and p == q and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[a] += 1
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = link_similar_vectors(table, Settings(block_rows=block_rows)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (links[i], group[i], group[i] == i) for i in links}
    assert link_similar_vectors(table.where("false")).collect() == []


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), Scratch(spark, "links-test"), "c").collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 111


def test_rules_then_reputation_judge_pages(spark):
    urls = {1: "http://A.Example.net/en/x?q#f", 2: "https://shop.net/", 3: "http://example.com/de/1", 4: "x.org/fr/", 5: None,
            6: "http://www.site.org/fr/a", 7: "http://notexample.com/de/", 8: "http://bad.test.io/p", 9: "http://net"}
    urls |= {i: "http://bad.test.io/q" if i % 2 else "http://good.io/q" for i in range(100, 300)}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    outcomes = spark.createDataFrame([(i, 0 if i % 2 else 1) for i in range(100, 300)] + [(5, None)], "page_id bigint, good int")
    found = {r.page_id: r for r in judge_pages(pages, outcomes).collect()}
    assert {i: (found[i].host, found[i].path, found[i].rule) for i in range(1, 10)} == {
        1: ("a.example.net", "/en/x", "example.net/en/"), 2: ("shop.net", "/", "net/"), 3: ("example.com", "/de/1", "example.com/de/"),
        4: ("", "", None), 5: ("", "", None), 6: ("www.site.org", "/fr/a", "org/fr/"), 7: ("notexample.com", "/de/", None),
        8: ("bad.test.io", "/p", None), 9: ("net", "", None)}
    assert [found[i].verdict for i in (1, 2, 3, 6, 7, 8, 100)] == ["allow", "block", "block", "allow", "allow", "block", "allow"]
    assert len(found) == len(urls)
    assert judge_pages(pages.where("false"), outcomes).collect() == []


def test_unlabelled_hosts_follow_their_domain(spark):
    pages = [(f"h{i}.bad.com", 0) for i in range(20) for _ in range(9)] + [(f"h{i}.fine.com", 1) for i in range(20) for _ in range(9)]
    table = spark.createDataFrame(pages + [("new.bad.com", None), ("new.fine.com", None)], "host string, good int")
    share = {r.host: r.good_share for r in host_reputation(table).collect()}
    assert share["new.bad.com"] < 0.3 < 0.7 < share["new.fine.com"]


def test_registered_domains_leave_out_ports_and_user_names(spark):
    hosts = {"a.example.co.uk:8080": "example.co.uk", "me:x@b.example.com": "example.com", "shop.de:": "shop.de", "10.0.0.1:80": "10.0.0.1",
             "localhost:1": "localhost", "": ""}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = table.select("host", registered_domain(F.col("host"))[0].alias("domain")).collect()
    assert {r.host: r.domain for r in found} == hosts


def test_spans_know_the_replacements_that_they_touch():
    random = np.random.default_rng(8)
    for _ in range(200):
        cuts = sorted(random.choice(40, 8, replace=False).tolist())
        text = Normalised("x" * 40, [(a, b, "y" * int(random.integers(0, 3))) for a, b in zip(cuts[::2], cuts[1::2], strict=True)])
        for start in range(len(text.text)):
            for end in range(start + 1, len(text.text) + 1):
                assert text.touched(start, end) == any(a < end and (b > start or a == b >= start) for a, b in text.edited)


def test_personal_data_plain_and_disguised(spark):
    cases = {
        "write to jo.doe+x@mail.example.org, or a@b": ["jo.doe+x@mail.example.org"],
        "from 10.0.0.255 not 10.0.0.256 or 1.2.3": ["10.0.0.255"],
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112": ["4111 1111 1111 1111"],
        "card 4111-1111-1111-1111, phone +1 (555) 010-9999.": ["4111-1111-1111-1111", "+1 (555) 010-9999"],
        "é jane [at] example (dot) com": ["jane [at] example (dot) com"],
        "ask jane at example dot com": ["jane at example dot com"],
        # All made up for the test, like the others.
        "ask john (at) example dot com": ["john (at) example dot com"],
        "ask john dot smith at mail (dot) example dot com now": ["john dot smith at mail (dot) example dot com"],
        "ping 192 dot 168 dot 1 dot 10 now": ["192 dot 168 dot 1 dot 10"],
        "ping one nine two dot one six eight dot one (dot) 10, please": ["one nine two dot one six eight dot one (dot) 10"],
        "the version is one dot two, a dot on 5 lines": [],
        "look at example.com, one of two or three": [],
        "call plus one five five five zero one zero nine nine nine nine": ["plus one five five five zero one zero nine nine nine nine"],
        "​card ４111 1111 1111 1111": ["４111 1111 1111 1111"],
        "jоhn@example.com": ["hn@example.com", "jоhn@example.com"],  # the plain part stays
    }
    for text, expected in cases.items():
        plain = plain_spans(text)
        spans = [s for found in (plain, disguised_spans(text, plain)) for kind in found.values() for s in kind]
        assert [text[a:b] for a, b in spans] == expected, text
    rows = find_personal_data(spark.createDataFrame([(1, None), (2, ""), (3, "a1" * 50_000), (4, "9" * 50_000)], "doc_id bigint, text string"))
    assert all(r.plain == [] and r.disguised == [] for r in rows.collect())
