"""Page, archive and vector operators against brute force."""

import base64
import hashlib
import random
import re
import urllib.parse

import numpy as np
import pytest

from fieldstats.llm import neighbours, url_filter, warc
from fieldstats.llm.components import connected_components
from fieldstats.session import fresh_folder


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3), (2, 1), (1, 2), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(7, 60), 7), 1: 1, 2: 1}


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    link = lambda to: f"<html><LINK href='{to}' rel=\"canonical\"></html>"
    pages = [
        (1, "https://Sub.Example.ORG/es/1?x#y", link("http://alias.net/a")),
        (2, "http://alias.net/a#part", None),
        (3, "http://other.net/b", '<meta http-equiv="refresh" content="0; url=http://alias.net/a">'),
        (4, "http://good.org/c", link("http://alias.net/a")),
        (5, "http://free.net/d", link("/e")),
        (6, None, "x"), (7, "no address", link("http://alias.net/a")), (8, "http://x.com/de/", ""), (9, "http://org", ""), (9, "http://example.org/en/17", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'own' as verdict", "1 as component")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table).orderBy("page_id", "url").collect()]
    assert found == [
        (1, "sub.example.org", "/es/1", "example.org/es/", "block"), (2, "alias.net", "/a", None, "block"), (3, "other.net", "/b", None, "block"),
        (4, "good.org", "/c", "org/", "allow"), (5, "free.net", "/d", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "x.com", "/de/", "com/de/", "block"), (9, "example.org", "/en/17", "example.org/en/1", "block"), (9, "org", "", None, "allow"),
    ]
    assert url_filter.judge_urls(table.limit(0)).count() == 0


@pytest.mark.parametrize("least", [0, 12])
def test_archives_give_back_every_page(spark, monkeypatch, least):
    monkeypatch.setattr(warc, "PAGES_PER_FILE", 3)
    payloads = ["short", "a longer text é\r\n\r\nWARC/1.1\r\n", None, "", "short", "a longer text é\r\n\r\nWARC/1.1\r\n", "\r\n\r\n", "x" * 300_000]
    pages = [(i, f"http://h/{i}", p) for i, p in enumerate(payloads)] + [(20, None, "no address"), (21, "http://h\n/x", "short")]
    folder = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, revisit_bytes=least)
    rows = warc.captures(warc.read_records(spark, folder)).collect()
    assert len(rows) == len(pages) and all(r.request and r.metadata for r in rows)
    found = {int(r.metadata.block.decode().split(":")[1]): r.response for r in rows}
    for page_id, _, text in pages:
        data = (text or "").encode()
        same = [i for i, _, p in pages if (p or "") == (text or "")]
        revisit = len(data) >= least and page_id != max(same)
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.type == ("revisit" if revisit else "response") and bytes(r.block) == (b"" if revisit else data)
        assert r.refers_to == (f"urn:page:{max(same)}" if revisit else None)


def test_nearest_vectors_by_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 16)) + 2 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)]
    points[700:1000] = points[700]  # one common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points.astype(np.float32))] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, table.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = points.astype(np.float32).astype(np.float64)
    right = 0
    assert set(found) == set(range(0, 1500, 20))
    for query, near in found.items():
        score = exact @ exact[query]
        score[query] = -np.inf
        assert len(near) == 20 and [s for _, s in near] == pytest.approx([score[v] for v, _ in near])
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        right += len({v for v, _ in near} & set(np.lexsort((np.arange(1500), -score.round(9)))[:20].tolist()))
    assert right >= 0.9 * 20 * len(found)
    few = neighbours.nearest(table.where("vec_id < 5"), table.vec_id % 20 == 0)
    assert few.count() == 4 and neighbours.nearest(table.limit(0), table.vec_id % 20 == 0).count() == 0


def test_no_near_vector_is_missed_beside_a_very_long_one(spark):
    points = np.random.default_rng(6).normal(size=(1500, 24))
    points[5] *= 3000
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    right = {}
    for query in range(0, 1500, 20):
        score = points @ points[query]
        score[query] = -np.inf
        right[query] = np.argsort(-score)[:20].tolist()
    share = np.mean([len(set(right[q]) & set(found.get(q, []))) / 20 for q in right])
    assert found == right, f"recall {share}"


def test_walk_to_distant_vectors(spark):
    # The largest products are with the longest vectors, many links away.
    table = spark.createDataFrame([(i, [i / 300]) for i in range(1, 301)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.vec_id == 100, k=5, beam=40).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [300, 299, 298, 297, 296]


def test_walk_ends_when_the_nearest_are_visited(spark, monkeypatch):
    points = np.random.default_rng(9).normal(size=(400, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    passes, plain = [], type(table).mapInArrow
    monkeypatch.setattr(type(table), "mapInArrow", lambda rows, func, *rest: passes.append(func) or plain(rows, func, *rest))
    found = {}
    for r in neighbours.nearest(table, table.vec_id % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    product = points @ points.T
    np.fill_diagonal(product, -np.inf)
    assert found == {q: np.argsort(-product[q])[:5].tolist() for q in range(0, 400, 20)}
    assert passes.count(neighbours._look_around) <= 8


def test_full_blocks_keep_near_vectors_together(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(neighbours, "CENTRES", 2)
    points = np.random.default_rng(8).normal(size=(1500, 3)) * np.where(np.arange(1500) < 1200, 0.01, 1)[:, None] + [3, 0, 0]
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[:100] = points[0]  # can't be told apart
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "node long, point array<float>")
    near = {}
    for r in neighbours._start_graph(nodes, 1500, 5).collect():
        near.setdefault(r.node, set()).add(r.near)
    right = sum(len(near[i] & set(np.argsort(-(points @ points[i]))[1:6].tolist())) for i in range(100, 1500))
    assert right >= 0.7 * 5 * 1400, right / 7000


def test_blocks_reach_aliases_however_they_are_spelt(spark):
    """Made-up pages with random links, against a plain search of the graph."""
    rng = random.Random(6)
    urls = [f"http://{host}{path}" for host in ("bad.com", "a.net", "b.net", "c.io") for path in ("", "/x/1", "/x/y/2?q=1", "/x/y/", "/de/3", "/x/../z")]
    forms = ["http://A.net/x/1#top", "//b.NET", "/x/y/2?q=1", "../1", "?q=1", "2?q=1", "#part", "./", "HTTP://c.io/z", "http://bad.com/de/./3"]
    links = [rng.choice(forms) for _ in range(3 * len(urls))]
    pages = [(i, urls[i % len(urls)], f'<link rel="canonical" href="{link}">' if i % 3 else "<p>") for i, link in enumerate(links)]

    def spelt(url):
        parts = urllib.parse.urlsplit(urllib.parse.urljoin(url, urllib.parse.urlsplit(url).path or "/"))
        return f"{parts.scheme.lower()}://{parts.netloc.lower()}{parts.path or '/'}" + (f"?{urllib.parse.urlsplit(url).query}" if urllib.parse.urlsplit(url).query else "")

    group = {}
    find = lambda a: a if group.setdefault(a, a) == a else find(group[a])
    for _, url, html in pages:
        own = find(spelt(url))
        if "href" in html:
            group[own] = find(spelt(urllib.parse.urljoin(url, html.split('"')[3])))
    rule = lambda a: re.match(r"http://bad\.com/de/", a)
    blocked = {find(a) for a in list(group) if rule(a)}
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("bad.com", "/de/", "block")]).collect()}
    assert found == {i: "block" if find(spelt(url)) in blocked else "allow" for i, url, _ in pages}
    assert 3 < sum(v == "block" for v in found.values()) < len(pages)
