"""Embedding operators against all pairs, and archive records, on small made-up rows."""

import gzip
import math
import os

import numpy as np
import pytest

from riskbook.llm import embedding_dedup, hnsw, warc


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    points = [(centres[i % 40] + rng.normal(scale=0.12, size=24)).astype(np.float32).tolist() for i in range(1500)]
    rows = [(i, p, i % 3 if i % 11 else None, "x") for i, p in enumerate(points)]
    rows += [(2000 + i, points[5], 5 % 3, "x") for i in range(50)]
    rows += [(3000, None, 1, "x"), (3001, [0.0] * 24, 1, "x"), (3002, [None] + [1.0] * 23, 1, "x"), (3003, [math.nan] + [1.0] * 23, 1, "x"),
             (3004, [], 1, "x"), (3005, [1.0, 2.0], 1, "x"), (3006, [2.0, 4.0], 1, "x"), (3007, [1e30] * 24, 1, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links string")


def usable(row):
    v = row.embedding
    return bool(v) and None not in v and all(map(math.isfinite, v)) and any(v)


def cosine(a, b):
    if len(a) != len(b):
        return -2.0
    a, b = np.array(a, float), np.array(b, float)
    return float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))


@pytest.mark.parametrize("tile_rows, group_tiles", [(1024, 64), (20, 3)])
def test_links_equal_those_of_all_pairs(spark, vectors, monkeypatch, tile_rows, group_tiles):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(embedding_dedup, "GROUP_TILES", group_tiles)
    rows = vectors.collect()
    good = [r for r in rows if usable(r) and r.label is not None and len(r.embedding) == 24]
    x = np.array([r.embedding for r in good], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r.label for r in good])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    want = {r.vec_id: int(n) - 1 for r, n in zip(good, linked.sum(1))} | {3005: 1, 3006: 1}
    found = embedding_dedup.near_duplicate_vectors(vectors).collect()
    assert len(found) == len(rows)
    group = np.arange(len(good))
    for _ in range(len(good)):
        new = np.where(linked, group, len(good)).min(1)
        if (new == group).all():
            break
        group = new
    first = {r.vec_id: good[g].vec_id for r, g in zip(good, group)} | {3006: 3005}
    for r in found:
        assert (r.n_links, r.component_id) == (want.get(r.vec_id, 0), first.get(r.vec_id, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)
    assert embedding_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_vectors_that_share_an_id_are_linked_by_themselves(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (7, [2.0, 0.0], 1), (3, [0.0, 3.0], 1), (4, [0.0, 3.0], 2)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"))
    assert sorted(map(tuple, found.collect())) == [(3, 1, 3, True), (4, 0, 4, True), (5, 1, 3, False), (5, 1, 5, True), (7, 1, 5, False)]


def test_graph_search_finds_the_nearest_rows(spark, vectors):
    index = hnsw.build_index(vectors, shard_rows=500)
    found = hnsw.search_index(index, vectors.where("vec_id % 20 = 0")).collect()
    rows = [r for r in vectors.collect() if usable(r)]
    vector = {r.vec_id: r.embedding for r in rows}
    hits = total = 0
    for query in (r for r in rows if r.vec_id % 20 == 0):
        own = sorted((r for r in found if r.query_id == query.vec_id), key=lambda r: r.rank)
        best = sorted(((-cosine(query.embedding, r.embedding), r.vec_id) for r in rows
                       if r.vec_id != query.vec_id and len(r.embedding) == len(query.embedding)))[:5]
        assert [r.rank for r in own] == list(range(1, len(best) + 1))
        assert all(math.isclose(r.score, cosine(query.embedding, vector[r.vec_id]), abs_tol=1e-12) for r in own)
        hits += sum(r.score >= -best[-1][0] - 1e-12 for r in own)
        total += len(best)
    assert hits / total >= 0.95
    empty = vectors.limit(0)
    assert hnsw.search_index(hnsw.build_index(empty), empty).count() == 0


PAGE = """<html><head><title>A &amp; B</title><script>var x = "<p>no</p>";</script></head><body><p title="a > b">One <b>two</b><br>three
<!-- <p>gone</p> --><a href='/next?a=1&amp;b=2'>next</a><div>1 &lt; 2</div><p>open <b"""


def test_derived_records_refer_to_their_source(spark, tmp_path):
    headers = "HTTP/1.1 200 OK\r\nServer: made-up\r\nX-Twice: a\r\nX-Twice: b\r\n"
    rows = [("<urn:uuid:1>", "http://a.example/x", "2024-01-01T00:00:00Z", headers, PAGE, "t"), (None,) * 6, ("<urn:uuid:2>", "", "", "", "", "t")]
    source = spark.createDataFrame(rows, "record_id string, target_uri string, date string, headers string, payload string, type string")
    records = warc.derived_records(source)
    found = {(r.refers_to, r.type): r for r in records.collect()}
    assert len(found) == 6
    text, facts = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text.block == "One two\nthree\nnext\n1 < 2\nopen <b"
    assert facts.block.split("\r\n") == ["source-status: HTTP/1.1 200 OK", "source-header: Server: made-up", "source-header: X-Twice: a",
                                         "source-header: X-Twice: b", "title: A & B", "outlink: http://a.example/next?a=1&b=2", ""]
    assert text.source_digest == facts.source_digest == warc.digest(PAGE.encode()) and text.block_digest == warc.digest(text.block.encode())
    assert records.where("record_id IS NULL").count() == 0 and warc.derived_records(source.limit(0)).count() == 0

    warc.write_warc(records, str(tmp_path / "warc"))
    data = b"".join(gzip.open(tmp_path / "warc" / f).read() for f in sorted(os.listdir(tmp_path / "warc")) if f.endswith(".gz"))
    count = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, count = rest[size + 4:], count + 1
    assert count == 6


def test_digests_of_the_source_are_kept(spark):
    # Made-up responses: one with the digest of its payload in another charset, one without.
    rows = [("<urn:a>", "http://a.example/", "é", "sha1:ARCHIVED"), ("<urn:b>", "http://a.example/", "é", None)]
    pages = spark.createDataFrame(rows, "record_id string, target_uri string, payload string, source_digest string")
    found = warc.derived_records(pages.selectExpr("*", "'' AS date", "'' AS headers")).collect()
    assert {(r.refers_to, r.source_digest) for r in found} == {("<urn:a>", "sha1:ARCHIVED"), ("<urn:b>", warc.digest("é".encode()))}
