"""Embedding, URL and archive operators against brute-force versions and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lakeline.llm import embedding_dedup, token_files, url_filter, warc


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((900, 16))
    vectors[300:500] = vectors[300] + 0.05 * draw.standard_normal((200, 16))  # one large group
    vectors[600:605] = vectors[10]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1), (905, [1.0, 2.0], 1), (None, rows[0][1], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = sum(got[k].n_links for k in range(900))
    assert all(got[k].n_links <= near[k].sum() for k in range(900)) and found >= 0.97 * near.sum()
    assert {got[k].component_id for k in range(300, 500)} == {300} and got[604].component_id == 10
    assert all(got[k].n_links == 0 and got[k].kept for k in (900, 901, 902, 903, 904, 905, None))
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("url,expected", [
    ("https://A.Example.ORG/es/1?x", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/2", ("example.org", "/en/2", "org/", "allow")),
    ("http://badexample.org/es/2", ("badexample.org", "/es/2", "org/", "allow")),
    ("http://x.org?q=/", ("x.org", "", None, "allow")),
    ("no scheme/de/", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
    ("http://com/de/1#/fr/", ("com", "/de/1", "com/de/", "block")),
    ("http://spam.shop.net/win/7", ("spam.shop.net", "/win/7", None, "block")),
])
def test_urls_follow_explicit_then_mined_rules(spark, url, expected):
    rules = (*url_filter.URL_RULES, ("example.com", "/win/", "block"))
    listed = [(f"http://h{k}.example.com/win/{k}", 1) for k in range(20)] + [(f"http://h{k}.example.org/en/9{k}", 1) for k in range(20)]
    pages = spark.createDataFrame([*listed, (url, 2)], "url string, rule int")
    row = url_filter.judge_urls(pages, rules).filter(url_filter.F.col("url").eqNullSafe(url)).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


@pytest.mark.parametrize("url,verdict", [
    ("http://shop.net/x/y/z/casino/7", "block"),
    ("http://casino.a.b.c.shop.net/", "block"),
    ("http://shop.net/x/y/z/news/7", "allow"),
])
def test_mined_rules_see_all_of_a_deep_url(spark, url, verdict):
    rules = (("example.com", "/", "block"), ("example.org", "/", "allow"))
    deep = "/".join(f"s{k}" for k in range(40))
    listed = [f"http://{word}.a.b.c.example.{top}/{deep}/{word}/{k}" for k in range(20) for word, top in (("casino", "com"), ("news", "org"))]
    pages = spark.createDataFrame([(u,) for u in [*listed, url]], "url string")
    assert url_filter.judge_urls(pages, rules).filter(url_filter.F.col("url") == url).first().verdict == verdict


def test_urls_keep_the_columns_of_their_table(spark):
    extra = {name: url_filter.F.lit(name) for name in ("tokens", "found", "learned", "decided", "url_tokens", "token", "host")}
    pages = spark.createDataFrame([("http://a.example.org/es/1",), (None,)], "url string").withColumns(extra)
    judged = url_filter.judge_urls(pages)
    assert judged.columns == [*[c for c in pages.columns if c != "host"], "host", "path", "rule", "verdict"]
    assert {(r.url, r.tokens, r.found, r.host, r.verdict) for r in judged.collect()} == {
        ("http://a.example.org/es/1", "tokens", "found", "a.example.org", "block"), (None, "tokens", "found", "", "allow")}


def test_no_urls(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    page = "<html>" + "long page é " * 50
    rows = [(k, f"http://h/{k}\r\nX: y", f"<p>{k}</p>" + "text of a page " * (k % 40)) for k in range(300)]
    rows += [(900, None, page), (500, "u", page), (700, "u", page), (901, "u", None), (902, "u", ""), (903, "u", "short"), (904, "u", "short"), (None, "u", page), (500, "u", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive", archive_bytes=20_000)
    got = warc.read_archives(spark, f"{scratch_dir}/archive").collect()
    assert len(got) == len(rows)
    html = {k: (h or "").encode() for k, _, h in rows}
    for r in got:
        revisit = r.page_id in (700, 900)
        assert (r.record_type, r.refers_to) == (("revisit", 500) if revisit else ("response", None))
        assert r.payload == (None if revisit else html[r.page_id])
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest())
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2, 1 << 40], list(range(0, 90_000, 31))])
def test_elias_fano_selects_every_value(values):
    sequence = token_files.EliasFano(memoryview(token_files.EliasFano.encode(np.array(values, np.int64))))
    assert sequence.values().tolist() == values and [sequence[i] for i in range(len(values))] == values
