"""Page extraction against a straightforward parse with the standard library's HTML parser."""

from __future__ import annotations

import datetime as dt
import html
import random
from html.parser import HTMLParser
from urllib.parse import parse_qsl, urlencode, urljoin, urlsplit, urlunsplit

import duckdb
import pytest

from marquee import jobs
from marquee.operators import walks
from tests.conftest import as_multiset, data_dir, spark_rows


class _Page(HTMLParser):
    """Links, and the rows of the second table inside the element with id 'table'."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links, self._link = [], None
        self.container_tag, self.container_depth, self.tables_seen = None, 0, 0
        self.in_chosen, self.rows, self._cell = False, [], None
        self.cells_html_11 = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and "href" in a:
            self._link = [a["href"], ""]
        if self.container_tag is None and a.get("id") == "table":
            self.container_tag, self.container_depth = tag, 1
        elif self.container_tag == tag:
            self.container_depth += 1
        if tag == "table" and self.container_tag and self.container_depth > 0:
            self.tables_seen += 1
            self.in_chosen = self.tables_seen == 2
        if self.in_chosen and tag == "tr":
            self.rows.append([])
        if self.in_chosen and tag in ("td", "th"):
            self._cell = ""
            self.rows[-1].append(self._cell)
        if self.in_chosen and tag == "br" and self._cell is not None:
            self._append_cell("\n")
        if self._link is not None and tag == "br":
            self._link[1] += "\n"

    def handle_endtag(self, tag):
        if tag == "a" and self._link is not None:
            self.links.append((self._link[0], self._link[1].strip()))
            self._link = None
        if tag == "table" and self.in_chosen:
            self.in_chosen = False
        if tag in ("td", "th"):
            self._cell = None
        if self.container_tag == tag:
            self.container_depth -= 1

    def _append_cell(self, text):
        self.rows[-1][-1] += text

    def handle_data(self, data):
        if self.lasttag == "script":
            return
        if self._link is not None:
            self._link[1] += data
        if self.in_chosen and self._cell is not None and self.rows:
            self._append_cell(data)


def _pages(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT url, snapshot_day, http_status, html FROM '{folder}/chart_pages.parquet'").fetchall()


def _parse(html):
    p = _Page()
    p.feed(html)
    return p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_links(spark, folder):
    want = []
    for url, _, _, html in _pages(data_dir(folder)):
        for pos, (href, text) in enumerate(_parse(html).links):
            want.append((url, pos, href, urljoin(url, href), text))
    got = spark_rows(jobs.page_links(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_html_table_rows(spark, folder):
    want = []
    for url, _, _, html in _pages(data_dir(folder)):
        for i, cells in enumerate(_parse(html).rows):
            want.append((url, i, [c.strip() for c in cells]))
    got = spark_rows(jobs.html_table_rows(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


def _chart_rows_by_hand(folder):
    rows = []
    for url, day, status, html in _pages(folder):
        if status != 200:
            continue
        links_by_row = _distributor_links(html)
        for i, cells in enumerate(_parse(html).rows):
            if i == 0 or len(cells) < 11 or links_by_row.get(i) is None:
                continue
            c = [x.strip() for x in cells]
            rows.append((url, i, day, c[0], c[2], links_by_row[i], c[8], url.split("/")[4], c[6]))
    return rows


def _distributor_links(html):
    """Text of the link in cell 11 of each chosen-table row, by row index."""

    class P(_Page):
        def __init__(self):
            super().__init__()
            self.row_links, self._in_link11 = {}, False

        def handle_starttag(self, tag, attrs):
            super().handle_starttag(tag, attrs)
            if tag == "a" and self.in_chosen and self.rows and len(self.rows[-1]) == 11 and self._cell is not None:
                self._in_link11, self._text = True, ""

        def handle_data(self, data):
            super().handle_data(data)
            if self._in_link11:
                self._text += data

        def handle_endtag(self, tag):
            if tag == "a" and self._in_link11:
                self.row_links.setdefault(len(self.rows) - 1, self._text.strip())
                self._in_link11 = False
            super().handle_endtag(tag)

    p = P()
    p.feed(html)
    return p.row_links


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scrape_box_office_charts(spark, folder):
    got = spark_rows(jobs.scrape_box_office_charts(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(_chart_rows_by_hand(data_dir(folder)))


def _page_key(url):
    parts = urlsplit(url)
    query = urlencode([(k, v) for k, v in parse_qsl(parts.query, keep_blank_values=True) if k != "ref"])
    return urlunsplit((parts.scheme, parts.netloc, parts.path, query, parts.fragment))


def _next_pages(folder):
    served = [(u, h) for u, _, s, h in _pages(folder) if s == 200]
    by_key = {}
    for u, _ in sorted(served):
        by_key.setdefault(_page_key(u), u)
    nxt = {}
    for u, h in served:
        prev = [href for href, text in _parse(h).links if text == "Previous day"]
        nxt[u] = by_key.get(_page_key(urljoin(u, prev[0]))) if prev else None
    return nxt


def _walk(nxt, seed, limit):
    seen = [seed]
    while len(seen) < limit and nxt.get(seen[-1]) is not None and nxt[seen[-1]] not in seen:
        seen.append(nxt[seen[-1]])
    return seen


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_previous_page_walk(spark, folder):
    nxt = _next_pages(data_dir(folder))
    want = [(s, h, u) for s in nxt for h, u in enumerate(_walk(nxt, s, 4))]
    got = spark_rows(jobs.previous_page_walk(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chart_section_chains(spark, folder):
    nxt = _next_pages(data_dir(folder))
    want = []
    for s in nxt:
        w = _walk(nxt, s, 10**9)
        want.append((s, len(w), w[-1]))
    got = spark_rows(jobs.chart_section_chains(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


def test_chains_with_cycles_and_tails(spark):
    # Made-up link graph: a tail into a 3-cycle, a self-loop, a plain path and a dead end.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "c"),
             ("s", "s"), ("p", "q"), ("q", "r"), ("r", None), ("x", None)]
    nxt = dict(edges)
    df = spark.createDataFrame(edges, "url string, next_url string")
    got = spark_rows(walks.chain_summary(df))
    want = [(u, len(_walk(nxt, u, 100)), _walk(nxt, u, 100)[-1]) for u in nxt]
    assert as_multiset(got) == as_multiset(want)
    walked = spark_rows(walks.walk_from_edges(df, 4))
    assert as_multiset(walked) == as_multiset([(s, h, u) for s in nxt for h, u in enumerate(_walk(nxt, s, 4))])


def test_chains_end_at_a_page_seen_under_another_url(spark):
    """Random made-up links between pages with up to three URLs each, which differ in ``ref`` alone."""
    rng, nxt = random.Random(5), {}
    for n in (3, 8, 25, 60):
        urls = [[f"https://c.test/{n}/{p:02}/"] + [f"https://c.test/{n}/{p:02}/?ref={r}" for r in range(rng.randrange(3))] for p in range(n)]
        nxt |= {u: rng.choice(urls)[0] if rng.random() < 0.97 else None for names in urls for u in names}
    want = []
    for url in nxt:
        walk, seen = [url], {url.split("?")[0]}
        while (after := nxt[walk[-1]]) and after.split("?")[0] not in seen:
            walk.append(after)
            seen.add(after)
        want.append((url, len(walk), walk[-1]))
    got = spark_rows(walks.chain_summary(spark.createDataFrame(list(nxt.items()), "url string, next_url string")))
    assert sorted(got) == sorted(want)


def test_chart_day_from_url(spark):
    got = {r.url: r for r in jobs.chart_day_from_url(spark, data_dir("odd")).collect()}
    for url, day, _, _ in _pages(data_dir("odd")):
        r = got[url]
        assert r.chart_day == dt.date.fromisoformat(url.split("/")[4])
        assert r.chart_day_key == r.chart_day.strftime("%Y%m%d")
        assert r.run_day_key == day.strftime("%Y%m%d")


def test_walk_ends_at_a_page_seen_under_another_url(spark):
    """Two made-up URLs that differ in ``ref`` alone are one page."""
    first, again, second = "https://c.test/d/1/?page=1&ref=a", "https://c.test/d/1/?page=1", "https://c.test/d/2/?page=1"
    edges = spark.createDataFrame([(first, second), (again, second), (second, again)], "url string, next_url string")
    want = [(first, 0, first), (first, 1, second), (again, 0, again), (again, 1, second), (second, 0, second), (second, 1, again)]
    assert as_multiset(spark_rows(walks.walk_from_edges(edges))) == as_multiset(want)
