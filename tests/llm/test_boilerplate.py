"""Test per-host boilerplate removal against a pure-Python reference. All pages and URLs are synthetic."""

import random
from collections import Counter
from html.parser import HTMLParser

import pytest

from statecourse.llm.boilerplate import drop_boilerplate, with_host_and_text
from statecourse.llm.corpus import SCHEMAS
from statecourse.operators import joins, skew
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, host string, text string"


class VisibleTextParser(HTMLParser):
    """Reference extractor of a page's visible text, built on the standard library's HTML parser."""

    BLOCKS = "article body br div footer h1 h2 h3 header li main nav p table td th title tr ul".split()

    def __init__(self, html):
        super().__init__()
        self.parts = []
        self.feed(html or "")
        self.close()
        self.text = "\n".join(
            line.strip() for line in "".join(self.parts).split("\n") if line.strip()
        )

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.parts.append("\n" * (tag in self.BLOCKS))

    def handle_data(self, data):
        self.parts.append("" if self.cdata_elem in ("script", "style") else data)


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    def normalise(line):
        return line.strip(" \t\v\f\r")

    pages = [
        (page_id, host, text.split("\n") if text else [])
        for page_id, host, text in rows
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, lines in pages
        if host
        for line in set(map(normalise, lines))
        if line
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    for page_id, host, lines in pages:
        content_lines = [
            line for line in lines if (host, normalise(line)) not in boilerplate
        ]
        yield page_id, host, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def test_line_frequency_is_computed_per_host(spark):
    rows = [(n, "small", f"menu\nstory {n}\nmenu") for n in range(3)]
    rows += [(10 + n, "large", "menu" if n < 3 else None) for n in range(12)]
    rows += [
        (30, "once", "menu\nmenu\nmenu"),
        *[(40 + n, None, "menu") for n in range(3)],
    ]
    changed_df = drop_boilerplate(
        table(spark, rows, PAGE_SCHEMA), max_ratio=0.25
    ).filter("n_dropped > 0")
    assert collect_sorted_tuples(changed_df) == [
        (n, "small", f"story {n}", 3, 2) for n in range(3)
    ]


def test_removes_menus_ads_and_footers_from_large_site_with_many_templates(spark):
    def make_article_lines(n):
        return [f"story {n}", *["a quotation that a few stories share"] * (n < 6)]

    def make_html(n):
        menu = f"<nav><ul><li>section {n % 60}</li><li>topic {n % 60}</li></ul></nav>"
        body = "".join(f"<p>{line}</p>" for line in make_article_lines(n))
        return f'{menu}<div class="ad">offer {n % 8}</div><article>{body}</article><footer>&copy; {n // 10}</footer>'

    rows = [(n, f"https://large.example.com/{n}", make_html(n)) for n in range(600)]
    cleaned_df = drop_boilerplate(
        with_host_and_text(table(spark, rows, SCHEMAS["pages"]))
    )
    assert collect_sorted_tuples(cleaned_df.select("page_id", "text", "n_dropped")) == [
        (n, "\n".join(make_article_lines(n)), 4) for n in range(600)
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_matches_reference_on_edge_case_and_random_pages(spark, monkeypatch, hot):
    if hot:
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    lines = ["", " ", " home\r", "home", "Home", *(f"line {n}" for n in range(12))]
    hosts = ["hot"] * 6 + ["a", "b", "c", "d", None]
    rows = [
        (n, rng.choice(hosts), "\n".join(rng.choices(lines, k=n % 11)))
        for n in range(300)
    ]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS * 2] + rows[:5]
    rows += [(400, "mirror", "\n".join(map(str, range(20_000))))] * 2
    cleaned_df = drop_boilerplate(
        with_conflicting_columns(
            table(spark, rows, PAGE_SCHEMA), "n_lines", "lines", "kept", "unwanted"
        ),
        0.25,
        2,
    )
    actual_df = cleaned_df.filter("lines = 'mine' AND kept = 'mine'").select(
        "page_id", "host", "text", "n_lines", "n_dropped"
    )
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(
        reference_remove_boilerplate(rows, 0.25, 2)
    )


def test_extracts_host_and_visible_text(spark):
    html = '<title>T</title><script>x="</p>"</script><!-- <p>no -->'
    html += "<P class=a>1 < 2 &amp; <b>b</b>old<br> end<style>p{"
    rows = [
        (0, "HTTPS://me@WWW.Example.com:80/a?b", html),
        (1, "not an address", ""),
        (2, None, None),
    ]
    actual_df = with_host_and_text(table(spark, rows, SCHEMAS["pages"])).drop(
        "url", "html"
    )
    assert collect_sorted_tuples(actual_df) == [
        (0, "www.example.com", "T\n1 < 2 & bold\nend"),
        (1, None, ""),
        (2, None, ""),
    ]


def test_extraction_handles_quoted_brackets_large_html_and_conflicting_columns(spark):
    pages = [
        """<a title="a>b" alt='<p>'>x</a><p data-x = ">" it's>y</p><p-like>z</p-like>&nbsp;<br/>&lt;p&gt; &#x1F600;""",
        "<div "
        + 'a="b" ' * 100_000
        + ">wide</div>"
        + "<p>line &amp; more</p>" * 50_000,
        f"<script>{'if (a<b) ' * 100_000}</script>{' ' * 500_000}end",
        "",
    ]
    pages_df = table(
        spark,
        [(n, "//example.com", html) for n, html in enumerate(pages)],
        SCHEMAS["pages"],
    )
    actual_df = with_host_and_text(
        with_conflicting_columns(pages_df, "host", "text")
    ).filter("row = 'mine'")
    expected = [
        (n, "example.com", VisibleTextParser(html).text) for n, html in enumerate(pages)
    ]
    assert (
        collect_sorted_tuples(actual_df.select("page_id", "host", "text")) == expected
        and expected[0][2] == "x\ny\nz\n<p> 😀"
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(table(spark, [], PAGE_SCHEMA)).count() == 0
