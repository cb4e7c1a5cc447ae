import pytest

from deliverlake.llm import links


def test_rules_aliases_and_odd_urls(spark):
    # Invented pages; html holds only what the filter reads.
    canonical = '<html><link rel="canonical" href="{}"></html>'.format
    pages = [
        (1, "http://a.example.net/fr/1", None, "block", "net/"),
        (2, "https://a.EXAMPLE.net/en/1?x=1#y", None, "allow", "example.net/en/"),
        (3, "http://example.net/en", None, "block", "net/"),
        (4, "http://notexample.com/de/1", None, "allow", None),
        (5, "http://www.example.com/de/1", None, "block", "example.com/de/"),
        (6, "http://x.org/fr/", None, "allow", "org/fr/"),
        (7, "http://mirror.test/a", canonical("http://other.net/a"), "block", None),
        (8, "https://mirror.test/a/?utm_source=feed#top", None, "block", None),
        (9, "http://far.test/b", '<meta content="0; url=//mirror.test/a" http-equiv=refresh>', "block", None),
        (10, "http://both.test/c", canonical("http://other.net/c"), "allow", None),
        (11, "http://x.org/fr/c", canonical("http://both.test/c"), "allow", "org/fr/"),
        (12, None, "<p>", "allow", None),
        (13, "no scheme.net/", None, "allow", None),
        (14, "http://host.net", None, "allow", None),
        (15, "http://host.net:80/", None, "allow", None),
        (16, "a://b://c.net/", None, "allow", None),
        (17, "http://rel.test/x", "<link href='/y' rel=canonical>", "allow", None),
        (None, "http://a.example.net/fr/1", None, "block", "net/"),
        (1, "http://a.example.net/fr/1", None, "block", "net/"),
    ]
    df = spark.createDataFrame([(*p[:3], "clash") for p in pages], "page_id long, url string, html string, verdict string")
    rules = links.rule_table(spark, links.RULES)
    got = sorted((r.page_id or 0, r.verdict, r.rule) for r in links.filter_urls(df, rules, links.page_links(df)).collect())
    assert got == sorted(((p[0] or 0, p[3], p[4]) for p in pages), key=lambda x: x[0])
    places = {r.page_id: (r.host, r.path) for r in links.filter_urls(df, rules, links.page_links(df)).collect()}
    assert places[2] == ("a.example.net", "/en/1") and places[14] == ("host.net", "") and places[12] == places[13] == ("", "") and places[16] == ("b:", "//c.net/")
    assert links.filter_urls(df.limit(0), rules, links.page_links(df.limit(0))).count() == 0


@pytest.mark.parametrize(
    "tag, target",
    [
        ('<link rel="canonical" href="de/1">', "http://a.test/x/de/1"),
        ('<link rel="canonical" href="?p=2">', "http://a.test/x/y?p=2"),
        ('<link rel="canonical" href="../z">', "http://a.test/z"),
        ('<link rel="canonical" href="/z?next=http://c.test/">', "http://a.test/z?next=http://c.test/"),
        ('<link rel="canonical" href="//b.test/z">', "http://b.test/z"),
        ('<link rel="canonical" href="https://b.test/z?a=1&amp;b=2&copy=3">', "https://b.test/z?a=1&b=2&copy=3"),
        ('<link rel="canonical" data-href="no" href="https://b.test/o\'neill?href=1">', "https://b.test/o'neill?href=1"),
        ('<base href="http://b.test/deep/"><link rel=canonical href=z>', "http://b.test/deep/z"),
        ('<link rel="canonical" href="mailto:a@b.test">', None),
        ('<link rel="canonical" href="http://[b.test/">', None),
        ("""<meta http-equiv="refresh" content="0;url='https://b.test/x'">""", "https://b.test/x"),
        ("""<meta http-equiv='refresh' content='0; URL = "https://b.test/x"'>""", "https://b.test/x"),
        ('<meta http-equiv="refresh" content="0;url=&#39;https://b.test/x?a=1&amp;b=2&#39;">', "https://b.test/x?a=1&b=2"),
        ('<meta http-equiv="refresh" content="5; https://b.test/x?url=1">', "https://b.test/x?url=1"),
        ('<meta http-equiv="refresh" content="0;url=de/1">', "http://a.test/x/de/1"),
        ('<meta http-equiv="refresh" content="30">', None),
    ],
)
def test_forms_of_links(spark, tag, target):
    pages = spark.createDataFrame([("http://a.test/x/y?q=1", f"<html><head>{tag}</head></html>")], "url string, html string")
    assert [r.target for r in links.page_links(pages).collect()] == ([target] if target else [])


def test_a_block_reaches_aliases_by_every_form_of_link(spark):
    # Invented pages; html holds only what the filter reads.
    pages = [
        (1, "http://a.test/x", '<link rel="canonical" href="http://b.net/1?a=1&amp;b=2">'),
        (2, "http://c.test/x", """<meta http-equiv="refresh" content="0;url='https://b.net/x'">"""),
        (3, "http://d.test/x/y", '<link rel="canonical" href="z">'),
        (4, "http://d.test/x/z", '<link rel="canonical" href="http://b.net/z">'),
        (5, "http://e.test/x", '<link rel="canonical" href="?p=2">'),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = links.filter_urls(df, links.rule_table(spark, links.RULES), links.page_links(df)).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}
