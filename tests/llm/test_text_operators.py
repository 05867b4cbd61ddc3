"""Decontamination, tokens, language-model scores, page texts and URL verdicts."""

import collections
import math
import os
import re

import numpy as np
import pytest

from gaugeflow.llm import byte_pairs, url_filter
from gaugeflow.llm.decontaminate import benchmark_hits
from gaugeflow.llm.html_text import Page, main_text
from gaugeflow.llm.ngram_model import backoff_scores


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_cuts_change_no_token():
    encoding = byte_pairs.encoding_of(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), byte_pairs.SPLIT_PATTERN)
    text = "don't  stop\t now 12 34,56 \n\n  'twas 'll   end  é x' y " * 30
    for piece in (1, 2, 3, 7, 50):
        assert byte_pairs.encode_section(text, encoding, piece) == encoding.encode_ordinary(text)


def test_main_text(spark):
    """Made-up pages of one host; the second has more discussion than article."""
    page = ("<html><head><title>t</title></head><body><div class='top-menu'>menu</div><div class='entry e{0}'><h2>Head</h2>"
            "<p>First &amp; <b>bold</b>\n text<br>line<p>Second{1}<script>var x='</p>'</script><!-- no --></div>"
            "<div class='thread'><p>{2}</p></div><footer>f</footer></body>")
    pages = [(1, "http://h.org/1", page.format(1, " long" * 50, "short")),
             (2, "http://H.org/2", page.format(2, "", "talk " * 20)),
             (3, None, None), (4, "http://x.org", ""), (5, "http://x.org/b", "plain &lt;text&gt;  only"), (None, "u", "<p>a<p>b")]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert got == {1: "Head\n\nFirst & bold text line\n\nSecond" + " long" * 50, 2: "Head\n\nFirst & bold text line\n\nSecond",
                   3: "", 4: "", 5: "plain <text> only", None: "a\n\nb"}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_main_text_around_a_long_quote(spark):
    """Made-up pages without an article element; the first is longer than all others together."""
    page = "<body><div class='entry'><p>Before</p><div class='box'><p>{}</p></div><p>{}</p></div></body>"
    quote = "<body><div class='entry'><p>Before it</p><blockquote><p>{}</p></blockquote><p>After it</p></div></body>"
    pages = [(1, "http://h.org/1", page.format("long " * 999, "end")), (2, "http://h.org/2", page.format("box", "own text")),
             (3, "http://h.org/3", page.format("box", "more text")), (4, "http://q.org/1", quote.format("said " * 99))]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert got[2] == "Before\n\nbox\n\nown text" and got[3] == "Before\n\nbox\n\nmore text"
    assert got[4] == "Before it\n\n" + ("said " * 99).strip() + "\n\nAfter it"


@pytest.mark.parametrize("start", [
    "div class='content has-sidebar'", "div class='elementor-widget-container'", "article class='post category-social'",
    "div id='page-with-menu'", "div class='search'", "div class='widget'><div class='left-menu'"])
def test_main_text_in_a_container_named_like_boilerplate(start):
    page = Page(f"<body><div class='ad'>buy</div><{start}><p>{'text ' * 30}</p></div></article></body>")
    assert page.text(None) == ("text " * 30).strip()


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "cookie-bar", "ad-slot", "ad-container", "reader-comments"])
def test_comments_and_adverts_are_never_the_text(name):
    """Made-up pages; on the second, the article is a single word."""
    for article in ("A text of some length. " * 9, "Short."):
        page = Page(f"<body><article><p>{article}</p><div class='{name}'><p>{'talk ' * 400}</p></div></article></body>")
        assert page.text(None) == article.strip()
    assert Page(f"<body><div class='{name}'><p>talk</p></div></body>").text(None) == ""


def test_url_verdicts(spark):
    rules = {"com/": "allow", "bad.com/en/": "block", "www.bad.com/en/": "allow", "net/": "block"}
    urls = ["http://A.Com/x?q#f", "https://m.bad.com/en/1", "http://www.bad.com/en/", "http://bad.com/fr/", "no scheme",
            None, "", "http://b.net", "http://notcom/", "x://h.net/p#a?b"]
    good = [f"http://garden-{k}.com/flowers/roses-{k}" for k in range(300)]
    spam = [f"http://casino{k}.net/win/bets{k}" for k in range(300)]
    new = ["http://garden.org/flowers/tulips", "http://casino.org/win/bets"]
    pages = spark.createDataFrame(list(enumerate(urls + new + good + spam)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(4)] == [
        ("a.com", "/x", "com/", "allow"), ("m.bad.com", "/en/1", "bad.com/en/", "block"),
        ("www.bad.com", "/en/", "www.bad.com/en/", "allow"), ("bad.com", "/fr/", "com/", "allow")]
    assert [got[k][:3] for k in range(4, 10)] == [("", "", None)] * 3 + [
        ("b.net", "", None), ("notcom", "/", None), ("h.net", "/p", "net/")]
    assert [got[k][3] for k in (10, 11)] == ["allow", "block"]
    alone = url_filter.judge_urls(pages, {}).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in alone] == [(None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
