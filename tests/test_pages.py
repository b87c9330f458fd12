"""Extraction from stored pages and the crawl graph, on pages written here.

The pages below are made up for the test: a thread page in the forum's
markup (with a quote, bold text, a link, entities, a script holding
markup-like text and a body missing its closing tag) and list pages whose
links form a small graph.
"""

from __future__ import annotations

import datetime as dt

import pytest

THREAD = """<!DOCTYPE html><html><head><script>var t = "<div class='bbWrapper'>fake</div><a class=\\"username\\">x</a>";</script></head>
<body><div class="p-title"><h1 class="p-title-value">Best &amp; cheapest <span>GPU</span></h1></div>
<div class="block-body js-replyNewMessageContainer">
<article class="message message--post js-post js-inlineModContainer" data-content="post-1">
<div class="message-inner"><div class="message-cell message-cell--user"><section class="message-user"><div class="message-userDetails"><h4 class="message-name"><a href="/m/1" class="username">ann</a></h4></div>
<div class="message-userExtras"><dl class="pairs pairs--justified"><dt>Joined</dt><dd>Mar 5, 2004</dd></dl></div></section></div>
<div class="message-cell message-cell--main"><div class="message-main"><div class="message-content"><div class="message-userContent"><article class="message-body"><div class="bbWrapper">hi<blockquote>old</blockquote>there <b>bold</b> and <a href="/x">link</a>&nbsp;end
{img}</div></article></div></div></div></div></div></article>
<article class="message message--post js-post js-inlineModContainer" data-content="post-2">
<div class="message-inner"><div class="message-cell message-cell--user"><section class="message-user"><div class="message-userDetails"><h4 class="message-name"><a href="/m/2" class="username">bob</a></h4></div>
<div class="message-userExtras"><dl class="pairs"><dt>Messages</dt><dd>1,234</dd></dl></div></section></div>
<div class="message-cell message-cell--main"><div class="message-main"><div class="message-content"><div class="message-userContent"><article class="message-body"><div class="bbWrapper">unclosed body
</article></div></div></div></div></div></article>
</div>
<a class="pageNav-jump pageNav-jump--next" href="page-2?a=1&amp;b=2#top">Next</a>
</body></html>"""

LIST_A = """<html><body><div class="js-threadList">
<div class="structItem structItem--thread"><div class="structItem-title"><a href="/threads/b/">B</a></div></div>
<div class="structItem structItem--thread"><div class="structItem-title">no link</div></div>
</div><div class="sidebar"><div class="structItem-title"><a href="https://f.example/threads/c/">C</a></div></div>
</body></html>"""
PAGE_B = """<html><body><a class="pageNav-jump pageNav-jump--next" href="/forums/a/">back</a></body></html>"""
PAGE_C = """<html><body><div class="structItem-title"><a href="/threads/d/#frag">D</a></div></body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, url, dt.datetime(2024, 3, 4), status, html) for i, (url, status, html) in enumerate(rows)],
        "page_id long, url string, fetched_at timestamp, status int, html string")


def test_article_and_author_counts_match_a_pattern_count(spark, sf001):
    """Brute force over the stored pages: articles counted by a pattern outside
    scripts, and usernames read by a pattern, equal what the parser extracts."""
    import html as html_lib
    import re
    from collections import Counter

    import duckdb

    from forumlens.plans import ingest

    rows = duckdb.connect().execute(
        f"SELECT page_id, html FROM read_parquet('{sf001}/forum_pages.parquet') "
        "WHERE status = 200 AND html IS NOT NULL").fetchall()
    want_counts, want_authors = Counter(), Counter()
    for page_id, text in rows:
        body = re.sub(r"<script.*?</script>", "", text, flags=re.S)
        want_counts[page_id] = len(re.findall(r'<article[^>]*data-content="post', body))
        want_authors.update(html_lib.unescape(a) for a in
                            re.findall(r'<a [^>]*class="username"[^>]*>([^<]*)</a>', body))
    posts = ingest.extract_posts(spark, sf001).collect()
    assert Counter(r.page_id for r in posts) == +want_counts
    assert Counter(r.author for r in posts if r.author is not None) == want_authors
