"""Main text of web pages, by a style tree of each site.

The pages of a host are merged into one tree of branches, a branch being a path of containers
with their classes. A branch matters if its pages differ: in what it says (content) and in how
it is laid out (presentation). Both are entropies over the host's pages, from 0 for a branch
that repeats to 1 for one that is new on every page. Branches of low importance go from every
page. Markup only gives hints: menus, footers and the like are no main text, and where there is an
``article`` or ``main`` element, its branches are weighed and the others go.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

MIN_IMPORTANCE = 0.25
#: Weight of layout beside content.
PRESENTATION_WEIGHT = 0.1
#: Pages' worth of doubt: a branch seen on few pages keeps a high importance.
DOUBT_PAGES = 3
#: Elements that end a block of text, and those that also form branches.
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main menu nav ol "
                       "section table ul".split())
BLOCKS = CONTAINERS | frozenset("address blockquote caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 "
                                "hr html head li p pre summary tbody td tfoot th thead tr".split())
HOLDERS = frozenset("html body main article".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, roles and class words that never hold main text.
NOISE_ELEMENTS = frozenset("aside audio button canvas datalist dialog fieldset footer menu nav object option "
                           "select video".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                        "search toolbar".split())
NOISE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                        "popup promo promoted related replies respond share sharing sidebar social sponsor "
                        "sponsored subscribe toolbar widget".split())
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"'=]|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+)>|<[!?/][^>]*>""", re.I | re.S)
_UNFINISHED = re.compile("<[!?/a-z].*", re.I | re.S)
#: First words of class names that describe the page around an element, as in has-sidebar.
_ABOUT = frozenset("has hide is no not show single with without".split())
_ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[a-z]+")


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(source)}


def _is_noise(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Elements that never hold main text. Class words count for blocks alone, since a link or a
    word in a sentence belongs to it, and not for the elements that hold the page or its article."""
    if tag in NOISE_ELEMENTS or tag == "header" and not inside:
        return True
    if not attributes:
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split() if tag in BLOCKS - HOLDERS else ()
    return (attributes.get("role", "") in NOISE_ROLES or "hidden" in attributes
            or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")
            or any(words[0] not in _ABOUT and not NOISE_WORDS.isdisjoint(words)
                   for words in map(_WORD.findall, names) if words))


def page_blocks(source: str | None) -> list[tuple[str, str, bool]]:
    """``(branch, text, inside)`` of each text block in page order, declared noise left out.

    ``inside`` tells whether the block lies in an ``article`` or ``main`` element. White space in
    a block becomes one space; ``<br>`` counts as white space. Forms, and articles within an article
    (readers' comments), count only where the page has no other text.
    """
    source = source or ""
    # Tag, branch, noise (1: doubtful, 2: certain) and inside.
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
    out: list[tuple[str, str, bool]] = []
    doubtful: list[tuple[str, str, bool]] = []
    held: list[str] = []

    def close() -> None:
        if held:
            text = " ".join("".join(held).split())
            held.clear()
            if text:
                (doubtful if stack[-1][2] else out).append((stack[-1][1], text, stack[-1][3]))

    at = 0
    for token in _TOKEN.finditer(source, 0, source.rfind(">") + 1):
        if token.start() > at and stack[-1][2] < 2:
            held.append(html.unescape(source[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
            continue
        if tag in BLOCKS:
            close()
            if stack[-1][0] == "p":
                stack.pop()             # a block ends an open paragraph
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            _, branch, noise, inside = stack[-1]
            attributes = _attributes(token[4]) if token[4] else {}
            own = noise
            if noise == 2 or _is_noise(tag, attributes, inside):
                own = 2
            elif tag == "form" or tag == "article" and inside:
                own = 1
            elif tag in ("article", "main") and not inside:
                own = 0                 # a form around the whole page
            if tag in CONTAINERS or own != noise:
                name = ".".join([tag, *sorted(set(_WORD.findall(attributes.get("class", ""))))])
                stack.append((tag, f"{branch}>{name}", own, inside or tag in ("article", "main")))
    if at < len(source) and stack[-1][2] < 2:
        held.append(html.unescape(_UNFINISHED.sub("", source[at:])))
    close()
    return out or doubtful


def parse_pages(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``(page_id, url, host, blocks)`` for every page."""
    block = pa.struct([("branch", pa.string()), ("text", pa.string()), ("inside", pa.bool_())])

    def host(url: str | None) -> str:
        try:
            return urlsplit(url or "").netloc.lower()
        except ValueError:
            return ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                blocks = [[{"branch": b, "text": t, "inside": i} for b, t, i in page_blocks(source.as_py())]
                          for source in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([host(u) for u in part.column(1).to_pylist()]),
                     pa.array(blocks, pa.list_(block))], ["page_id", "url", "host", "blocks"])

    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), html_col).mapInArrow(
        run, "page_id long, url string, host string, blocks array<struct<branch:string,text:string,inside:boolean>>")


def branch_importance(parsed: DataFrame) -> DataFrame:
    """``(host, branch, importance)`` of the merged pages' branches.

    ``parsed`` holds the blocks that are weighed. Pages of a host with the same ones count as one, so
    that copies of an article make nothing in it look like a template.

    A text found on ``n`` of a branch's ``m`` pages has the entropy ``log n / log m``; content
    importance is one less the texts' mean. Presentation importance is the entropy of the
    branch's layouts, told apart by their number of blocks.
    """
    said = F.transform("blocks", lambda b: F.struct(b["branch"].alias("branch"), F.xxhash64(b["text"]).alias("said")))
    distinct = (parsed.select("host", F.xxhash64("blocks").alias("page"), said.alias("blocks"))
                .groupBy("host", "page").agg(F.first("blocks").alias("blocks")))
    blocks = distinct.select("page", "host", F.inline("blocks"))
    texts = (blocks.groupBy("host", "branch", "said").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("host", "branch").agg(F.sum(F.log("n")).alias("spread"), F.count(F.lit(1)).alias("texts")))
    layouts = (blocks.groupBy("host", "branch", "page").agg(F.count(F.lit(1)).alias("layout"))
               .groupBy("host", "branch", "layout").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("even")))
    bits = F.greatest(F.log("pages"), F.lit(1e-9))
    content = 1 - F.least(F.col("spread") / F.col("texts") / bits, F.lit(1.0))
    layout = 1 - F.col("even") / F.col("pages") / bits
    seen = PRESENTATION_WEIGHT * layout + (1 - PRESENTATION_WEIGHT) * content
    return texts.join(layouts, ["host", "branch"]).select(
        "host", "branch", ((F.when(F.col("pages") > 1, seen).otherwise(1.0) * F.col("pages") + DOUBT_PAGES)
                           / (F.col("pages") + DOUBT_PAGES)).alias("importance"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)``: the kept blocks of each page, one per line.

    A null or empty page has an empty text. Pages without a host form one site. A page whose branches
    all look like a template keeps them. Repeated rows give equal texts, an empty table an empty one.
    """
    has_main = F.exists("blocks", lambda b: b["inside"])
    parsed = cut_lineage(parse_pages(pages, id_col, url_col, html_col).withColumn(
        "blocks", F.when(has_main, F.filter("blocks", lambda b: b["inside"])).otherwise(F.col("blocks"))))
    # Written first, so that its size is known and a small table saves the shuffle of the texts.
    low = cut_lineage(
        branch_importance(parsed)
        .where(F.col("importance") < MIN_IMPORTANCE)
        .groupBy("host").agg(F.collect_set("branch").alias("low")))
    weighed = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("low", b["branch"]), F.lit(False)))
    kept = F.when(F.size(weighed) > 0, weighed).otherwise(F.col("blocks"))
    return (parsed.join(low, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_main_text(read_table(spark, base, "pages"))
