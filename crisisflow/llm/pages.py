"""Main text of web pages, without what their site repeats around it.

Each page is parsed into its elements, and every element's subtree gets a hash
of its tags and text. Spark counts on how many different pages of a host each
subtree occurs; one that recurs on many belongs to the site's template and is
deleted. Elements whose tag, class or id says that they are menus, notices,
adverts, forms, comments and the like go too, unless they hold the page's main
content, such as a form around the whole page.

Inside a page's article or main part, a subtree has to recur with different
articles to be a template, so copies of one article keep their text. Text
outside these parts counts too if it has more than labels.

Null and empty pages give an empty text. Pages with a null or broken address
share one nameless host. Unclosed elements end with the element around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.tables import read_corpus
from crisisflow.session import fresh_path

#: A subtree is a template if it occurs on so many different pages of its host, and on this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.2
#: Tasks over which the pages of one host are spread.
HOST_SHARES = 64

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTENT = {"article", "main"}
#: Elements that can be a template. Words, cells, rows, list items and section headings recur in any text.
REPEATABLE = BLOCKS - set("article body dd dt h2 h3 h4 h5 h6 html li main tbody td tfoot th thead tr".split())
#: Elements that never hold the main text, and those that do so only inside an article.
DROPPED = set("aside button canvas datalist dialog footer form head iframe input nav noscript object script select style svg template textarea title".split())
SITE_ONLY = {"header"}
#: Elements whose text is never shown as such.
INERT = set("canvas datalist iframe object script select style svg template textarea title".split())
#: What a page's head may hold; it ends at any other tag, as its own end tag may be left out.
HEAD = set("base basefont bgsound link meta noscript script style template title".split())
HEADINGS = {f"h{k}" for k in range(1, 7)}
#: An article is part of the main content if it has this share of the longest one's text, and of the text outside all.
MAIN_SHARE = 0.25
#: Characters that make a run of text more than a label.
LEAST_TEXT = 80
#: Class, id and role names that mark such elements, if they are blocks: in highlighted code, `comment` is a kind of word.
BOILERPLATE = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split())
#: Start tags that end an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "dropped", "children", "hash", "content", "own", "size", "titled", "main", "longest")

    def __init__(self, tag: str, dropped: bool):
        self.tag, self.dropped = tag, dropped
        self.children: list[Element | str] = []
        self.hash, self.content = 0, tag in CONTENT
        #: Characters of its own text, and of all text in it that no dropped element holds.
        self.own = self.size = 0
        #: Whether it is or holds a top heading, and the page's main content.
        self.titled, self.main = tag == "h1", False
        #: Length and hash of the element in it with the most text of its own.
        self.longest = (0, 0)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False)
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._close({"head"}, set())
        if tag in BLOCKS and tag != "p" or tag == "p":
            self._close({"p"} if tag in BLOCKS else set(), BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        # A heading's id is made from its words and says nothing about its kind.
        named = [v for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS)]
        element = Element(tag, tag in DROPPED or bool(named) and tag in BLOCKS - {"body", "html"} and not BOILERPLATE.isdisjoint(" ".join(named).lower().split()))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of `tags`, if none of `within` lies inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """The element tree of a page, with the hashes of all subtrees."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    stack = [(builder.root, False)]
    while stack:  # children before parents, without recursion: pages may nest deeply
        element, done = stack.pop()
        if done:
            inner = [str(c.hash) if isinstance(c, Element) else " ".join(c.split()) for c in element.children]
            if element.tag not in INERT:
                within = [c for c in element.children if isinstance(c, Element)]
                element.content = element.content or any(c.content for c in within)
                element.titled = element.titled or any(c.titled for c in within)
                element.own = sum(len(t) for t, c in zip(inner, element.children) if isinstance(c, str))
                element.size = element.own + sum(c.size for c in within if c.content or not c.dropped)
            element.hash = xxhash.xxh64_intdigest(f"{element.tag}({'|'.join(inner)})".encode("utf-8", "surrogatepass")) - (1 << 63)
            if element.tag not in INERT:
                element.longest = max((element.own, element.hash), *(c.longest for c in within if c.content or not c.dropped), (0, 0))
        else:
            stack.append((element, True))
            stack += [(c, False) for c in element.children if isinstance(c, Element)]
    _find_main(builder.root)
    return builder.root


def _find_main(root: Element) -> None:
    """Mark the elements that are or hold the page's main content.

    That is its articles, without teasers. On a page without any, it is what
    would be dropped although it has the top heading and most of the text.
    """
    articles, wrappers, open_text = [], [], 0
    stack = [((root, None), False)]
    while stack:
        path, apart = stack.pop()
        element = path[0]
        if element.tag in INERT:
            continue
        if element.tag in CONTENT:
            articles.append(path)
        elif element.dropped and (element.tag == "form" or element.tag not in DROPPED):
            wrappers.append(path)
        apart = apart or element.dropped or element.tag in CONTENT
        open_text += 0 if apart else element.own
        stack += [((c, path), apart) for c in element.children if isinstance(c, Element)]
    if articles:
        least = MAIN_SHARE * max(open_text, *(path[0].size for path in articles))
        found = [path for path in articles if path[0].size >= least]
    else:
        found = [path for path in wrappers if path[0].size > open_text and path[0].titled == root.titled and (root.titled or path[0].size >= LEAST_TEXT)]
    for path in found:
        while path and not path[0].main:
            path[0].main, path = True, path[1]


def repeatable(root: Element) -> dict[int, int | None]:
    """Subtrees that could be a template, each with the longest text of the article around it, which tells articles apart.

    Subtrees inside and outside articles have different numbers.
    """
    found: dict[int, int | None] = {}
    stack: list[tuple[Element, int | None]] = [(root, None)]
    while stack:
        element, article = stack.pop()
        if element.dropped and not element.main:
            continue
        if element.tag in CONTENT:
            article = element.longest[1]
        elif not element.content and element.tag in REPEATABLE and element.children:
            found[element.hash ^ (article is not None)] = article
        stack += [(c, article) for c in element.children if isinstance(c, Element)]
    return found


def main_text(root: Element, templates: set[int]) -> str:
    """The page's text without dropped elements and templates.

    If a page has articles and only labels are left outside them, those go too, except for top headings.
    """
    blocks: list[tuple[str, bool, int]] = []
    words: list[str] = []
    unlinked = 0
    # None stands for the edge of a block; the flags say whether a node is in an article, a top heading and a link.
    stack: list[tuple[Element | str | None, bool, bool, bool]] = [(root, False, False, False)]
    while stack:
        node, inside, title, link = stack.pop()
        if node is None:
            if text := " ".join("".join(words).split()):
                blocks.append((text, inside or title, 0 if inside else unlinked))
            words, unlinked = [], 0
            continue
        if isinstance(node, str):
            words.append(node)
            unlinked += 0 if link else len(" ".join(node.split()))
            continue
        if not node.main and (node.dropped or not inside and not node.content and node.tag in SITE_ONLY or node.hash ^ inside in templates):
            continue
        within = (inside or node.tag in CONTENT, title or node.tag == "h1", link or node.tag == "a")
        before, after = ([(None, inside, title, link)], [(None, *within)]) if node.tag in BLOCKS else ([], [(" ", *within)] if node.tag == "br" else [])
        stack += [*after, *((c, *within) for c in reversed(node.children)), *before]
    whole = not root.content or any(unlinked >= LEAST_TEXT for _, _, unlinked in blocks)
    return "\n".join(text for text, kept, _ in blocks if whole or kept)


def _host(url: F.Column) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def template_subtrees(pages: DataFrame, least_pages: int = TEMPLATE_PAGES, least_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(host, templates): hashes of the subtrees on at least `least_pages` different pages, and `least_share` of all, of each host of `pages` (host, html)."""

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
                page = xxhash.xxh64_intdigest((html or "").encode("utf-8", "surrogatepass")) - (1 << 63)
                found.append((host, None, page))  # counts the host's pages
                found += [(host, subtree, page if article is None else article) for subtree, article in repeatable(parse(html)).items()]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], names=["host", "subtree", "page"])

    # Copies of one page or article count once, so the text they share is no template.
    met = pages.select("host", "html").mapInArrow(subtrees, "host string, subtree long, page long").distinct()
    path = fresh_path(pages.sparkSession, "page_subtrees")
    met.groupBy("host", "subtree").count().where(F.col("subtree").isNull() | (F.col("count") >= least_pages)).write.parquet(path)
    counts = pages.sparkSession.read.parquet(path)
    hosts = counts.where("subtree is null").select("host", F.col("count").alias("pages"))
    # The share bounds what is collected: a few times the subtrees of one page.
    return (counts.where("subtree is not null").join(hosts, "host").where(F.col("count") >= least_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("templates")))


def extract_main_text(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """page_id, url and text of every row of `pages` (page_id, url, html)."""
    pages = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(html), set(templates or ())) for html, templates in zip(*(batch.column(c).to_pylist() for c in ("html", "templates")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # The pages of a host meet its templates in several tasks, as one host may have most of the pages.
    templates = template_subtrees(pages, least_pages).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    dealt = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int"))
    return (dealt.join(templates, ["host", "share"], "left").select("page_id", "url", "html", "templates")
            .mapInArrow(extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
