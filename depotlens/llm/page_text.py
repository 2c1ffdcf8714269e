"""The main text of web pages, by a style tree of each site.

The element trees of a site's pages are laid over each other: elements with the
same path of tags and classes form one node. A node whose elements look alike and
say the same on all pages is part of the site's frame; one that differs from page
to page holds content. Entropies over the pages measure both. A page's text is
what remains of its article without frame nodes, where these say what they say on
many pages, and without the elements that say themselves that they are menus,
adverts, forms and the like.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Set
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.rows import stored

MIN_PAGES = 10  # different pages that a node must be seen on before its importance counts
FEW_PAGES = 3  # on sites with fewer pages than that, so many that a node must say the same on
LEAST_IMPORTANCE = 0.15
# Many pages share what a frame node says if they are MIN_PAGES, or half of those with the node if that is less,
# and at least this share of them, so that a node has a bounded number of such contents.
SHARED = 0.001
SITE_PARTS = 64  # parts into which the pages of one site are dealt when they meet their frame
CONTENT_WEIGHT = 0.9  # of what an element says, against how its inside is built

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[a-z/!?][^>]*>", re.S | re.I)
_MARKUP = re.compile(r"<[a-z/!?]", re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr img noscript object math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup "
    "msup mtext munder munderover semantics".split())
MAIN = frozenset({"article", "main"})
CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
NO_CONTENT_TAGS = frozenset("nav aside footer form button dialog menu head fieldset".split())
NO_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs toolbar pagination pager sidebar aside widget "
    "footer cookie cookies consent gdpr notice notification alert popup modal overlay "
    "comment comments commentlist respond reply replies disqus share sharing social newsletter subscribe signup "
    "login search form contentinfo complementary related".split())
PAGE_HEADER_NAMES = frozenset("header masthead topbar".split())
# Words that may stand before and after these in one name, as in site-footer or comment-area.
PLACES = frozenset("site page main top bottom left right primary secondary global".split())
HOLDERS = frozenset("area bar box container inner items links list section slot unit wrap wrapper".split())
NEVER_BY_NAME = frozenset("html body main article".split())
IN_HEAD = frozenset("base link meta".split())  # besides elements that are skipped whole
# An open element of the first kind ends when one of the second kind begins.
IMPLIED_END = {"p": CONTENT | frozenset("div ul ol dl table section article hr".split()), "li": {"li"},
               "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
               "option": {"option"}}


def _means(name: str, words: frozenset[str]) -> bool:
    """Whether a whole name says one of ``words``: has-sidebar and comments-open do not."""
    parts = re.sub(r"(?:[0-9]+x[0-9]+|[^a-z])+", " ", name).split()
    while parts and parts[0] in PLACES:
        del parts[0]
    return "".join(parts) in words or bool(parts) and parts[0] in words and all(p in words | HOLDERS for p in parts)


@lru_cache(maxsize=65536)
def _judged(names: str) -> tuple[bool, bool, bool]:
    """Whether an element's names say that it is no content, a header, or the main part."""
    each = names.split()
    no_content = any(_means(n, NO_CONTENT_NAMES) for n in each)
    main = "main" in each or not no_content and "main" in re.split(r"[^a-z]+", names)
    return no_content, any(_means(n, PAGE_HEADER_NAMES) for n in each), main


def _tokens(source: str) -> Iterator[re.Match]:
    """Tags, comments and elements without text, in page order.

    After the last '>' only a comment can begin, so no tag is looked for there:
    each try would read on to the end of the page.
    """
    at, last = 0, source.rfind(">") + 1
    while begin := _MARKUP.search(source, at, last):
        token = _TOKEN.match(source, begin.start())
        if token:
            yield token
        at = (token or begin).end()
    comment = source.find("<!--", at)
    if comment >= 0:
        yield _TOKEN.match(source, comment)


class Page:
    """A page as runs of text with their element paths, in page order."""

    def __init__(self, source: str):
        self.runs: list[tuple[str, bool, bool, str]] = []  # path, in the article, content, text
        self.children: dict[str, list[str]] = {}
        # while reading, runs and open elements have the number of their article (0: none) and
        # those of the elements around them whose names say that they are no content
        self.read: list[tuple[str, int, bool, tuple[int, ...], str]] = []
        self.open: list[tuple[str, str, int, bool, tuple[int, ...]]] = [("", "", 0, True, ())]
        self.articles: list[tuple[str, tuple[int, ...]]] = [("", ())]  # tag, named elements around it
        self.named = 0
        at = 0
        for token in _tokens(source):
            self._text(source[at:token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag and token["end"]:
                self._end(tag)
            elif tag:
                self._start(tag, token["attrs"])
        self._text(source[at:])
        around = self._around_article()
        self.runs = [(path, article > 0, content and around.issuperset(named), text)
                     for path, article, content, named, text in self.read]

    def _around_article(self) -> frozenset[int]:
        """Named elements that hold the page's article, and so are content whatever their names say.

        That is an article outside all such elements, or else the one that says most.
        """
        said: Counter[int] = Counter()
        for _, article, content, named, text in self.read:
            if article and content and named == self.articles[article][1] and text.strip():
                said[article] += len(text)
        if not said:
            return frozenset()
        return frozenset(self.articles[max(said, key=lambda i: (self.articles[i] == ("article", ()), said[i]))][1])

    def _text(self, text: str) -> None:
        if text:
            if self.open[-1][0] == "head" and text.strip():
                del self.open[-1]
            _, *place = self.open[-1]
            self.read.append((*place, html.unescape(text) if "&" in text else text))

    def _break(self) -> None:
        _, *place = self.open[-1]
        self.read.append((*place, " "))

    def _start(self, tag: str, attrs: str) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            del self.open[-1]
        if tag not in INLINE:
            for i in range(len(self.open) - 1, 0, -1):
                inside = self.open[i][0]
                if tag in IMPLIED_END.get(inside, ()):
                    del self.open[i:]
                    break
                if inside not in INLINE:
                    break
            self._break()
        if tag in VOID:
            return
        _, path, article, content, named = self.open[-1]
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attrs)).lower() if attrs else ""
        no_content, header, main = _judged(names) if names else (False, False, False)
        content = content and tag not in NO_CONTENT_TAGS and (article > 0 or tag != "header")
        if (no_content or header and not article) and tag not in NEVER_BY_NAME and "main" not in names.split():
            self.named += 1
            named = (*named, self.named)
        if tag in MAIN or main and not article:
            self.articles.append((tag, named))
            article = len(self.articles) - 1
        if tag not in INLINE or names:
            self.children.setdefault(path, []).append(tag)
            path = f"{path}/{tag}.{re.sub(r'[0-9]+', '', names)}" if names else f"{path}/{tag}"
        self.open.append((tag, path, article, content, named))

    def _end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE:
                    self._break()
                del self.open[i:]
                break
        if tag not in INLINE:
            self._break()

    def text(self, frame: Mapping[str, Set[bytes]] = {}) -> str:
        """The article's text, or the whole page's if it marks none, without frame nodes.

        ``frame`` has the content hashes by which each node is frame; a node that
        says something else here stays.
        """
        article = any(a and c and t.strip() for _, a, c, t in self.runs)
        runs = [(p, t) for p, a, c, t in self.runs if c and (a or not article)]
        if frame:
            here = [f for f, texts in self._said(frame).items() if _content_hash(texts) in frame[f]]
            inner = [(p, t) for p, t in runs if not any(p == f or p.startswith(f + "/") for f in here)]
            runs = inner if any(t.strip() for _, t in inner) else runs
        return " ".join("".join(t for _, t in runs).split())

    def _said(self, nodes: Mapping[str, object] | None = None) -> dict[str, list[str]]:
        """The texts within each node, or within each of ``nodes``."""
        said: dict[str, list[str]] = {}
        for path, _, content, text in self.runs:
            if content and text.strip():
                steps = path.split("/")
                for depth in range(2, len(steps) + 1):
                    node = "/".join(steps[:depth])
                    if nodes is None or node in nodes:
                        said.setdefault(node, []).append(text)
        return said

    def nodes(self) -> Iterator[tuple[str, bytes, bytes]]:
        """Path, content hash and hash of the children's tags for every node that may be frame."""
        for path, texts in self._said().items():
            tag = path.rpartition("/")[2].partition(".")[0]
            if tag not in CONTENT | MAIN and tag not in ("html", "body"):
                yield path, _content_hash(texts), _short(" ".join(self.children.get(path, ())))


def _short(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()


def _content_hash(texts: list[str]) -> bytes:
    return _short(" ".join("".join(texts).split()))


def site_frames(pages: DataFrame) -> DataFrame:
    """Frame nodes per site and what they say on many pages, as (site, frame: array of (path, said)), from rows of (site, html).

    Pages with the same main text count once. With m pages, of which c share a
    content (or build), the importance is the entropy of these shares over log m:
    0 if all are alike, 1 if all differ. On a site with few pages, a node is frame
    if it says the same on all pages that have it.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(source)
                main = _short(page.text())
                rows.extend((site, path, main, said, built) for path, said, built in page.nodes())
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.binary()] * 3)],
                names=["site", "path", "main", "said", "built"])

    seen = pages.mapInArrow(nodes, "site string, path string, main binary, said binary, built binary")
    # written, so that the counts below don't read every page again
    once = stored(seen.groupBy("site", "path", "main").agg(F.min("said").alias("said"), F.min("built").alias("built")), "nodes")

    def shares(kind: str) -> DataFrame:
        return once.groupBy("site", "path", kind).agg(F.count("*").alias("c"))

    def importance(kind: str) -> DataFrame:
        m = F.sum("c")
        return shares(kind).groupBy("site", "path").agg(
            m.alias("pages"), F.count("*").alias("different"), ((F.log(m) - F.sum(F.col("c") * F.log("c")) / m) / F.log(F.greatest(m, F.lit(2)))).alias(f"by_{kind}"))

    scored = importance("said").join(importance("built").drop("pages", "different"), ["site", "path"])
    low = CONTENT_WEIGHT * F.col("by_said") + (1 - CONTENT_WEIGHT) * F.col("by_built") < LEAST_IMPORTANCE
    small = once.groupBy("site").agg(F.approx_count_distinct("main").alias("n")).where(F.col("n") < MIN_PAGES).select("site")
    same = scored.where(F.col("pages").between(FEW_PAGES, MIN_PAGES - 1) & (F.col("different") == 1)).join(small, "site", "left_semi")
    nodes = scored.where((F.col("pages") >= MIN_PAGES) & low).unionByName(same).select("site", "path", "pages")
    many = F.greatest(F.least(F.lit(MIN_PAGES), F.col("pages") / 2), F.col("pages") * SHARED)
    return (shares("said").join(nodes, ["site", "path"]).where(F.col("c") >= many)
            .groupBy("site").agg(F.collect_list(F.struct("path", "said")).alias("frame")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return id, url, text and n_chars for every page.

    Character references are decoded, white space becomes single spaces, and
    blocks follow each other in page order. A null or empty page has an empty
    text. Pages without a url form one site. Repeated rows give repeated results.
    """
    site = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(site.alias("site"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    frames = site_frames(rows.select("site", "html")).select(
        F.col("site").alias("of"), "frame", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))).alias("part"))

    def by_path(frame: list[dict] | None) -> dict[str, set[bytes]]:
        out: dict[str, set[bytes]] = {}
        for node in frame or ():
            out.setdefault(node["path"], set()).add(node["said"])
        return out

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(source).text(by_path(frame))
                     for source, frame in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["id", "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(frames, (F.col("site") == F.col("of")) & (
        F.pmod(F.xxhash64("id", "html"), F.lit(SITE_PARTS)) == F.col("part")), "left").select("id", "url", "html", "frame")
    return joined.mapInArrow(texts, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col)
