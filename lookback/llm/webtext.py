"""Main text of web pages by removing site templates.

Every box of a page (an element that holds others, not a heading, a paragraph or
a word of one) is hashed by its place, its text and the elements in it. Spark
counts, per host, on how many different pages a box stands; one that recurs on many
pages of its host is part of the site's template and is deleted. Copies of a page
count once. What remains is read by structure:
menus, notices, adverts, forms and the like are left out by their tags, roles and
class names, and if the page marks its article, only that is kept, whatever the
elements around it are called.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.plans.storage import broadcast_if_bounded, checkpointed

# A subtree is a template part if it stands on MANY_PAGES of its host, or on
# MIN_PAGES that make up MIN_SHARE of a smaller host's pages.
MANY_PAGES = 50
MIN_PAGES = 5
MIN_SHARE = 0.3

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s"'=/>][^\s=/>]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?|"[^"]*"|'[^']*'""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp noscript iframe noembed noframes".split())
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# A start tag of the key closes an open element of the value, unless one of SCOPES lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
CLOSES |= {"option": {"option"}} | {t: {"p"} for t in BLOCK - set("li dt dd tr td th caption tbody thead tfoot".split())}
SCOPES = set("table ul ol dl div article section main body html nav aside footer header form button".split())
# Blocks of running text, which are only deleted with a box around them.
PROSE = set("h1 h2 h3 h4 h5 h6 p li dt dd td th tr caption figcaption legend summary blockquote pre hr body html".split())
MAIN = {"article", "main"}
DROPPED = set(
    "head nav footer aside form button select option dialog menu template object embed svg canvas audio video map".split()
)
DROPPED_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
DROPPED_NAMES = set(
    "ad ads adv advert advertisement advertising adsense sponsor sponsored promo promotion nav navbar navigation menu "
    "submenu sidebar footer breadcrumb breadcrumbs cookie cookies consent gdpr notice notification popup modal overlay "
    "newsletter subscribe signup login share sharing social related recommended comment comments disqus respond reply "
    "replies pagination pager toolbar widget masthead topbar skip".split()
)


# Class names that start so tell what an element has around or in it, not what it is.
MODIFIERS = set("no non with without has".split())


def _attributes(text: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return found


def _is_dropped(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether an element is no part of an article by its tag or role, or hidden."""
    if tag in DROPPED or (tag == "header" and not in_main):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style", "")))
        or attributes.get("role", "").lower() in DROPPED_ROLES
    )


def _is_named_so(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether an element's class or id names something beside an article."""
    if tag in ("html", "body"):
        return False
    for value in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [p.lower() for p in NAME_PARTS.findall(value)]
        if parts and parts[0] not in MODIFIERS and (DROPPED_NAMES.intersection(parts) or ("header" in parts and not in_main)):
            return True
    return False


class Subtree:
    """A running hash of an open element, and whether it has any text."""

    def __init__(self, path: str):
        self.path, self.digest, self.filled = xxhash.xxh64_hexdigest(path), xxhash.xxh64(path), False

    def add(self, content: str) -> None:
        self.digest.update(content)
        self.digest.update("\0")
        self.filled = True


class Page:
    """Reads a page's markup once: ``pieces`` are its texts in order, ``None``
    at the bounds of blocks; ``subtrees`` the hashes of boxes outside the
    marked article. Subtrees in ``templates`` are deleted as they close."""

    def __init__(self, html: str | None, templates: frozenset[int] = frozenset()):
        self.pieces: list[tuple[str, int | None] | None] = []
        self.subtrees: set[int] = set()
        self._templates = templates
        # Open elements: tag, first piece, subtree, dropped, in which
        # article, dropped for good, and how many elements down to here are named
        # as something else. An article is known by that number where it starts.
        self._open: list[tuple[str, int, Subtree, bool, int | None, bool, int]] = [("", 0, Subtree(""), False, None, False, 0)]
        self._read(html or "")

    def _read(self, html: str) -> None:
        at = 0
        while match := TAG.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(html, at)
                at = end.end()
                continue
            self._start(tag, attributes)
        self._text(html[at:])
        self._close_to(1)

    def _text(self, text: str) -> None:
        if text and not text.isspace():
            self._open[-1][2].add(text)
            if not self._open[-1][3]:
                self.pieces.append((text, self._open[-1][4]))
        elif text:
            self.pieces.append((" ", self._open[-1][4]))

    def _start(self, tag: str, attributes: str) -> None:
        if closed := CLOSES.get(tag):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] in closed:
                    self._close_to(depth)
                    break
                if self._open[depth][0] in SCOPES:
                    break
        if tag in BLOCK:
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append((" ", self._open[-1][4]))
        if tag in VOID:
            return
        _, _, _, dropped, article, gone, names = self._open[-1]
        known = _attributes(attributes) if attributes else {}
        marked = tag in MAIN or known.get("role", "").lower() == "main"
        in_main = article is not None or marked
        gone = gone or _is_dropped(tag, known, in_main)
        named = bool(known) and _is_named_so(tag, known, in_main)
        names += named
        if marked and not gone and (dropped or named or article is None):
            dropped, article = False, names
        else:
            dropped = dropped or gone or named
        self._open.append((tag, len(self.pieces), Subtree(f"{self._open[-1][2].path}/{tag}"), dropped, article, gone, names))

    def _end(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close_to(depth)
                return

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, piece, subtree, _, article, _, _ = self._open.pop()
            if subtree.filled:
                number = subtree.digest.intdigest() - (1 << 63)
                self._open[-1][2].add(f"{tag}{number}")
                if article is None and tag in BLOCK - PROSE:
                    self.subtrees.add(number)
                    if number in self._templates:
                        del self.pieces[piece:]
            if tag in BLOCK:
                self.pieces.append(None)

    def text(self) -> str:
        """The blocks' texts, white space collapsed, joined by line ends."""
        # Articles within lists of related ones or comments only count if there is no other.
        article = min((p[1] for p in self.pieces if p and p[1] is not None and not p[0].isspace()), default=None)
        blocks: list[list[str]] = [[]]
        for piece in self.pieces:
            if piece is None:
                blocks.append([])
            elif article is None or piece[1] == article:
                blocks[-1].append(piece[0])
        lines = (" ".join(unescape("".join(b)).split()) for b in blocks if b)
        return "\n".join(line for line in lines if line)


def host_of(url: F.Column) -> F.Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def template_subtrees(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, templates``: the hashes of each page's subtrees that recur on
    many pages of its host; pages without any are left out."""
    kind = pages.schema["page_id"].dataType.simpleString()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(Page(h).subtrees) for h in batch["html"]]
            content = [xxhash.xxh64_intdigest(h or "") - (1 << 63) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "host": batch["host"], "content": content, "subtrees": found})

    hashes = checkpointed(
        spark,
        pages.select("page_id", host_of(F.col("url")).alias("host"), "html").mapInPandas(
            hashed, f"page_id {kind}, host string, content bigint, subtrees array<bigint>"
        ),
        "page-subtrees",
    )
    different = hashes.dropDuplicates(["host", "content"])
    sizes = different.groupBy("host").agg(F.count("*").alias("pages"))
    each = hashes.select("page_id", "host", F.explode("subtrees").alias("subtree"))
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES)
    recurring = checkpointed(
        spark, counts.join(sizes, "host").where(F.col("n") >= F.least(F.lit(MANY_PAGES), MIN_SHARE * F.col("pages"))).select("host", "subtree"), "templates"
    )
    return each.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("templates"))


def extract(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per page (``pages``: ``page_id, url, html``).

    Null or empty html gives an empty text; pages without a host form one host;
    broken markup is read as far as it goes; an empty table gives an empty
    result; other columns are ignored; repeated rows each come back."""
    templates, _ = broadcast_if_bounded(checkpointed(spark, template_subtrees(spark, pages), "page-templates"))
    kind = pages.schema["page_id"].dataType.simpleString()

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                Page(h, frozenset(() if t is None else t)).text() for h, t in zip(batch["html"], batch["templates"])
            ]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found})

    return (
        pages.select("page_id", "url", "html")
        .join(templates, "page_id", "left")
        .mapInPandas(texts, f"page_id {kind}, url string, text string")
    )
