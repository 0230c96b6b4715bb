"""Main text of web pages, from parser events and text density.

The standard library's HTML parser is fed once. Its events cut the page into lines,
one per block element, and count the text and the tags of each. Text inside elements
that are no article text by their tag, role or class (menus, page headers, footers,
sidebars, notices, adverts, forms, comments) is passed over. A class or id counts only
where it does not name a wrapper around the article. The ratio of text to
tags is smoothed over neighbouring lines with a Gaussian kernel, and a threshold
parts dense lines, which mark running text, from sparse ones. The article and main
elements, or else the smallest element that holds all dense text, are the content
region; every line in it is kept, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import read

# Elements that begin and end a line of text.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead
    title tr ul
""".split())
# Elements that part words inside a line.
GAPS = frozenset("br td th".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never article text.
SKIPPED = frozenset("""
    aside audio button canvas datalist footer head iframe math menu noscript object option script select style svg
    template textarea title video
""".split())
SKIPPED_ROLES = frozenset("alert complementary contentinfo menu menubar navigation search".split())
# Elements and roles that are page furniture unless they wrap the article: some pages stand in one form or
# dialog, or never close their menu.
WRAPPING = frozenset("dialog form nav".split())
# Words of a class or id that name page furniture.
SKIPPED_NAMES = frozenset("""
    ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr
    menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies sharing
    sidebar signup sponsor sponsored subscribe toolbar
""".split())
# Names and tags that are page furniture only outside the article.
PAGE_NAMES = frozenset("banner header masthead".split())
ARTICLE = frozenset(("article", "main"))
# Elements that belong to the running text they stand beside.
BESIDE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
SPACE = re.compile(r"\s+")
TAG_START = re.compile(r"<[a-zA-Z/!?]")


class PageLines(HTMLParser):
    """Collects the lines of a page as (text, number of tags, number of the enclosing block).

    Blocks are numbered as they open, so a block's number is above its parent's; 0 is
    the page itself. ``parent`` and ``tag_of`` describe them. Elements named like page
    furniture are numbered likewise; :meth:`settle` decides which of them to pass over
    when the page is complete, and fills ``lines``.
    """

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, int, int]] = []
        self.parent, self.tag_of = [0], [""]
        self.outer, self.wraps = [0], [True]  # of each named element: the next one around it, and if it holds an article
        self.has_article = False
        self.open = [("", 0, False, 0)]  # tag, block, whether its text is passed over, and named element
        self.depth: Counter[str] = Counter()
        self.cut: list[tuple[list[tuple[str, int]], Counter[int], int]] = []
        self.pieces: list[tuple[str, int]] = []
        self.tags: Counter[int] = Counter()

    def end_line(self) -> None:
        if any(not text.isspace() for text, _ in self.pieces):
            self.cut.append((self.pieces, self.tags, self.open[-1][1]))
            self.pieces, self.tags = [], Counter()
        self.pieces.clear()

    def lines_of(self, shown: list[bool]) -> list[tuple[str, int, int]]:
        """The lines without the text and tags of named elements that are not ``shown``."""
        lines, tags = [], 1
        for pieces, counts, block in self.cut:
            tags += sum(n for name, n in counts.items() if shown[name])
            if text := SPACE.sub(" ", "".join(text for text, name in pieces if shown[name])).strip():
                lines.append((text, tags, block))
                tags = 1
        return lines

    def settle(self) -> None:
        """Fill ``lines``, passing over named elements unless they wrap an article.

        On a page without article and main elements, an element with most of the dense
        text counts as such a wrapper.
        """
        wraps = self.wraps
        if len(wraps) > 1 and not self.has_article:
            everything = self.lines_of([True] * len(wraps))
            held = [0] * len(wraps)
            if everything:
                texts = [cut for cut in self.cut if "".join(text for text, _ in cut[0]).strip()]
                for (pieces, _, _), is_dense in zip(texts, dense(text_ratios(everything))):
                    for text, name in pieces if is_dense else ():
                        held[name] += len(text)
            for at in range(len(held) - 1, 0, -1):
                held[self.outer[at]] += held[at]
            wraps = [2 * n > held[0] for n in held]
        shown = [True]
        for at in range(1, len(wraps)):
            shown.append(wraps[at] and shown[self.outer[at]])
        self.lines = self.lines_of(shown)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if tag in ("p", "li", "tr"):  # one of them ends the one before
                self.close_tag(tag)
        elif tag in GAPS:
            self.pieces.append((" ", 0))
        _, block, skipped, name = self.open[-1]
        if not skipped:
            self.tags[name] += 1
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.parent.append(block)
            self.tag_of.append(tag)
            block = len(self.parent) - 1
        skipped = skipped or self.is_furniture(tag, dict(attrs))
        if not skipped and tag not in ("html", "body"):
            named = self.is_named_furniture(tag, dict(attrs))
            if tag in ARTICLE and not self.depth["article"]:
                # A comment can be an article too, but a page's first article is no comment.
                if not named or not self.has_article:
                    self.mark_wrappers(name)
                self.has_article = True
            elif named:
                self.outer.append(name)
                self.wraps.append(False)
                name = len(self.outer) - 1
        self.open.append((tag, block, skipped, name))
        self.depth[tag] += 1

    def mark_wrappers(self, name: int) -> None:
        while not self.wraps[name]:
            self.wraps[name] = True
            name = self.outer[name]

    def is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in ("html", "body") or tag in ARTICLE and not self.depth["article"]:
            return False
        return (attrs.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in attrs

    def is_named_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        names = {tag, *re.split(r"[^a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())}
        return bool({tag, (attrs.get("role") or "").lower()} & WRAPPING or names & SKIPPED_NAMES or names & PAGE_NAMES and not any(self.depth[t] for t in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in GAPS:
            self.pieces.append((" ", 0))
        if not self.open[-1][2]:
            self.tags[self.open[-1][3]] += 1
        self.close_tag(tag)

    def close_tag(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all it holds; an inline tag or a paragraph not past its block."""
        if not self.depth[tag]:
            return
        local = tag not in BLOCKS or tag in ("p", "li", "tr")
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.depth.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                return
            if local and self.open[i][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append((data, self.open[-1][3]))


def text_ratios(lines: list[tuple[str, int, int]]) -> np.ndarray:
    return np.array([len(text) / tags for text, tags, _ in lines])


def dense(ratios: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Mask of the lines whose smoothed text-to-tag ratio reaches the deviation over the page."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / smoothing) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[3:-3]
    return smooth >= min(smooth.std(), smooth.max())


def content_region(page: PageLines) -> np.ndarray:
    """Mask of the blocks that hold the article.

    These are all article and main elements if most dense text is in them, else the
    smallest element that holds all dense text. Headings and paragraphs that stand
    beside that element, or beside one around it, belong to it.
    """
    lengths = np.array([len(text) for text, _, _ in page.lines], dtype=np.int64)
    weight = np.zeros(len(page.parent), dtype=np.int64)
    np.add.at(weight, [at for _, _, at in page.lines], lengths * dense(text_ratios(page.lines)))
    in_article = np.array([tag in ARTICLE for tag in page.tag_of])
    for at in range(1, len(weight)):
        in_article[at] |= in_article[page.parent[at]]
    if 2 * weight[in_article].sum() > weight.sum():
        return in_article
    for at in range(len(weight) - 1, 0, -1):
        weight[page.parent[at]] += weight[at]
    around = weight == weight[0]  # a chain of elements from the page down to the region
    region = int(np.flatnonzero(around)[-1])
    inside = np.zeros(len(weight), dtype=bool)
    inside[region] = True
    for at in range(1, len(weight)):
        beside = around[page.parent[at]] and page.tag_of[at] in BESIDE
        inside[at] |= inside[page.parent[at]] or beside
    return inside


def closed_markup(html: str) -> str:
    """The page with its unfinished markup settled as browsers do, so that parsing takes linear time.

    A tag cut off by the end of the page goes; marked sections, and comments that never
    end, reach to the next ``>``.
    """
    if cut := TAG_START.search(html, html.rfind(">") + 1):
        html = html[:cut.start()]
    ended = html.rfind("-->") + 1
    return (html[:ended] + html[ended:].replace("<!--", "<!")).replace("<![", "<! [")


def main_text(html: str | None) -> str:
    """The article text of a page, blocks joined by an empty line; empty for a page without text."""
    page = PageLines()
    page.feed(closed_markup(html or ""))
    page.close()
    page.end_line()
    page.settle()
    if not page.lines:
        return ""
    inside = content_region(page)
    return "\n\n".join(text for text, _, at in page.lines if inside[at])


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, ``text`` and ``n_chars``, its code points.

    The whole html is read. Null, empty and text-free pages give an empty text; repeated
    rows are treated alike.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in html], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read(spark, root, "pages"))
