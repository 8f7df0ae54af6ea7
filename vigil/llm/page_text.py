"""Main text of web pages."""

from __future__ import annotations

from collections.abc import Collection
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import ship_package
from vigil.sources.tables import read_table

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold other blocks; a page is a tree of these.
CONTAINERS = frozenset("article aside body div dialog figure footer form header main nav section".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset("aside button dialog footer form head iframe nav noscript script select style svg template textarea title".split())
#: Whole class names and ids of notices, adverts, menus and readers' comments.
MARKS = frozenset(
    "ad ads ad-banner advert advertisement banner breadcrumb breadcrumbs comment comments comment-list cookie cookies cookie-banner"
    " cookie-notice disqus footer menu nav navbar navigation newsletter notice popup promo related related-articles related-posts share"
    " share-buttons sharing sidebar social social-links sponsor sponsored subscribe".split())
#: Elements that end where one of their own kind begins, and the element that holds them all.
SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Width of the smoothing, in blocks.
SIGMA = 1.0


class PageReader(HTMLParser):
    """Collects a page's blocks from the parser's events: text, tags in it, and the container it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [-1]  # of each container, by number; 0 is the page
        self.content = [False]  # whether a container is an article or the page's main part
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # every open element, its container, whether its text is skipped
        self.blocks: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((text, self.tags, self.open[-1][1]))
            self.text = []
        self.tags = 0

    def close_open(self, tags: set[str], until: Collection[str]) -> None:
        """End the innermost of ``tags`` and all in it, unless an element of ``until`` is further in."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                break
            if self.open[i][0] in until:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_open({"p"}, BLOCKS)  # a paragraph ends where a block begins
            if tag in SIBLINGS:
                self.close_open(*SIBLINGS[tag])
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, container, skipped = self.open[-1]
        marked = tag in SKIPPED or any(
            k in ("class", "id") and v and not MARKS.isdisjoint(v.lower().split()) for k, v in attrs)
        if tag == "body":
            marked = False
        if tag == "header" and not any(self.content[c] for _, c, _ in self.open):
            marked = True  # a page's header; an article's own header holds its title
        if tag in CONTAINERS:
            self.parents.append(container)
            self.content.append(tag in ("article", "main"))
            container = len(self.parents) - 1
        self.open.append((tag, container, skipped or marked))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        # a block's end also closes what was left open inside; other elements don't reach beyond their block
        self.close_open({tag}, () if tag in BLOCKS and tag != "p" else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self.end_block()


def smoothed_ratios(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """Characters per tag of each block, smoothed over its neighbours by a Gaussian."""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in blocks])
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def dense(ratios: np.ndarray) -> np.ndarray:
    """Split the ratios into a low and a high cluster; true for the high one."""
    threshold = ratios.mean()
    for _ in range(20):  # two-means in one dimension settles within a few steps
        high = ratios >= threshold
        if high.all():
            break
        moved = (ratios[high].mean() + ratios[~high].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return ratios >= threshold


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if the page has no text.

    Blocks with much text per tag show where the article is: around the smallest container with over
    half the text of such blocks.  If that stands in an article or main element, this is the article;
    otherwise it is the smallest container with nearly all such text.  All blocks of the article are
    returned, short ones too, except menus, adverts, forms and the like inside it.
    """
    reader = PageReader()
    reader.feed(html)
    reader.close()
    blocks = reader.blocks
    if not blocks:
        return ""
    weight = np.zeros(len(reader.parents))
    held = [set() for _ in blocks]
    for i, ((text, _, container), rich) in enumerate(zip(blocks, dense(smoothed_ratios(blocks)))):
        while container >= 0:
            held[i].add(container)
            weight[container] += len(text) * rich
            container = reader.parents[container]
    # containers are numbered from the outside in, so the last one is the smallest
    chosen = max(c for c in range(len(weight)) if weight[c] >= 0.9 * weight[0])
    region = max(c for c in range(len(weight)) if weight[c] > 0.5 * weight[0])
    while region >= 0:
        if reader.content[region]:
            chosen = region
        region = reader.parents[region]
    return "\n".join(text for (text, _, _), inside in zip(blocks, held) if chosen in inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars (code points) of every row of ``pages``.

    White space within a block becomes one space and blocks are joined by line breaks.  Null or
    empty html, and pages without text, give the empty text.  Unclosed and misplaced tags are
    tolerated.  Repeated rows stay; other columns are left out.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    found = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of the table pages."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
