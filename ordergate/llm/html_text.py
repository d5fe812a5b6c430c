"""The main text of web pages, found by scoring the element tree.

Each page becomes a tree of elements.  Elements that never hold an article
(menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles,
reader comments) are cut away by tag, role or name.  Every paragraph left
passes points for its length and its commas to its ancestors, less with each
level and less the more of it is links.  The ancestor with most points is the
container.  An ``article`` around it is taken whole.  Otherwise an article may
lie in several sections, so the container's ancestors are climbed as far as
they hold other paragraphs, and on each level the siblings that are not mostly
links join it.

A block's white space becomes single spaces, and blocks follow each other in
page order with one space between.  No block is left out for being short.

One page is parsed at a time inside its task, so memory is bounded by the
largest page, and no rows are shuffled.  A null or empty page, or one without
text, gives an empty text.  Repeated rows are each extracted; columns other
than the id, the address and the page are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold no article text.
CUT_TAGS = frozenset(
    "head script style noscript template iframe object svg math canvas audio video nav footer aside form button select"
    " textarea dialog menu datalist".split()
)
CUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: First or last words of class names and ids that mark such elements.
CUT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb"
    " breadcrumbs pagination pager header masthead footer sidebar aside widget widgets cookie cookies consent gdpr notice"
    " notification alert popup modal overlay newsletter subscribe subscription signup login search share sharing social"
    " related recommended recommendations comment comments disqus respond reply replies toolbar skip".split()
)
KEPT_TAGS = frozenset("html body main".split())
#: An opening tag ends the open elements named here, up to the nearest of the second group.
ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "option": ("option", "select datalist"),
}
ENDS = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in ENDS.items()}
PARAGRAPH = (frozenset(["p"]), frozenset("td th table button object".split()))
COMMA = re.compile("[,،、，]")
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


def names_cut(names: str) -> bool:
    """Whether a class or id names an element that holds no article text."""
    for name in names.split():
        words = [word.lower() for word in WORD.findall(name)]
        if words and words[0] not in ("has", "with", "no", "is") and (words[0] in CUT_NAMES or words[-1] in CUT_NAMES):
            return True
    return False


class Page(HTMLParser):
    """The element tree of one page; elements are numbered in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.cut, self.named = ["html"], [-1], [False], [False]
        self.open = [0]
        self.texts: list[tuple[int, str]] = []
        self.feed(html)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _end(self, ends: frozenset[str], within: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in within:
                return
            if tag in ends:
                del self.open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag != "br":
                self._end(*PARAGRAPH)
            if tag in ENDS:
                self._end(*ENDS[tag])
        if tag in VOID:
            self.texts.append((self.open[-1], " "))
            return
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.open.append(len(self.tags) - 1)
        site_header = tag == "header" and not any(self.tags[at] in ("article", "main") for at in self.open)
        if not attrs:
            self.cut.append(tag in CUT_TAGS or site_header)
            self.named.append(False)
            return
        values = {name: value or "" for name, value in attrs}
        style = values.get("style", "").replace(" ", "")
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in style
        self.cut.append(tag in CUT_TAGS or site_header or hidden or values.get("role", "").lower() in CUT_ROLES)
        self.named.append(tag not in KEPT_TAGS and names_cut(f"{values.get('class', '')} {values.get('id', '')}"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash ends only void elements; others stay open, as in browsers.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[depth]]
            if found == tag:
                del self.open[depth:]
                return
            if tag in INLINE and found not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def main_text(self) -> str:
        tags, parents, count = self.tags, self.parents, len(self.tags)
        length = [0] * count
        for at, text in self.texts:
            length[at] += len(text.strip())
        # A name doesn't cut what holds the article itself, such as "page-with-sidebar".
        holds = [tags[at] in ("main", "h1", "article") and not self.named[at] for at in range(count)]
        for at in range(count - 1, 0, -1):
            holds[parents[at]] = holds[parents[at]] or holds[at]
        cut = list(self.cut)
        for at in range(1, count):
            cut[at] = cut[at] or cut[parents[at]] or (self.named[at] and not holds[at])
        if not any(length[at] for at in range(count) if not cut[at]):
            cut = [False] * count
            for at in range(1, count):
                cut[at] = self.cut[at] or cut[parents[at]]

        block = list(range(count))
        linked = [tag == "a" for tag in tags]
        for at in range(1, count):
            if tags[at] in INLINE:
                block[at] = block[parents[at]]
                linked[at] = linked[at] or linked[parents[at]]
        text_in, links_in, commas = [0] * count, [0] * count, [0] * count
        for at, text in self.texts:
            if not cut[at]:
                text_in[block[at]] += len(text.strip())
                links_in[block[at]] += linked[at] and len(text.strip())
                commas[block[at]] += len(COMMA.findall(text))
        points = [0.0] * count
        for at in range(count):
            if text_in[at]:
                given = (1 + commas[at] + min(text_in[at] / 100, 3)) * (1 - links_in[at] / text_in[at])
                above, share = parents[at] if parents[at] >= 0 else at, 1.0
                for level in range(1, 5):
                    points[above] += given * share
                    above, share = parents[above], 1 / (2 * level)
                    if above < 0:
                        break
        # Own text that is no heading and not mostly links, and how many such pieces an element and its children hold.
        plain = [2 * links_in[at] < text_in[at] and tags[at] not in HEADINGS for at in range(count)]
        holders, told = [int(own) for own in plain], [False] * count
        for at in range(count - 1, 0, -1):
            text_in[parents[at]] += text_in[at]
            links_in[parents[at]] += links_in[at]
            told[at] = holders[at] > 0 and 2 * links_in[at] < text_in[at]
            holders[parents[at]] += told[at]
        best = max(range(count), key=lambda at: (points[at], -at))
        above = best
        while above >= 0:
            best = above if tags[above] == "article" else best
            above = parents[above]

        path, climbed = [best], 1
        while tags[best] != "article" and parents[path[-1]] >= 0:
            path.append(parents[path[-1]])
            if holders[path[-1]] > told[path[-2]]:
                climbed = len(path)
        around = set(path[1:climbed])
        levels = {parents[at] for at in path[:climbed]} if tags[best] != "article" else set()
        kept = [False] * count
        kept[best] = True
        for at in range(1, count):
            beside = parents[at] in levels and at not in around and 2 * links_in[at] < text_in[at]
            kept[at] = not cut[at] and (kept[at] or kept[parents[at]] or beside)
        pieces, last = [], -1
        for at, text in self.texts:
            if kept[at] or (block[at] in around and plain[block[at]] and not cut[at]):
                pieces += [text] if block[at] == last else [" ", text]
                last = block[at]
        return " ".join("".join(pieces).split())


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every page: ``id``, the columns in ``keep``, ``text``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py().decode("utf-8", "replace")).main_text() for html in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["kept"], pa.array(texts, pa.string())], ["id", "kept", "text"])

    held = F.struct(*[F.col(name) for name in keep]) if keep else F.struct(F.lit(True).alias("page"))
    row = F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("text"), held.alias("kept"))
    rows = pages.select(row.alias("row")).select("row.*")
    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "kept"))
    texts = rows.mapInArrow(extract, f"{schema}, text string")
    return texts.select("id", *[F.col("kept").getField(name).alias(name) for name in keep], "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text and its length in code points."""
    texts = extract_text(read(spark, data_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
