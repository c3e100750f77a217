"""The main text of web pages, by boosted trees over the page's elements."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterflow.llm.boosting import BoostedTrees

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's body; a formula's annotations repeat it in another notation.
HIDDEN = set("script style noscript template head title svg iframe object select textarea button annotation annotation-xml".split())
#: Elements of formulas, which are part of the sentence around them whatever their names.
FORMULA = set("math maction maligngroup malignmark menclose merror mfenced mfrac mglyph mi mlabeledtr mlongdiv mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mscarries mscarry msgroup msline mspace msqrt msrow mstack mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Elements that flow inside a block of text; all others begin a block of their own.
INLINE = FORMULA | set("a abbr annotation annotation-xml b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What an element's name, class, id or role may call it that speaks against or for main text.
AGAINST = set("nav navigation menu footer header sidebar aside ad ads advert advertisement sponsored banner promo cookie consent notice alert comment comments reply form login subscribe newsletter share social related breadcrumb popup modal widget copyright complementary contentinfo".split())
FOR = set("article main content post entry story text body".split())
#: Words that only say what kind of box a named thing is in, and words that make a name tell a state of the page.
BOXES = set("area bar block body box buttons container content group holder inner item items links list outer panel posts section slot text unit widget wrap wrapper".split())
STATES = set("active closed disabled enabled has hidden is no open with without".split())

FEATURES = 15
#: Bytes of a page that the model may learn from; pages of any length are read.
LONGEST_EXAMPLE = 200_000
_SPACE = re.compile(r"\s+")
_TOKEN = re.compile(r"[a-z]+")


def called(name: str) -> str:
    """What a name such as `site-footer` or `commentList` calls its element; nothing if it tells a state.

    The last word says it, unless that is only a box: a `share-price` is a price, but
    `share-buttons` are for sharing.
    """
    words = _TOKEN.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
    if not words or STATES & set(words):
        return ""
    return next((word for word in reversed(words) if word not in BOXES), words[-1])


class Element:
    __slots__ = ("tag", "parent", "depth", "place", "against", "favour", "above_against", "above_for", "hidden", "own", "total", "linked", "tags", "children", "marks")

    def __init__(self, tag: str, attributes: list, parent: Element | None):
        self.tag, self.parent = tag, parent
        names = {tag, *(called(name) for k, v in attributes if k in ("class", "id", "role") and v for name in v.split())} if attributes else {tag}
        # Names of the whole body tell about the page, not about a part of it.
        self.against, self.favour = (len(names & AGAINST), len(names & FOR)) if tag != "body" else (0, 0)
        self.depth = parent.depth + 1 if parent else 0
        self.place = parent.children if parent else 0
        hides = any(k == "hidden" for k, _ in attributes)
        self.hidden = tag in HIDDEN or hides or (parent.hidden if parent else False)
        self.above_against = self.above_for = self.own = self.total = self.linked = self.tags = self.children = self.marks = 0
        if parent:
            parent.children += 1


class PageParser(HTMLParser):
    """Elements of a page in order, and its visible text in blocks.

    Inline elements belong to the block around them.  A new paragraph or list item
    ends an open one, and an end tag without its start is ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", [], None)
        self.elements, self.open, self.links = [self.root], [(self.root, "html")], 0
        self.blocks: list[tuple[Element, list[tuple[Element, str]]]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "html":
            return
        block = self.open[-1][0]
        telling = ("hidden",) if tag in FORMULA else ("class", "id", "role", "hidden")
        if tag in INLINE and not {tag, block.tag} & HIDDEN and not any(k in telling for k, _ in attributes):
            block.tags += tag not in FORMULA
            if tag == "br" and self.blocks:
                self.blocks[-1][1].append((block, " "))
            if tag not in VOID:
                self.open.append((block, tag))
                self.links += tag == "a"
            return
        if tag not in INLINE:
            same = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}.get(tag, {"p"})
            around = next((name for _, name in reversed(self.open) if name not in INLINE), "")
            if around in same:
                self.handle_endtag(around)
            elif around == "p":
                self.handle_endtag("p")
        element = Element(tag, attributes, self.open[-1][0])
        self.elements.append(element)
        if tag not in VOID:
            self.open.append((element, tag))
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][1] == tag:
                self.links -= sum(name == "a" for _, name in self.open[at:])
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][1] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        block = self.open[-1][0]
        if block.hidden:
            return
        size = len(data.strip())
        block.own += size
        block.linked += size if self.links else 0
        block.marks += data.count(".") + data.count(",")
        around = block
        while around.tag in INLINE and around.parent:
            around = around.parent
        if self.blocks and self.blocks[-1][0] is around:
            self.blocks[-1][1].append((block, data))
        else:
            self.blocks.append((around, [(block, data)]))


def landmark(page: PageParser) -> Element | None:
    """The longest article or main element that no name speaks against, or else the longest element named like one."""
    good = [e for e in page.elements if e.favour and not e.against and e.total]
    return max([e for e in good if e.tag in ("article", "main")] or good, key=lambda e: e.total, default=None)


def spare_wrappers(page: PageParser) -> None:
    """Count the names around each element; what holds the article is not condemned by its own name."""
    around = landmark(page)
    while around and around.parent:
        around = around.parent
        around.against = 0
    for e in page.elements[1:]:
        e.above_against, e.above_for = e.parent.above_against + e.parent.against, e.parent.above_for + e.parent.favour


def element_features(page: PageParser) -> np.ndarray:
    """One row per element: text and link density below it, named tokens, depth, and its siblings."""
    for e in page.elements:
        e.total = e.own
    for e in reversed(page.elements[1:]):
        up = e.parent
        up.total += e.total
        up.linked += e.linked
        up.tags += e.tags + 1
        up.marks += e.marks
    spare_wrappers(page)
    whole = page.root.total + 1
    rows = [
        (math.log1p(e.total), math.log1p(e.own), e.linked / (e.total + 1), e.tags / (e.total + 1), e.marks / (e.total + 1), e.total / whole, e.depth,
         e.place, e.parent.children if e.parent else 1, e.total / (e.parent.total + 1) if e.parent else 1, e.against, e.favour, e.above_against, e.above_for, e.tag == "li")
        for e in page.elements
    ]
    return np.array(rows, float).reshape(-1, FEATURES)


def chosen_text(page: PageParser, odds: np.ndarray) -> str:
    """The blocks of the best consistent choice of elements.

    An element may be kept only if all around it are.  From the leaves up, keeping an
    element is worth its own log-odds, weighed by its own text, and what its children
    are worth where that is positive.
    """
    number = {id(e): i for i, e in enumerate(page.elements)}
    worth = odds * np.array([1 + math.log1p(e.own) for e in page.elements])
    worth[0] = 0
    for i in range(len(page.elements) - 1, 0, -1):
        if worth[i] > 0:
            worth[number[id(page.elements[i].parent)]] += worth[i]
    kept = np.ones(len(page.elements), bool)
    for i, e in enumerate(page.elements[1:], 1):
        kept[i] = kept[number[id(e.parent)]] and worth[i] > 0
    texts = (_SPACE.sub(" ", "".join(data for e, data in parts if kept[number[id(e)]])).strip() for _, parts in page.blocks)
    return "\n".join(text for text in texts if text)


def marked_elements(page: PageParser) -> np.ndarray:
    """1 for elements of the page's longest article or main element, 0 for those outside, NaN for those around it.

    Within it, what is a menu, a footer, a form or an aside by its own kind of element
    counts as outside.  Names play no part, so that a model can learn what they are worth.
    """
    marks, numbers = np.zeros(len(page.elements)), {id(e): i for i, e in enumerate(page.elements)}
    article = landmark(page)
    for i, e in enumerate(page.elements[1:], 1):
        inside = e is article or marks[numbers[id(e.parent)]] == 1
        marks[i] = inside and e.tag not in ("nav", "footer", "form", "aside")
    while article and article.parent:
        article = article.parent
        marks[numbers[id(article)]] = np.nan
    return marks


def train_text_model(pages: DataFrame, sample: int = 400) -> BoostedTrees | None:
    """Learn from at most `sample` pages, by a hash of page_id, that mark their article and are not overly long.

    Pages name few of the things that surround text elsewhere, so each element is also
    shown under other names: text as part of something that a name speaks against,
    surroundings as part of an article, and a quarter of all without any name.  Returns
    None if no page marks both text and surroundings.
    """
    telling = F.col("html").rlike("(?i)<(article|main)[ >]") & (F.octet_length("html") <= LONGEST_EXAMPLE)
    marked = pages.where(telling).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    # At most `sample` ids are sent to the scan of the pages.
    texts = [r.html for r in pages.join(F.broadcast(marked), "page_id").orderBy("page_id").select(F.col("html").cast("string").alias("html")).collect()]
    rows, good = [np.zeros((0, FEATURES))], [np.zeros(0)]
    for html in texts:
        page = PageParser(html)
        rows.append(element_features(page))
        good.append(marked_elements(page))
    rows, good = np.concatenate(rows), np.concatenate(good)
    rows, good = rows[~np.isnan(good)], good[~np.isnan(good)]
    if len(set(good)) < 2:
        return None
    inside, praised, unnamed = rows[good == 1], rows[good == 0], rows[::4].copy()
    spoilt = np.concatenate([inside] * 4)
    for at, name in enumerate((10, 10, 12, 12)):  # the name is the element's own, or that of one around it, in an article or elsewhere
        part = spoilt[at * len(inside) : (at + 1) * len(inside)]
        part[:, name] = 1
        part[:, [11, 13]] *= at % 2
    praised[:, [10, 12]], praised[:, 13] = 0, 1
    unnamed[:, 10:14] = 0
    labels = [good, np.zeros(len(spoilt)), np.ones(len(praised)), good[::4]]
    return BoostedTrees().fit(np.concatenate([rows, spoilt, praised, unnamed]), np.concatenate(labels))


def main_text(html: str | None, model: BoostedTrees | None) -> str:
    """The main text of one page; without a model, all text that no name speaks against."""
    page = PageParser(html or "")
    rows = element_features(page)
    odds = model.log_odds(rows) if model else np.where(rows[:, 10] + rows[:, 12] > 0, -1.0, 1.0)
    return chosen_text(page, odds)


def extract_main_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Add `text`, the main text of each row's html, blocks joined by line feeds.

    NULL and empty pages give an empty text, and repeated rows their text each.  Pages
    of any length are read whole.  Other columns stay as they are, but for one already
    named text, which is replaced.
    """

    @F.arrow_udf(StringType())
    def texts(html: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py(), model) for value in html], pa.string())

    return pages.withColumn("text", texts(F.col("html").cast("string")))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, train_text_model(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
