"""Main text of web pages by tree scoring.

Every block of text passes points for its length and commas to the elements around it,
fewer with each step up.  An element's points are discounted by the share of its text
that lies in links.  The best element is the article.  Where its text goes on in elements
beside it, their common container is the article, without blocks of links.  Elements that never hold article text are left out throughout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldfare.sources.readers import table_path

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that hold no article text.
LEFT_OUT = frozenset("""script style noscript iframe textarea title head nav footer aside form button select
    template svg canvas object dialog menu""".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details div dl fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: Elements that end an open element of the same kind.
ENDS_ALIKE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
              "th": ("td", "th"), "option": ("option",)}
#: Those of them that never hold anything but tools, scripts and data.
NEVER_TEXT = frozenset("script style noscript iframe textarea title head select template svg canvas".split())
#: What a class, id or role names that is not the article, and what may stand beside such a word.  A name counts
#: only if it consists of nothing else: "related-posts" does, "related-work" and "has-sidebar" do not.
CLUTTER = (r"ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|notice|alert|newsletter|subscri\w*|signup|login|nav|navbar|"
           r"navigation|menu|breadcrumbs?|pagination|pager|sidebar|side|rail|widget\w*|related|recommend\w*|popular|trending|"
           r"footer|masthead|toolbar|social|share|sharing|contentinfo|complementary|search|skip\w*")
#: Texts of their own that may be longer than the article.
APART = r"cookies?|consent|gdpr|popup|modal|overlay|comments?|commentlist|disqus|respond|replies|reply|hidden"
BESIDE = (r"site|page|global|main|top|bottom|left|right|primary|secondary|header|blog|post|posts|article|articles|story|"
          r"stories|items?|links?|list|buttons?|icons?|bar|box|block|area|wrap|wrapper|container|section|inner|form|policy|"
          r"unit|slot|thread|to|content|\d+")
UNWANTED = re.compile(rf"(?:(?:{BESIDE})[_-]+)*(?:(?P<apart>{APART})|{CLUTTER})(?:[_-]+(?:{APART}|{CLUTTER}|{BESIDE}))*", re.I)
MARKS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose id is the address of a place in the text.
ADDRESSED = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd a span".split())
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: A quote only holds a tag open where it begins an attribute's value.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
WHOLE_PAGE = frozenset(("html", "body", ""))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that belong to the text they stand beside.
TEXT_PARTS = HEADINGS | frozenset("ul ol dl table blockquote pre figure".split())
#: Why an element is left out: a mark on it, a text of its own, its tag, or a tag that never holds text.
MARKED, OWN_TEXT, BY_TAG, NEVER = 1, 2, 3, 4


class Element:
    """An element of the page with its points; texts are kept in ``Page``."""

    __slots__ = ("tag", "kind", "parent", "block", "in_article", "reason", "dropped", "linked", "points", "size", "link_size",
                 "plain", "wanted")

    def __init__(self, tag: str, attributes: str, parent: Element | None, reason: int):
        self.tag, self.parent, self.reason, self.dropped = tag, parent, reason, False
        self.kind = tag if tag == "section" else f"{tag} {attributes.strip()}"  # parts of one text are of one kind
        self.block: Element = parent.block if parent is not None and tag in INLINE else self
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.points = 0.0
        self.size = self.link_size = 0
        self.plain = self.wanted = 0  # characters outside links: all, and those that no element inside keeps out

    def mostly_links(self) -> bool:
        return self.tag not in HEADINGS and 2 * self.link_size > self.size


def _reason(tag: str, attributes: str, parent: Element) -> int:
    """Why an element looks unwanted; 0 if it does not."""
    if tag in NEVER_TEXT:
        return NEVER
    if tag == "form":  # may be wrapped around the whole page
        return MARKED
    if tag in LEFT_OUT:
        return BY_TAG
    if tag == "header":  # a header inside the article holds its title
        return 0 if parent.in_article else BY_TAG
    if not attributes or tag in ("body", "html", "article", "main"):
        return 0
    if HIDDEN.search(attributes):
        return OWN_TEXT
    found = 0
    marks = [(kind.lower(), (a or b or c).split()) for kind, a, b, c in MARKS.findall(attributes)]
    for kind, names in marks:
        if kind == "id" and (tag in ADDRESSED or ((tag == "section" or ("class", "section") in (
                (k, n.lower()) for k, ns in marks for n in ns)) and parent.in_article)):
            continue
        for name in names:
            mark = UNWANTED.fullmatch(name)
            if mark:
                found = max(found, OWN_TEXT if mark["apart"] else MARKED)
    return found


def _drop(elements: list[Element]) -> None:
    """Mark what is left out.  An element that holds the article, or most of the page's text, stays whatever its name."""
    reasons: dict[Element, int] = {}
    totals = [0] * 5
    for e in elements:
        reasons[e] = max(e.reason, reasons.get(e.parent, 0))
        totals[reasons[e]] += e.plain
    free = totals[0] + totals[MARKED]
    for e in elements:
        e.wanted = e.plain if reasons[e] <= MARKED else 0
    unmarked = {e: e.plain if reasons[e] == 0 else 0 for e in elements}
    for e in reversed(elements):
        if e.parent is not None and e.reason != NEVER:
            e.parent.plain += e.plain
            e.parent.wanted += e.wanted
            unmarked[e.parent] += unmarked[e]
    articles = [e for e in elements if e.plain and (e.tag == "main" or e.tag == "article" and reasons[e] not in (OWN_TEXT, NEVER))]
    article = max(articles, key=lambda e: e.plain, default=None)
    if article is not None and article.tag == "article" and 2 * article.plain < unmarked[elements[0]] - unmarked[article]:
        article = None  # a teaser beside a longer text
    around = set()
    at = article
    while at is not None:
        around.add(at)
        at = at.parent
    for e in elements:
        stays = e in around or (article is None and e.reason <= MARKED and 2 * e.wanted > free)
        e.dropped = (e.parent is not None and e.parent.dropped) or e.reason == NEVER or (e.reason > 0 and not stays)


def blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements of a page, and the blocks of text outside unwanted ones, each with the element that holds it.

    Both are in page order, so an element comes after the one around it.
    """
    root = Element("", "", None, 0)
    stack, elements = [root], [root]
    lines: list[list[tuple[Element, str]]] = [[]]
    still_open: Counter[str] = Counter()

    def flush() -> None:
        if lines[-1]:
            lines.append([])

    def say(raw: str) -> None:
        top = stack[-1]
        if raw and top.reason != NEVER:
            text = unescape(raw) if "&" in raw else raw
            lines[-1].append((top, text))
            if not top.linked:
                top.plain += len(text.strip())

    def close(i: int) -> None:
        if any(e.tag not in INLINE for e in stack[i:]):
            flush()
        still_open.subtract(e.tag for e in stack[i:])
        del stack[i:]

    at = 0
    while True:
        tag = TAG.search(page, at)
        if tag is None:
            say(page[at:])
            break
        say(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            for i in () if still_open[name] < 1 else range(len(stack) - 1, 0, -1):
                if stack[i].tag == name:
                    close(i)
                    break
            continue
        if name in VOID:
            if name == "br":
                say(" ")
            elif name == "hr":
                flush()
            continue
        if name not in INLINE:
            ended = ("p",) if name in ENDS_PARAGRAPH else ENDS_ALIKE.get(name, ())
            for i in range(len(stack) - 1, 0, -1) if any(still_open[t] > 0 for t in ended) else ():
                if stack[i].tag in ended:
                    close(i)
                    break
                if stack[i].tag not in INLINE and stack[i].tag != "p":
                    break
            flush()
        if name in RAW and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        parent = stack[-1]
        element = Element(name, tag[3], parent, _reason(name, tag[3], parent))
        stack.append(element)
        still_open[name] += 1
        elements.append(element)

    _drop(elements)
    found: list[tuple[Element, str]] = []
    for line in lines:
        pieces = [(e, text) for e, text in line if not e.dropped]
        text = " ".join("".join(text for _, text in pieces).split())
        if text:
            holder = pieces[0][0].block
            holder.size += len(text)
            holder.link_size += min(sum(len(text) for e, text in pieces if e.linked), len(text))
            found.append((holder, text))
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.link_size += e.link_size
    return elements, found


def _whole_article(best: Element, found: list[tuple[Element, str]]) -> tuple[Element, set[Element], set[Element]]:
    """The outermost element where text like that of ``best`` lies beside it.

    With it, the parts of it that are kept, and the containers whose own text is kept.
    """
    inside: dict[Element, dict[Element, None]] = {}
    for holder, _ in found:
        at = holder
        while at.parent is not None and at not in inside.setdefault(at.parent, {}):
            inside[at.parent][at] = None
            at = at.parent
    enough = 0.2 * (best.size - best.link_size)

    def goes_on(at: Element, other: Element) -> bool:
        if other is at or other.mostly_links():
            return False
        alike = other.kind == at.kind and (other.tag == "section" or other in inside)
        return alike or other.size - other.link_size >= enough

    top, at = best, best
    while at.parent is not None:
        if any(goes_on(at, other) for other in inside[at.parent]):
            top = at.parent
        at = at.parent
    kept, containers, at = {best}, set(), best
    while at is not top and at.parent is not None:
        kept.update(other for other in inside[at.parent] if other is not at and not other.mostly_links())
        at = at.parent
        containers.add(at)
    while top.parent is not None and len(inside[top.parent]) == 1:  # a title may stand beside an outer wrapper
        top = top.parent
    return top, kept, containers


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by spaces; empty if there is none."""
    elements, found = blocks(page or "")
    if not found:
        return ""
    candidates: dict[Element, None] = {}
    for holder, text in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up, step = holder.parent or holder, 1
        while up is not None and step < 6:
            up.points += points / (1 if step == 1 else 2 if step == 2 else 3 * step)
            candidates[up] = None
            up, step = up.parent, step + 1
    scores = {e: e.points * (1 - e.link_size / max(e.size, 1)) for e in candidates}
    best = max(scores, key=scores.__getitem__)
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    if around is not None:
        best, kept, containers = around, {around}, set()
        least = max(10.0, 0.2 * scores.get(best, 0.0))
    else:
        least = max(10.0, 0.2 * scores[best])
        best, kept, containers = _whole_article(best, found)
    if best.tag not in WHOLE_PAGE and best.parent is not None:
        beside: dict[Element, Element | None] = {}
        for e in elements:  # the element beside the best one, or that one, that each lies in
            beside[e] = e if e.parent is best.parent else beside.get(e.parent)
        for holder, text in found:
            at = beside[holder]
            if at is not None and at is not best and at not in kept:
                loose = at.link_size / max(at.size, 1)
                if scores.get(at, 0.0) >= least or at.tag in ("h1", "h2") or (
                        around is None and at.tag in TEXT_PARTS and not at.mostly_links()) or (
                        at.tag == "p" and loose < 0.25 and (at.size > 80 or text.endswith((".", "!", "?")))):
                    kept.add(at)
    for e in elements:
        if e.parent in kept:
            kept.add(e)
    return " ".join(text for holder, text in found if holder in containers or holder in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its length ``n_chars`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  A null
    or empty page, or one without text outside menus and the like, gives an empty text.
    Repeated rows get equal texts.
    One narrow pass without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
