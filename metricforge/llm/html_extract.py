"""Main text of web pages by rules over their blocks.

A page is cut into blocks at the tags that begin a new line. Two passes label
them. The first looks at each block alone: many links make it boilerplate, a long
text with a usual share of stop words is content, and a short text is left open.
The second lets open blocks inherit from their nearest decided neighbours in the
same article, or outside of all. What a page itself marks as menu, header, footer,
sidebar, notice, advert, form or comments is boilerplate from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Very common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about after all also an and are as at be because been but by can could do for from had has have he her his how i if in into is it its
just like more my no not of on one or our out she so some than that the their them then there they this to up was we were what when which
who will with would you your
aber als am auch auf aus bei bis das dass dem den der des die du durch ein eine einem einen einer er es für hat ich im ist mit nach nicht
noch nur oder sich sie sind über um und uns von vor war wie wir wird zu zum zur
au aux avec ce ces cette dans de elle en est et il ils je la le les leur lui mais même ne nous on ont ou où par pas plus pour qu que qui
sa se ses son sont sur un une vous
al como con del donde el era ese esta este ha hay las lo los más muy nos para pero por porque se ser si sin sobre su sus también todo y ya
che chi ci come da dal di gli ha i il nel non per più sono una
ao as com da das do dos e em foi mas não na nas no nos os ou pela pelo seu sua um uma
aan dat die een het hij ik maar met naar niet ook op te van voor wat ze zijn
""".split())

#: Content whose text is never part of a page's prose.
SILENT = frozenset("script style noscript template svg math iframe object canvas select option textarea button head title".split())
#: Sections that a page marks as something other than its article.
ASIDE = frozenset("nav footer aside form menu dialog fieldset".split())
#: Tags after which a new block begins.
BLOCK = frozenset("""address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Tags without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that an opening tag closes if it is still open.
CLOSES = {"p": BLOCK - {"p"} | {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
          "tr": {"tr", "tbody", "tfoot"}, "option": {"option"}}

#: Words of a class, id or role that mark a section as boilerplate.
MARKS = re.compile(r"""(?:^|[\s_-])(?:ads?|adsbygoogle|adverts?|advertisements?|advertorial|sponsor(?:ed)?|promo(?:tion)?|banners?|cookies?|consent|gdpr|notices?|
alerts?|popups?|modal|newsletter|subscribe|nav|navbar|navigation|menus?|breadcrumbs?|pagination|pager|sidebars?|widgets?|related|recommended|
share|sharing|social|footer|masthead|site-header|page-header|topbar|toolbar|comments?|disqus|replies|respond|search|login|signup|skip-link|
complementary|contentinfo|banner)(?:$|[\s_-]|(?<=ad)\d)""".replace("\n", ""), re.I)

#: The same for an article: one may well be about search or adverts.
REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies))(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none", re.I)
CAMEL = re.compile("(?<=[a-z])(?=[A-Z])")

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[^\W\d_]+")

#: Characters from which a block is long enough to be judged by its stop words,
#: and from which it is sure content.
SHORT, LONG = 70, 200
#: Share of a block's characters in links above which it is boilerplate.
LINKS = 0.5
#: Share of stop words from which a block reads like prose; half of it will do for a long one.
STOPS = 0.25


#: Boilerplate by its tag, or only by a class, id or role, which may be wrong.
TAGGED, NAMED = 2, 1


class Block:
    """Text of one block, its characters in links, the number of the outermost
    article it stands in (0 for none), and how it is marked: ``TAGGED``, ``NAMED``
    or not at all (0)."""

    __slots__ = ("text", "linked", "article", "marked", "heading")

    def __init__(self, text: str, linked: int, article: int, marked: int, heading: bool) -> None:
        self.text, self.linked, self.article, self.marked, self.heading = text, linked, article, marked, heading


def _mark(tag: str, attributes: str, in_article: bool) -> int:
    """How an element is marked as boilerplate. A header inside an article is its title."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return TAGGED
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and HIDDEN.search(value)):
            return TAGGED
        if name in ("class", "id", "role") and tag not in ("html", "body"):
            value = CAMEL.sub("-", value)
            if (REMARKS if tag in ("article", "main") else MARKS).search(value):
                return NAMED
    return 0


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without blank ones. Text that a page never
    closes (a script cut off, an open comment) is no text."""
    out: list[Block] = []
    stack: list[tuple[str, int, int]] = []  # tag, mark and outermost article of each open element
    text: list[tuple[str, bool]] = []
    links, at, articles, heading = 0, 0, 0, False
    still_open: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal text
        if text:
            joined = SPACE.sub(" ", unescape("".join(t for t, _ in text))).strip()
            if joined:
                linked = sum(len(SPACE.sub(" ", unescape(t)).strip()) for t, in_link in text if in_link)
                _, marked, article = stack[-1] if stack else ("", 0, 0)
                out.append(Block(joined, linked, article, marked, heading))
            text = []

    while at < len(html):
        m = TOKEN.search(html, at)
        if (m.start() if m else len(html)) > at:
            text.append((html[at:m.start() if m else len(html)], links > 0))
        if not m:
            break
        at, closing, tag, attributes = m.end(), m[1], (m[2] or "").lower(), m[3]
        if not tag or tag in VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text.append((" ", links > 0))
            continue
        if tag in SILENT:
            if not closing and not attributes.endswith("/") and tag != "head":
                end = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in BLOCK:
            end_block()
        if closing:
            if still_open[tag]:
                while stack:
                    t = stack.pop()[0]
                    still_open[t] -= 1
                    links -= t == "a"
                    if t == tag:
                        break
        elif not attributes.endswith("/"):
            while stack and tag in CLOSES.get(stack[-1][0], ()):
                still_open[stack.pop()[0]] -= 1
            if tag == "a" and links:
                continue
            _, marked, article = stack[-1] if stack else ("", 0, 0)
            marked = max(marked, _mark(tag, attributes, article > 0))
            if tag in ("article", "main") and not article:
                articles += 1
                article = articles
            stack.append((tag, marked, article))
            still_open[tag] += 1
            links += tag == "a"
        if tag[0] == "h" and tag[1:].isdigit():
            heading = not closing
    end_block()
    return out


def classify(block: Block) -> bool | None:
    """Whether a block is content, as far as it tells by itself; None if it is
    too short to say."""
    n = len(block.text)
    if block.marked or block.linked > LINKS * n:
        return False
    if n < SHORT or block.heading:
        return None
    words = WORD.findall(block.text.lower())
    share = sum(w in STOP_WORDS for w in words) / len(words) if words else 0.0
    if share >= STOPS or (n >= LONG and share >= STOPS / 2):
        return True
    return None


def label(found: list[Block]) -> list[bool]:
    """Content or not for every block.

    An open block looks to the nearest blocks before and after it that are decided
    by their own text and stand in the same article (or, like it, in none); one
    content block is enough. Without such a neighbour it is content if it stands in
    an article. On a page without any content block all open blocks are content, or
    only those in articles if there are some. A page all of whose text is marked by
    names is judged again without them.
    """
    first = [classify(b) for b in found]
    if True not in first:
        if None not in first and any(b.marked == NAMED for b in found):
            return label([Block(b.text, b.linked, b.article, b.marked & TAGGED, b.heading) for b in found])
        inside = any(c is None and b.article for b, c in zip(found, first))
        return [c is None and (b.article > 0 or not inside) for b, c in zip(found, first)]
    out = [bool(c) for c in first]
    votes: list[list[bool]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[int, bool] = {}
        for i in order:
            b, c = found[i], first[i]
            if c is None:
                votes[i] += [last[b.article]] if b.article in last else []
            elif not b.marked:
                last[b.article] = c
    for i, c in enumerate(first):
        if c is None:
            out[i] = any(votes[i]) if votes[i] else found[i].article > 0
    return out


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    found = blocks(html or "")
    return "\n".join(b.text for b, keep in zip(found, label(found)) if keep)


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Whole pages are read. A null or empty page has an empty text; repeated rows
    get equal results; an empty table gives an empty result, and further columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h) for h in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return chosen.mapInArrow(run, "page_id long, url string, text string, n_chars long")
