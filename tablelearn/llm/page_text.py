"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block-level element, and every line
gets a length: 0 if it belongs to the page's furniture or is mostly links.
Summed over a sliding window of lines, the lengths surge where the article
begins and dive to nothing where it ends.  Everything between that is not furniture is kept,
whatever its length, and so is what shares an element with it.  Lines in
article elements weigh double, so a short article still makes a surge; teasers use
these elements too, so they never decide alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.tables import read_table

WINDOW = 3
SURGE = 80
ARTICLE_WEIGHT = 2
#: Elements whose content is never text; one left open hides the rest of the page, as in a browser.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|iframe|object|math)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^>"'<]++|"[^"<]*"|'[^'<]*'|["'])*+)>?""")
MARKS = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
FURNITURE = frozenset("nav header footer aside form menu button select textarea dialog".split())
ARTICLE = frozenset("article main".split())
#: Words in a class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices overlay pager pagination popup promo promoted promotion recommended related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Those of them that name lists of comments or of other articles, where article elements are no sign of the page's own text.
LISTING_WORDS = frozenset("comment comments disqus promo promoted recommended related replies reply sponsored".split())
#: Words that go with those in an id.  An id with any other word is a name ("response-to-comments") and marks nothing.
PLACE_WORDS = frozenset(
    "area articles bar block bottom box container content form global header inner left links list main outer page panel posts primary right secondary "
    "section site slot stories top unit widgets wrap wrapper".split()
)
#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that browsers close by themselves, so a missing end tag says nothing.
LOOSE = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6 tbody thead tfoot html body head".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold an article's parts side by side.
HOLDERS = frozenset("article div main section".split())
TRACKED = (BLOCKS | FURNITURE | frozenset("span a label ins".split())) - LOOSE - VOID


def hidden_marks(marks: list[tuple[int, bool]], articles: set[int], sizes: list[int], total: int) -> list[bool]:
    """Whether each marked element is furniture, given the mark around it and whether it lists comments or other articles.

    A class often names a layout ("has-sidebar", "widget") and not what the element holds.
    So an element with more than half of the page's text stays, if that is enough for a surge
    or all there is: an advert can be longer than a very short article.  One with an article
    element stays too, unless it is a listing.  Marked elements inside are judged by themselves.
    """
    sizes, articles = sizes[:], set(articles)
    for i in range(len(marks) - 1, 0, -1):
        outer, listing = marks[i]
        sizes[outer] += sizes[i]
        if i in articles and not listing:
            articles.add(outer)
    hidden = [False] * len(marks)
    for i in range(1, len(marks)):
        outer, listing = marks[i]
        most = 2 * sizes[i] > total and (sizes[i] >= SURGE or sizes[i] == total)
        hidden[i] = hidden[outer] or not (most or i in articles and not listing)
    return hidden


def marking_words(attributes: str, loose: bool) -> frozenset[str]:
    """Words by which an element says that it is furniture.  Ids of headings and paragraphs are anchors and say nothing."""
    found: set[str] = set()
    for mark in MARKS.finditer(attributes):
        words = {word.lower() for word in WORDS.findall(mark[2] or mark[3] or mark[4] or "")}
        if mark[1].lower() != "id" or not loose and words <= FURNITURE_WORDS | PLACE_WORDS:
            found |= words & FURNITURE_WORDS
    return frozenset(found)


def page_lines(page: str) -> list[tuple[str, int, int, bool, int]]:
    """Text of each line, its length (0 for furniture and links), the number of the innermost article element around it or 0, whether it is furniture, and the number of the element that holds it."""
    lines: list[tuple[str, int, int, bool, int, int]] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, int, bool, int, int]] = []  # name, and what held outside: in furniture, number of the article element, in a link, mark, holder
    marks = [(0, False)]  # elements marked by a word: the mark around each, and whether it is a listing; 0 is the page
    marked_articles: set[int] = set()
    furniture = link = loose = False
    article = articles = linked = at = mark = line_mark = holder = holders = 0
    page = UNSEEN.sub(" ", page)

    def end_line() -> None:
        nonlocal linked, loose, line_mark
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            hidden = furniture or loose
            lines.append((text, 0 if hidden or 2 * linked > len(text) else len(text), article, hidden, line_mark or mark, holder))
        parts.clear()
        linked, loose, line_mark = 0, False, 0

    for tag in TAG.finditer(page):
        if tag.start() > at:
            text = page[at : tag.start()]
            if not furniture or not text.isspace():
                parts.append(text)
                linked += len(text) if link else 0
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in BLOCKS:
            end_line()
        elif name == "br":
            parts.append(" ")
        if closing:
            at_name = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if at_name is not None:
                if furniture != open_[at_name][1] or mark != open_[at_name][4]:
                    end_line()
                _, furniture, article, link, mark, holder = open_[at_name]
                del open_[at_name:]
            continue
        if name in VOID:
            continue
        words, unseen = frozenset(), False
        if attributes:
            words = marking_words(attributes, name in LOOSE)
            unseen = HIDDEN.search(attributes) is not None
        if name in TRACKED:
            if not attributes.endswith("/"):
                open_.append((name, furniture, article, link, mark, holder))
                if name in HOLDERS:
                    holder = holders = holders + 1
                if not furniture:
                    plain = name in FURNITURE and not (name == "header" and article)
                    if (words or unseen or plain) and name not in BLOCKS:
                        end_line()
                    if unseen or plain:
                        furniture = True
                    elif words:
                        marks.append((mark, not LISTING_WORDS.isdisjoint(words)))
                        mark = len(marks) - 1
                if name in ARTICLE:
                    article = articles = articles + 1
                    if not furniture:
                        marked_articles.add(mark)
                link = link or name == "a"
        elif name in LOOSE and name not in ("body", "html"):
            if unseen:
                loose = True
            elif words and not furniture:
                marks.append((mark, not LISTING_WORDS.isdisjoint(words)))
                line_mark = len(marks) - 1
    parts.append(page[at:])
    end_line()
    sizes = [0] * len(marks)
    for _, length, _, _, i, _ in lines:
        sizes[i] += length
    away = hidden_marks(marks, marked_articles, sizes, sum(sizes))
    return [(text, 0 if away[i] else length, number, hidden or away[i], own) for text, length, number, hidden, i, own in lines]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one per line, with single spaces inside.

    Character references are decoded.  A stretch begins with the first line that has
    a length and ends when the window's sum falls to 0; it is text if the sum passed 80
    characters on the way.  If none gets that far, the longest stretch is the text.
    Lines that are not furniture stay whatever their length if they lie between such stretches, or if text that was chosen
    lies in the same article element or beside them: a linked title, a list of links, a last short
    paragraph after an advert.  Other lines of links go, unless the page has nothing else.  A null page, or one without text, gives
    an empty string.
    """
    lines = page_lines(page or "")
    lengths = [length * ARTICLE_WEIGHT if article else length for _, length, article, *_ in lines]
    stretches: list[tuple[int, int, int, int]] = []  # total, highest window sum, first and last line
    start, total, peak = None, 0, 0
    for i, length in enumerate([*lengths, *[0] * WINDOW]):
        if start is None:
            if not length:
                continue
            start, total, peak = i, 0, 0
        total += length
        window = sum(lengths[max(start, i - WINDOW + 1) : i + 1])
        peak = max(peak, window)
        if not window:
            stretches.append((total, peak, start, i))
            start = None
    if not stretches:
        return "\n".join(text for text, _, article, hidden, _ in lines if article and not hidden)
    kept = [s for s in stretches if s[1] >= SURGE] or [max(stretches, key=lambda s: (s[0], -s[2]))]
    chosen = {i for _, _, a, b in kept for i in range(a, min(b + 1, len(lines))) if lengths[i]}
    articles, holders = {lines[i][2] for i in chosen} - {0}, {lines[i][4] for i in chosen}
    inside = lambda i, length, article, holder: holder in holders or article in articles or length and min(chosen) < i < max(chosen)
    return "\n".join(text for i, (text, length, article, hidden, holder) in enumerate(lines) if not hidden and inside(i, length, article, holder))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(x) for x in batch["html"]]})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (code points).  See ``main_text``; repeated rows are answered each."""
    rows = pages.select(F.col("page_id").cast("string"), "url", "html")
    texts = rows.mapInPandas(_extract, "page_id string, url string, text string")
    return texts.select(F.col("page_id").cast("bigint"), "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page, without menus, notices, adverts or comments."""
    return extract_pages(read_table(spark, base, "pages"))
