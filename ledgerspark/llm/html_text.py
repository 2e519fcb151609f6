"""The main text of web pages, found by the density of text in their element trees."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.storage import read_table

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s"} | {
    *("samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr")
}
#: Elements that end when another one of the named elements starts in the same parent.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

#: Elements without text to read: a form's fields and their captions, but not the form, which may hold the whole page.
_NO_TEXT = {"head", "script", "style", "noscript", "template", "button", "label", "select", "textarea", "iframe", "object", "svg"}
#: What may stand in a head; anything else ends it, as its end tag may be missing.
_IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template", "head"}
#: Elements, roles, and words in class names and ids that aren't part of an article, unless they turn out to hold it.
_OTHER_TAGS = {"nav", "footer", "aside", "dialog"}
_OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
_OTHER_NAMES = re.compile(
    r"(?<![^\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|toolbar)(?![^\s_-])",
    re.IGNORECASE,
)
#: Those of them that can have more text than the article beside them.
_LONG_NAMES = re.compile(r"(?<![^\s_-])(?:comments?|consent|cookies?|disqus|modal|newsletter|popup|subscribe)(?![^\s_-])", re.IGNORECASE)
#: The page's own header; one that belongs to an article has its title.
_PAGE_HEADER = re.compile(r"(?:^|\s)(?:(?:site|page|main|top|global)[_-]?)?header(?!\S)", re.IGNORECASE)
#: Names that only say what stands beside an element, or what an article is about.
_BESIDE = re.compile(r"(?<!\S)(?:no|has|with|without|category|tag|topic)[_-]\S+", re.IGNORECASE)
_ARTICLE_TAGS = {"html", "body", "main", "article"}


class _Page(HTMLParser):
    """The elements of a page in order, without those that have no text to read.

    For each element: its parent, its tag, whether it stands in a link, and whether
    its name (1, or 2 if such elements can be long) or its tag or role (3) says
    that it belongs to no article. ``texts`` holds the element, number of the block, and text of
    each stretch of text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.linked, self.other = [-1], ["body"], [False], [0]
        self.open, self.skipped, self.block = [0], [], 0
        self.open_tags, self.open_others = Counter(["body"]), 0
        self.texts: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.block += 1
        if self.skipped == ["head"] and tag not in _IN_HEAD:
            self.skipped.clear()
        if self.skipped:
            if tag not in _VOID:
                self.skipped.append(tag)
            return
        if tag not in _INLINE and tag not in _VOID:
            self._end("p")
        for other in _ENDED_BY.get(tag, ()):
            self._end(other, {"ul", "ol", "dl", "table", "select"})
        if tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        if tag in _VOID or tag in ("html", "body"):
            return
        if tag in _NO_TEXT:
            self.skipped.append(tag)
            return
        self.other.append(self._is_other(tag, attrs))
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.linked.append(tag == "a" or self.linked[self.open[-1]])
        self.open.append(len(self.tag) - 1)
        self.open_tags[tag] += 1
        self.open_others += self.other[-1] > 0

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.block += 1
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            elif tag in _ARTICLE_TAGS and self.open_tags[tag]:
                self.skipped.clear()
                self._end(tag)
        elif tag in ("html", "body"):
            if self.open_others:
                self._close(next(depth for depth, i in enumerate(self.open) if self.other[i]))
        else:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.texts.append((self.open[-1], self.block, data))

    def _close(self, depth: int) -> None:
        """Close all open elements from this depth on."""
        for i in self.open[depth:]:
            self.open_tags[self.tag[i]] -= 1
            self.open_others -= self.other[i] > 0
        del self.open[depth:]

    def _end(self, tag: str, within: set[str] | None = None) -> None:
        """Close the innermost open element of this tag; an inline one only within its block, and none around a menu or the like from inside."""
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[depth]]
            if name == tag:
                self._close(depth)
                return
            if self.other[self.open[depth]] and tag not in _ARTICLE_TAGS:
                return
            if (within and name in within) or (tag in _INLINE and name not in _INLINE) or (tag == "p" and name in _ARTICLE_TAGS):
                return

    def _is_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in _ARTICLE_TAGS:
            return 0
        in_article = self.open_tags["article"] + self.open_tags["main"] > 0
        if tag in _OTHER_TAGS or tag == "header" and not in_article:
            return 3
        if any(value and name == "role" and value.lower() in _OTHER_ROLES for name, value in attrs):
            return 3
        names = [_BESIDE.sub("", value) for name, value in attrs if value and name in ("class", "id")] if tag != "header" else []
        if not in_article and any(map(_PAGE_HEADER.search, names)):
            return 1
        return 2 if any(map(_LONG_NAMES.search, names)) else int(any(map(_OTHER_NAMES.search, names)))

    def left_out(self) -> list[bool]:
        """For each element, whether it stands in a menu or the like that doesn't hold the article.

        One holds the article if it has the page's only main element or else its only
        article element. One known by its name also does if it has most of the text
        outside links and no article stands beside it; comments, notices and the like
        only if there is no other text.
        """
        n = len(self.tag)
        plain, inner = [0] * n, [0] * n
        for element, _, text in self.texts:
            if not self.linked[element]:
                plain[element] += len(text.strip())
        for i in range(n - 1, 0, -1):
            plain[self.parent[i]] += plain[i]
        for i in range(1, n):
            inner[i] = i if self.other[i] else inner[self.parent[i]]
        articles = [i for i in range(n) if plain[i] and self.tag[i] in ("article", "main")]
        marked = [i for i in articles if self.tag[i] == "main"] or articles
        marked = set(self.around(marked[0])) if len(marked) == 1 else set()
        last = list(range(n))  # the last element inside each one
        for i in range(n - 1, 0, -1):
            last[self.parent[i]] = max(last[self.parent[i]], last[i])
        large = set()
        for i in range(1, n):
            if self.other[i] in (1, 2) and plain[i] * 2 > plain[0]:
                if not any(not a <= i <= last[a] and inner[a] <= i <= last[inner[a]] and inner[a] != i for a in articles):
                    large.add(i)
        for kept in (marked | {i for i in large if self.other[i] == 1}, marked | large):
            out = [False] * n
            for i in range(1, n):
                out[i] = out[self.parent[i]] or (self.other[i] > 0 and i not in kept)
            if any(text.strip() and not out[element] for element, _, text in self.texts):
                break
        return out

    def around(self, i: int) -> list[int]:
        """The element and those around it."""
        path = [i]
        while path[-1]:
            path.append(self.parent[path[-1]])
        return path


def main_text(html: str) -> str:
    """The text of the article on a page: its blocks in order, one per line, with single spaces.

    Menus, page headers, footers, sidebars, notices, adverts, fields of forms, scripts
    and comments are left out by tag, role, class name or id, but not those that hold
    the article, as the frame of a whole page can be named for its menu. Among the rest, the
    composite text density of each element relates its characters to its tags and
    lowers that for text in links. The element with the largest sum of its
    children's densities is the article, together with those beside it or beside
    its ancestors that are at least as dense as the thinnest element on its path
    to the body. If the page marks the place as an article, all of that belongs to it.
    """
    page = _Page(html)
    n = len(page.tag)
    out = page.left_out()
    texts = [item for item in page.texts if not out[item[0]]]
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [int(not o) for o in out], [int(linked and not o) for linked, o in zip(page.linked, out)]
    sums = [0.0] * n
    for element, _, text in texts:
        size = len(text.strip())
        chars[element] += size
        if page.linked[element]:
            link_chars[element] += size
        else:
            while page.tag[element] in _INLINE:
                element = page.parent[element]
            sums[element] += size
    for i in range(n - 1, 0, -1):
        for count in (chars, link_chars, tags, link_tags):
            count[page.parent[i]] += count[i]
    if not chars[0]:
        return ""
    in_links = link_chars[0] / chars[0]

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        base = math.log(chars[i] * link_chars[i] / max(1, chars[i] - link_chars[i]) + in_links * chars[i] + math.e)
        ratio = chars[i] / max(1, link_chars[i]) * tags[i] / max(1, link_tags[i])
        return chars[i] / tags[i] * (math.log(ratio) / math.log(base) if base > 1 and link_chars[i] else 1.0)

    densities = [density(i) for i in range(n)]
    for i in range(1, n):
        if page.tag[i] not in _INLINE:
            sums[page.parent[i]] += densities[i]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path = page.around(best)
    least = min(densities[i] for i in path)
    marked = [i for i in path if page.tag[i] in ("article", "main")]
    article = marked[-1] if marked else best
    above = set(path[path.index(article) + 1 :])
    inside = [i == article for i in range(n)]
    for i in range(1, n):
        parent = page.parent[i]
        inside[i] = inside[i] or inside[parent] or (parent in above and i not in above and densities[i] >= least > 0)
    blocks: dict[int, list[str]] = {}
    for element, block, text in texts:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page; a null page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {page_id}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
