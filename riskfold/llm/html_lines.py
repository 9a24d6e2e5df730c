"""Text lines of an HTML page, with the part of the page that each stands in."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

ARTICLE, FURNITURE, OTHER = "article", "furniture", "other"

#: Comments, declarations and tags; a ``<`` that starts none of them is text.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.DOTALL)
#: Elements whose content is no markup, each to its own end tag, and is not shown as text.
_RAW = {"script", "style", "title", "textarea", "noembed", "noframes", "iframe", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold no article text.
_FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "head"}
#: Words in ``class``, ``id`` or ``role`` that mark the same for other elements.
_MARKS = set("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar footer masthead header contentinfo complementary
    comment comments disqus replies respond share sharing social related newsletter subscribe signup login search popup modal
    """.split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: Their end tag may be missing; the next of the same kind ends them.
_ENDED_BY_NEXT = {"li", "dt", "dd", "tr", "td", "th", "option"}


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in _FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for values in _NAMED.findall(attributes):
        for value in values.strip("\"'").lower().split():
            first, *others = re.findall("[a-z]+", value) or [""]
            # An element "with-sidebar" isn't one itself; an article's own header has its title.
            if first not in ("has", "with", "no") and ({first, *others} - ({"header"} if in_article else set())) & _MARKS:
                return True
    return bool(_HIDDEN.search(attributes))


class _Page:
    """What is open while a page is read, and the lines so far."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, str]] = []
        self.part, self.words, self.words_part = OTHER, [], OTHER
        self.open: list[tuple[str, str]] = []  # name of each open element, and the part around it
        self.names: Counter[str] = Counter()

    def text(self, text: str) -> None:
        if self.part != FURNITURE and text:
            self.words.append(text)
            self.words_part = self.part

    def end_line(self) -> None:
        if self.words:
            text = " ".join(unescape("".join(self.words)).split())
            self.words.clear()
            if text:
                self.lines.append((self.words_part, text))

    def close(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        self.part = self.open[place][1]
        self.names.subtract(name for name, _ in self.open[place:])
        del self.open[place:]

    def start(self, name: str, attributes: str) -> None:
        inline = name in _INLINE
        if name == "body":
            if self.open:
                self.close(0)
            self.part = OTHER
        if not inline:
            self.end_line()
            last = len(self.open) - 1
            while last >= 0 and self.open[last][0] in _INLINE:
                last -= 1
            # A block ends the paragraph before it, which needs no end tag.
            if last >= 0 and (self.open[last][0] == "p" or (name in _ENDED_BY_NEXT and self.open[last][0] == name)):
                self.close(last)
        self.open.append((name, self.part))
        self.names[name] += 1
        if self.part == FURNITURE:
            return
        if _is_furniture(name, attributes, self.part == ARTICLE):
            self.part = FURNITURE
            if not inline:
                self.lines.append((FURNITURE, name))
        elif name in ("article", "main"):
            self.part = ARTICLE

    def end(self, name: str) -> None:
        inline = name in _INLINE
        if not inline:
            self.end_line()
        if not self.names[name]:
            return
        place = len(self.open) - 1
        while self.open[place][0] != name:
            # An inline end tag closes nothing beyond its own block.
            if inline and self.open[place][0] not in _INLINE:
                return
            place -= 1
        self.close(place)


def page_lines(html: str) -> list[tuple[str, str]]:
    """(part, text) of every line in page order.

    A line is the text of one block: character references are decoded and white space is one
    space. ``part`` is ``article`` inside an ``<article>`` or ``<main>``, ``furniture`` inside
    menus, page headers and footers, sidebars, notices, adverts, forms and comments, and else
    ``other``. Each piece of furniture is one line that holds its element's name instead of its
    text. Missing end tags end with their parent.
    """
    page, at = _Page(), 0
    while found := _MARKUP.search(html, at):
        page.text(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            page.text(" ")
        elif name == "hr":
            page.end_line()
        elif name in _VOID:
            continue
        elif closing:
            page.end(name)
        elif name in _RAW:
            end = _raw_end(name).search(html, at)
            at = end.end() if end else len(html)
        else:
            page.start(name, attributes)
    page.text(html[at:])
    page.end_line()
    return page.lines


@lru_cache(maxsize=len(_RAW))
def _raw_end(name: str) -> re.Pattern[str]:
    return re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE)
