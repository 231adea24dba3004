"""HTML pages as small trees of the parts that lay a page out."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements whose text is never part of what a page says.
UNREAD = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "audio", "video", "canvas", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "ruby",
    "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that lay out a page; all others belong to the part around them.
PARTS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "dialog"}
#: Elements that hold entries; they are parts too, inside the one around them.
LISTS = {"ul", "ol", "dl", "menu", "table"}
#: Parts that surround an article, and words that name such parts.
AROUND = {"nav", "footer", "aside", "form", "dialog"}
AROUND_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
    "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Words that say what a page has or lacks; "has-sidebar" is no sidebar.
_ABOUT_PAGE = {"has", "no", "with", "without", "show", "hide", "is", "not"}
#: A form that holds one of these lays out the whole page.
_LAYOUT = {"article", "main", "nav", "header", "footer"}
_ENDS_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": set()}


class Page(HTMLParser):
    """Reads a page. ``labels`` and ``parents`` describe its parts in page
    order, the first being the page itself; ``blocks`` are (part, text).

    ``around[part]`` says whether a part, by its own name or that of a part it
    lies in, goes with the page rather than the article; ``article[part]``
    whether it is or lies in an article. A named part around all articles of a page
    is part of its layout and does not count.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.labels, self.parents, self.around, self.article = ["page"], [-1], [False], [False]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._text: list[str] = []
        self._unread = ""
        self._layout_forms: set[int] = set()
        self.feed(html)
        self.close()
        self._end_block()
        self._find_around()

    def _find_around(self) -> None:
        """Pass names on to what lies inside; set free what holds all articles."""
        own = [x and i not in self._layout_forms for i, x in enumerate(self.around)]
        articles = {part for part, _ in self.blocks if self.article[part]}
        while True:
            outermost = [-1] * len(own)
            for part, up in enumerate(self.parents):
                outermost[part] = outermost[up] if up >= 0 and outermost[up] >= 0 else part if own[part] else -1
            if not articles or any(outermost[x] < 0 for x in articles):
                break
            for part in {outermost[x] for x in articles}:
                own[part] = False
        self.around = [x >= 0 for x in outermost]

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text))
        self._text.clear()

    def _pop(self, tag: str, until: set[str] = frozenset()) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return
            if self._open[i][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            return
        if tag in UNREAD:
            self._unread = tag
            return
        if tag in INLINE or tag in VOID and tag not in ("br", "hr"):
            return
        self._end_block()
        if tag in VOID:
            return
        self._pop("p", PARTS)
        if tag in _ENDS_SAME:
            self._pop(tag, _ENDS_SAME[tag] | PARTS)
        up = self._open[-1][1]
        given = dict(attrs)
        css = given.get("class") or ""
        names = set()
        for name in f"{css} {given.get('id') or ''} {given.get('role') or ''}".lower().split() if given else ():
            said = re.findall("[a-z]+", name)
            if said and said[0] not in _ABOUT_PAGE:
                names.update(said)
        inside = self.article[up] or tag in ("article", "main")
        around = tag in AROUND or tag not in ("html", "body", "main", "article") and bool(names & AROUND_NAMES)
        around = around or not inside and (tag == "header" or "header" in names and tag != "body")
        if tag in _LAYOUT:
            self._layout_forms.update(part for name, part in self._open if name == "form")
        if tag in PARTS or tag in LISTS or around:
            self.labels.append(f"{tag}.{css}" if css else tag)
            self.parents.append(up)
            self.around.append(around)
            self.article.append(inside)
            up = len(self.labels) - 1
        self._open.append((tag, up))

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if tag == self._unread:
                self._unread = ""
        elif tag not in INLINE and tag not in VOID:
            self._end_block()
            self._pop(tag, set() if tag in PARTS else PARTS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)


class Tree:
    """Parts with their children, to be aligned with those of another page."""

    def __init__(self, labels: list[str], parents: list[int]):
        self.labels, self.parents = labels, parents
        self.children: list[list[int]] = [[] for _ in labels]
        for part, up in enumerate(parents):
            if up >= 0:
                self.children[up].append(part)


def align(page: Tree, other: Tree) -> list[int]:
    """For each part of ``page``, its counterpart in ``other``, or -1.

    Simple tree matching: parts can only be counterparts if their labels are equal,
    their parents are counterparts, and siblings keep their order. Of all such
    alignments, one with the most pairs is taken.
    """
    if page.labels == other.labels and page.parents == other.parents:
        return list(range(len(page.labels)))
    possible = [(0, 0)]
    for a, b in possible:
        possible += [(x, y) for x in page.children[a] for y in other.children[b] if page.labels[x] == other.labels[y]]
    # How many parts below a pair match, and which children do; the lowest come first.
    below: dict[tuple[int, int], int] = {}
    matched: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for a, b in reversed(possible):
        left, right = page.children[a], other.children[b]
        size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                with_both = size[i - 1][j - 1] + 1 + below[x, y] if (x, y) in below else 0
                size[i][j] = max(size[i - 1][j], size[i][j - 1], with_both)
        pairs, i, j = [], len(left), len(right)
        while i and j:
            if size[i][j] == size[i - 1][j]:
                i -= 1
            elif size[i][j] == size[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
        below[a, b], matched[a, b] = size[-1][-1], pairs
    counterpart = [-1] * len(page.labels)
    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        counterpart[a] = b
        todo += matched[a, b]
    return counterpart
