"""The visible text of HTML pages, laid out as a reader sees it.

A tree builder closes the elements that HTML lets authors leave open. The renderer skips
what a browser does not show, puts blocks on lines of their own, marks list items and
aligns the cells of tables.

Pages are made by anyone, so the work and the text stay in proportion to the page: open
elements are found by their place, and what alignment and indentation may add is limited.
No limit drops text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "object", "audio", "video", "iframe", "canvas"}
#: What a browser does not draw of an svg; of the rest, it shows only the text in these elements.
UNDRAWN = {"defs", "desc", "metadata", "symbol", "clippath", "mask", "marker", "pattern"}
DRAWN_TEXT = {"text", "foreignobject"}
#: Elements that keep their white space.
VERBATIM = {"pre", "textarea"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "article", "section", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "li", "dt", "dd", "tr", "header", "footer", "nav", "main", "aside", "address", "form", "fieldset", "figcaption", "details", "summary", "caption", "center", "legend", "option"}
#: A column is no wider than this; longer cells keep their text, and what follows them is not aligned.
WIDEST = 60
#: List items are indented, and tables inside tables aligned, up to these depths.
DEEPEST_LIST, DEEPEST_TABLE = 20, 8
#: A row whose cells have many lines is aligned if that at most multiplies its text so often.
SPREAD = 20
_CELLS = {"td", "th"}
_PARTS = {"tbody", "thead", "tfoot"}
#: Elements that an opening tag ends, and the elements beyond which it does not look for them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "caption"}, {"table"}), **{c: (_CELLS, {"tr", "table"}) for c in _CELLS},
    **{p: (_PARTS | {"caption"}, {"table"}) for p in _PARTS}, "body": ({"head"}, {"html"}),
}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "hidden", "children", "start")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.children = tag, []
        self.hidden = tag in HIDDEN or "hidden" in attributes or bool(_UNSEEN.search(attributes.get("style") or ""))
        start = attributes.get("start") or ""
        self.start = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1


class TreeBuilder(HTMLParser):
    """Builds a tree from any input; wrong or missing end tags never lose text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # where elements of each tag are open, the root left out

    def _last(self, tags: set[str]) -> int:
        return max((places[-1] for tag in tags if (places := self.places.get(tag))), default=0)

    def _cut(self, start: int) -> None:
        for node in self.open[start:]:
            self.places[node.tag].pop()
        del self.open[start:]

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """End the innermost open element of these tags, unless it lies beyond one of the limits."""
        place = self._last(tags)
        if place and place >= self._last(limits):
            self._cut(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "textarea":  # tags in one are text
            self.open[-1].children.append(self.get_starttag_text() or "")
            return
        if tag == "html":
            return
        if tag in BLOCKS and tag != "option":
            self._end({"p"}, {"table", "button", *_CELLS})
            if self.open[-1].tag == "head":
                self._cut(len(self.open) - 1)
        if tag in ENDS:
            self._end(*ENDS[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.open[-1].tag == tag and self.places.get("svg"):  # only there, the slash ends an element
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == "textarea" != tag:
            self.open[-1].children.append(f"</{tag}>")
        elif tag not in ("html", "body"):
            self._end({tag}, {"table"} if tag not in ("table", "body") else set())

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if node.tag in VERBATIM and not node.children:  # a line break right after the tag is not part of the text
            data = data.removeprefix("\r\n" if data.startswith("\r") else "\n")
        node.children.append(data)


class Page:
    """Text under construction: white space collapses, breaks between blocks don't add up."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def separate(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def flow(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        self.space |= words.startswith(" ")
        if words.strip(" "):
            self.write(words.strip(" "))
            self.space = words.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[str]], widest: int = WIDEST) -> str:
    """Rows of cells as lines, each column as wide as its widest line of up to ``widest``; a cell may have several lines.

    Where alignment would blow a row up, its cells follow each other.
    """
    split = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, split), default=0)
    for row in split:
        for c, cell in enumerate(row):
            widths[c] = max(widths[c], max((len(line) for line in cell if len(line) <= widest), default=0))
    lines = []
    for row in split:
        tall = max(map(len, row), default=0)
        if tall > 1 and tall * len(row) > SPREAD * (len(row) + sum(map(len, row))):
            lines += [line for cell in row for line in cell]
            continue
        for i in range(tall):
            cells = [(cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            lines.append("  ".join(cells).rstrip())
    return "\n".join(lines)


def render(root: Node) -> str:
    """The visible text of a tree of any depth."""
    pages, tables, lists, pre = [Page()], [], [], 0
    drawing: list[bool] = []  # for each open svg and text in one, whether plain text stays unseen
    steps: list[tuple[Node | str, bool]] = [(root, True)]
    while steps:
        node, enters = steps.pop()
        if isinstance(node, str):
            if drawing and drawing[-1]:
                continue
            if not pre:
                pages[-1].flow(node)
            elif node:
                pages[-1].write(node)
            continue
        tag = node.tag
        if enters:
            if node.hidden or (drawing and tag in UNDRAWN):
                continue
            steps.append((node, False))
            steps += [(child, True) for child in reversed(node.children)]
        if tag == "svg" or (drawing and tag in DRAWN_TEXT):
            drawing.append(tag == "svg") if enters else drawing.pop()
        if tag in _CELLS and tables and tables[-1] is None:
            pages[-1].separate(1)
            continue
        if tag in _CELLS and tables:
            if enters:
                pages.append(Page())
            else:
                cell = pages.pop().text()
                tables[-1].append([]) if not tables[-1] else None
                tables[-1][-1].append(cell)
            continue
        if tag == "br" and enters:
            pages[-1].breaks, pages[-1].space = pages[-1].breaks + 1, False
        elif tag in BLOCKS or (drawing and tag in DRAWN_TEXT):
            pages[-1].separate(2 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > (0 if enters else 1)) else 1)
        if tag == "table":
            if enters:
                tables.append([] if len(tables) < DEEPEST_TABLE else None)
            elif rows := [row for row in tables.pop() or [] if any(row)]:
                pages[-1].write(aligned(rows))
                pages[-1].separate(2)
        elif tag == "tr" and enters and tables and tables[-1] is not None:
            tables[-1].append([])
        elif tag in ("ul", "ol"):
            lists.append([tag, node.start]) if enters else lists.pop()
        elif tag == "li" and enters:
            kind = lists[-1] if lists else ["ul", 1]
            pages[-1].write("  " * min(max(0, len(lists) - 1), DEEPEST_LIST) + (f"{kind[1]}." if kind[0] == "ol" else "-"))
            pages[-1].space = True
            kind[1] += 1
        elif tag in VERBATIM:
            pre += 1 if enters else -1
    return pages[0].text()


def closed(html: str) -> str:
    """The page with comments and tags that never end turned into text, as the parser would look for each one's end."""
    for start, end in (("<!--", "-->"), ("<", ">")):
        last = html.rfind(end) + 1
        if html.find(start, last) >= 0:
            html = html[:last] + html[last:].replace(start, "&lt;" + start[1:])
    return html


def page_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(closed(html))
    builder.close()
    return render(builder.root)


def visible_text(html: Column) -> Column:
    """The visible text of a page; null stays null, a page without any gives an empty text."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([None if (html := p.as_py()) is None else page_text(html) for p in pages], pa.string())

    return F.arrow_udf(texts, "string")(html)
