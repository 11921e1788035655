"""Visible text of web pages, laid out as a browser would show it.

The tag stream is built into nested boxes: tags that HTML lets authors leave
out are implied, and elements that are never shown are skipped with all they
hold.  Invisible text leaves its place empty, and of a folded section only the
summary is seen.  Blocks keep their line breaks and blank lines, list items
their marks or numbers and indentation, and the cells of a table stand in
aligned columns, also those that span several.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from textwrap import wrap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bizreport.llm.batches import with_text_columns
from bizreport.sources import read_table

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that are never shown.
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
#: Blocks with a blank line around them.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "menu", "table", "pre", "blockquote", "figure", "hr", "fieldset"}
#: Blocks that start and end a line.
BLOCKS = SPACED | {
    "html", "body", "div", "section", "article", "aside", "main", "nav", "header", "footer", "address", "form", "li", "dt", "dd",
    "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "figcaption", "details", "summary", "option", "legend", "hgroup", "search",
}
#: Open elements that a start tag ends, and the elements beyond which it does not look for them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: Elements that leave the head open; any other, or text, starts the body.
IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Lines of a cell that has others to its right are wrapped at this width; a longer word stays whole.
WIDEST_CELL = 60
#: The most columns that HTML lets a cell span.
WIDEST_SPAN = 1000


class Cell(NamedTuple):
    lines: list[str]
    across: int = 1
    down: int = 1


class Box:
    """An open element: its finished lines, and for a table its rows."""

    __slots__ = ("name", "hidden", "pre", "folded", "lines", "words", "rows", "mark", "number", "span")

    def __init__(self, name: str, hidden: bool, pre: bool, folded: bool = False):
        self.name, self.hidden, self.pre, self.folded = name, hidden, pre, folded
        self.lines: list[str] = []
        self.words: list[str] = []
        self.rows: list[list[Cell]] = []
        self.mark = ""  # of a list item
        self.number = 0  # of a list's last item
        self.span = (1, 1)  # columns and rows of a cell

    def end_line(self) -> None:
        if self.words:
            text, self.words = "".join(self.words), []
            if self.pre:
                self.lines += text.removesuffix("\n").split("\n")
            elif text := " ".join(text.split()):
                self.lines.append(text)

    def blank_line(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """The lines of a table, its columns at least two blanks apart.

    A cell stands in the first column that no earlier cell of its row, or one
    reaching down from above, takes up.
    """
    most = min(max(map(len, rows)), WIDEST_SPAN)
    taken: dict[int, int] = {}  # column: the first row in which it is free again
    placed: list[list[tuple[int, int, list[str]]]] = []
    widths: Counter[int] = Counter()
    for y, row in enumerate(rows):
        placed.append([])
        x = 0
        for i, (lines, across, down) in enumerate(row):
            while taken.get(x, 0) > y:
                x += 1
            across = min(across, most)
            if i + 1 < len(row):
                lines = [part for line in lines for part in (wrap(line, WIDEST_CELL, break_long_words=False, break_on_hyphens=False) or [""])]
            if across == 1:
                widths[x] = max([widths[x], *(len(line) for line in lines if len(line) <= WIDEST_CELL)])
            placed[-1].append((x, across, lines))
            for column in range(x, x + across) if down > 1 else ():
                taken[column] = y + down
            x += across
    for row in placed:
        for x, across, lines in row[:-1]:
            if across > 1:
                inner = sum(widths[c] + 2 for c in range(x, x + across - 1))
                widths[x + across - 1] = max([widths[x + across - 1], *(len(line) - inner for line in lines if len(line) <= WIDEST_CELL)])
    starts = [0]
    for x in range(max((row[-1][0] for row in placed if row), default=0)):
        starts.append(starts[-1] + widths[x] + 2)
    out = []
    for row in placed:
        for n in range(max((len(lines) for _, _, lines in row), default=0)):
            text = ""
            for x, _, lines in row:
                if n < len(lines) and lines[n]:
                    text = (text and text + "  ").ljust(starts[x]) + lines[n]
            out.append(text.rstrip())
    return out


def whole_number(text: str | None, otherwise: int) -> int:
    try:
        return int(text or "")
    except ValueError:
        return otherwise


def css(own: dict[str, str | None]) -> dict[str, str]:
    """The declarations of an element's style attribute."""
    parts = "".join((own.get("style") or "").lower().replace("!important", "").split()).split(";")
    return {name: value for name, _, value in (part.partition(":") for part in parts)}


class PageText(HTMLParser):
    """Feeds on a page; ``text()`` gives what is seen of it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.boxes = [Box("", False, False)]  # innermost block last
        self.open: list[tuple[str, bool, bool]] = []  # elements, whether they are boxes, and whether their text is visible
        self.count: Counter[str] = Counter()

    def _enter(self, tag: str, own: dict[str, str | None]) -> None:
        outer, style = self.boxes[-1], css(own)
        visible = not self.open or self.open[-1][2]
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            visible = style["visibility"] == "visible"
        folded = outer.folded and (tag != "summary" or bool(outer.lines))
        hidden = tag in UNSEEN or "hidden" in own or style.get("display") == "none" or folded
        is_box = tag in BLOCKS or hidden
        if is_box:
            box = Box(tag, hidden or outer.hidden, tag == "pre" or outer.pre, tag == "details" and "open" not in own)
            if tag == "ol":
                box.number = whole_number(own.get("start"), 1) - 1
            elif tag == "li":
                parent = next((b for b in reversed(self.boxes[-3:]) if b.name in ("ul", "ol", "menu")), outer)
                parent.number = whole_number(own.get("value"), parent.number + 1)
                box.mark = (f"{parent.number}. " if parent.name == "ol" else "- ") if visible else ""
            elif tag in ("td", "th"):
                down = whole_number(own.get("rowspan"), 1)
                box.span = max(whole_number(own.get("colspan"), 1), 1), down if down > 0 else 1 << 16
            self.boxes.append(box)
        self.open.append((tag, is_box, visible))
        self.count[tag] += 1

    def _leave(self) -> None:
        tag, is_box, _ = self.open.pop()
        self.count[tag] -= 1
        if not is_box:
            return
        box, outer = self.boxes.pop(), self.boxes[-1]
        box.end_line()
        if box.hidden:
            return
        while box.lines and not box.lines[-1]:
            box.lines.pop()
        if tag in ("td", "th"):
            row = next((b for b in reversed(self.boxes) if b.name in ("tr", "table")), None)
            if row is None:  # a cell outside any table is a plain block
                outer.end_line()
                outer.lines += box.lines
            else:
                row.rows = row.rows or [[]]
                row.rows[-1].append(Cell(box.lines or [""], *box.span))
            return
        if tag == "tr":
            table = next((b for b in reversed(self.boxes) if b.name == "table"), None)
            outer.end_line()
            outer.lines += box.lines if table else box.lines + table_lines(box.rows)
            if table:
                table.rows += box.rows
            return
        lines = box.lines + table_lines(box.rows) if box.rows else box.lines
        if box.mark and tag == "li":
            lines = [box.mark + (lines[0] if lines else ""), *(" " * len(box.mark) + x if x else x for x in lines[1:])]
        if tag in SPACED and not (tag in ("ul", "ol", "menu") and outer.name == "li"):
            outer.blank_line()
            outer.lines += lines
            outer.blank_line()
        else:
            outer.end_line()
            outer.lines += lines

    def _close_through(self, names: set[str], border: set[str]) -> None:
        """Close the innermost element of ``names`` with all inside it, unless a ``border`` element comes first."""
        if any(self.count[n] for n in names):
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in names:
                    while len(self.open) > depth:
                        self._leave()
                    return
                if self.open[depth][0] in border:
                    return

    def _end_head(self) -> None:
        """Close a head that has no end tag, unless one of its elements is still open."""
        while self.open and self.open[-1][0] == "head":
            self._leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._close_through({"p"}, {"td", "th", "table", "li", "body", "button"})
        if tag in IMPLIED:
            self._close_through(*IMPLIED[tag])
        box = self.boxes[-1]
        if tag == "br":
            box.words.append("\n") if box.pre else (box.end_line() if "".join(box.words).strip() else box.blank_line())
        elif tag == "hr":
            box.blank_line()
        elif tag not in VOID:
            self._enter(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._close_through({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        box = self.boxes[-1]
        if box.hidden or box.folded or (self.open and not self.open[-1][2]):
            return
        if box.name not in ("table", "tr", "tbody", "thead", "tfoot") or data.strip():
            box.words.append(data)

    def text(self) -> str:
        self.close()
        while self.open:
            self._leave()
        page = self.boxes[0]
        page.end_line()
        return "\n".join(page.lines).strip("\n")


def page_text(html: str) -> str:
    """Visible text of one page."""
    page = PageText()
    page.feed(html)
    return page.text()


def with_page_text(pages: DataFrame, *, html: str = "html", text: str = "text") -> DataFrame:
    """Add the visible text of each whole page; null and empty pages have an empty one.

    A column already called ``text`` is replaced.
    """

    def make():
        return lambda raw: [pa.array([page_text(h.decode("utf-8", "replace")) for h in raw], pa.string())]

    return with_text_columns(pages, f"`{text}` string", make, html)


def visible_text(spark: SparkSession, folder: str) -> DataFrame:
    """Address and visible text of every page."""
    return with_page_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
