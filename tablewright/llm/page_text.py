"""The visible text of web pages, with its layout.

A page is parsed into a tree; tags that authors leave out are implied.  The
tree is then laid out: hidden parts are skipped, white space collapses, blocks
stand on lines of their own, list items have their marks and indents, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = set("head title script style template noscript datalist object iframe audio video canvas".split())
#: Parts of formulas and drawings that describe them or are not drawn where they stand.
_UNDRAWN = set("annotation annotation-xml desc metadata defs symbol clippath mask marker pattern".split())
_IN_HEAD = set("head html base link meta title style script noscript template".split())
_APART = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset".split())  # a blank line around
_BLOCKS = _APART | set("address article aside body caption center dd details dialog div dt figcaption footer form header hr html legend li main menu nav option search section summary tr".split())
_LABELS = {"text", "mtd", "button", "textarea", "select"}  # stand apart from each other in drawings, formulas and forms
#: Tags that end an open one of the second set, unless a tag of the third set lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Cells up to this width are aligned; longer ones do not widen their column.
ALIGNED = 80


class _Tree(HTMLParser):
    """Builds nodes ``(tag, attributes, children)``; text is a child string."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = ("", {}, [])
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self._head = False

    def _last(self, tags: set[str]) -> int:
        return max((self._depths[t][-1] for t in tags if self._depths[t]), default=0)

    def _end(self, tags: set[str], within: set[str]) -> None:
        depth = self._last(tags)
        if depth and depth >= self._last(within):
            for tag, _, _ in self._open[depth:]:
                self._depths[tag].pop()
            del self._open[depth:]

    def _leave_head(self) -> None:
        self._end({"head"}, {"title", "noscript", "template"})
        self._head = bool(self._depths["head"])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._head and tag not in _IN_HEAD:
            self._leave_head()
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        elif tag in _BLOCKS:
            self._end({"p"}, {"td", "th", "table", "button", "object"})
        node = (tag, dict(attrs), [])
        if tag in _UNDRAWN and self._last({"svg", "math"}):
            node[1]["hidden"] = None
        self._head = self._head or tag == "head"
        self._open[-1][2].append(node)
        if tag not in _VOID:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} - {tag} if tag not in ("body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and not data.isspace():
            self._leave_head()
        self._open[-1][2].append(data)


class _Page:
    """Lines of laid-out text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._kept: list[str] = []
        self._blank = self._space = False
        self.indent = self.mark = ""

    def write(self, text: str) -> None:
        words = " ".join(text.split())
        if not words:
            self._space = self._space or bool(text)
            return
        if self._parts and (self._space or text[0].isspace()):
            self._parts.append(" ")
        if not self._parts and self._blank and self.lines:
            self.lines.append("")
        self._blank = self._blank and not words
        self._parts.append(words)
        self._space = text[-1].isspace()

    def line(self, apart: bool = False) -> None:
        """End the current line; ``apart`` asks for a blank one before what follows."""
        if self._kept:
            kept, self._kept = "".join(self._kept), []
            self.rows(kept.removesuffix("\n").split("\n"))
        if self._parts:
            self.lines.append(self.indent[: len(self.indent) - len(self.mark)] + self.mark + "".join(self._parts))
            self._parts, self.mark = [], ""
        self._space = False
        self._blank = self._blank or apart

    def keep(self, text: str) -> None:
        """Text whose spacing and line breaks stay."""
        self._kept.append(text)

    def rows(self, rows: list[str]) -> None:
        """Lines that keep their spacing."""
        self.line()
        if rows and self._blank and self.lines:
            self.lines.append("")
        self._blank = self._blank and not rows
        self.lines += [self.indent + r.rstrip() for r in rows]


def _aligned(table: list[list[list[str]]]) -> list[str]:
    widths = [max((len(line) for cell in column for line in cell if len(line) <= ALIGNED), default=0) for column in zip_longest(*table, fillvalue=[])]
    return ["  ".join(part.ljust(width) for part, width in zip(line, widths, strict=False)).rstrip() for row in table for line in zip_longest(*row, fillvalue="")]


def _number(text: str | None, default: int) -> int:
    return int(text) if re.fullmatch(r"\s*-?[0-9]{1,9}\s*", text or "") else default


class _Table:
    """Rows of cells, each a list of lines; ``taken`` tells the last row that a cell above reaches in each column."""

    def __init__(self) -> None:
        self.rows: list[list[list[str]]] = []
        self._taken: dict[int, int] = {}

    def add(self, cell: list[str], columns: int, rows: int) -> None:
        here, row = len(self.rows) - 1, self.rows[-1]
        while self._taken.get(len(row), -1) >= here:
            row.append([""])
        if rows > 1:
            self._taken |= dict.fromkeys(range(len(row), len(row) + columns), here + rows - 1)
        row += [cell] + [[""]] * (columns - 1)


def _seen(tag: str, attrs: dict[str, str | None]) -> bool:
    return tag not in _UNSEEN and "hidden" not in attrs and not _HIDDEN.search(attrs.get("style") or "")


def page_to_text(html: str) -> str:
    """Lay out one page."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    page, pages, tables, lists, pre = _Page(), [], [], [], 0
    todo: list = [(tree.root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            (page.keep if pre else page.write)(node)
            continue
        tag, attrs, children = node
        if not leaving:
            if not _seen(tag, attrs):
                continue
            todo.append((node, True))
            todo += [(c, False) for c in reversed(children)]
            if tag in _BLOCKS:
                page.line(tag in _APART and not (lists and tag in ("ul", "ol")))
            if tag == "br" and pre:
                page.keep("\n")
            elif tag == "br":
                page.line()
            elif tag in _LABELS:
                page.write(" ")
            elif tag in ("ul", "ol", "menu"):
                lists.append(_number(attrs.get("start"), 1) - 1 if tag == "ol" else None)
            elif tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] = _number(attrs.get("value"), lists[-1] + 1)
                page.mark = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
                page.indent += " " * len(page.mark)
                pages.append(len(page.mark))
            elif tag == "pre":
                pre += 1
                if children and isinstance(children[0], str):  # a line break right after the tag does not count
                    children[0] = children[0].removeprefix("\n")
                    todo[-1] = (children[0], False)
            elif tag == "table":
                tables.append(_Table())
            elif tag == "tr" and tables:
                tables[-1].rows.append([])
            elif tag in ("td", "th") and tables:
                if not tables[-1].rows:
                    tables[-1].rows.append([])
                pages.append(page)
                page = _Page()
            continue
        if tag in _LABELS:
            page.write(" ")
        elif tag in ("td", "th") and tables:
            page.line()
            columns, rows = (min(max(_number(attrs.get(span), 1), 1), 100) for span in ("colspan", "rowspan"))
            tables[-1].add(page.lines or [""], columns, rows)
            page = pages.pop()
        elif tag == "table":
            page.rows(_aligned(tables.pop().rows))
        elif tag == "pre":
            page.line()
            pre -= 1
        if tag in _BLOCKS:
            page.line(tag in _APART and not (len(lists) > 1 and tag in ("ul", "ol")))
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            page.indent, page.mark = page.indent[: len(page.indent) - pages.pop()], ""
    page.line()
    return "\n".join(page.lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of ``html``, to all other columns of ``pages``.

    A null page gives null, an empty one an empty text; broken markup is read
    as far as it goes.  An earlier ``text`` column is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]
    rows = pages.select(*kept)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                texts = [None if h is None else page_to_text(h) for h in batch.column(kept.index("html")).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, "text"])

    return rows.mapInArrow(extract, StructType([*rows.schema.fields, StructField("text", StringType())]))
