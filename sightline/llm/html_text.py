"""HTML extraction: the visible text of a page, laid out as a browser would.

A tree builder turns the page's tags into properly nested elements: it adds the end tags that
HTML lets authors leave out and ignores those that close nothing. Elements that a browser does
not show are nested by the same rules and left out with all they hold. The renderer follows the elements: blocks begin on a new
line, paragraphs and headings stand apart by an empty line, list items carry a marker and
hang by its width, and table cells are padded to the width of their column, also beside
merged cells. All other visible text is kept, navigation and footers included.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are not shown; the second line has those of drawings and formulas.
UNSEEN = set(
    "head script style template noscript title iframe object canvas audio video datalist "
    "annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split()
)
#: Elements that hold text only, up to their end tag, and those whose content ends nothing outside.
RAW = set("iframe noscript textarea title".split())
SEALED = set("object template".split())
#: Tags that can stand in a head; any other tag ends it, and so does text.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements that begin and end a line, and those that also stand apart.
BLOCKS = set(
    "address article aside body center details dialog dd div dt fieldset figcaption footer form header hgroup html legend li main nav "
    "optgroup option search section select summary text textarea tr tbody thead tfoot td th caption".split()
)
APART = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: Blocks that do not end an open paragraph.
IN_P = set("body html optgroup option select text textarea".split())
#: For each start tag, the open elements that it ends, and those beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
}
#: Declarations that can hide an element; property names count whole, so not ``backface-visibility``.
SHOWING = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)")
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Lists and quotations nested deeper than this many columns move no further to the right.
MAX_INDENT = 80
#: The most columns and rows that a merged cell can cover, as HTML has it.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534


def hides(style: str) -> bool:
    """Whether an inline style hides its element; of repeated properties the last counts."""
    found = dict(SHOWING.findall(style.lower()))
    return found.get("display") == "none" or found.get("visibility") == "hidden"


class Cell(NamedTuple):
    """A table cell: its lines and how many columns and rows it covers."""

    lines: list[str]
    columns: int = 1
    rows: int = 1


def span(value: str | None, most: int, zero: int) -> int:
    """The number that a ``colspan`` or ``rowspan`` states; 1 unless it is one, ``zero`` for 0."""
    digits = re.match(r"[ \t\n\r\f]*\+?([0-9]+)", value or "")
    if not digits:
        return 1
    number = digits[1].lstrip("0")
    return min(int(number[:6]), most) if number else zero


class Flow:
    """Text laid out in lines: of the page, or of one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        #: For each open list item or quotation, how far its text stands to the right.
        self.hang: list[int] = [0]
        self.marker = ""

    def write(self, text: str) -> None:
        """Add text to the line; white space collapses, also with what stands before."""
        text = SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end_line(self, apart: bool = False, always: bool = False) -> None:
        """End the line if it has text; ``apart`` asks for an empty line before the next."""
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or always:
            self.put(text)
        self.gap = self.gap or apart

    def hang_by(self, width: int) -> None:
        """Let the lines that follow stand further to the right."""
        self.hang.append(self.hang[-1] + width)

    def put(self, text: str) -> None:
        """Add one finished line."""
        if self.gap and self.lines:
            self.lines.append("")
        width = min(self.hang[-1] - len(self.marker), MAX_INDENT)
        self.lines.append((" " * width + self.marker + text).rstrip(" "))
        self.gap, self.marker = False, ""


class Renderer(HTMLParser):
    """Builds the elements of one page and lays out their text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        #: Where in ``open`` the elements of each name are, so that deep pages need no search.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.flows = [Flow()]
        self.lists: list[int | None] = []
        self.tables: list[list[list[Cell]]] = []
        #: Columns and rows of the open cells.
        self.spans: list[tuple[int, int]] = []
        #: How many elements are open around the outermost unseen one.
        self.unseen: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1] in RAW:
            self.handle_data(self.get_starttag_text())
            return
        if tag in ("tr", "td", "th") and not self.places["table"]:
            return
        if self.open[-1:] == ["head"] and tag not in IN_HEAD:
            self.end(1)
        block = tag in BLOCKS or tag in APART
        if tag in ENDS:
            self.end_to(*ENDS[tag])
        if block and tag not in IN_P and self.places["p"]:
            self.end_to({"p"}, {"td", "th", "table", "li", "blockquote", "div"})
        found = dict(attrs)
        if self.unseen is None and tag not in VOID:
            if tag in UNSEEN or "hidden" in found or hides(found.get("style") or ""):
                self.unseen = len(self.open)
        if self.unseen is not None:
            if tag not in VOID:
                self.nest(tag)
            return
        if tag == "br":
            self.flows[-1].end_line(always=True)
        if not block:
            return
        if tag in ("td", "th") and self.open[-1] != "tr":
            self.begin("tr")
        if tag in ("td", "th"):
            columns = span(found.get("colspan"), MAX_COLSPAN, zero=1)
            self.spans.append((columns, span(found.get("rowspan"), MAX_ROWSPAN, zero=MAX_ROWSPAN)))
        self.begin(tag)
        if tag == "hr":
            self.end(1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        within = self.open and self.open[-1] in RAW
        self.handle_starttag(tag, attrs)
        if not within:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.open and self.open[-1] in RAW and tag != self.open[-1]:
            self.handle_data(f"</{tag}>")
        elif self.places[tag]:
            self.end_to({tag}, set() if tag == "table" or tag in UNSEEN else {"table"})

    def handle_data(self, data: str) -> None:
        if self.open[-1:] == ["head"] and SPACE.sub("", data):
            self.end(1)
        if self.unseen is not None:
            return
        flow = self.flows[-1]
        if self.places["pre"] or self.places["textarea"]:
            first, *rest = data.replace("\r\n", "\n").split("\n")
            flow.line.append(first)
            for line in rest:
                flow.end_line(always=True)
                flow.line.append(line)
        else:
            flow.write(data)

    def end_to(self, tags: set[str], beyond: set[str]) -> None:
        """End the outermost open element of ``tags`` (of one name, the innermost) that isn't beyond one of ``beyond``."""
        stop = max((self.places[t][-1] for t in (beyond | SEALED) - tags if self.places[t]), default=-1)
        if len(tags) == 1:
            (only,) = tags
            found = self.places[only][-1:]
        else:
            found = [places[i] for t in tags if (i := bisect_right(places := self.places[t], stop)) < len(places)]
        if found and min(found) > stop:
            self.end(len(self.open) - min(found))

    def nest(self, tag: str) -> None:
        """Add an open element."""
        self.places[tag].append(len(self.open))
        self.open.append(tag)

    def begin(self, tag: str) -> None:
        flow = self.flows[-1]
        flow.end_line(tag in APART and not (tag in ("ul", "ol", "menu") and self.lists))
        self.nest(tag)
        if tag in ("ul", "ol", "menu"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number = number + 1
            flow.marker = "- " if number is None else f"{number}. "
            flow.hang_by(len(flow.marker))
        elif tag in ("blockquote", "dd"):
            flow.hang_by(2)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.flows.append(Flow())

    def end(self, depth: int) -> None:
        """End the innermost ``depth`` elements."""
        for _ in range(depth):
            tag = self.open.pop()
            self.places[tag].pop()
            if self.unseen is not None:
                if self.unseen == len(self.open):
                    self.unseen = None
                continue
            flow = self.flows[-1]
            flow.end_line(tag in APART and not (tag in ("ul", "ol", "menu") and len(self.lists) > 1))
            if tag in ("ul", "ol", "menu"):
                self.lists.pop()
            elif tag in ("li", "blockquote", "dd"):
                flow.hang.pop()
                flow.marker = ""
            elif tag in ("td", "th"):
                self.tables[-1][-1].append(Cell(self.flows.pop().lines, *self.spans.pop()))
            elif tag == "table":
                for line in aligned(self.tables.pop()):
                    flow.put(line)
                flow.gap = True

    def text(self) -> str:
        """All text laid out; elements still open end here."""
        self.close()
        self.end(len(self.open))
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines).strip("\n")


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, Cell]]]:
    """The cells with their first column and the one after their last, past cells that reach down from above.

    Columns in which no cell begins are left out.
    """
    table, reaching = [], []
    for number, row in enumerate(rows):
        reaching = sorted(r for r in reaching if r[2] > number) if row else reaching
        column, passed, cells = 0, 0, []
        for cell in row:
            while passed < len(reaching) and reaching[passed][0] <= column:
                column = max(column, reaching[passed][1])
                passed += 1
            cells.append((column, column + cell.columns, cell))
            column += cell.columns
        reaching = reaching + [(start, end, number + cell.rows) for start, end, cell in cells if cell.rows > 1]
        table.append(cells)
    begins = sorted({start for cells in table for start, _, _ in cells})
    return [[(bisect_left(begins, start), bisect_left(begins, end), cell) for start, end, cell in cells] for cells in table]


def aligned(rows: list[list[Cell]]) -> list[str]:
    """The lines of a table whose cells are padded to the width of their columns, two spaces apart."""
    table = placed(rows)
    widths = [0] * max((end for cells in table for _, end, _ in cells), default=0)
    # A merged cell widens its last column, where its columns together are too narrow.
    for start, end, cell in sorted((c for cells in table for c in cells), key=lambda c: c[1] - c[0]):
        before = sum(widths[start : end - 1]) + 2 * (end - 1 - start)
        widths[end - 1] = max(widths[end - 1], max(map(len, cell.lines), default=0) - before)
    offsets = list(accumulate((width + 2 for width in widths), initial=0))
    lines = []
    for cells in table:
        for n in range(max((len(cell.lines) for _, _, cell in cells), default=0)):
            parts, length = [], 0
            for start, _, cell in cells:
                if n < len(cell.lines) and cell.lines[n]:
                    parts += [" " * (offsets[start] - length), cell.lines[n]]
                    length = max(offsets[start], length) + len(cell.lines[n])
            lines.append("".join(parts).rstrip(" "))
    return lines


def visible_text(html: str | None) -> str | None:
    """The visible text of a page; NULL for a missing page, empty for one that shows nothing."""
    if html is None:
        return None
    page = Renderer()
    page.feed(html)
    return page.text()


def with_visible_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the visible text of every page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action="ignore")

    return pages.withColumn(out_col, extract(F.col(html_col)))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url`` and the visible ``text``."""
    return with_visible_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")
