"""Visible text of web pages, laid out roughly as a browser would.

A tolerant tree builder supplies the end tags that authors leave out. The
renderer walks the tree, skips what is never shown, collapses white space
outside ``pre``, separates blocks by line ends or blank lines, marks list
items and pads table cells so that columns line up.
"""

from __future__ import annotations

import re
import unicodedata
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import ship_package

# A quote opens an attribute's value only right after "="; elsewhere it is an ordinary character.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset(
    "head script style template title noscript iframe object audio video canvas datalist noembed noframes rp".split()
)
#: Parts of drawings and formulas that are never shown themselves.
FOREIGN = {
    "svg": frozenset("desc defs metadata symbol clippath mask marker pattern".split()),
    "math": frozenset("annotation annotation-xml mphantom".split()),
}
#: Elements whose parts stand apart, above or beside each other, though nothing separates them in the source.
_APART = frozenset("mfrac msub msup msubsup munder mover munderover mmultiscripts mroot mtable mtr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
LINES = frozenset(
    "address article aside body caption center dd details dialog dir div dt figcaption footer form header hgroup html "
    "legend li main menu nav search section summary tbody td tfoot th thead tr".split()
)
BLOCKS = PARAGRAPHS | LINES
#: Start tag -> the open elements that it ends, and the elements that shield those further out.
_ROWS = frozenset("tbody thead tfoot".split())
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "body": ({"head"}, {"body"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
} | {t: ({*_ROWS, "caption", "tr"}, {"table"}) for t in _ROWS}
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: Kinds of input field that show no text of their own.
_TEXTLESS = frozenset("hidden checkbox radio password file range color image".split())


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for key, *values in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape("".join(values))
        return None

    def hidden(self) -> bool:
        """Whether neither the element nor anything in it is shown."""
        if self.tag in UNSEEN or (self.tag == "dialog" and self.attribute("open") is None):
            return True
        if not self.attributes:
            return False
        low = self.attributes.lower()
        return ("hidden" in low and self.attribute("hidden") is not None) or (
            "style" in low and bool(_HIDDEN_STYLE.search(self.attribute("style") or ""))
        )

    def visible(self) -> bool | None:
        """Whether the element says that its text is shown; an element inside may say otherwise. None leaves it as around it."""
        if "isibility" not in self.attributes and "VISIBILITY" not in self.attributes:
            return None
        found = _VISIBILITY.findall(self.attribute("style") or "")
        return found[-1].lower() == "visible" if found else None


def parse(html: str) -> Node:
    """The page as a tree of nodes and strings."""
    root = Node("html")
    open_nodes, counts = [root], {"html": 1}

    def close(depth: int) -> None:
        for node in open_nodes[depth:]:
            counts[node.tag] -= 1
        del open_nodes[depth:]

    def end(tags: set[str], shields: set[str]) -> None:
        if any(counts.get(t) for t in tags):
            outer = None
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag in shields:
                    break
                if open_nodes[i].tag in tags:
                    outer = i
            if outer:
                close(outer)

    at = 0
    while found := TOKEN.search(html, at):
        if found.start() > at:
            open_nodes[-1].children.append(unescape(html[at : found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "p" and not counts.get("p"):
                open_nodes[-1].children.append(Node("p"))
            elif counts.get(tag) and tag != "html":
                shields = {"table"} if tag not in ("table", "body") else set()
                end({tag}, shields) if tag not in BLOCKS else _close_last(open_nodes, tag, shields, close)
            continue
        if tag == "html":
            continue
        if tag in BLOCKS:
            end({"p"}, {"table", "td", "th", "li", "div", "blockquote"})
        if tag in ENDS:
            end(*ENDS[tag])
        node = Node(tag, found[3])
        open_nodes[-1].children.append(node)
        if found[3].endswith("/") and (tag in FOREIGN or counts.get("svg") or counts.get("math")):
            continue  # only in drawings and formulas does a slash end an element
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            text = html[at : stop.start() if stop else len(html)]
            node.children.append(unescape(text) if tag == "textarea" else text)
            at = stop.end() if stop else len(html)
        elif tag not in VOID:
            open_nodes.append(node)
            counts[tag] = counts.get(tag, 0) + 1
    if at < len(html):
        open_nodes[-1].children.append(unescape(html[at:]))
    return root


def _close_last(open_nodes: list[Node], tag: str, shields: set[str], close) -> None:
    for i in range(len(open_nodes) - 1, 0, -1):
        if open_nodes[i].tag == tag:
            return close(i)
        if open_nodes[i].tag in shields:
            return None
    return None


def _shown_options(select: Node) -> list[str]:
    """The chosen option of a drop-down list, or all lines of a list box."""
    options, todo = [], [(c, False) for c in reversed(select.children)]
    while todo:
        node, disabled = todo.pop()
        if isinstance(node, str) or node.hidden():
            continue
        disabled |= node.attribute("disabled") is not None
        if node.tag != "option":
            if node.tag == "optgroup":
                options.append((node.attribute("label") or "", True, None))
            todo += [(c, disabled) for c in reversed(node.children)]
            continue
        parts, inner = [], [node]
        while inner:
            part = inner.pop()
            if isinstance(part, str):
                parts.append(part)
            elif not part.hidden():
                inner += reversed(part.children)
        options.append((node.attribute("label") or "".join(parts), disabled, node.attribute("selected") is not None))
    size = select.attribute("size") or ""
    if select.attribute("multiple") is not None or (re.fullmatch(r"[0-9]+", size) and size.lstrip("0") not in ("", "1")):
        return [text for text, _, _ in options]
    chosen = [text for text, _, selected in options if selected]
    return chosen[-1:] or [text for text, disabled, _ in options if not disabled][:1]


def _field_text(field: Node) -> list[str]:
    """What an input field or button shows: its value, or the usual label of a button without one."""
    kind = (field.attribute("type") or "text").strip().lower()
    text = field.attribute("value")
    text = {"submit": "Submit", "reset": "Reset"}.get(kind, "") if text is None else text
    return [text] if text and kind not in _TEXTLESS else []


class Layout:
    """Collects text into lines; line ends and blank lines between blocks don't add up."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space, self.start = 0, False, True

    def lines(self, n: int) -> None:
        self.gap, self.space = max(self.gap, n), False

    def write(self, text: str) -> None:
        if self.gap and not self.start:
            self.parts.append("\n" * self.gap)
        elif self.space and not self.start:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.space, self.start = 0, False, False

    def flow(self, text: str) -> None:
        words = text.split()
        if words:
            self.space |= text[0].isspace() and not self.gap
            self.write(" ".join(words))
        self.space |= bool(text) and text[-1].isspace() and not self.gap

    def text(self) -> str:
        return "".join(self.parts)


def _width(text: str) -> int:
    """Columns that a text takes; wide East Asian characters take two."""
    return len(text) if text.isascii() else sum(2 if unicodedata.east_asian_width(c) in "WF" else not unicodedata.combining(c) for c in text)


def _table(rows: list[list[tuple[str, int]]]) -> str:
    """Lines with cells padded to their columns' widths; a cell across several columns doesn't widen them."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for text, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), _width(text))
            column += span
    lines = []
    for row in rows:
        line, column, due = "", 0, 0
        for text, span in row:
            line += " " * max(0, due - _width(line)) + text
            due += sum(widths.get(c, 0) + 2 for c in range(column, column + span))
            line += "  " if _width(line) > due - 2 else ""
            column += span
        if line.strip():
            lines.append(line.rstrip())
    return "\n".join(lines)


def render(html: str) -> str:
    """All visible text of a page."""
    out = Layout()
    outputs: list[Layout] = []  # those around the current table cell
    tables: list[list[list[tuple[str, int]]]] = []
    lists: list[list] = []  # kind and number of the open lists
    pre = 0
    foreign: list[str] = []  # the open drawings and formulas
    shown = [True]  # whether text is visible, for each open element that says so
    todo: list = [(parse(html), False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if not shown[-1]:
                out.flow(" ")
            elif pre:
                out.write(node.replace("\r\n", "\n").strip("\n")) if node.strip("\r\n") else out.lines(1)
            else:
                out.flow(node)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden() or (foreign and tag in FOREIGN[foreign[-1]]):
                continue
            if (visible := node.visible()) is not None:
                shown.append(visible)
            if tag in ("select", "input"):
                texts = (_shown_options(node) if tag == "select" else _field_text(node)) if shown[-1] else []
                for text in texts:
                    if len(texts) > 1:
                        out.lines(1)
                    out.flow(text)
                if len(texts) > 1:
                    out.lines(1)
                if visible is not None:
                    shown.pop()
                continue
            if tag == "textarea" and not "".join(node.children).strip():
                if visible is not None:
                    shown.pop()
                continue
            if tag in FOREIGN:
                foreign.append(tag)
            elif tag == "text" and foreign:
                out.flow(" ")
            if tag == "br":
                out.gap, out.space = out.gap + 1, False
                if visible is not None:
                    shown.pop()
                continue
            if tag in BLOCKS:
                out.lines(2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and lists) else 1)
            if tag in ("ul", "ol"):
                start = node.attribute("start") if node.attributes else None
                lists.append([tag, int(start) if start and re.fullmatch(r"-?[0-9]{1,9}", start) else 1])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                if shown[-1]:
                    out.write("  " * max(0, len(lists) - 1) + ("- " if kind[0] == "ul" else f"{kind[1]}. "))
                    out.start = True  # the text follows on the marker's line
                kind[1] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                outputs.append(out)
                out = Layout()
            pre += tag in ("pre", "textarea")
            todo.append((node, True))
            for child in reversed(node.children):
                todo += [(child, False), (" ", False)] if tag in _APART and child is not node.children[0] else [(child, False)]
            continue
        pre -= tag in ("pre", "textarea")
        if node.visible() is not None:
            shown.pop()
        if tag in FOREIGN:
            foreign.pop()
        elif tag == "text" and foreign:
            out.flow(" ")
        if tag in ("td", "th") and tables:
            text, out = " ".join(out.text().split()), outputs.pop()
            span = (node.attribute("colspan") or "1") if node.attributes else "1"
            tables[-1] = tables[-1] or [[]]
            tables[-1][-1].append((text, min(1000, max(1, int(span))) if re.fullmatch(r"[0-9]{1,9}", span) else 1))
            continue
        if tag == "table" and (text := _table(tables.pop())):
            out.write(text)
        if tag in ("ul", "ol"):
            lists.pop()
        out.start = out.start and not out.parts
        if tag in BLOCKS:
            out.lines(2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and lists) else 1)
    return out.text()


def page_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Replaces the HTML column by ``out_col``, the visible text of each whole page; null stays null."""
    ship_package(pages.sparkSession)
    kept = pages.withColumn("__html", F.col(html_col).cast("string")).drop(html_col, out_col)

    def run(batches):
        for batch in batches:
            text = pa.array([None if (x := h.as_py()) is None else render(x) for h in batch["__html"]], pa.string())
            rest = batch.drop_columns(["__html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, text], [*rest.schema.names, out_col])

    return kept.mapInArrow(run, kept.drop("__html").withColumn(out_col, F.lit(None).cast("string")).schema)
