"""Per-page helper: find the product cards of a stored result page and read
each card's fields and rating histogram.

Runs inside executor tasks on one page at a time. The standard library's
``html.parser`` names the tags; a stack of open elements decides, in one pass
over the page, what belongs to which card and where each card ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Elements that the end tag of an inline element does not reach beyond.
BLOCK_TAGS = {"body", "div", "footer", "header", "html", "li", "main", "nav", "ol", "section", "table", "td", "tr", "ul"}

FIELDS = ["Title", "Number_of_Reviews", "Rating", "Bought_Last_Month", "Price_After_Discount", "MRP", "Image_URL"]
MISSING = "null"


class Node:
    """An element with its place in the page; ``seen`` is false if it or an element around it in its card is hidden."""

    __slots__ = ("tag", "attrs", "children", "parent", "start", "end", "classes", "seen")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None, start: int):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent
        self.start, self.end = start, -1
        self.classes = set(attrs.get("class", "").split())
        self.seen = not self.hidden() and (parent is None or parent.seen or self.is_card())

    def is_card(self) -> bool:
        return self.attrs.get("data-cy") == "asin-faceout-container"

    def hidden(self) -> bool:
        style = re.sub(r"\s+", "", self.attrs.get("style", "").lower())
        return "display:none" in style or "a-offscreen" in self.classes

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order."""
        waiting = self.children[::-1]
        while waiting:  # a loop, since unclosed elements nest without limit
            node = waiting.pop()
            if isinstance(node, Node):
                yield node
                waiting += node.children[::-1]

    def text(self) -> str:
        """Visible text: hidden descendants are left out."""
        parts, waiting = [], self.children[::-1]
        while waiting:
            node = waiting.pop()
            if isinstance(node, str):
                parts.append(node)
            elif not node.hidden():
                waiting += node.children[::-1]
        return "".join(parts)

    def above(self, tag: str = "", part: str = "") -> Node | None:
        """The nearest element around this one, up to its card, with the tag or the ``data-cy`` name."""
        node = self
        while not node.is_card() and (node := node.parent) is not None:
            if node.tag == tag or (part and node.attrs.get("data-cy") == part):
                return node
        return None


class _Page(HTMLParser):
    """Collects the cards of a page while it keeps the elements that are open.

    An end tag closes the nearest open element of its name and all within it; one
    without such an element is ignored. A card that is never closed ends where the
    next one begins, where an element around it closes, or with the page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._lines = [0, *(found.end() for found in re.finditer("\n", html))]
        self._size = len(html)
        self.cards: list[Node] = []
        self._open: list[Node] = []
        self.feed(html)
        self.close()
        self._close_to(0, self._size)

    def _at(self) -> int:
        line, column = self.getpos()
        return self._lines[line - 1] + column

    def _close_to(self, depth: int, end: int) -> None:
        for node in self._open[depth:]:
            node.end = end
        del self._open[depth:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the library fails on unknown ones."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        start = self._at()
        node = Node(tag, {name: value or "" for name, value in attrs}, self._open[-1] if self._open else None, start)
        if node.is_card():
            before = next((depth for depth, other in enumerate(self._open) if other.is_card()), None)
            if before is not None:
                self._close_to(before, start)
                node.parent = self._open[-1] if self._open else None
            self.cards.append(node)
        if node.parent is not None:
            node.parent.children.append(node)
        if tag in VOID_TAGS:
            node.end = start + len(self.get_starttag_text() or "")
        else:
            self._open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_to(len(self._open) - 1, self._at() + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag: str) -> None:
        start = self._at()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth].tag == tag:
                own, close = self._open[depth], self.rawdata.find(">", start)
                self._close_to(depth, start)
                own.end = self._size if close < 0 else close + 1
                return
            if tag not in BLOCK_TAGS and self._open[depth].tag in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if self._open:
            self._open[-1].children.append(data)


def _named(node: Node) -> Iterator[tuple[str, str | None]]:
    """The fields that an element holds, with their raw texts."""
    classes = node.classes
    if node.tag == "span":
        if (heading := node.above("h2")) and heading.above(part="title-recipe"):
            yield "Title", node.text()
        if "s-underline-text" in classes and node.parent.tag == "a" and node.parent.above(part="reviews-block"):
            yield "Number_of_Reviews", node.text()
        if "a-color-secondary" in classes and node.above(part="reviews-block"):
            yield "Bought_Last_Month", node.text()
    if node.tag == "a" and {"a-popover-trigger", "a-declarative"} <= classes:
        yield "Rating", node.attrs.get("aria-label")
    if "a-price-whole" in classes:
        yield "Price_After_Discount", node.text()
    if "a-text-price" in classes:
        yield "MRP", node.text()
    if node.tag == "img":
        around = node
        while around := around.above("div"):
            if "s-image-fixed-height" in around.classes:
                yield "Image_URL", node.attrs.get("src")
                break


def card_fields(card: Node) -> dict[str, str]:
    """The seven listing fields as raw text, each from the first visible element that holds it; ``null`` where there is none."""
    found: dict[str, str | None] = {}
    for node in card.elements():
        if node.seen:
            for name, text in _named(node):
                found.setdefault(name, text)
    return {name: MISSING if found.get(name) is None else found[name] for name in FIELDS}


def star_histogram(card: Node) -> list[str]:
    """Shares of stars 5 down to 1 from the first visible popover with a histogram.

    The popover must hold exactly five ``li`` rows; a row's star is the first
    character of its left label. Anything unread stays ``null``.
    """
    shares = {k: MISSING for k in range(5, 0, -1)}
    popover = None
    for node in card.elements():
        if node.tag != "div" or "a-popover" not in node.classes:
            continue
        style = re.sub(r"\s+", "", (node.attrs.get("style") or "").lower())
        if "display:none" in style:
            continue
        table = next((n for n in node.elements() if n.attrs.get("id") == "histogramTable"), None)
        if table is not None:
            popover = table
            break
    if popover is not None:
        rows = [n for n in popover.elements() if n.tag == "li"]
        if len(rows) == 5:
            for row in rows:
                left = next((n for n in row.elements() if "a-text-left" in n.classes), None)
                right = next((n for n in row.elements() if "a-text-right" in n.classes), None)
                if left is None or right is None:
                    continue
                label = left.text().strip()
                if label[:1] in ("1", "2", "3", "4", "5"):
                    shares[int(label[0])] = right.text().strip()
    return [shares[k] for k in range(5, 0, -1)]


def render_histogram(shares: list[str]) -> str:
    """The scraper's text form: ``{5: '61%', 4: '20%', 3: '9%', 2: '3%', 1: '7%'}``."""
    return "{" + ", ".join(f"{k}: '{v}'" for k, v in zip(range(5, 0, -1), shares)) + "}"


def extract_page(html: str) -> list[dict]:
    """All cards of one page in document order, with position, markup, fields and histogram."""
    out = []
    for position, card in enumerate(_Page(html or "").cards, start=1):
        shares = star_histogram(card)
        row = {"position": position, "card_html": html[card.start : card.end], **card_fields(card)}
        row.update({f"s{k}": v for k, v in zip(range(5, 0, -1), shares)})
        row["histogram"] = render_histogram(shares)
        out.append(row)
    return out
