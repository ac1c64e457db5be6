"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
        " figure footer form header hgroup hr legend li main nav p pre section summary table".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object rp script style svg template"
    " title video".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "col", "colgroup", "tr"}
_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_DEFAULT_SCOPE = CELLS | _TABLE_SCOPE | {"caption", "object"}

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_RULES = {
    "li": ({"li"}, _DEFAULT_SCOPE | LISTS),
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCKS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _DEFAULT_SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Matches a tag, comment or declaration without backtracking. Unterminated markup runs to EOF.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^=>]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !(?=--) .*? (?: --!?> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)")


class Element:
    """An HTML element. ``style`` holds inline CSS that affects layout; ``visible`` is inherited."""

    __slots__ = ("attributes", "children", "style", "tag", "visible")

    def __init__(self, tag: str, attributes: dict[str, str], visible: bool = True):
        self.tag = tag
        self.attributes = attributes
        self.visible = visible
        self.children: list[Element | str] = []
        self.style: dict[str, str] = {}
        if inline_style := attributes.get("style"):
            self.style = dict(_STYLE.findall(inline_style.lower()))
            if (visibility := self.style.get("visibility")) in (
                "visible",
                "hidden",
                "collapse",
            ):
                self.visible = visibility == "visible"

    def is_displayed(self) -> bool:
        if self.tag in _HIDDEN_TAGS or (
            self.tag == "dialog" and "open" not in self.attributes
        ):
            return False
        return (
            self.style.get("display", "none" if "hidden" in self.attributes else "")
            != "none"
        )

    def shows(self, tag: str | None) -> bool:
        """Return whether the next child (``tag``, or None for text) would be displayed.

        A closed ``<details>`` element displays only its summary.
        """
        is_closed = self.tag == "details" and "open" not in self.attributes
        return not is_closed or (tag == "summary" and not self.children)


class _TreeBuilder:
    """Build the element tree. Non-displayed elements go on the stack but are not added to a parent."""

    def __init__(self):
        self.open = [Element("body", {})]
        self.title: Element | None = None
        self.is_displayed = True
        # Index the stack depths of open elements by tag to avoid linear scans on deeply nested pages.
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def feed(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                tag = tag.lower()
                self._start_tag(tag, attributes)
                if attributes.endswith("/") and self._find(("svg", "math"), ()):
                    if self.open[-1].tag == tag:
                        self._close_from(len(self.open) - 1)
                elif tag in _RAW_TEXT_END:
                    end = _RAW_TEXT_END[tag].search(html, position).start()
                    self._text(html[position:end])
                    position = end
        self._text(html[position:])

    def _start_tag(self, tag: str, attributes: str = "") -> None:
        if tag in ("html", "head", "body"):
            if tag != "head":
                root = Element(tag, _parse_attributes(attributes), self.open[0].visible)
                self.open[0].visible = root.visible
                self.is_displayed &= root.is_displayed()
            return
        if tag in _TABLE_PARTS and not self._find({"table"}, ()):
            return
        if tag in BLOCKS:
            self._end({"p"}, _DEFAULT_SCOPE)
        while tag in _IMPLIED_END_RULES and self._end(*_IMPLIED_END_RULES[tag]):
            pass
        if tag in CELLS and self.open[-1].tag != "tr":
            self._start_tag("tr")

        element = Element(tag, _parse_attributes(attributes), self.open[-1].visible)
        if element.is_displayed() and self.open[-1].shows(tag):
            self.open[-1].children.append(element)
        elif tag == "title" and not self.title and not self._find({"svg"}, ()):
            self.title = element
        if tag not in _VOID_TAGS:
            self._push(element)

    def _end_tag(self, tag: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1:
            self._depths[self.open.pop().tag].pop()
        elif tag == "br":
            self._start_tag(tag)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._end({tag}, _TABLE_SCOPE)
        elif tag in _HIDDEN_TAGS:
            self._end({tag}, ())
        elif tag not in BLOCKS:
            self._end_inline(tag)
        elif (
            not self._end(HEADINGS if tag in HEADINGS else {tag}, _DEFAULT_SCOPE)
            and tag == "p"
        ):
            self._start_tag(tag)
            self._end_tag(tag)

    def _text(self, text: str) -> None:
        parent = self.open[-1]
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if (
            text
            and parent.shows(None)
            and not (parent.tag in _TABLE_CONTAINERS and text.isspace())
        ):
            parent.children.append(text if parent.visible else " ")

    def _find(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = max([self._depths[tag][-1] for tag in tags])
        return (
            0
            if depth and any(self._depths[tag][-1] > depth for tag in boundary_tags)
            else depth
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _close_from(self, depth: int) -> list[Element]:
        closed = self.open[depth:]
        del self.open[depth:]
        for element in closed:
            self._depths[element.tag].pop()
        return closed

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            self._close_from(depth)
        return depth > 0

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. If it is displayed, any unclosed blocks inside it stay open."""
        if depth := self._find({tag}, _DEFAULT_SCOPE):
            inline, *descendants = self._close_from(depth)
            for element in descendants:
                if element.tag in BLOCKS and inline.is_displayed():
                    self._push(element)


def _parse_attributes(attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(attributes))
    return {name.lower(): "".join(value_groups) for name, *value_groups in matches}


def parse(html: str) -> tuple[str | None, Element]:
    """Return a page's title and body element. The tree may be arbitrarily deep."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff").replace("\0", "").replace("\r\n", "\n"))
    title = builder.title and " ".join("".join(builder.title.children).split())
    return title or None, (
        builder.open[0] if builder.is_displayed else Element("body", {})
    )
