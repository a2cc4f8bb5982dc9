"""Parse real-world HTML into an element tree, inferring omitted tags as browsers do."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing rules.
VOID = tags("area base br col embed hr img input link meta param source track wbr")
RAW_TEXT = tags("iframe noembed noframes noscript script style textarea title xmp")
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
CELLS = tags("td th")
ROW_GROUPS = tags("tbody tfoot thead")
TABLE_PARTS = CELLS | ROW_GROUPS | tags("caption colgroup tr")
BLOCKS = (
    HEADINGS
    | LISTS
    | tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header"
        " hgroup hr legend li main nav p pre search section summary table xmp"
    )
)
_SCOPE = CELLS | tags("button caption object table template")
_ITEM_SCOPE = _SCOPE | BLOCKS - tags("address div p")
_TABLE_SCOPE = tags("table template")
_FOREIGN = tags("math svg")

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (tags("li"), _ITEM_SCOPE),
    "a": (tags("a"), _SCOPE | BLOCKS),
    "option": (tags("option"), tags("select")),
    "optgroup": (tags("optgroup option"), tags("select")),
    **dict.fromkeys(("dd", "dt"), (tags("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tags("rp rt"), tags("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(TABLE_PARTS, (TABLE_PARTS, _TABLE_SCOPE)),
    "tr": (TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(CELLS, (TABLE_PARTS - ROW_GROUPS - {"tr"}, _TABLE_SCOPE)),
}

# Each alternative matches up to its terminator or the end of input without backtracking, so malformed markup is
# parsed in linear time.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page and return its root element, whose only child is the body.

    Head content is also placed in the body, but is not displayed.
    """
    builder, position = _TreeBuilder(), 0
    html = re.sub("\r\n?", "\n", html).replace("\0", "").removeprefix("\ufeff")
    html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html)
    while markup := _MARKUP.search(html, position):
        builder.text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            attribute_matches = reversed(_ATTRIBUTE.findall(markup["rest"]))
            attributes = {
                name.lower(): unescape("".join(value))
                for name, *value in attribute_matches
            }
            builder.start(tag, attributes, markup["rest"].endswith("/"))
            if builder.open[-1].tag in RAW_TEXT:
                end_tag = re.compile(
                    rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII
                ).search(html, position)
                content = html[position : end_tag.start()]
                position = end_tag.start()
                builder.text(
                    unescape(content) if tag in ("textarea", "title") else content
                )
    builder.text(unescape(html[position:]))
    return builder.open[0]


def descendants(element: Element, skip_tags: frozenset[str]) -> Iterator[Element]:
    """Yield the element and its descendants in document order, skipping subtrees whose tag is in ``skip_tags``."""
    stack = [element]
    while stack:
        yield (element := stack.pop())
        stack += (
            el
            for el in reversed(element.children)
            if isinstance(el, Element) and el.tag not in skip_tags
        )


class _TreeBuilder:
    """Tree builder that indexes the stack of open elements by tag, so lookups do not slow down with nesting depth."""

    def __init__(self):
        body = Element("body")
        # None is a placeholder for an element that was closed while one of its descendants is still open.
        self.open: list[Element | None] = [Element("html", children=[body]), body]
        self._places: dict[str, list[int]] = {}

    def text(self, content: str) -> None:
        parent = self.open[-1]
        if parent.tag in ("pre", "textarea") and not parent.children:
            content = content.removeprefix("\n")
        if content:
            parent.children.append(content)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "body"):
            element = self.open[tag == "body"]
            element.attributes = attributes | element.attributes
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PARTS
            and not self._find({"table"})
        ):
            return
        while tag in _IMPLIED_END_TAGS and (
            index := self._find(*_IMPLIED_END_TAGS[tag])
        ):
            self._close_from(index)
        if tag in BLOCKS and (index := self._find({"p"}, _SCOPE)):
            self._close_from(index)
        if tag in CELLS and not self._find({"tr"}, _TABLE_SCOPE):
            self.start("tr", {})
        self.open[-1].children.append(element := Element(tag, attributes))
        if not (
            tag in VOID or self_closing and (tag in _FOREIGN or self._find(_FOREIGN))
        ):
            self._places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        scope = (
            _TABLE_SCOPE
            if tag in TABLE_PARTS or tag == "table"
            else frozenset() if tag == "template" else _SCOPE
        )
        index = self._find(HEADINGS if tag in HEADINGS else {tag}, scope)
        if not index:
            if tag in ("br", "p"):
                self.open[-1].children.append(Element(tag))
        elif (
            tag in BLOCKS
            or tag in TABLE_PARTS
            or tag in _SCOPE
            or self._find({tag}, BLOCKS)
        ):
            self._close_from(index)
        else:
            # Closing an inline element from inside a nested block leaves the block open.
            self._forget(tag)
            self.open[index] = None

    def _close_from(self, index: int) -> None:
        while len(self.open) > index or self.open[-1] is None:
            if element := self.open.pop():
                self._forget(element.tag)

    def _forget(self, tag: str) -> None:
        self._places[tag].pop()
        if not self._places[tag]:
            del self._places[tag]

    def _find(self, target_tags, scope=frozenset()) -> int:
        """Return the stack index of the innermost open element in ``target_tags``, or 0 if none is in scope."""
        if self.open[-1].tag in target_tags:
            return len(self.open) - 1 if len(self.open) > 2 else 0
        index = self._innermost(target_tags)
        return index if index and index >= self._innermost(scope) else 0

    def _innermost(self, target_tags) -> int:
        return max(
            [self._places[tag][-1] for tag in self._places.keys() & target_tags],
            default=0,
        )
