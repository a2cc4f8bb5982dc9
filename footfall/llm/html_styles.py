"""Compute an element's display style from browser defaults, the page's screen CSS rules and its own attributes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from operator import eq, ge, gt, le, lt
from typing import NamedTuple

from footfall.llm.html_tree import BLOCKS, TABLE_PARTS, Element, tags

# Elements whose content browsers do not render as text.
HIDDEN_TAGS = tags(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
PREFORMATTED = tags("pre textarea xmp")

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*important)?",
    re.I,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"""[.#]?[\w-]++|\[[\w-]++(?:=["']?[\w-]*+["']?)?\]|\*""")
_MEDIA_FEATURE = re.compile(
    r"\( ?(min-|max-)?(width|height) ?(:|[<>]?=?) ?(\d{1,9}(?:\.\d+)?)(px|r?em)? ?\)"
)
_COMPARISONS = {
    "min-:": ge,
    "max-:": le,
    ":": eq,
    "=": eq,
    ">=": ge,
    "<=": le,
    ">": gt,
    "<": lt,
}
_INHERITED = ("visibility", "white-space")

# Assumed viewport size and em size, in pixels.
SCREEN, EM = dict(width=1280, height=800), 16

# Specificity weights for inline styles and for simple selectors. Tag selectors default to 1.
_INLINE, _SPECIFICITY = 10**9, {"#": 10**6, ".": 10**3, "[": 10**3, "*": 0}


class Style(NamedTuple):
    """An element's computed properties and the IDs of the selector steps matched by it, or by it and its ancestors."""

    properties: dict[str, str]
    own_steps: frozenset[int] = frozenset()
    steps_above: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    """A compound selector and the combinator joining it to the previous step. Only the last step has declarations."""

    number: int
    marks: frozenset[str]
    combinator: str | None
    declarations: dict


class Styles:
    """The rules from a page's style sheets that apply to screen media.

    Supports tag, class, ID and attribute selectors with child and descendant combinators. Other selectors, such as
    pseudo-classes and sibling combinators, are ignored.
    """

    def __init__(self, sheets: Iterable[Element]):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._selectors: dict[str, dict] = {}
        self._n_steps = self._n_rules = 0
        for sheet in sheets:
            if matches_screen_media(sheet.attributes.get("media", "")):
                self._read(_COMMENT.sub("", "".join(sheet.children)))

    def of(self, element: Element, parent_style: Style) -> Style:
        """Compute the element's ``display``, plus ``visibility`` and ``white-space`` if set or inherited."""
        tag, attributes = element.tag, element.attributes
        style = {
            name: parent_style.properties[name]
            for name in _INHERITED
            if name in parent_style.properties
        }
        style["display"] = "block" if tag in BLOCKS or tag in TABLE_PARTS else "inline"
        if tag in PREFORMATTED:
            style["white-space"] = "pre"
        if (
            "hidden" in attributes
            or tag in HIDDEN_TAGS
            or tag == "dialog"
            and "open" not in attributes
        ):
            style["display"] = "none"
        if tag in HIDDEN_TAGS or not (self._steps or "style" in attributes):
            return Style(style)

        simple_selectors = {
            "*",
            tag,
            f"#{attributes.get('id')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        simple_selectors.update(
            selector
            for name, value in attributes.items()
            for selector in (f"[{name}]", f"[{name}={value}]")
        )
        steps_by_combinator = {
            ">": parent_style.own_steps,
            " ": parent_style.steps_above,
        }
        candidates = (
            step
            for selector in simple_selectors
            for step in self._steps.get(selector, ())
            if step.marks <= simple_selectors
        )
        matched = [
            step
            for step in candidates
            if not step.combinator
            or step.number - 1 in steps_by_combinator[step.combinator]
        ]
        cascade = [rule for step in matched for rule in step.declarations.values()]
        cascade += _parse_declarations(attributes.get("style", ""), _INLINE, 0).values()
        style.update(declaration for _, declaration in sorted(cascade))
        own_steps = frozenset(step.number for step in matched if not step.declarations)
        return Style(
            style,
            own_steps,
            (
                parent_style.steps_above
                if own_steps <= parent_style.steps_above
                else parent_style.steps_above | own_steps
            ),
        )

    def _read(self, css: str) -> None:
        # Stack of open blocks: each entry is the prelude (the text before the brace), or None if it does not apply.
        preludes: list[str | None] = ["@media"]
        content = ""
        for token in re.split("([{}])", css):
            if token == "{":
                prelude = content.rpartition(";")[2].strip()
                preludes.append(
                    prelude
                    if (preludes[-1] or "").startswith("@")
                    and _at_rule_applies(prelude)
                    else None
                )
            elif token != "}":
                content = token
            elif (
                len(preludes) > 1
                and (selectors := preludes.pop())
                and _DECLARATION.search(content)
            ):
                self._n_rules += 1
                for selector in (
                    selectors.split(",")
                    if "(" not in selectors
                    else _top_level_selectors(selectors)
                ):
                    self._add(selector.replace(">", " > ").split(), content)

    def _add(self, tokens: list[str], block: str) -> None:
        if (
            not tokens
            or ">" in (tokens[0], tokens[-1])
            or any(_SIMPLE_SELECTOR.sub("", token) for token in tokens if token != ">")
        ):
            return
        compounds = [
            (prev_token, _parse_compound_selector(token))
            for prev_token, token in zip([None, *tokens], tokens, strict=False)
            if token != ">"
        ]
        if (selector := " ".join(tokens)) not in self._selectors:
            for prev_token, simple_selectors in compounds:
                step = _SelectorStep(
                    self._n_steps,
                    frozenset(simple_selectors),
                    prev_token if prev_token in (None, ">") else " ",
                    {},
                )
                self._steps[simple_selectors[-1]].append(step)
                self._selectors[selector], self._n_steps = (
                    step.declarations,
                    self._n_steps + 1,
                )
        specificity = sum(
            _SPECIFICITY.get(part[0], 1)
            for _, simple_selectors in compounds
            for part in simple_selectors
        )
        self._selectors[selector].update(
            _parse_declarations(block, specificity, self._n_rules)
        )


def matches_screen_media(media: str) -> bool:
    """Return True if any media query in the list matches the screen. Only width and height features are supported."""

    def matches_condition(condition: str) -> bool:
        if not (feature := _MEDIA_FEATURE.fullmatch(condition)):
            return condition in ("", "all", "screen")
        prefix, dimension, op, number, unit = feature.groups("")
        compare = _COMPARISONS.get(prefix + op)
        return bool(compare) and compare(
            SCREEN[dimension], float(number) * (EM if unit.endswith("em") else 1)
        )

    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(
        query.startswith("not ")
        != all(map(matches_condition, query.removeprefix("not ").split(" and ")))
        for query in queries
    )


def _at_rule_applies(prelude: str) -> bool:
    if not (at_rule := re.match(r"@([\w-]*)\s*(.*)", prelude.lower(), re.DOTALL)):
        return True
    name, condition = at_rule.groups()
    return (
        matches_screen_media(condition)
        if name == "media"
        else name in ("layer", "supports") and condition[:4] != "not "
    )


def _top_level_selectors(selectors: str) -> list[str]:
    """Split a selector list on top-level commas, discarding parenthesized arguments such as those of ``:is(a, b)``."""
    return re.sub(r"\([^)]*+\)?", "()", selectors).split(",")


def _parse_compound_selector(compound: str) -> list[str]:
    return [
        part.lower() if part[0].isalpha() else re.sub("[\"']", "", part)
        for part in _SIMPLE_SELECTOR.findall(compound)
    ]


def _parse_declarations(
    block: str, specificity: int, source_order: int
) -> dict[tuple[str, bool], tuple]:
    """Return the last declaration for each property and ``!important`` flag, with its cascade priority."""
    return {
        (name, bool(important)): (
            (bool(important), specificity, source_order),
            (name, value),
        )
        for name, value, important in _DECLARATION.findall(block.lower())
    }
