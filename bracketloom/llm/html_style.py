"""Resolve the CSS properties that control text visibility and layout from embedded stylesheets and inline styles.

Supports tag, class and ID selectors with descendant and child combinators. Rules with unsupported selectors can
reveal text but never hide it, so text is kept when a match is uncertain.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from bracketloom.llm.html_tree import Element, Page

VIEWPORT_WIDTH_PX = 1280

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|list-style|visibility|white-space)(?:-type)?\s*:([^;!]*)(!)?",
    re.I,
)
_HIDING_VALUES = ("none", "hidden", "collapse")
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*"?|'[^'\n]*'?""", re.DOTALL
)
_MEDIA_WIDTH_QUERY = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)\s*\)"
)
# Pseudo-elements, and pseudo-classes that only apply after user interaction.
_IGNORED_PSEUDO_SELECTOR = re.compile(
    r"::|:(?:active|after|before|first-l|focus|hover|target|visited)"
)
_PSEUDO_CLASS_ARGUMENT = re.compile(r"\([^()]*\)")
_ATTRIBUTE_OR_PSEUDO_CLASS = re.compile(r"\[[^\[\]]*\]|:[\w-]+")
_COMPOUND_SELECTOR = re.compile(r"(>\s*)?([^\s>]+)")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")


class _CompoundSelector(NamedTuple):
    """A compound selector's tag, ``.classes`` and ``#id``, and whether it follows a child combinator."""

    names: frozenset[str]
    is_child: bool


class _Rule(NamedTuple):
    steps: list[_CompoundSelector]
    specificity: tuple[int, int, int]
    declarations: list[tuple[str, str, bool]]


def _parse_declarations(block: str) -> list[tuple[str, str, bool]]:
    """Parse a block's supported declarations into (property, value, is_important) tuples."""
    return [
        (name.lower(), value.strip().lower(), bool(important))
        for name, value, important in _DECLARATION.findall(block)
    ]


def _matches_media_query(media: str) -> bool:
    def evaluate(condition: str) -> bool:
        if not (match := _MEDIA_WIDTH_QUERY.fullmatch(condition)):
            return condition in ("", "all", "screen", "only screen")
        pixels = float(match[2]) * (1 if match[3] == "px" else 16)
        return (
            pixels <= VIEWPORT_WIDTH_PX
            if match[1] == "min"
            else pixels >= VIEWPORT_WIDTH_PX
        )

    return any(
        all(map(evaluate, " ".join(query.split()).split(" and ")))
        for query in media.lower().split(",")
    )


def _blocks(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, declarations) for each block at the top level or inside matching ``@media`` rules."""
    # For each open block: its prelude, whether it applies, and whether its nested blocks apply.
    stack = [("", True, True)]
    parts = re.split(r"([{}])", _COMMENT_OR_STRING.sub("", sheet) + "}")
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            applies = stack[-1][2]
            stack.append(
                (
                    prelude,
                    applies,
                    applies
                    and prelude[:6].lower() == "@media"
                    and _matches_media_query(prelude[6:]),
                )
            )
        elif len(stack) > 1:
            prelude, applies, _ = stack.pop()
            if applies and not prelude.startswith("@"):
                yield prelude, text


def _names(compound: str) -> frozenset[str]:
    return frozenset(
        name if name[0] in ".#" else name.lower()
        for name in _SIMPLE_SELECTOR.findall(compound)
    )


def _rules(sheet: str) -> Iterator[_Rule]:
    for selectors, block in _blocks(sheet):
        if not (declarations := _parse_declarations(block)):
            continue
        non_hiding = [
            declaration
            for declaration in declarations
            if declaration[1] not in _HIDING_VALUES
        ]
        for selector in _PSEUDO_CLASS_ARGUMENT.sub("", selectors).split(","):
            simplified, num_conditions = _ATTRIBUTE_OR_PSEUDO_CLASS.subn(
                "*", re.split(r"[+~]", selector)[-1]
            )
            steps = [
                _CompoundSelector(_names(compound), bool(child))
                for child, compound in _COMPOUND_SELECTOR.findall(simplified)
            ]
            if steps and not _IGNORED_PSEUDO_SELECTOR.search(selector):
                specificity = (
                    selector.count("#"),
                    selector.count(".") + num_conditions,
                    len(_SIMPLE_SELECTOR.findall(simplified)),
                )
                is_supported = re.fullmatch(r"[\w\s.#>*-]+", selector)
                yield _Rule(
                    steps, specificity, declarations if is_supported else non_hiding
                )


class _Cascade:
    """Applies CSS rules top-down, tracking the (rule, step) pairs matched by each element's ancestors and parent."""

    def __init__(self, rules: list[_Rule]):
        self._rules = rules
        self._steps_named: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for step_idx, step in enumerate(rule.steps):
                self._steps_named[min(step.names, default="*")].append(
                    (rule_idx, step_idx)
                )

    def descend(self, root: Element) -> None:
        stack = [(root, frozenset(), frozenset())]
        while stack:
            element, ancestor_matches, parent_matches = stack.pop()
            matches = (
                frozenset(self._matches(element, ancestor_matches, parent_matches))
                if self._rules
                else ancestor_matches
            )
            if matches or "style" in element.attributes:
                element.style = self._style(element, matches)
            ancestor_matches = (
                ancestor_matches
                if matches <= ancestor_matches
                else ancestor_matches | matches
            )
            stack += [
                (child, ancestor_matches, matches)
                for child in element.children
                if isinstance(child, Element)
            ]

    def _matches(
        self, element: Element, ancestor_matches: frozenset, parent_matches: frozenset
    ) -> Iterator[tuple[int, int]]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        for name in names:
            for rule_idx, step_idx in self._steps_named.get(name, ()):
                step = self._rules[rule_idx].steps[step_idx]
                prefix_matched = not step_idx or (rule_idx, step_idx - 1) in (
                    parent_matches if step.is_child else ancestor_matches
                )
                if prefix_matched and step.names <= names:
                    yield rule_idx, step_idx

    def _style(self, element: Element, matches: frozenset) -> dict[str, str]:
        matched_rules = (
            rule_idx
            for rule_idx, step_idx in matches
            if step_idx == len(self._rules[rule_idx].steps) - 1
        )
        ranked = sorted(
            (self._rules[rule_idx].specificity, rule_idx) for rule_idx in matched_rules
        )
        declarations = [
            declaration
            for _, rule_idx in ranked
            for declaration in self._rules[rule_idx].declarations
        ]
        if element.tag == "body":
            # Ignore stylesheet rules that hide the body, since such pages rely on a script to reveal it.
            declarations = [
                declaration
                for declaration in declarations
                if declaration[1] not in _HIDING_VALUES
            ]
        declarations += _parse_declarations(element.attributes.get("style", ""))
        return {
            name: value
            for name, value, _ in sorted(
                declarations, key=lambda declaration: declaration[2]
            )
        }


def apply_styles(page: Page) -> None:
    """Set each element's ``style``. Precedence is ``!important``, then inline styles, specificity and source order."""
    sheets = (
        sheet.text()
        for sheet in page.sheets
        if _matches_media_query(sheet.attributes.get("media", ""))
    )
    root = Element("html", page.body.attributes)
    root.children.append(page.body)
    _Cascade([rule for sheet in sheets for rule in _rules(sheet)]).descend(root)
