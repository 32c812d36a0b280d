"""HTML list item markers: bullets, numbers, letters, Roman numerals, or none."""

from __future__ import annotations

from string import ascii_lowercase

from bracketloom.llm.html_tree import LIST_TAGS, Element

# Maps the type attribute of a list or list item to its CSS list style.
_LIST_TYPE_STYLES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_BULLETS = frozenset(("circle", "disc", "square"))
_STYLES = _BULLETS | {
    *_LIST_TYPE_STYLES.values(),
    "decimal-leading-zero",
    "lower-latin",
    "upper-latin",
    "none",
}

_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_MAX_ROMAN = 3999


def list_style(element: Element) -> str | None:
    """Return the list style set by an element's CSS, type attribute or tag, in that order of precedence."""
    for keyword in element.style.get("list-style", "").split():
        if keyword in _STYLES:
            return keyword
    if (
        element.tag in ("ol", "li")
        and element.attributes.get("type") in _LIST_TYPE_STYLES
    ):
        return _LIST_TYPE_STYLES[element.attributes["type"]]
    if element.tag in LIST_TAGS:
        return "decimal" if element.tag == "ol" else "disc"
    return None


def _to_alphabetic(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_alphabetic(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    roman = ""
    for numeral, value in _ROMAN_NUMERALS.items():
        count, number = divmod(number, value)
        roman += numeral * count
    return roman


def format_list_marker(style: str, number: int) -> str:
    """Format a list marker with a trailing space. Numbers outside the style's range fall back to decimal."""
    if style == "none":
        return "  "
    if style in _BULLETS:
        return "* "
    if style.endswith(("alpha", "latin")) and number > 0:
        label = _to_alphabetic(number)
    elif style.endswith("roman") and 0 < number <= _MAX_ROMAN:
        label = _to_roman(number)
    else:
        label = f"{number:02}" if style == "decimal-leading-zero" else str(number)
    return f"{label.upper() if style.startswith('upper') else label}. "
