"""Parse HTML into an element tree as a browser would, inserting the implied tags that authors may omit."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence, Set
from html import unescape

# Element categories from the HTML standard's parsing rules.
VOID_TAGS = frozenset(
    "area base basefont br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)

_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
_TABLE_CONTEXT_TAGS = ROW_GROUP_TAGS | {"table", "tr"}

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
}

# In SVG and MathML, integration points contain HTML, and breakout tags close the foreign content.
_HTML_INTEGRATION_POINTS = frozenset(
    "desc foreignobject mi mn mo ms mtext title".split()
)
_FOREIGN_BREAKOUT_TAGS = HEADING_TAGS.union(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta nobr ol p pre ruby "
    "s small span strike strong sub sup table tt u ul var".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:(/?)([A-Za-z][^\s/>]*)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""[\s/]*(?:([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]*))?|>|\Z)""",
    re.ASCII,
)
_CDATA_PATTERN = re.compile(r"<!\[CDATA\[(.*?)(?:\]\]>|\Z)", re.DOTALL)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


class Element:
    """A node in the element tree. ``foreign`` is true for SVG and MathML elements."""

    __slots__ = ("tag", "attributes", "children", "foreign", "style")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag, self.attributes = tag, attributes or {}
        self.children: list[Element | str] = []
        self.foreign = False
        self.style: dict[str, str] = {}

    def text(self) -> str:
        """Concatenate the text nodes that are direct children of this element."""
        return "".join(child for child in self.children if isinstance(child, str))

    def holds_foreign(self) -> bool:
        return self.foreign and self.tag not in _HTML_INTEGRATION_POINTS


def _tokens(
    html: str, open_elements: Sequence[Element]
) -> Iterator[tuple[str, str | Element]]:
    """Tokenize HTML into ("text", text), ("start", element), ("empty", element) and ("end", tag) pairs.

    Comments and declarations are skipped. ``open_elements`` is the tree builder's stack, which the builder
    updates between tokens. Foreign content allows CDATA sections and has no raw text elements.
    """
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        yield "text", _decode_entities(html[pos : markup.start()])
        pos = markup.end()
        if not markup[2]:
            if open_elements[-1].foreign and (
                cdata := _CDATA_PATTERN.match(html, markup.start())
            ):
                yield "text", cdata[1]
                pos = cdata.end()
            continue
        element = Element(markup[2].lower())
        while (attribute := _ATTRIBUTE_PATTERN.match(html, pos))[1]:
            value = attribute[2] or ""
            element.attributes.setdefault(
                attribute[1].lower(),
                _decode_entities(value[1:-1] if value[:1] in "\"'" else value),
            )
            pos = attribute.end()
        pos = attribute.end()
        if markup[1]:
            yield "end", element.tag
        elif element.tag in RAW_TEXT_TAGS and not open_elements[-1].holds_foreign():
            end_tag = re.compile(
                rf"</{element.tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE
            ).search(html, pos)
            content = html[pos : end_tag.start()]
            pos = end_tag.end()
            yield "start", element
            yield "text", (
                _decode_entities(content)
                if element.tag in ("textarea", "title")
                else content
            )
            yield "end", element.tag
        else:
            yield "empty" if attribute[0].endswith("/>") else "start", element
    yield "text", _decode_entities(html[pos:])


class Page:
    """A parsed HTML page with its ``body``, ``title`` and style ``sheets``, wherever they appear. Accepts any string."""

    def __init__(self, html: str):
        self.body = Element("body")
        self.sheets: list[Element] = []
        self._title: Element | None = None
        self._open = [self.body]
        # Index the depths of unclosed elements by tag to avoid scanning the stack.
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        html = re.sub(r"\r\n?", "\n", html.removeprefix("\N{BYTE ORDER MARK}")).replace(
            "\0", ""
        )
        for kind, token in _tokens(html, self._open):
            if kind == "text":
                self._add(token)
            elif kind == "end":
                self._end(token)
            else:
                self._start(token, self_closing=kind == "empty")

    @property
    def title(self) -> str | None:
        return self._title and " ".join(self._title.text().split())

    def _add(self, node: Element | str) -> None:
        """Append to the innermost open element. Content between cells moves before the table (foster parenting)."""
        parent = self._open[-1]
        if parent.tag not in _TABLE_CONTEXT_TAGS or (
            isinstance(node, Element) and node.tag in TABLE_PART_TAGS
        ):
            parent.children += [node] if node else []
        elif isinstance(node, Element) or node.strip():
            self._open[self._find({"table"}, set()) - 1].children.insert(-1, node)

    def _push(self, element: Element) -> None:
        self._add(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        """Pop elements at ``depth`` or deeper, then any directly enclosing ones whose end tags were already seen."""
        while True:
            depths = self._depths[self._open[-1].tag]
            if depths and depths[-1] == len(self._open) - 1:
                if len(self._open) <= depth:
                    return
                depths.pop()
            self._open.pop()

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _find(self, tags: Set[str], scope: Set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if self._open[-1].tag in tags:
            return len(self._open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        if depth := self._find(tags, scope):
            self._pop_to(depth)
        return bool(depth)

    def _enter_table_part(self, tag: str) -> None:
        """Close the open cell or row, and insert any implied row group and row that ``tag`` requires."""
        required_ancestors = [("tbody", ROW_GROUP_TAGS), ("tr", {"tr"})][
            : 2 if tag in CELL_TAGS else tag == "tr"
        ]
        depth = self._find({"table"}, set()) + 1
        for implied_tag, allowed_tags in required_ancestors:
            if depth == len(self._open) or self._open[depth].tag not in allowed_tags:
                self._pop_to(depth)
                self._push(Element(implied_tag))
            depth += 1
        self._pop_to(depth)

    def _end_what_is_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        if tag == "table" and self._open[-1].tag in _TABLE_CONTEXT_TAGS:
            self._close({"table"}, set())

    def _start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        while tag in _FOREIGN_BREAKOUT_TAGS and self._open[-1].holds_foreign():
            self._pop_to(len(self._open) - 1)
        if tag in ("html", "body"):
            self.body.attributes = element.attributes | self.body.attributes
            return
        if tag in ("head", "colgroup") or (
            tag in TABLE_PART_TAGS and not self._depths["table"]
        ):
            return
        if tag in TABLE_PART_TAGS:
            self._enter_table_part(tag)
        else:
            self._end_what_is_implied(tag)
        element.foreign = tag in ("math", "svg") or self._open[-1].holds_foreign()
        self._push(element)
        if tag == "title" and not element.foreign:
            self._title = self._title or element
        if tag == "style" and not self._depths["template"]:
            self.sheets.append(element)
        if tag in VOID_TAGS or (self_closing and element.foreign):
            self._pop_to(len(self._open) - 1)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(Element("br"))
        elif tag == "p":
            if not self._close({"p"}, _SCOPE_TAGS):
                self._add(Element("p"))
        elif tag in TABLE_PART_TAGS or tag in ("table", "template"):
            self._close({tag}, {"table"} if tag in TABLE_PART_TAGS else set())
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS or tag == "select":
            self._close({tag}, _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS)
        elif not self._close({tag}, _SCOPE_TAGS | BLOCK_TAGS) and self._find(
            {tag}, _SCOPE_TAGS
        ):
            # Misnested tags: closing an inline element from inside a descendant block leaves the block open.
            self._depths[tag].pop()
