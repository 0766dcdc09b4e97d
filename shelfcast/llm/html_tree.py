"""Parse HTML into a tree of visible content, inferring omitted tags as a browser would."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

from shelfcast.llm.html_style import StyleSheet, parse_inline_style

# Element categories from the parsing and rendering sections of the HTML standard.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dir", "menu", "ol", "ul"}
PREFORMATTED = {"listing", "pre", "textarea", "xmp"}
BLOCKS = (
    HEADINGS
    | LISTS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
    )
)
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_SCOPE_TAGS = {"button", "caption", "object", "table", "td", "template", "th"}
_VOID_TAGS = set(
    "area base br embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_INVISIBLE_TAGS = (_RAW_TEXT_TAGS - PREFORMATTED) | set(
    "audio canvas datalist desc rp template video".split()
)
_IGNORED_TAGS = {"html", "head", "body", "col", "colgroup"}
# Maps a start tag to the elements it implicitly closes, unless another block is open inside them.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "button": {"button"},
    "li": {"li"},
    "option": {"option"},
    "optgroup": {"option", "optgroup"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["rp", "rt"], {"rp", "rt"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# These tags indent or realign every line they contain, so nesting them takes quadratic space and
# time. Only these tags count towards MAX_DEPTH.
_NESTING_TAGS = LISTS | _TABLE_PARTS | {"blockquote", "dd", "li", "table"}
# Open elements are also indexed by these groups. The "#" prefix avoids collisions with tag names.
_TAG_GROUPS = {
    "#scope": _SCOPE_TAGS,
    "#nesting": _NESTING_TAGS,
    "#block": BLOCKS | _SCOPE_TAGS | _TABLE_PARTS,
    "#container": (BLOCKS | _SCOPE_TAGS) - {"address", "div", "p"},
}
_INDEX_KEYS_BY_TAG = {
    tag: [tag, *(g for g in _TAG_GROUPS if tag in _TAG_GROUPS[g])]
    for tag in _TAG_GROUPS["#block"]
}
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) (>?)
          | !-- (?: -?> | .*? (?: --!?> | \Z ) )
          | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Element:
    """An HTML element with its attributes, children (elements and text) and inherited style."""

    __slots__ = (
        "tag",
        "attributes",
        "children",
        "display",
        "removed",
        "invisible",
        "preformatted",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        style: dict[str, str],
        parent: "Element | None",
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.display = style.get("display", "none" if "hidden" in attributes else "")
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        self.removed = (
            self.display == "none" or tag in _INVISIBLE_TAGS or is_closed_dialog
        )
        self.invisible = False
        self.preformatted = tag in PREFORMATTED
        if parent:
            self.removed |= parent.removed
            self.invisible |= parent.invisible
            self.preformatted |= parent.preformatted
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            self.invisible = style["visibility"] != "visible"
        if "white-space" in style:
            self.preformatted = style["white-space"].startswith("pre")


def build_tree(html: str) -> tuple[str | None, Element]:
    """Return the page title and element tree, excluding comments, scripts and hidden content."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, title, position = _TreeBuilder(), None, 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, raw_attributes, is_complete = markup.groups()
        if not is_complete or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        is_open = builder.start(tag, raw_attributes)
        if tag in PREFORMATTED and html.startswith("\n", position):
            position += 1
        if tag in _RAW_TEXT_TAGS and is_open:
            raw_text = html[position : _RAW_END[tag].search(html, position).start()]
            position += len(raw_text)
            if tag == "title" and title is None and builder.innermost(["svg"]) < 0:
                title = " ".join(_decode_entities(raw_text).split())
            builder.text(_decode_entities(raw_text) if tag == "textarea" else raw_text)
    builder.text(_decode_entities(html[position:]))
    return title, builder.root


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag for fast lookup at any depth."""

    def __init__(self) -> None:
        self.root = Element("body", {}, {}, None)
        self._sheet = StyleSheet()
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def innermost(self, keys: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any given tag or group, or -1."""
        return max(
            [depths[-1] for key in keys if (depths := self._depths.get(key))],
            default=-1,
        )

    def text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag == "style" and self.innermost(["template"]) < 0:
            self._sheet.add(text, parent.attributes.get("media", ""))
        elif not parent.removed:
            parent.children.append(" " if parent.invisible else text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Add an element after closing any that can't contain it. Return whether it stays open."""
        if tag in _TABLE_PARTS and not self._prepare_table(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            while self._end_within(_IMPLIED_END_TAGS[tag], ["#container"]):
                pass
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.end("table")
        if tag in BLOCKS:
            self._end_within(["p"], ["#scope"])

        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        parent = self._open[-1]
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        style = self._sheet.style_of(tag, attributes) | parse_inline_style(attributes)
        element = Element(tag, attributes, style, parent)
        if self._is_too_deep(element):  # Flatten its content into the parent.
            element.children = parent.children
            self._mark_edge(element)
        elif not element.removed:
            parent.children.append(element)

        is_self_closing_svg = raw_attributes.endswith("/") and (
            tag == "svg" or self.innermost(["svg"]) > 0
        )
        if tag in _VOID_TAGS or is_self_closing_svg:
            return False
        for key in _INDEX_KEYS_BY_TAG.get(tag) or [tag]:
            self._depths[key].append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. Misplaced end tags are ignored."""
        if tag == "table" or tag in _TABLE_PARTS:
            self._end_within([tag], ["table", "template"])
        elif tag == "template":
            self._end_within([tag], [])
        elif tag == "li":
            self._end_within([tag], ["#scope", *LISTS])
        elif (
            tag in BLOCKS or tag in _SCOPE_TAGS or tag in _INVISIBLE_TAGS or tag == "a"
        ):
            was_closed = self._end_within(
                HEADINGS if tag in HEADINGS else [tag], ["#scope"]
            )
            if tag == "p" and not was_closed:
                self.start("p")
                self.end("p")
        elif tag == "br":
            self.start("br")
        else:
            self._end_within([tag], ["#block"])

    def _prepare_table(self, tag: str) -> bool:
        """Close the open cell or row before a new table part. Return whether a table is in scope."""
        table_depth = self.innermost(["table"])
        if table_depth <= self.innermost(["template"]):
            return False
        parent_tags = (
            ["tr", *ROW_GROUPS] if tag in CELLS else ROW_GROUPS if tag == "tr" else []
        )
        self._end_from(max(table_depth, self.innermost(parent_tags)) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self.start("tr")
        return True

    def _end_within(self, tags: Iterable[str], scope_boundaries: Iterable[str]) -> bool:
        depth = self.innermost(tags)
        if depth < 0 or depth < self.innermost(scope_boundaries):
            return False
        self._end_from(depth)
        return True

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            for key in _INDEX_KEYS_BY_TAG.get(element.tag) or [element.tag]:
                self._depths[key].pop()
            if self._is_too_deep(element):
                self._mark_edge(element)

    def _is_too_deep(self, element: Element) -> bool:
        return (
            element.tag in _NESTING_TAGS and len(self._depths["#nesting"]) >= MAX_DEPTH
        )

    @staticmethod
    def _mark_edge(element: Element) -> None:
        """Preserve the line break at the boundary of an element flattened by the depth limit."""
        if not element.removed:
            element.children.append(Element("div", {}, {}, None))
