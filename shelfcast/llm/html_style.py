"""Parse inline styles and embedded style sheets to determine which elements are hidden.

Supported selectors are a tag, a class, an id, or a tag with a class or an id. Any other rule, such
as one with a combinator or under ``@media``, is treated as uncertain. It can reveal elements that
match the rightmost part of its selector but never hide them, so ambiguous text is always kept.
"""

import re
from collections import defaultdict
from typing import NamedTuple

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_HIDDEN_VALUES = {"display": {"none"}, "visibility": {"hidden", "collapse"}}
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)((?:[.#](?:[\w-]|\\.)++)?)")


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence. The greatest matching one applies."""

    is_doubtful: bool
    is_important: bool
    specificity: tuple[bool, bool, bool]
    position: int
    name: str
    value: str


def parse_inline_style(attributes: dict[str, str]) -> dict[str, str]:
    """Return the properties in an element's ``style`` attribute that affect text extraction."""
    if "style" not in attributes:
        return {}
    return {
        name: value
        for name, value, _ in _DECLARATION.findall(attributes["style"].lower())
    }


class StyleSheet:
    """The ``display`` and ``visibility`` rules parsed so far, indexed by selector."""

    def __init__(self) -> None:
        self._rules: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        self._position = 0

    def add(self, css: str, media: str = "") -> None:
        """Parse and add the rules of a ``style`` element with the given ``media`` attribute."""
        is_conditional = media.strip().lower() not in ("", "all", "screen")
        tokens = _BRACE.split(_COMMENT.sub("", css))
        preludes = []
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                preludes.append(_ARGUMENTS.sub(":", text.rpartition(";")[2]))
            elif preludes:
                selectors = preludes.pop()
                is_nested = bool(preludes) or "(" in selectors
                self._add_rule(selectors, text, is_conditional or is_nested)

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return an element's cascaded ``visibility``, plus its ``display`` if that is ``none``."""
        if not self._rules:
            return {}
        classes = (f".{name}" for name in attributes.get("class", "").split())
        suffixes = "", f"#{attributes.get('id', '')}", *classes
        rules = (
            self._rules.get(prefix + suffix, {})
            for prefix in ("", tag)
            for suffix in suffixes
        )
        declarations = sorted(
            declaration for rule in rules for declaration in rule.values()
        )
        style = {declaration.name: declaration.value for declaration in declarations}
        if style.get("display", "none") != "none":
            del style["display"]
        return style

    def _add_rule(self, selectors: str, body: str, is_conditional: bool) -> None:
        properties = {name: rest for name, *rest in _DECLARATION.findall(body.lower())}
        self._position += 1
        for name in properties.keys() & _HIDDEN_VALUES:
            value, important = properties[name]
            for selector in map(str.strip, selectors.split(",")):
                subject = _SIMPLE_SELECTOR.match(_COMBINATOR.split(selector)[-1])
                is_uncertain = is_conditional or not selector or subject[0] != selector
                if (
                    selector.startswith("@")
                    or is_uncertain
                    and value in _HIDDEN_VALUES[name]
                ):
                    continue
                tag = subject[1].lower()
                suffix = subject[2].replace("\\", "")
                specificity = suffix.startswith("#"), bool(suffix), bool(tag)
                precedence = is_uncertain, bool(important), specificity, self._position
                rule = self._rules[tag + suffix]
                declaration = _Declaration(*precedence, name, value)
                rule[name] = max(declaration, rule.get(name, declaration))
