"""Lenient HTML tokenizer that yields tags and text along with their element context."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

# HTML elements, grouped by how they affect the surrounding text.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"

# Boilerplate kinds and the tag names, roles, classes and ids that identify them.
_BOILERPLATE_NAMES_BY_KIND = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar",
    "header": "header masthead topbar",
    "footer": "footer contentinfo copyright",
    "sidebar": "aside sidebar complementary widget related recommended share sharing social",
    "notice": "dialog alert notice cookie cookies consent modal popup newsletter subscribe",
    "advert": "ad ads advert adverts advertisement banner promo sponsor sponsored",
    "form": "form button select label search login signup",
    "comments": "comment comments reply replies discussion",
    "hidden": "svg canvas audio video object",
}
_BOILERPLATE_KIND_BY_NAME = {
    name: kind
    for kind, names in _BOILERPLATE_NAMES_BY_KIND.items()
    for name in names.split()
}

_MARKUP_PATTERN = re.compile(
    rf"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<unshown>{_HIDDEN_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=unshown)\s*>|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A class such as `has-sidebar` describes what an element contains, not the element itself.
_CONTENT_MODIFIERS = frozenset(["has", "with", "no"])


class ElementContext(NamedTuple):
    """Context that a token inherits from its enclosing elements."""

    block: str = "body"
    # The kind of boilerplate enclosing the token, if any.
    furniture: str = ""
    # The first class or id of the nearest element that has one, without digits.
    style: str = ""
    in_link: bool = False
    in_article: bool = False


class Token(NamedTuple):
    """A tag such as `p` or `/p`, or a text span with character references left undecoded."""

    position: int
    tag: str
    text: str
    setting: ElementContext


def tokenize(html: str) -> Iterator[Token]:
    """Tokenize a page in linear time, skipping comments, scripts, styles and similar markup."""
    stack, position = _OpenElementStack(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start = match.start()
        if start > position:
            yield Token(position, "", html[position:start], stack.setting)
        position = match.end()
        _, slash, name, attributes = match.groups()
        if name:
            name = name.lower()
            context = stack.close(name) if slash else stack.open(name, attributes)
            yield Token(start, slash + name, "", context)
    if position < len(html):
        yield Token(position, "", html[position:], stack.setting)


class _OpenElementStack:
    """Tracks element nesting. Start and end tags both get the element's inner context."""

    def __init__(self) -> None:
        self.setting = ElementContext()
        self._outer: list[tuple[str, ElementContext]] = []
        self._depths: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> ElementContext:
        block = self.setting.block
        if name in _VOID_TAGS:
            return self.setting
        if block in _OPTIONAL_END_TAGS and (
            name == block or block == "p" and name not in INLINE_TAGS
        ):
            self.close(block)
        inner_context = _derive_child_context(
            self.setting, name, *_parse_attribute_hints(attributes)
        )
        if not (name in ("svg", "math") and attributes.endswith("/")):
            self._outer.append((name, self.setting))
            self._depths[name] += 1
            self.setting = inner_context
        return inner_context

    def close(self, name: str) -> ElementContext:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        inner_context, closed_tag = self.setting, None
        while closed_tag != name and self._depths[name]:
            inner_context = self.setting
            closed_tag, self.setting = self._outer.pop()
            self._depths[closed_tag] -= 1
        return inner_context


def _parse_attribute_hints(attributes: str) -> tuple[str, str]:
    """Infer the boilerplate kind and style from an element's attributes."""
    if not attributes:
        return "", ""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return "hidden", ""
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    label_words = [re.findall("[a-z]+", label) for label in labels]
    kinds = (
        _BOILERPLATE_KIND_BY_NAME[word]
        for words in filter(_CONTENT_MODIFIERS.isdisjoint, label_words)
        for word in words
        if word in _BOILERPLATE_KIND_BY_NAME
    )
    return next(kinds, ""), "-".join(label_words[0]) if label_words else ""


@lru_cache(maxsize=4096)
def _derive_child_context(
    outer: ElementContext, name: str, hinted: str, style: str
) -> ElementContext:
    element_kind = _BOILERPLATE_KIND_BY_NAME.get(name, hinted)
    if name in ("html", "body", "main"):
        boilerplate_kind = ""
    elif name == "article":
        # Comments and teasers also use <article>; other boilerplate kinds just wrap the main article.
        kind = outer.furniture or element_kind
        boilerplate_kind = (
            kind if kind in ("comments", "sidebar", "advert", "hidden") else ""
        )
    else:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_kind = outer.furniture or (
            "" if element_kind == "header" and outer.in_article else element_kind
        )
    return ElementContext(
        block=outer.block if name in INLINE_TAGS else name,
        furniture=boilerplate_kind,
        style=style or outer.style,
        in_link=name == "a" or outer.in_link,
        in_article=name in ARTICLE_TAGS or outer.in_article,
    )
