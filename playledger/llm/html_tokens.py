"""Tokenize HTML into a sequence of tags and text runs, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements grouped by their role in the HTML standard.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small"
    " source span strike strong sub sup time tt u var wbr".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_ELEMENTS = (
    "script style title textarea noscript noframes template iframe svg".split()
)
OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option td th tr".split())
LANDMARK_ELEMENTS = frozenset("article body html main".split())
# Elements, and keywords in a class, id or role, that indicate site boilerplate rather than content.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe content and should not match as boilerplate.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

TEXT, LINK_TEXT, FURNITURE = "#text", "#link", "#furniture"

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"""|[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in NON_RENDERED_ELEMENTS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag such as ``p`` or ``/p``, a whole boilerplate element (``FURNITURE``), or a ``TEXT``/``LINK_TEXT`` run."""

    kind: str
    text: str = ""
    ends_block: bool = False


class _OpenElements:
    """Stack of open elements. ``furniture`` is the depth of the outermost boilerplate element, if any."""

    def __init__(self):
        self.names = []
        self.counts = Counter()
        self.furniture = None

    def open(self, name: str) -> None:
        self.names.append(name)
        self.counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost ``name`` element and its unclosed descendants. Unmatched end tags are ignored."""
        while self.counts[name]:
            closed = self.names.pop()
            self.counts[closed] -= 1
            if self.furniture == len(self.names):
                self.furniture = None
            if closed == name:
                return

    def make_way_for(self, name: str) -> None:
        """Apply the end tags implied by a new block, and unmark boilerplate that turns out to wrap the content."""
        self.close("p")
        if name in OPTIONAL_END_TAG_ELEMENTS and self.names[-1:] == [name]:
            self.close(name)
        if self.furniture is not None:
            if (
                name == "main"
                or name == "article"
                and self.names[self.furniture] in ("form", "header", "nav")
            ):
                self.furniture = None


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping comments and non-rendered elements. Character references are decoded."""
    tokens, stack, pos = [], _OpenElements(), 0
    while pos < len(page):
        markup = _MARKUP.search(page, pos)
        text = page[pos : markup.start()] if markup else page[pos:]
        if text and stack.furniture is None:
            tokens.append(
                Token(LINK_TEXT if stack.counts["a"] else TEXT, _unescape(text))
            )
        if not markup:
            break
        pos = markup.end()
        slash, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        is_block = name not in INLINE_ELEMENTS
        is_self_closing = name in VOID_ELEMENTS or attributes.endswith("/")
        if slash:
            boilerplate_depth = stack.furniture
            stack.close(name)
            if boilerplate_depth is None or len(stack.names) < boilerplate_depth:
                tokens.append(Token(f"/{name}", "", is_block))
        elif name in _END_TAG_PATTERNS:
            pos = (
                pos
                if is_self_closing
                else _END_TAG_PATTERNS[name].search(page, pos).end()
            )
        else:
            if is_block and name != "br":
                stack.make_way_for(name)
            if stack.furniture is None:
                is_boilerplate = _is_boilerplate(
                    name, attributes, in_article=stack.counts["article"] > 0
                )
                tokens.append(
                    Token(FURNITURE if is_boilerplate else name, "", is_block)
                )
                if is_boilerplate and not is_self_closing:
                    stack.furniture = len(stack.names)
            if not is_self_closing:
                stack.open(name)
    return tokens


def _unescape(text: str) -> str:
    return html.unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Detect boilerplate. An article's header is kept as its title; a nested article is treated as a user comment."""
    if (
        name == "article"
        and in_article
        or name in BOILERPLATE_ELEMENTS
        and not (name == "header" and in_article)
    ):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, *value_groups in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(value_groups)
        if (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return True
        if key in ("class", "id", "role") and not (
            key == "id" and name in ("h1", "h2", "h3", "h4", "h5", "h6")
        ):
            for words in (
                re.findall("[a-z]+", identifier) for identifier in value.split()
            ):
                if not BOILERPLATE_KEYWORDS.isdisjoint(
                    words
                ) and MODIFIER_KEYWORDS.isdisjoint(words):
                    return True
    return False
