"""Tokenize an HTML page into a flat sequence of tags and text runs, each classified by its context."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Every alternative matches up to its closing delimiter or the end of the page, so malformed markup never backtracks.
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<code>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=code)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)
      | (?P<text>(?:[^<]+|<(?![a-z!?/]))+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{64,};?")

# Elements grouped by how they lay out text.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_BLOCK_KINDS = {
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), "heading"),
    **dict.fromkeys("blockquote br p pre".split(), "paragraph"),
    **dict.fromkeys("dd dt figcaption li td th".split(), "item"),
    **dict.fromkeys("dl figure ol table tbody thead tr ul".split(), "list"),
}
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li option td th".split())

# Boilerplate is never main text. It is detected by element name, or by keywords in a class, id or role.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Words that mark a class as a modifier, as in "has-sidebar" or "tag-social", rather than the element's purpose.
_QUALIFIERS = frozenset("category has layout no tag with without".split())
# Boilerplate elements that are often left unclosed or wrap a whole page. An article inside one is still content.
_WRAPPER_ELEMENTS = frozenset({"form", "header", "nav"})


class Token(NamedTuple):
    """A tag (``words`` is 0) or a text run. ``container`` is the id of the enclosing article, or 0 if there is none."""

    kind: str
    words: int
    text: str
    container: int


class _Scope(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    name: str = ""
    block: str = ""
    in_link: bool = False
    furniture: str = ""
    container: int = 0
    in_article: bool = False


def _extract_attribute_hints(attributes: str) -> set[str]:
    """Return the attribute keywords that describe an element's purpose, plus ``hidden`` if it is not displayed."""
    hints = set()
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            labels = [
                {part.lower() for part in _NAME_PART_RE.findall(label)}
                for label in value.split()
            ]
            hints.update(
                *[
                    parts - {"hidden", "main"}
                    for parts in labels
                    if not parts & _QUALIFIERS
                ]
            )
            if (name, value.strip("\"'")) in (
                ("role", "main"),
                ("itemprop", "articleBody"),
            ):
                hints.add("main")
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE_RE.search(value):
            hints.add("hidden")
    return hints


def _enter_scope(parent: _Scope, name: str, attributes: str, element_id: int) -> _Scope:
    hints = (
        _extract_attribute_hints(attributes)
        if attributes and name not in ("html", "body", "main")
        else set()
    )
    boilerplate_hints = (
        hints & _BOILERPLATE_NAMES | hints & {"hidden"} | {name} & _BOILERPLATE_ELEMENTS
    )
    if parent.in_article:
        boilerplate_hints.discard("header")
    boilerplate = parent.furniture
    container = parent.container
    if boilerplate_hints:
        boilerplate = (
            name if boilerplate in _WRAPPER_ELEMENTS or not boilerplate else boilerplate
        )
    elif (
        name == "main"
        or (name == "article" or "main" in hints)
        and (boilerplate in _WRAPPER_ELEMENTS or not boilerplate)
    ):
        boilerplate = ""
        container = container if parent.in_article else element_id
    block = parent.block if name in _INLINE_ELEMENTS else name
    in_article = parent.in_article or name == "article"
    return _Scope(
        name,
        block,
        parent.in_link or name == "a",
        boilerplate,
        container,
        in_article and not boilerplate,
    )


def _make_text_token(text: str, scope: _Scope) -> Token:
    if "&" in text:
        text = html.unescape(
            _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
        )
    word_count = len(text.split())
    if scope.furniture or not word_count:
        kind = "furniture" if word_count else "blank"
    else:
        kind = (
            "link"
            if scope.in_link
            else _BLOCK_KINDS.get(
                scope.block, "sentence" if word_count >= 10 else "label"
            )
        )
    return Token(kind, word_count, "" if scope.furniture else text, scope.container)


def _make_tag_token(name: str, scope: _Scope) -> Token:
    kind = (
        "furniture"
        if scope.furniture
        else "inline" if name in _INLINE_ELEMENTS else _BLOCK_KINDS.get(name, "section")
    )
    return Token(
        f"<{kind}>", 0, "" if name in _INLINE_ELEMENTS else " ", scope.container
    )


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens in order. Concatenating their texts gives the visible text without boilerplate.

    Comments, scripts and styles produce no tokens. A boilerplate element produces its word counts and a single tag,
    regardless of nesting depth. An end tag also closes any unclosed descendants; an unmatched end tag closes nothing.
    """
    tokens = []
    scopes = [_Scope()]
    open_tag_counts = Counter()

    def close_element(name: str) -> None:
        for closed in iter(scopes.pop, None):
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return

    for match_index, match in enumerate(_MARKUP_RE.finditer(page), start=1):
        _, closing, name, attributes, text = match.groups()
        if text:
            tokens.append(_make_text_token(text, scopes[-1]))
        if not name:
            continue
        name, block = name.lower(), scopes[-1].block
        if closing:
            if not scopes[-1].furniture:
                tokens.append(_make_tag_token(name, scopes[-1]))
            if open_tag_counts[name]:
                close_element(name)
            continue
        ends_paragraph = (
            block == "p" and name not in _INLINE_ELEMENTS and name not in _VOID_ELEMENTS
        )
        if ends_paragraph or block == name and name in _IMPLICITLY_CLOSED_ELEMENTS:
            close_element(block)
        scope = _enter_scope(scopes[-1], name, attributes, match_index)
        if not (scope.furniture and scopes[-1].furniture):
            tokens.append(_make_tag_token(name, scope))
        if name not in _VOID_ELEMENTS and not attributes.endswith("/"):
            scopes.append(scope)
            open_tag_counts[name] += 1
    return tokens
