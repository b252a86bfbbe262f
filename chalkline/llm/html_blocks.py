"""Segment an HTML page into text blocks, each annotated with features from its markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

# Element categories from the HTML standard: inline, void (no content) and raw text (no page text).
_INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li option td th tr".split())
_ROOT_ELEMENTS = frozenset({"html", "body"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Elements, ARIA roles and words in class names or ids that indicate boilerplate or article content.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button canvas dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead modal nav navbar newsletter pager pagination popup sidebar sponsored toolbar".split()
)
# These can also name a topic, as in "related-work", so they only count if any other words are layout or boilerplate words.
_AMBIGUOUS_WORDS = frozenset(
    "banner copyright disclaimer menu navigation notice promo related replies reply share social sponsor subscribe "
    "teaser widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content icons inner item left link links list "
    "main page post posts reader right section site slot stories top user wrap wrapper".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]?(?:body|content|text)|article|story",
    re.IGNORECASE,
)
_MAIN_NAME_PATTERN = re.compile(r"main[-_]?(?:body|content|text)", re.IGNORECASE)
# Class names such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_STATE_NAME_PATTERN = re.compile(r"(?:category|has|no|tag|with)[-_]")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_ELEMENTS
}
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Text between two block-level tags.

    ``element`` is the tag name of the containing element and ``parent`` is the index of that element's
    parent. ``article`` is the index of the outermost enclosing article element and ``furniture`` that of
    the innermost enclosing boilerplate element, or 0 if there is none. ``in_main`` is true within the
    page's main content. ``shared_depth`` is the number of ancestors shared with the previous block.
    """

    text: str
    link_density: float
    element: str
    parent: int
    article: int
    in_main: bool
    furniture: int
    shared_depth: int


class _Element(NamedTuple):
    name: str = ""
    block_name: str = ""
    block_no: int = 0
    parent_no: int = 0
    article: int = 0
    in_main: bool = False
    furniture: int = 0
    is_link: bool = False
    in_code: bool = False


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield the non-empty text blocks in document order. Tolerates unclosed and misnested tags."""
    stack = [_Element()]
    open_counts = Counter()
    fragments = []
    shared_depth = 0

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                break

    for tag_index, (text, is_end_tag, name, attributes) in enumerate(
        _tokenize_html(page), 1
    ):
        if text:
            fragments.append((_safe_unescape(text), stack[-1]))
        if name == "br":
            fragments.append((" ", stack[-1]))
        elif name and name not in _INLINE_ELEMENTS:
            if fragments and (block := _build_block(fragments, shared_depth)):
                yield block
                shared_depth = len(stack)
            fragments = []
            close_element("p")
            if (
                not is_end_tag
                and name in _IMPLICITLY_CLOSED_ELEMENTS
                and stack[-1].block_name == name
            ):
                close_element(name)
        if is_end_tag:
            close_element(name)
        shared_depth = min(shared_depth, len(stack))
        if (
            name
            and not is_end_tag
            and name not in _VOID_ELEMENTS
            and not _is_self_closing(attributes)
        ):
            stack.append(_open_element(name, attributes, tag_index, stack[-1]))
            open_counts[name] += 1
    if block := _build_block(fragments, shared_depth):
        yield block


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, replacing overlong numeric character references first.

    Python refuses to parse integers with thousands of digits, which cannot be valid code points anyway.
    """
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag is self-closing. The trailing slash in ``<a href=/news/>`` is part of the unquoted value."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.rsplit(None, 1)[-1]
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each run of text with the tag that follows it. Comments, scripts and the like get an empty tag name."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        slash, name, attributes = tag.groups("")
        name = name.lower()
        if name in _RAW_TEXT_END_PATTERNS:
            if not slash and not _is_self_closing(attributes):
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            name = ""
        yield text, bool(slash), name, attributes
    yield page[position:], False, "", ""


def _split_identifier(identifier: str) -> set[str]:
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifier)}


def _is_boilerplate_name(identifier: str, is_block_class: bool) -> bool:
    """Return whether a class name, id or itemprop indicates boilerplate.

    One matching word is enough in a block element's class or itemprop, but not in an id, which often comes from a heading.
    """
    words = _split_identifier(identifier) - _LAYOUT_WORDS
    if is_block_class and words & _BOILERPLATE_WORDS:
        return True
    return bool(words) and not words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS


def _open_element(
    name: str, attribute_text: str, tag_index: int, parent: _Element
) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    # Inside code blocks, class names are for syntax highlighting, so ignore them.
    keys = (
        () if name in _ROOT_ELEMENTS or parent.in_code else ("class", "id", "itemprop")
    )
    identifiers = {
        ident: key
        for key in keys
        for ident in attributes.get(key, "").split()
        if not _STATE_NAME_PATTERN.match(ident)
    }
    role = attributes.get("role", "").lower()
    is_block = name not in _INLINE_ELEMENTS
    has_boilerplate_name = any(
        _is_boilerplate_name(ident, is_block and key != "id")
        for ident, key in identifiers.items()
    )
    is_header = name == "header" or any(
        "header" in _split_identifier(ident) for ident in identifiers
    )
    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or role in _BOILERPLATE_ROLES
        or (has_boilerplate_name and name not in HEADINGS)
        or (is_header and not (parent.article or parent.in_main))
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "").lower()))
    )
    boilerplate_index = (
        tag_index
        if is_boilerplate
        else 0 if "main" in (name, role) else parent.furniture
    )
    is_link = parent.is_link or (name == "a" and "href" in attributes)
    in_code = parent.in_code or name in ("code", "pre")
    if not is_block:
        return parent._replace(
            name=name, furniture=boilerplate_index, is_link=is_link, in_code=in_code
        )
    is_article = "article" in (name, role) or any(
        _ARTICLE_NAME_PATTERN.fullmatch(ident) for ident in identifiers
    )
    in_main = (
        parent.in_main
        or "main" in (name, role)
        or any(_MAIN_NAME_PATTERN.fullmatch(ident) for ident in identifiers)
    )
    article_index = parent.article or (tag_index if is_article else 0)
    return _Element(
        name,
        name,
        tag_index,
        parent.block_no,
        article_index,
        in_main,
        boilerplate_index,
        is_link,
        in_code,
    )


def _build_block(
    fragments: list[tuple[str, _Element]], shared_depth: int
) -> Block | None:
    """Join text fragments into a block, dropping inline boilerplate such as hidden spans. Return None if it is empty."""
    container = min(
        (element for text, element in fragments if not text.isspace()),
        key=attrgetter("furniture"),
        default=None,
    )
    visible = [
        (text, element)
        for text, element in fragments
        if container and element.furniture <= container.furniture
    ]
    if not (text := " ".join("".join(text for text, _ in visible).split())):
        return None
    link_density = sum(
        len(" ".join(fragment.split()))
        for fragment, element in visible
        if element.is_link
    ) / len(text)
    markup_features = container.article, container.in_main, container.furniture
    return Block(
        text,
        link_density,
        container.block_name,
        container.parent_no,
        *markup_features,
        shared_depth,
    )
