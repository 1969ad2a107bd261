"""Parse HTML into block elements and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Standard HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
}
_IGNORED_TAGS = {
    "html",
    "head",
    "body",
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
PARAGRAPH_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
}
_CONTAINER_TAGS = {"div", "table", "tbody", "thead", "tfoot", "tr", "td", "center"}
_BOILERPLATE_BLOCK_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | {
    "button",
    "select",
    "label",
    "svg",
    "template",
    "object",
    "video",
    "audio",
}
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | {
        "article",
        "main",
        "section",
        "li",
        "dt",
        "dd",
        "th",
        "caption",
        "figure",
        "figcaption",
        "address",
        "details",
        "summary",
        "fieldset",
        "hgroup",
    }
)
# Open elements that each start tag implicitly closes, innermost first. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
# Keywords in class, id or role attributes that commonly mark the boilerplate around an article.
_BOILERPLATE_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "adverts",
    "advertisement",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "footer",
    "header",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "widget",
}
# Modifier classes such as "has-sidebar" or "comments-open" describe an element's contents or context, not its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"^(?:has|with|no|tag|category)[-_]|[-_](?:open|closed|enabled)$"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` is a hash of its path from the root, stable across pages with the same layout."""

    tag: str
    parent: "Element | None"
    role: int
    position: int
    is_furniture: bool = False
    holds_headline: bool = False
    children: list["Element"] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Contiguous text directly inside an element, with its count of link text characters."""

    element: Element
    position: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_hidden: bool


def hash_token(parent_role: int, value: str) -> int:
    """Return a 63-bit hash of an element name or text, seeded with the parent's role."""
    return xxh3_64_intdigest(value.encode(), parent_role) >> 1


class Outline:
    """A parsed page, with its ``elements`` (root first) and text ``blocks`` in document order."""

    def __init__(self, markup: str):
        root = Element("", None, 0, 0)
        self.elements, self.blocks = [root], []
        self._open = [_OpenElement("", root, False, False)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._n_siblings = Counter()

        offset = 0
        while match := _MARKUP_PATTERN.search(markup, offset):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _RAW_TEXT_TAGS and not is_end_tag:
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    markup, offset
                )
                offset = end_match.start() if end_match else len(markup)
            elif tag in ("br", "hr"):
                self._pieces.append(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag and tag not in _IGNORED_TAGS:
                self._start(tag, attributes)
        self._add_text(markup[offset:])
        self._end_block()
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            if "&" in text:
                # Very long numeric character references can exceed Python's int conversion limit and are invalid anyway.
                text = html.unescape(re.sub(r"&#\d{100,}", "&#0", text))
            self._pieces.append(text)
            self._link_chars += self._open[-1].in_link * len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                position = len(self.elements) + len(self.blocks)
                self.blocks.append(
                    TextBlock(
                        self._open[-1].element,
                        position,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_boilerplate |= tag in _BOILERPLATE_TAGS
        if tag not in _BLOCK_TAGS:
            if not attributes.endswith(("'/", '"/', " /")) and attributes != "/":
                parent = self._open[-1]
                is_link = tag == "a" and "href" in attributes.lower()
                self._push(
                    _OpenElement(
                        tag,
                        parent.element,
                        parent.in_link or is_link,
                        parent.is_hidden or is_boilerplate,
                    )
                )
            return
        self._end_block()
        for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._open[-1].element.tag == implied_end_tag:
                self._end(implied_end_tag)
        parent = self._open[-1]
        if not name and tag in _CONTAINER_TAGS:
            # Unnamed containers can only be distinguished by their sibling index.
            self._n_siblings[parent.element, tag] += 1
            name = str(self._n_siblings[parent.element, tag])
        role = hash_token(parent.element.role, f"<{tag} {name}")
        element = Element(
            tag,
            parent.element,
            role,
            len(self.elements) + len(self.blocks),
            is_boilerplate,
        )
        parent.element.children.append(element)
        self.elements.append(element)
        self._push(_OpenElement(tag, element, parent.in_link, parent.is_hidden))

    def _push(self, open_element: _OpenElement) -> None:
        self._open.append(open_element)
        self._n_open[_end_tag_scope(open_element.tag, open_element.element)] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open.get(_end_tag_scope(tag, self._open[-1].element)):
            while True:
                closed = self._open.pop()
                self._n_open[_end_tag_scope(closed.tag, closed.element)] -= 1
                if closed.tag == tag:
                    return

    def _settle_furniture(self) -> None:
        """Clear the boilerplate flag on headline wrappers regardless of name, then propagate flags to descendants."""
        for element in reversed(self.elements[1:]):
            element.holds_headline |= element.tag in ("h1", "main")
            is_wrapper = element.tag not in _BOILERPLATE_TAGS or element.tag == "form"
            is_content_header = element.tag == "header" and element.parent.tag in (
                "article",
                "main",
                "section",
            )
            if element.holds_headline and (is_wrapper or is_content_header):
                element.is_furniture, element.parent.holds_headline = False, True
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _end_tag_scope(tag: str, element: Element) -> str | tuple[str, Element]:
    """Return an end tag's match key. Block tags match any open block of that name, inline tags only in their block."""
    return tag if tag in _BLOCK_TAGS else (tag, element)


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the first class, id or role without digits, and whether the element is hidden or named as boilerplate."""
    values = {
        name: a or b or c
        for name, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    if not names:
        return "", is_hidden
    non_modifier_names = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", non_modifier_names)
    )
    return re.sub(r"\d+", "", names[0]), is_hidden or has_boilerplate_keyword
