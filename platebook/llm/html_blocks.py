"""Parse HTML into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
INVISIBLE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset hr html main section summary table tbody td "
    "tfoot th thead tr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BOILERPLATE_TAGS | PROSE_TAGS | CONTAINER_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

_BLOCK_TAGS = IMPLICITLY_CLOSED_BY["p"]
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Classes such as "has-sidebar" and "tag-social" describe layout or topic, not boilerplate.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S*")
_TOPIC_CLASS_PATTERN = re.compile(r"\b(?:category|tag)-[\w-]*", re.IGNORECASE)
# Some sites wrap the whole page in a <form>. Detect this by an <article> opening inside it.
_FORM_OR_ARTICLE_PATTERN = re.compile(r"</?form\b|(<article\b)|\Z", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two block boundaries. Blocks with the same container id (`box`) are siblings."""

    text: str
    box: int
    in_article: bool
    is_furniture: bool
    is_title: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str = ""
    # Tag of the nearest enclosing block element, which may be this element itself.
    block_tag: str = ""
    box: int = 0
    # Container id for text directly inside that block element.
    text_box: int = 0
    in_article: bool = False
    is_furniture: bool = False
    in_article_header: bool = False
    is_hidden: bool = False


def parse_html_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string: unmatched end tags are ignored, and unclosed elements end with the document.
    """
    parser, pos = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        elif tag != "form" or not _FORM_OR_ARTICLE_PATTERN.search(html, pos)[1]:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Accumulates text blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._boxes: dict[object, int] = {}
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._parts.append(unescape(text))
            if not self._open["a"] and text.strip(" \t\n|"):
                self._only_links = False

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._stack[-1]
                flags = (
                    element.in_article,
                    element.is_furniture,
                    element.block_tag == "h1",
                    self._only_links,
                )
                self.blocks.append(Block(text, element.text_box, *flags))
            self._parts, self._only_links = [], True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].block_tag, ()):
                self.close(self._stack[-1].block_tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in VOID_TAGS and not (
            tag in INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._stack.append(self._child(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _child(self, parent: _Element, tag: str, attributes: str) -> _Element:
        if tag == "article":
            attributes = _TOPIC_CLASS_PATTERN.sub("", attributes)
        class_or_id, is_main, has_boilerplate_hint, is_hidden = _parse_attribute_hints(
            attributes
        )
        is_hidden = is_hidden or parent.is_hidden or tag in INVISIBLE_TAGS
        if tag not in _BLOCK_TAGS:
            return _Element(tag, *parent[1:-1], is_hidden or has_boilerplate_hint)
        if tag in ("html", "body"):
            return _Element(tag, tag)
        is_main = is_main or tag == "main"
        has_boilerplate_hint = has_boilerplate_hint or tag in BOILERPLATE_TAGS
        in_header = parent.in_article_header or (
            parent.in_article
            and not parent.is_furniture
            and "header" in tag + class_or_id
        )
        is_boilerplate = (parent.is_furniture or has_boilerplate_hint) and not (
            is_main or in_header and tag == "h1"
        )
        container_id = text_container_id = parent.box
        if tag not in PROSE_TAGS and (class_or_id or tag in ("article", "div", "main")):
            container_id = self._box(object())
            if class_or_id:
                text_container_id = self._box((parent.box, tag, class_or_id))
        in_article = parent.in_article or is_main or tag == "article"
        return _Element(
            tag,
            tag,
            container_id,
            text_container_id,
            in_article,
            is_boilerplate,
            in_header,
            is_hidden,
        )

    def _box(self, key: object) -> int:
        return self._boxes.setdefault(key, len(self._boxes) + 1)


@lru_cache(maxsize=4096)
def _parse_attribute_hints(attributes: str) -> tuple[str, bool, bool, bool]:
    """Return an element's class or id, and whether it is main content, boilerplate or hidden."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    hint_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    return (
        attrs.get("class") or attrs.get("id", ""),
        attrs.get("role") == "main" or attrs.get("itemprop") == "articlebody",
        not BOILERPLATE_KEYWORDS.isdisjoint(
            re.findall("[a-z]+", _LAYOUT_CLASS_PATTERN.sub("", hint_text))
        ),
        "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""),
    )
