"""Parse HTML into text blocks annotated with markup features. Malformed HTML is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tokens in a class, id or role attribute that indicate an element's purpose.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer gdpr menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_HEADER_NAMES = frozenset("banner header masthead topbar".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
# Tokens that only describe position or layout. Any other token could refer to the topic of the text.
_LAYOUT_NAMES = (
    _HEADER_NAMES
    | _CONTENT_NAMES
    | frozenset(
        "area articles bar block body bottom box buttons container form inner item left links list page panel posts "
        "primary reader right section site slot stories text top unit user wrap wrapper".split()
    )
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentMarker(IntEnum):
    """Strength of the markup signal that an element contains the page's main content."""

    NONE = 0
    NAME = 1
    MAIN = 2
    ARTICLE = 3


@dataclass
class Element:
    """A DOM node. ``parent`` is an index into ``Page.elements``, where parents precede their children.

    ``furniture`` means the tag or a name clearly indicates boilerplate, e.g. 'ad-slot'. ``suspect`` is the weaker signal
    that a name contains a boilerplate token, e.g. 'social-impact'.
    """

    tag: str
    parent: int
    marker: ContentMarker = ContentMarker.NONE
    furniture: bool = False
    suspect: bool = False
    unshown: bool = False
    in_link: bool = False
    in_content: bool = False
    block_element: int = 0


@dataclass
class Block:
    """Text between two block boundaries. ``kinship`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: int
    kinship: int


class Page:
    """A parsed HTML page, with its ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements, self.blocks = [Element("", 0)], []
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._kinship = 0
        self._after_break = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            if match["tag"] and (tag := match["tag"].lower()) not in _DOCUMENT_TAGS:
                (
                    self._end(tag)
                    if match["end"]
                    else self._start(tag, match["attributes"])
                )
        self._text(html[position:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        element = self.elements[self._open[-1]]
        if not element.unshown:
            text = unescape(raw_text)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if element.in_link:
                self._link_chars += len(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._end_block() if self._after_break else self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self.elements[self._block_element()].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "a":
            self._end(tag)
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self.elements.append(self._element(tag, attributes))
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        while self._open_tags[tag]:
            open_tag = self.elements[self._open[-1]].tag
            if open_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[open_tag] -= 1
            if open_tag in _BLOCK_TAGS or not self._pieces:
                self._kinship = min(self._kinship, len(self._open) - 1)
            if open_tag == tag:
                return

    def _element(self, tag: str, attribute_text: str) -> Element:
        parent = self.elements[self._open[-1]]
        is_block = tag in _BLOCK_TAGS
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        name_text = " ".join(
            attributes[name]
            for name in attributes.keys() & {"class", "id", "role", "itemprop"}
        )
        name_tokens = {tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(name_text))}
        marker = (
            _marker(tag, attributes, name_tokens) if is_block else ContentMarker.NONE
        )
        has_boilerplate_token = not name_tokens.isdisjoint(_BOILERPLATE_NAMES)
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            has_boilerplate_token and any(map(_is_boilerplate_name, name_text.split()))
        )
        is_boilerplate |= not (
            parent.in_content or name_tokens.isdisjoint(_HEADER_NAMES)
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        return Element(
            tag,
            self._open[-1],
            marker,
            is_boilerplate,
            suspect=has_boilerplate_token
            and tag not in HEADING_TAGS
            and marker < ContentMarker.MAIN,
            unshown=bool(parent.unshown or is_hidden),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_content=parent.in_content
            or marker > ContentMarker.NAME
            or not name_tokens.isdisjoint(_ARTICLE_NAMES),
            block_element=len(self.elements) if is_block else parent.block_element,
        )

    def _block_element(self) -> int:
        return self.elements[self._open[-1]].block_element

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._link_chars, self._block_element(), self._kinship)
                )
                self._kinship = len(self._open) - 1
            self._pieces, self._link_chars = [], 0


def _is_boilerplate_name(name: str) -> bool:
    non_layout_tokens = {
        token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)
    } - _LAYOUT_NAMES
    return bool(non_layout_tokens) and non_layout_tokens <= _BOILERPLATE_NAMES


def _marker(
    tag: str, attributes: dict[str, str], name_tokens: set[str]
) -> ContentMarker:
    if "article" in (tag, attributes.get("role")):
        return ContentMarker.ARTICLE
    if "main" in (tag, attributes.get("role")):
        return ContentMarker.MAIN
    return (
        ContentMarker.NONE
        if name_tokens.isdisjoint(_CONTENT_NAMES)
        else ContentMarker.NAME
    )
