"""Parse an HTML page into block elements, text blocks and a token sequence representing both."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto

import xxhash

# Elements that delimit a text block.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags and class, id or role keywords that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Containers with no class, id or role are distinguished by their sibling index, capped at this value.
_MAX_NUMBERED_SIBLINGS = 8

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[a-z]+")
# Ignore names that describe an element's content ("has-sidebar", "tag-menu") and page-specific numbers ("post-1234").
_IGNORED_NAME_PARTS = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*|[0-9]{3,}|(?<=post-)[0-9]+"
)


class ElementRole(Enum):
    """An element's role as inferred from its markup. ``FURNITURE`` denotes boilerplate."""

    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``token`` is a hash of its tag and names and those of all its ancestors."""

    tag: str
    token: int
    parent: "Element | None"
    purpose: ElementRole = ElementRole.CONTENT
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries. ``token`` is a hash of the text and its DOM path."""

    text: str
    token: int
    element: Element
    is_link: bool


def _hash_token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_element(tag: str, raw_attributes: str) -> tuple[list[str], ElementRole]:
    """Return an element's class, id and role names with numeric ids stripped, and its inferred ``ElementRole``."""
    names, is_hidden = "", False
    if raw_attributes and tag not in ("html", "body"):
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        # Ignore heading ids, which are generated from the heading text.
        element_id = "" if tag[1:].isdigit() else attributes.get("id", "")
        names = _IGNORED_NAME_PARTS.sub(
            "",
            f"{attributes.get('class', '')} {element_id} {attributes.get('role', '')}",
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
    words = _NAME_WORD.findall(names)
    if is_hidden or tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words):
        return names.split(), ElementRole.FURNITURE
    return names.split(), (
        ElementRole.HEADER
        if tag == "header" or "header" in words
        else ElementRole.CONTENT
    )


class PageOutline:
    """A parsed page's ``elements`` (parents before children), ``blocks`` and ``tokens``, all in document order.

    Each element emits its token when it opens and the bitwise complement (a negative value) when it closes. Unclosed
    elements are closed with their parent. Unmatched end tags, comments, scripts and styles are skipped.
    """

    def __init__(self, page_html: str):
        self.root = Element("", 0, None)
        self.elements = [self.root]
        self.blocks = []
        self.tokens = []
        self._current = self.root
        self._open_tags = Counter()
        self._text = []
        self._has_plain_text = False
        self._in_link = False
        self._skipped_tag, self._skipped_depth = None, 0

        parts = _MARKUP.split(page_html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and is_end_tag:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._current is not self.root:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._skipped_depth:
            self._text.append(text)
            self._has_plain_text = self._has_plain_text or (
                not self._in_link and any(map(str.isalnum, text))
            )

    def _end_block(self) -> None:
        if self._text and (
            text := " ".join("".join(map(html.unescape, self._text)).split())
        ):
            is_link = not self._has_plain_text and any(map(str.isalnum, text))
            self.blocks.append(
                TextBlock(
                    text,
                    _hash_token(text, self._current.token + 1),
                    self._current,
                    is_link,
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._text, self._has_plain_text, self._skipped_depth = [], False, 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in TEXT_TAGS or tag in CONTAINER_TAGS:
            self._open(tag, attributes)
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            self._skipped_tag, self._skipped_depth = tag, int(
                _classify_element(tag, attributes)[1] is ElementRole.FURNITURE
            )

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif self._skipped_depth:
            self._skipped_depth -= tag == self._skipped_tag

    def _open(self, tag: str, attributes: str) -> None:
        is_skipped = self._skipped_depth > 0
        self._end_block()
        while (
            self._current.tag == "p"
            or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close()
        parent, (names, role) = self._current, _classify_element(tag, attributes)
        if not names and tag in ("div", "td"):
            names = [str(min(len(parent.children), _MAX_NUMBERED_SIBLINGS))]
        token = _hash_token(" ".join([tag, *names]), parent.token)
        self._current = Element(
            tag, token, parent, ElementRole.FURNITURE if is_skipped else role
        )
        parent.children.append(self._current)
        self.elements.append(self._current)
        self.tokens.append(token)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self.tokens.append(~closed.token)
        self._open_tags[closed.tag] -= 1
        return closed.tag
