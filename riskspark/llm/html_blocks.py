"""Parse HTML into text blocks and an element tree, inferring each element's role from markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
TEXT_TAGS = HEADINGS | _name_set("blockquote caption dd dt figcaption li p pre td th")
LIST_TAGS = _name_set("dl figure hgroup ol table tbody tfoot thead tr ul")
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav search")
_BLOCK_TAGS = TEXT_TAGS | LIST_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= _name_set(
    "address article center details div fieldset header main section summary"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set("body head html")
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video"
)
# Tags that are implicitly closed by a start tag from the same group.
_SIBLING_GROUP = {
    "li": "item",
    "dt": "term",
    "dd": "term",
    "td": "cell",
    "th": "cell",
    "tr": "row",
}

_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Keywords matched against class names and ids.
_ADVERT_WORDS = _name_set(
    "ad ads adsbygoogle adsense adslot advert advertisement advertising adverts sponsor sponsored"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    "banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "crumbs cta disclaimer disqus foot footer ftr gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice overlay pager pagination paywall popular popup promo promoted "
    "promotion rail recommended related replies reply respond share sharing side sidebar signup "
    "skip social subscribe subscription tags teaser toolbar topbar trending widget"
)
_HEADER_WORDS = _name_set("hdr head header top")
_CONTENT_WORDS = _name_set("article body content entry main post prose story text")


class Role(Enum):
    PLAIN = auto()
    # Content containers: suggested by class or id, or explicitly marked as article or main.
    HINTED = auto()
    ARTICLE = auto()
    MAIN = auto()
    # Treated as the site header unless it is the article's own header.
    HEADER = auto()
    FURNITURE = auto()
    TEXTLESS = auto()


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    role: Role
    parent: "Element | None"
    depth: int
    style: str = ""


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries, directly inside `element`."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return text blocks in document order and block elements with parents before children.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are
    tolerated. Text in scripts, styles, form controls and hidden elements is skipped.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("body", Role.PLAIN, None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._texts = []
        self._link_chars = 0
        self._link_depth = None
        # The tag of the non-text element being skipped, and counts of the tags open inside it.
        self._skipping, self._skipped = None, Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipping:
            self._skipped[tag] += 1
        elif tag in _VOID_TAGS:
            self._texts.append(" " if tag in ("br", "hr") else "")
        elif tag not in _IGNORED_TAGS:
            self._start(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if not self._skipping and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self._texts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._skipping and self._skipped[tag]:
            self._skipped[tag] -= 1
            if not self._skipped[self._skipping]:
                self._skipping = None
        elif self._open[tag]:
            self._skipping = None
            while self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._texts.append(" ")
        if tag == "a":
            self._link_depth = None

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._texts.append(data)
            if self._link_depth is not None:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base method raises on most of these."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._current)
            )
        self._texts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: dict) -> None:
        role = _infer_role(tag, attributes)
        if role is Role.TEXTLESS:
            self._skipping, self._skipped = tag, Counter([tag])
            self._texts.append(" " if tag in _BLOCK_TAGS else "")
        elif tag in _BLOCK_TAGS:
            while self._ends_at(tag):
                self._close()
            self._push(tag, role, attributes)
        elif role is Role.FURNITURE and self._interrupts(attributes):
            self._push(tag, role, attributes)
        elif tag == "a" and "href" in attributes:
            self._link_depth = self._current.depth

    def _interrupts(self, attributes: dict) -> bool:
        """Check whether inline boilerplate starts a block. Inside text tags, only adverts do."""
        is_advert = _ADVERT_WORDS & _split_identifiers(attributes.get("class") or "")
        return self._current.tag not in TEXT_TAGS or bool(is_advert)

    def _ends_at(self, tag: str) -> bool:
        current_tag = self._current.tag
        group = _SIBLING_GROUP.get(self._current.tag)
        if group:
            return group == _SIBLING_GROUP.get(tag) or (group, tag) == ("cell", "tr")
        return current_tag == "p" or current_tag in HEADINGS and tag in TEXT_TAGS

    def _push(self, tag: str, role: Role, attributes: dict) -> None:
        self.end_block()
        parent = self._current
        self._current = Element(
            tag, role, parent, parent.depth + 1, attributes.get("class") or ""
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> Element:
        self.end_block()
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if self._link_depth == closed.depth:
            self._link_depth = None
        return closed


def _infer_role(tag: str, attributes: dict) -> Role:
    if tag in _NON_TEXT_TAGS or attributes and _is_hidden(attributes):
        return Role.TEXTLESS
    aria_role = attributes.get("role")
    if tag == "main" or aria_role == "main":
        return Role.MAIN
    # Ignore heading ids: they repeat the heading text rather than describe its role in the page.
    element_id = "" if tag in HEADINGS else attributes.get("id") or ""
    name_role = _infer_role_from_names(f"{attributes.get('class') or ''} {element_id}")
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or name_role is Role.FURNITURE
    ):
        return Role.FURNITURE
    if (
        tag == "article"
        or aria_role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return Role.ARTICLE
    return Role.HEADER if tag == "header" else name_role


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or "display:none" in style or "visibility:hidden" in style


def _split_identifiers(names: str) -> set[str]:
    # Drop names like `has-sidebar` or `tag-social`, which describe a state or topic, not a role.
    names = re.sub(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S+", "", names)
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)}


@lru_cache(maxsize=4096)
def _infer_role_from_names(names: str) -> Role:
    words = _split_identifiers(names)
    if words & _BOILERPLATE_WORDS:
        return Role.FURNITURE
    if words & _HEADER_WORDS:
        return Role.HEADER
    return Role.HINTED if words & _CONTENT_WORDS else Role.PLAIN
