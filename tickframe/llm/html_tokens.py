"""Tokenize a web page into block tags and text blocks for template inference.

Each token is hashed with its ancestor path, so the same tag or text under different paths produces different tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh64_intdigest

# Per token: its hash, its kind, the index of its parent container and, for text, the non-link character count and the
# text itself. Text marked up as boilerplate has a count of zero and null text.
PAGE_SCHEMA = "struct<tokens: array<long>, kinds: array<int>, owners: array<int>, prose: array<int>, texts: array<string>>"
TEXT, TAG, TITLE, CONTAINER, MAIN, ARTICLE = range(6)

# HTML elements grouped by how they affect text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table th tr"
    " ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_TAGS = frozenset("body head html".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that indicate boilerplate, followed by words showing that such a name only describes
# the layout, as in "has-sidebar".
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pagination popup promo promotion related replies share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())
_LAYOUT_NAMES = frozenset("and category has no tag with without".split())
# Words suggesting that an element with a boilerplate name may wrap the whole page, as in "content-sidebar-wrap".
_WRAPPER_NAMES = frozenset(
    "container content fixed layout page sticky wrap wrapper".split()
)
# A titled element with less prose than this is a masthead or form labels, not an article.
_MIN_ARTICLE_CHARS = 200

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!][^>]*")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class _Frame:
    """An element marked as boilerplate that may wrap the whole page, with statistics on its own content."""

    place: int
    outer: "_Frame | None"
    prose: int = 0
    has_article: bool = False


@dataclass
class _Element:
    tag: str
    block: str
    role: int
    owner: int
    is_furniture: bool = False
    is_unread: bool = False
    in_article: bool = False
    in_link: bool = False
    frame: _Frame | None = None
    unnamed_children: dict[str, int] = field(default_factory=dict)


def read_page(html: str) -> tuple[list, ...]:
    """Parse ``html`` into the fields of ``PAGE_SCHEMA``.

    The first token is the document root, and unclosed elements are closed at the end of the page. If a page appears to
    be all boilerplate because a form or wrapper encloses its article, it is reparsed with that element as content.
    """
    last_tag_start = html.rfind("<")
    html = (
        html[:last_tag_start]
        if _TRUNCATED_TAG_PATTERN.fullmatch(html, max(last_tag_start, 0))
        else html
    )
    parser = _PageParser(html, set())
    if wrapper_indices := parser.frames_around_article():
        parser = _PageParser(html, wrapper_indices)
    return tuple(map(list, zip(*parser.tokens)))


def _hash_token(path_hash: int, name: str) -> int:
    return xxh64_intdigest(name.encode(errors="replace"), path_hash) >> 1


def _extract_name_parts(attributes: dict[str, str | None]) -> list[set[str]]:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    return [
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)} for name in names
    ]


def _may_be_wrapper(tag: str, attributes: dict[str, str | None]) -> bool:
    return tag == "form" or (
        tag not in _BOILERPLATE_TAGS
        and any(words & _WRAPPER_NAMES for words in _extract_name_parts(attributes))
    )


def _find_boilerplate_names(attributes: dict[str, str | None]) -> set[str]:
    parts = _extract_name_parts(attributes)
    return {
        word
        for words in parts
        if words.isdisjoint(_LAYOUT_NAMES)
        for word in words & _BOILERPLATE_NAMES
    }


class _PageParser(HTMLParser):
    def __init__(self, html: str, wrapper_indices: set[int]):
        """Parse ``html``, ignoring boilerplate markers on blocks whose token index is in ``wrapper_indices``."""
        super().__init__()
        self.tokens: list[tuple] = [(0, CONTAINER, -1, 0, None)]
        self._stack = [_Element("", block="", role=0, owner=0)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._prose = 0
        self._unmarked = wrapper_indices
        self._frames: list[_Frame] = []
        self.feed(html)
        self.close()

    def frames_around_article(self) -> set[int]:
        """Return the token indices of the wrappers around the longest article, if the page is all boilerplate."""
        candidates = (
            wrapper
            for wrapper in self._frames
            if wrapper.has_article and wrapper.prose >= _MIN_ARTICLE_CHARS
        )
        wrapper, indices = (
            max(candidates, key=lambda wrapper: wrapper.prose, default=None),
            set(),
        )
        if wrapper and any(
            prose_length or kind > CONTAINER
            for _, kind, _, prose_length, _ in self.tokens
        ):
            return indices
        while wrapper:
            indices.add(wrapper.place)
            wrapper = wrapper.outer
        return indices

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        while tag in _BLOCK_TAGS and (
            self._stack[-1].block == "p"
            or self._stack[-1].block in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(self._stack[-1].block)
        attributes, parent = dict(attrs), self._stack[-1]
        boilerplate_markers = (
            _find_boilerplate_names(attributes)
            if attributes.keys() - {"href"}
            else set()
        )
        boilerplate_markers |= {tag} & _BOILERPLATE_TAGS
        if parent.in_article:
            boilerplate_markers.discard("header")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_block = tag in _BLOCK_TAGS and not parent.is_unread
        if is_block and len(self.tokens) in self._unmarked:
            boilerplate_markers.clear()
        element = _Element(
            tag,
            block=tag if is_block else "" if tag in _SKIPPED_TAGS else parent.block,
            role=parent.role,
            owner=parent.owner,
            is_furniture=tag != "main"
            and (parent.is_furniture or bool(boilerplate_markers)),
            is_unread=bool(
                parent.is_unread
                or tag in _SKIPPED_TAGS
                or is_hidden
                or (boilerplate_markers and not is_block)
            ),
            in_article=parent.in_article or tag == "article",
            in_link=parent.in_link or tag == "a",
            frame=None if boilerplate_markers else parent.frame,
        )
        if (
            is_block
            and boilerplate_markers
            and (parent.frame or not parent.is_furniture)
            and _may_be_wrapper(tag, attributes)
        ):
            element.frame = _Frame(len(self.tokens), parent.frame)
            self._frames.append(element.frame)
        if element.frame and tag in ("article", "h1"):
            element.frame.has_article = True
        if is_block:
            self._start_block(element, attributes)
        self._stack.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            element, parent = self._stack[-1], self._stack[-2]
            if element.role != parent.role:
                if tag not in _BLOCK_TAGS:
                    return
                self._end_block()
                self.tokens.append(
                    (_hash_token(element.role, "/"), TAG, parent.owner, 0, None)
                )
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            self._text.append(data)
            self._prose += 0 if element.in_link else len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self._stack[:0:-1]:
            self.handle_endtag(element.tag)

    def _start_block(
        self, element: _Element, attributes: dict[str, str | None]
    ) -> None:
        """Assign the element's path hash and emit its start token. Unnamed containers are keyed by sibling position."""
        self._end_block()
        tag, parent = element.tag, self._stack[-1]
        name = (
            _DIGITS_PATTERN.sub(
                "", attributes.get("class") or attributes.get("id") or ""
            )
            if tag in _CONTAINER_TAGS
            else ""
        )
        if tag in ("div", "td") and not name:
            name = parent.unnamed_children[tag] = (
                parent.unnamed_children.get(tag, 0) + 1
            )
        element.role = _hash_token(parent.role, f"<{tag} {name}")
        kind = TITLE if tag == "h1" and not element.is_furniture else TAG
        if tag in _CONTAINER_TAGS and not element.is_furniture:
            kind = (
                ARTICLE
                if tag == "article"
                else MAIN if "main" in (tag, attributes.get("role")) else CONTAINER
            )
            element.owner = len(self.tokens)
        self.tokens.append((element.role, kind, parent.owner, 0, None))

    def _end_block(self) -> None:
        element = self._stack[-1]
        text = " ".join("".join(self._text).split())
        if text:
            content = (0, None) if element.is_furniture else (self._prose, text)
            self.tokens.append(
                (_hash_token(element.role, " " + text), TEXT, element.owner, *content)
            )
            if element.frame:
                element.frame.prose += self._prose
        self._text, self._prose = [], 0
