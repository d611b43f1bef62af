"""Parse a web page into the lines of text a browser would render, using the standard library's HTML parser."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for body text rather than page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
TABLE = frozenset("table tbody td tfoot th thead tr".split())
_LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hr html legend main menu nav "
    "section".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# A class that begins with one of these words describes a state or topic, not the element's role.
_QUALIFIERS = frozenset("category has no tag with".split())

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first_line`` to ``end_line`` (exclusive).

    ``kind`` is its tag and classes. ``furniture`` is the tag, role or keyword that marks it as boilerplate.
    """

    tag: str
    kind: str = ""
    furniture: str | None = None
    parent: "Element | None" = None
    block: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    first_line: int = 0
    end_line: int = 0

    @property
    def has_class(self) -> bool:
        return self.kind.strip() != self.tag


@dataclass(eq=False)
class Line:
    """The text of one block, with its tag count since the previous line and its link character count."""

    text: str
    tags: int
    linked: int
    block: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element], str]:
    """Return a page's lines in document order, its block elements in pre-order, and its ``<title>`` text."""
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    # Terminate any truncated attribute value, tag or comment to avoid the parser's slow fallback to plain text.
    parser.feed("<!-- \"' -->")
    parser.close()
    return parser.lines, parser.blocks, " ".join("".join(parser.title).split())


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root
        self.lines: list[Line] = []
        self.title: list[str] = []
        self.blocks = [root]
        self._open = [root]
        self._open_tags = defaultdict(list, {root.tag: [root]})
        self._parts, self._tags, self._linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_block(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        tag_stack = self._open_tags[tag]
        # An inline end tag must not close a block element.
        if tag_stack and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or tag_stack[-1].block is self._open[-1].block
        ):
            self._tags += 1
            while self._pop().tag != tag:
                pass
        elif tag in ("br", "p"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if current.is_link else 0
        elif current.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method fails on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _begin_block(self, tag: str) -> None:
        """End the current line and close any open elements that cannot contain this block."""
        if self._open[-1].is_unseen and any(
            self._open_tags[ignored_tag] for ignored_tag in _IGNORED_TAGS
        ):
            return
        while (block := self._open[-1].block).tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            while self._pop() is not block:
                pass
        self._end_line()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            f"{tag} {attributes.get('class', '')}",
            _furniture(tag, attributes),
            parent.block,
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element.is_unseen = parent.is_unseen or tag in _IGNORED_TAGS or is_hidden
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS and not parent.is_unseen:
            element.block, element.first_line = element, len(self.lines)
            self.blocks.append(element)
        else:
            element.block = parent.block
        self._open.append(element)
        self._open_tags[tag].append(element)

    def _pop(self) -> Element:
        element = self._open[-1]
        if element.block is element:
            self._end_line()
            element.end_line = len(self.lines)
        self._open_tags[element.tag].pop()
        return self._open.pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text, self._tags, min(self._linked, len(text)), self._open[-1].block
                )
            )
            self._tags = 0
        self._parts, self._linked = [], 0


def _furniture(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag not in _BLOCK_TAGS or tag in ("body", "html", "main"):
        return None
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return attributes["role"]
    # Ignore heading ids, which are usually slugs of the heading text.
    for (
        name
    ) in f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}".split():
        for word in map(str.lower, _NAME_TOKEN_PATTERN.findall(name)):
            if word in _QUALIFIERS:
                break
            if word in _BOILERPLATE_WORDS:
                return word
    return None
