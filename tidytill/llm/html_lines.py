"""Parse an HTML page into visible text lines annotated with markup metadata."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import count
from typing import NamedTuple

# Page zones inferred from markup. FURNITURE is boilerplate: menus, ads, forms, comments, etc.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_HIDDEN_TAGS = set(
    "template svg canvas object video audio select button datalist".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set("nav aside header footer form menu dialog".split())
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption caption address "
    "summary hgroup".split()
)
_CONTAINER_TAGS = set(
    "html body main article section div center details fieldset table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead footer contentinfo copyright sidebar aside complementary widget related "
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup "
    "login search share sharing social comment comments reply replies disqus".split()
)
# Prefixes of modifier classes such as "has-sidebar", which do not identify the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
# Containers nested deeper than this share their ancestor's lineage.
_MAX_LINEAGE_DEPTH = 32

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACES = re.compile("  +")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block of text with its container element's id and its zone.

    ``lineage`` holds a type id per enclosing container, based on tag and class, outermost first.
    """

    text: str
    container: int
    lineage: Sequence[int]
    zone: int
    is_links: bool
    is_title: bool


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    is_block: bool = True
    container: int = 0
    lineage: tuple[int, ...] = ()
    zone: int = UNMARKED
    in_link: bool = False
    unseen: bool = False
    # Container id of the enclosing article, if its position or name suggests boilerplate.
    suspect: int = 0


def _is_main(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def _is_article(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "article" or attributes.get("itemprop") == "articleBody"


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    if _is_main(tag, attributes):
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    # Ignore heading ids in an article: they are anchors derived from the text, e.g. "related-work".
    is_anchor = tag in _HEADING_TAGS and parent_zone == ARTICLE
    name_attributes = {"class", "role"} if is_anchor else {"class", "id", "role"}
    words = {
        word.lower()
        for attribute in attributes.keys() & name_attributes
        for name in attributes[attribute].split()
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_WORD.findall(name.partition("-with-")[0])
    }
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    # Unlike the page header, an article's header holds its title and is not boilerplate.
    if boilerplate_markers - ({"header"} if parent_zone >= MAIN else set()):
        return FURNITURE
    return ARTICLE if _is_article(tag, attributes) else parent_zone


class _LineParser:
    """Tracks the stack of open elements, tolerating missing and stray end tags as browsers do."""

    def __init__(self):
        self._lines: list[tuple[Line, int]] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._containers = count(1)
        self._kinds: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._linked = 0

    def text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.unseen:
            text = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if element.in_link else 0

    def end_line(self) -> None:
        if not self._parts:
            return
        text = "".join(self._parts)
        for space in "\t\n\v\f\r":
            text = text.replace(space, " ")
        text = (_SPACES.sub(" ", text) if "  " in text else text).strip(" ")
        if text and not text.isspace():
            element = self._open[-1]
            is_links = 2 * self._linked > len(text)
            location = (element.container, element.lineage, element.zone)
            line = Line(text, *location, is_links, is_title=element.block == "h1")
            self._lines.append((line, element.suspect))
        self._parts, self._linked = [], 0

    def finish(self) -> list[Line]:
        """Decide which suspect articles are boilerplate and return all lines.

        Most are comments or teasers. However, some sites wrap the whole page in a form or a layout
        named after its sidebar, so one with a title and more text than other content is kept.
        """
        self.end_line()
        sizes, titled_ids = Counter(), [0]
        for line, suspect_id in self._lines:
            if line.zone != FURNITURE and not line.is_links:
                sizes[suspect_id] += len(line.text)
                if line.is_title:
                    titled_ids.append(suspect_id)
        content_ids = (0, max(titled_ids, key=sizes.__getitem__))
        return [
            line if suspect_id in content_ids else line._replace(zone=FURNITURE)
            for line, suspect_id in self._lines
        ]

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag in _HIDDEN_TAGS):
            return
        while tag in _BLOCK_TAGS and self._open[-1].block in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end_tag(self._open[-1].block)

        parent = self._open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_inline = tag not in _BLOCK_TAGS and parent.block in _PROSE_TAGS
        zone = (
            parent.zone if is_inline else _classify_zone(tag, attributes, parent.zone)
        )
        is_suspect = zone == FURNITURE and _is_article(tag, attributes)
        zone = ARTICLE if is_suspect else zone
        is_block = tag in _BLOCK_TAGS or zone != parent.zone
        if is_block:
            self.end_line()
        container = parent.container
        lineage = parent.lineage
        if is_block and tag not in _PROSE_TAGS:
            type_id = self._kinds.setdefault(
                (tag, attributes.get("class")), len(self._kinds)
            )
            container = next(self._containers)
            lineage = (*lineage, type_id)[:_MAX_LINEAGE_DEPTH]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        # Formatting-only tags are not tracked, so their misplaced end tags cannot close a block.
        should_track = (
            is_block or is_hidden or tag in _HIDDEN_TAGS or "href" in attributes
        )
        if not (should_track or self._open_tags[tag]):
            return
        suspect_id = 0 if _is_main(tag, attributes) else parent.suspect
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag=tag,
                block=tag if is_block else parent.block,
                is_block=is_block,
                container=container,
                lineage=lineage,
                zone=zone,
                in_link=(parent.in_link or "href" in attributes),
                unseen=parent.unseen or tag in _HIDDEN_TAGS or bool(is_hidden),
                suspect=container if is_suspect else suspect_id,
            )
        )

    def end_tag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_line()
        while self._open_tags[tag] and tag not in ("html", "body"):
            element = self._open[-1]
            if element.is_block:
                self.end_line()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible text blocks in order, with entities decoded and whitespace normalized."""
    parser, position = _LineParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.text(html[position : markup.start()])
        position = markup.end()
        slash, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        if slash:
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_ENDS:
            if not _SELF_CLOSING.search(raw_attrs):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag:
            parser.start_tag(tag, raw_attrs)
    parser.text(html[position:])
    return parser.finish()
