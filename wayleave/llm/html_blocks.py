"""Split an HTML page into text blocks, recording each block's link text length and page zone."""

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_TYPE = "struct<text: string, linked: int, zone: string, tag: string, parent: int>"
PLAIN = "plain"
CONTENT = "content"
FURNITURE = "furniture"

# Block-level elements, void elements and elements with optional end tags, per the HTML standard.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav object search select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names such as "has-sidebar" describe the layout around the content and don't indicate boilerplate.
_LAYOUT_NAME_RE = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits, already outside the Unicode range: Python won't parse integers with thousands of digits.
_NUMERIC_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A text block. `linked` is the number of characters in links; `parent` is the id of its element's parent.

    An empty block in the content zone marks a boundary of that zone.
    """

    text: str
    linked: int
    zone: str
    tag: str
    parent: int


class _Element(NamedTuple):
    """An open element and its inherited state: the tag, id and parent id of the nearest block-level element."""

    tag: str
    zone: str = PLAIN
    in_link: bool = False
    block: str = "body"
    number: int = 0
    parent: int = 0


def split_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Linear time on any input."""
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP_RE.finditer(page):
        parser.text(page[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"].lower(), offset)
    parser.text(page[offset:])
    parser.close("")
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("root"), _Element("")]
        self._open = Counter([""])
        self._parts: list[str] = []
        self._linked, self._after_break = 0, False
        self._line: tuple[list[str], int] = ([], 0)

    def text(self, raw: str) -> None:
        if raw:
            self._parts.append(
                text := html.unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", raw))
            )
            self._linked += (
                len(" ".join(text.split())) if self._stack[-1].in_link else 0
            )
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
            self.close(self._stack[-1].block)
        if tag == "a":
            self.close("a")
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        element = parent._replace(
            tag=tag, zone=_classify_zone(tag, attributes, parent.zone)
        )
        if tag == "a" and "href" in attributes:
            element = element._replace(in_link=True)
        if tag in _BLOCK_TAGS:
            element = element._replace(
                block=tag, number=element_id, parent=parent.number
            )
        self._cross(element)
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        while self._open[tag]:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS or not element.tag:
                self._end_block()
            self._cross(self._stack[-2])
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _cross(self, target: _Element) -> None:
        """Handle a zone change on moving into `target`. Inline boilerplate is dropped without ending the block."""
        current = self._stack[-1]
        if target.zone == current.zone:
            return
        if target.number == current.number and target.zone == FURNITURE:
            self._line, self._parts, self._linked = (self._parts, self._linked), [], 0
        elif target.number == current.number and current.zone == FURNITURE:
            self._parts, self._linked = self._line
        else:
            self._end_block()
            if CONTENT in (current.zone, target.zone):
                self.blocks.append(Block("", 0, CONTENT, "", 0))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            self.blocks.append(
                Block(text, self._linked, element.zone, element.block, element.parent)
            )
        self._parts, self._linked, self._after_break = [], 0, False


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    """Return an element's zone. Only the main element overrides enclosing boilerplate, such as a page-wide form."""
    attr_values = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    if (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attr_values.get("style", ""))
    ):
        return parent_zone if tag in ("html", "body") else FURNITURE
    if tag == "main" or tag in _BLOCK_TAGS and attr_values.get("role") == "main":
        return CONTENT
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    keywords = set(re.findall("[a-z]+", _LAYOUT_NAME_RE.sub("", names)))
    if (
        tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or parent_zone != CONTENT
        and "header" in keywords | {tag}
    ):
        return FURNITURE
    return (
        CONTENT
        if tag == "article" or attr_values.get("itemprop") == "articlebody"
        else parent_zone
    )
