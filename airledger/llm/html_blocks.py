"""Parse HTML, including malformed markup, into an element tree and a list of text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tags grouped by how they affect text extraction.
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role that identify reader comments and teasers, other boilerplate, headers, and articles.
ASIDE_WORDS = set(
    "comment comments discussion disqus recommended related replies reply teaser".split()
)
BOILERPLATE_WORDS = ASIDE_WORDS | set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer gdpr login menu menubar meta modal nav navbar "
    "navigation newsletter notice pager pagination popup promo rail search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
HEADER_WORDS = set("header masthead topbar".split())
ARTICLE_WORDS = set("article entry post story".split())

ARTICLE_ROLES = ("article", "main")

# Maps a start tag to the open blocks it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_TAGS["tr"] = ("td", "th", "tr")

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<raw>script|style|textarea|title) (?=[\s/>]) [^>]* >? (?P<content>.*?) (?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | !--.*?(?:-->|\Z)
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names and modifier or topic names (e.g. "has-sidebar", "tag-social") don't indicate an element's role.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?:[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*|(?:has|with|no|tag|category)[-_][\w-]+)"
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*")*?\shidden(?![\w-])|display\s*:\s*none|visibility\s*:\s*hidden""",
    re.I,
)
_OVERSIZED_ENTITY_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree.

    ``role`` is "furniture" (boilerplate), "header", "article", "main" or empty. Descendants inherit the boolean flags.
    """

    tag: str
    parent: "Element | None"
    names: str = ""
    role: str = ""
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    block: "Element | None" = None


@dataclass(eq=False, slots=True)
class Block:
    text: str
    element: Element
    link_share: float


class Page:
    """A parsed HTML page.

    ``elements`` are in document order, so parents precede their children. A single ``<br>`` becomes a space, and
    two in a row end the block.
    """

    def __init__(self, markup: str):
        self.title = ""
        self.root = self._current = Element("", None)
        self.root.block = self.root
        self.elements, self.blocks = [self.root], []
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            raw_tag, content, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(content).split())
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.unseen:
            self._pieces.append(text := _decode_entities(text))
            self._linked += self._current.in_link and len(text.strip())
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._current.block, min(self._linked / len(text), 1.0))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS and not (
            self._current.unseen and not self._current.block.unseen
        )
        if is_block or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while is_block and self._current.block.tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._end(self._current.block.tag)
        if tag == "a" and self._current.in_link:
            self._end("a")
        if tag in VOID_TAGS or not is_block and tag != "a" and attributes.endswith("/"):
            return

        parent = self._current
        names = (
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ""
        )
        element = Element(
            tag, parent, names, _infer_role(tag, names, parent.in_article)
        )
        hidden = (
            tag in NON_TEXT_TAGS
            or ("hidden" in attributes or "none" in attributes)
            and _HIDDEN_PATTERN.search(attributes)
        )
        element.unseen = (
            parent.unseen
            or bool(hidden)
            or element.role == "furniture"
            and not is_block
            and tag != "a"
        )
        element.in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        element.in_article = parent.in_article or element.role in ARTICLE_ROLES
        element.block = element if is_block else parent.block
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        # A stray inline end tag must not close the blocks that were opened inside it.
        if (
            not self._open[tag]
            or self._current.block is self._current
            and tag not in _CONTAINER_TAGS
        ):
            return
        while True:
            element = self._current
            if element.block is element:
                self._end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return


_CONTAINER_TAGS = BLOCK_TAGS | NON_TEXT_TAGS | {"a"}


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_ENTITY_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _infer_role(tag: str, names: str, in_article: bool) -> str:
    words = (
        {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
        }
        if names
        else set()
    )
    if tag in ("html", "body"):
        return ""
    if tag in ARTICLE_ROLES:
        return "furniture" if words & ASIDE_WORDS else tag
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return "furniture"
    if tag == "header" or words & HEADER_WORDS:
        return "" if in_article or words & ARTICLE_WORDS else "header"
    return ""
