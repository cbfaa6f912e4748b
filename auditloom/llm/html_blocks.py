"""Extract text blocks from HTML, with their DOM positions and content or boilerplate cues."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)

# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not part of the page's body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id tokens that indicate main content or boilerplate.
ARTICLE_CUES = frozenset("article entry post story".split())
CONTENT_CUES = ARTICLE_CUES | {"content", "main"}
ADVERT_CUES = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
BOILERPLATE_CUES = ADVERT_CUES | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    footer form header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies
    reply search share sidebar social subscribe widget""".split()
)

# Modifier classes describe an element's topic or features rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?i)display\s*:\s*none|(?<!-)visibility\s*:\s*hidden"
)


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    depth: int = 0
    cue: int = (
        0  # 1 for content, -1 for boilerplate; includes inherited cues after parsing
    )
    silent: bool = False
    in_article: bool = False
    inline_advert: bool = False
    prose: int = 0  # number of non-link characters in this subtree
    holds_lead: bool = (
        False  # whether this subtree contains the lead: the first <main>, else <article>, else <h1>
    )


@dataclass
class Block:
    text: str
    element: Element
    link_share: float


def _extract_cue_words(tag: str, attributes: dict, in_article: bool) -> set[str]:
    """Extract cue words from a tag and its attributes. Skip <html> and <body>, which describe the whole page."""
    if tag in ("html", "body"):
        return set()
    if not attributes:
        return {tag}
    # Ignore the id of an article heading, since it is an anchor generated from the heading text.
    cue_attrs = (
        ("class", "role", "itemprop")
        if in_article and tag in HEADINGS
        else ("class", "id", "role", "itemprop")
    )
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in cue_attrs)
    )
    return {tag, *map(str.lower, _NAME_WORD_PATTERN.findall(attr_text))}


def _classify_cue(words: set[str], in_article: bool) -> int:
    """Return -1 for boilerplate, 1 for content, else 0. An article's header holds its title, so is not boilerplate."""
    boilerplate_cues = (words - {"header"} if in_article else words) & BOILERPLATE_CUES
    return -1 if boilerplate_cues else int(bool(words & CONTENT_CUES))


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        self.elements, self.blocks = [root], []
        self.open = [root]
        self.open_blocks = [root]
        self.open_tags = Counter()
        self.pieces, self.linked = [], 0

    def end_block(self) -> None:
        raw = "".join(self.pieces)
        if text := " ".join(raw.split()):
            self.blocks.append(
                Block(text, self.open_blocks[-1], self.linked / len(raw))
            )
            self.open_blocks[-1].prose += round(
                len(text) * (1 - self.linked / len(raw))
            )
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and self.open[-1].silent == self.open_blocks[-1].silent:
            while self.open_blocks[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self.open_blocks[-1].tag)
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        attributes = dict(attrs)
        parent = self.open_blocks[-1]
        if tag == "a" and "href" not in attributes:
            return
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        skip_text = bool(self.open[-1].silent or tag in NON_CONTENT_TAGS or hidden)
        element = Element(tag, parent, parent.depth + 1, silent=skip_text)
        words = _extract_cue_words(tag, attributes, parent.in_article)
        if is_block:
            element.in_article = parent.in_article or bool(words & ARTICLE_CUES)
            element.cue = _classify_cue(words, element.in_article)
            self.open_blocks.append(element)
            self.elements.append(element)
        else:
            element.inline_advert = self.open[-1].inline_advert or bool(
                words & ADVERT_CUES
            )
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        while True:
            element = self.open.pop()
            self.open_tags[element.tag] -= 1
            if element is self.open_blocks[-1]:
                if not element.silent:
                    self.end_block()
                self.open_blocks.pop()
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open[-1].silent or self.open[-1].inline_advert):
            self.pieces.append(data)
            self.linked += len(data) if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(i)


def _inherit_cues(elements: list[Element]) -> None:
    """Propagate cues to descendants, with boilerplate taking precedence.

    A wrapper that contains the lead element and most of the non-link text is not treated as boilerplate.
    """
    for tags in ("main",), ("article",), ("h1",):
        if lead := next((element for element in elements if element.tag in tags), None):
            lead.holds_lead = True
            break
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.holds_lead |= element.holds_lead
    for element in elements[1:]:
        if (
            element.cue < 0
            and element.holds_lead
            and 2 * element.prose > elements[0].prose
        ):
            element.cue = int(element.tag in CONTENT_CUES)
        if element.parent.cue < 0 or not element.cue:
            element.cue = element.parent.cue


def extract_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    # Truncate numeric references: Python rejects very long integers, and eight digits already exceed the Unicode range.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.removeprefix("\ufeff")))
    # Flush buffered text, but not an incomplete tag or comment at the end of a truncated page.
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    _inherit_cues(parser.elements)
    return parser.blocks
