"""Parse a possibly malformed HTML page into a sequence of text blocks and the tags between them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# A token's zone is its position relative to the article element declared in the page's markup, if there is one.
# Undeclared words are peripheral unless they are in the central container, chosen by word count and title proximity.
INSIDE = "inside"
OUTSIDE = "outside"
UNDECLARED = "undeclared"
PERIPHERAL = "peripheral"

# HTML tags by category: text structure, page layout, void elements, and elements with no readable text.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption caption br".split()
)
LAYOUT_TAGS = frozenset(
    "html body div section article main nav header footer aside menu dialog form fieldset address center details "
    "summary hgroup hr table thead tbody tfoot tr td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video".split()
)
_BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING_TAGS = frozenset("li dt dd td th".split())

# Matches a comment, tag or declaration, including one truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in ("script", "style")
}
# Truncate to eight digits: that already exceeds the Unicode range, and thousands would hit Python's int parsing limit.
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog form button select textarea label".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner "
    "footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social "
    "notice cookie cookies consent popup modal dialog newsletter subscribe signup "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments replies".split()
)
_PAGE_MODIFIER_CLASS = re.compile(r"(?:^|\s)(?:has|with|no|tag|category)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![^\s_-])[^\s_-]*\d[A-Za-z][^\s_-]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ARTICLE_NAME = re.compile(
    r"(?i)(?:^|\s)(?:article|post|entry|story)(?:[-_]*(?:body|content|text))?(?:\s|$)"
)
_MAIN_NAME = re.compile(r"(?i)(?:^|\s)(?:main|main[-_]?content|content)(?:\s|$)")


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    nearest_block: str = ""
    box: "_Element | None" = None
    unread: bool = False
    furniture: bool = False
    hidden: bool = False
    is_article: bool = False
    is_main: bool = False
    in_article: bool = False
    in_link: bool = False
    has_landmark: bool = False
    words: int = 0
    zone: str = UNDECLARED
    central: bool = False


@dataclass(slots=True)
class Block:
    """A text span with no block-level tags, plus the preceding ones as (tag, zone). End tags start with a slash."""

    tags_before: list[tuple[str, str]] = field(default_factory=list)
    text: str = ""
    zone: str = UNDECLARED
    central: bool = False
    words: int = 0
    link_words: int = 0
    links: int = 0
    inline_tags: int = 0
    has_own_text: bool = False


class Page:
    """A parsed HTML page. Missing end tags are inferred, and unmatched end tags are ignored."""

    def __init__(self, html: str):
        self._current = _Element("", None)
        self._elements = [self._current]
        self._open = Counter()
        self._events: list[tuple[str, str, _Element]] = []
        self._read(html)
        self._hide_furniture()
        self.declares_article = self._assign_zones()
        self._find_centre()

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            is_end_tag, tag, raw_attributes = markup.groups("")
            tag, position = tag.lower(), markup.end()
            if tag and not is_end_tag:
                self._start(tag, raw_attributes)
            if is_end_tag or raw_attributes.endswith("/"):
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._add_text(html[position:])

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        open_tag = self._current.nearest_block
        if (
            tag in _BLOCK_TAGS
            and tag != "br"
            and (open_tag == "p" or open_tag == tag and tag in _CLOSED_BY_SIBLING_TAGS)
        ):
            self._end(open_tag)
        parent = self._current
        element = _Element(
            tag, parent, tag if tag in _BLOCK_TAGS else parent.nearest_block
        )
        element.box = element if tag in LAYOUT_TAGS else parent.box
        element.unread = parent.unread or tag in _SKIPPED_TAGS
        element.is_article, element.is_main = tag == "article", tag == "main"
        # A nested article is a user comment, so it is boilerplate. A header inside an article has its title and is not.
        element.furniture = (
            self._open[tag] > 0 if tag == "article" else tag in _BOILERPLATE_TAGS
        )
        element.furniture &= not (tag == "header" and parent.in_article)
        element.in_link = parent.in_link
        if attributes:
            self._read_attributes(element, attributes)
        element.in_article = parent.in_article or element.is_article or tag == "main"
        self._elements.append(element)
        self._events.append((tag, "", element))
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    @staticmethod
    def _read_attributes(element: _Element, attributes: dict[str, str]) -> None:
        element.in_link |= element.name == "a" and "href" in attributes
        if element.name in ("html", "body"):
            return
        element.furniture |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        # Heading ids and ids with several hyphens are title slugs, which do not indicate the element's purpose.
        is_slug = element.name in _HEADINGS or attributes.get("id", "").count("-") > 1
        names = " ".join(
            filter(
                None,
                map(
                    attributes.get,
                    ("class", "role", "itemprop", "" if is_slug else "id"),
                ),
            )
        )
        if not names or element.nearest_block == "pre":
            return
        semantic_names = _GENERATED_NAME.sub(" ", _PAGE_MODIFIER_CLASS.sub(" ", names))
        keywords = {word.lower() for word in _NAME_WORD.findall(semantic_names)}
        if element.parent.in_article:
            keywords.discard("header")
        element.furniture |= not keywords.isdisjoint(_BOILERPLATE_WORDS)
        element.is_article |= bool(_ARTICLE_NAME.search(names))
        element.is_main |= bool(_MAIN_NAME.search(names))

    def _end(self, tag: str) -> None:
        while self._open[tag]:
            closed_element, self._current = self._current, self._current.parent
            self._open[closed_element.name] -= 1
            self._events.append((f"/{closed_element.name}", "", closed_element))
            if closed_element.name == tag:
                break

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.unread:
            text = (
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._events.append(("", text, self._current))

    def _count_words(self) -> None:
        """Count the visible non-link words in each element's subtree, and flag subtrees containing `h1` or `main`."""
        for element in self._elements:
            element.words, element.has_landmark = (
                0,
                element.name in ("h1", "main") and not element.hidden,
            )
        for _, text, element in self._events:
            if text and not (element.hidden or element.in_link):
                element.words += len(text.split())
        for element in reversed(self._elements[1:]):
            element.parent.words += element.words
            element.parent.has_landmark |= element.has_landmark

    def _hide_furniture(self) -> None:
        self._count_words()
        # An element with the title and most of a non-trivial page's text is a wrapper or an unclosed tag, so keep it
        # even if it is marked as boilerplate.
        wrapper_threshold = max(self._elements[0].words / 2, 30)
        for element in self._elements[1:]:
            is_wrapper = element.has_landmark and element.words > wrapper_threshold
            element.hidden = (
                element.unread
                or element.parent.hidden
                or element.furniture
                and not is_wrapper
            )

    def _assign_zones(self) -> bool:
        self._count_words()
        min_words = self._elements[0].words / 4
        candidates = [
            el
            for el in self._elements
            if el.words and (el.has_landmark or el.words >= min_words)
        ]
        declared = [el for el in candidates if el.is_article] or [
            el for el in candidates if el.is_main
        ]
        if not declared:
            return False
        best = max(declared, key=lambda element: (element.has_landmark, element.words))
        self._elements[0].zone = OUTSIDE
        for element in self._elements[1:]:
            # A main area may contain more than the article, so it is only used to exclude content outside it.
            element.zone = (
                element.parent.zone
                if element is not best
                else INSIDE if best.is_article else UNDECLARED
            )
        return best.is_article

    def _find_centre(self) -> None:
        """Mark the highest-scoring layout container as central.

        The score is the container's own word count plus half that of its child containers, boosted by a nearby `h1`.
        """
        scores, boosts = Counter(), {}
        for _, text, element in self._events:
            if (container := element.box) and not element.hidden:
                if element.name == "h1":
                    boosts[container], boosts[container.parent.box] = 4, boosts.get(
                        container.parent.box, 2.5
                    )
                if text and not element.in_link:
                    scores[container] += (n_words := len(text.split()))
                    scores[container.parent.box] += n_words / 2
        best_container = max(
            scores,
            key=lambda container: scores[container] * boosts.get(container, 1),
            default=None,
        )
        for element in self._elements:
            has_central_parent = element.parent is not None and element.parent.central
            element.central = (
                has_central_parent
                or element.box is best_container
                or element.name == "h1"
            )

    def blocks(self, with_furniture: bool = False) -> list[Block]:
        """Return the non-empty text blocks in document order.

        Boilerplate elements contribute only their start tag unless `with_furniture` is set. A single `<br>` is treated
        as whitespace, and two in a row end a block.
        """
        blocks = []
        block = Block()
        text_parts = []
        after_br = False
        for tag, text, element in [
            *self._events,
            ("/html", "", _Element("html", None)),
        ]:
            is_boundary = (
                bool(tag) and element.name in _BLOCK_TAGS and (tag != "br" or after_br)
            )
            if element.unread or element.hidden and not with_furniture:
                if not is_boundary or element.parent.hidden or tag.startswith("/"):
                    continue
            if is_boundary:
                if words := "".join(text_parts).split():
                    block.text, block.words = " ".join(words), len(words)
                    blocks.append(block)
                    block = Block()
                text_parts = []
                # Treat boilerplate inside the central container, such as an ad, as an ordinary paragraph break.
                is_embedded_boilerplate = (
                    element.hidden and element.parent.central and not with_furniture
                )
                block.tags_before.append(
                    ("p" if is_embedded_boilerplate else tag, element.zone)
                )
            elif tag == "br":
                text_parts.append(" ")
                after_br = True
            elif tag:
                block.inline_tags += 1
                block.links += tag == "a"
            else:
                text_parts.append(text)
                if not text.isspace():
                    block.zone, block.central, after_br = (
                        element.zone,
                        element.central,
                        False,
                    )
                    block.link_words += len(text.split()) if element.in_link else 0
                    block.has_own_text |= not element.in_link and any(
                        map(str.isalnum, text)
                    )
        return blocks
