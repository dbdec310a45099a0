"""Extract the main text of web pages by scoring the HTML element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying weights.
An element's score is discounted by its link density. The highest-scoring element is selected, along with siblings that
score well or look like prose. Link lists inside the selected elements are removed.

Boilerplate, such as menus, ads and reader comments, is detected by its tag, attributes or heading and is not scored.
"""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from salesmill.llm.common.tasks import make_arrow_udf

# HTML tags grouped by purpose.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_GROUP_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup hr".split()
)
_BLOCK_TAGS = (
    _TEXT_BLOCK_TAGS
    | _PROSE_GROUP_TAGS
    | _CONTAINER_TAGS
    | frozenset("main menu nav section td th".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_NON_ARTICLE_TAGS = _NON_TEXT_TAGS | frozenset(
    "aside button dialog footer menu nav".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*_HEADING_TAGS, "p"], _HEADING_TAGS
)

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_STORY_KEYWORDS = frozenset("article entry post story".split())
_ARTICLE_KEYWORDS = _STORY_KEYWORDS | {"content", "main"}
# Boilerplate sections that can contain their own <article> elements.
_SECONDARY_CONTENT_KEYWORDS = frozenset(
    "comment comments disqus related replies reply".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_STATE_CLASS_PATTERN = re.compile(r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?comments( \(\d+\))?|\d+ (comment|responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8)
_ARTICLE_BONUS = 20
_SIBLING_SCORE_RATIO = 0.2
_FULL_PARAGRAPH_SCORE = 3
_MAX_PROSE_LINK_DENSITY = 1 / 3
_MENU_LINK_DENSITY = 0.8


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with text statistics for its subtree, which spans a range of the page's text blocks.

    Attributes:
        number: the ordinal of the element's start tag in the page.
        may_wrap: descendant tags that identify this element as an article wrapper, regardless of its attributes.
    """

    tag: str
    parent: "_Element | None"
    first_block: int
    number: int = 0
    may_wrap: frozenset[str] = frozenset({"article", "h1"})
    is_hidden: bool = False
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    end_block: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_menu(self) -> bool:
        return (
            self.tag in ("ul", "ol", "div") and self.link_density > _MENU_LINK_DENSITY
        )

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


def _tokenize_attributes(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """Split class, role and id into lowercase tokens. A heading's id is ignored because it only repeats its text."""
    values = filter(
        None,
        (
            attrs.get("class"),
            attrs.get("role"),
            tag not in _HEADING_TAGS and attrs.get("id"),
        ),
    )
    return {
        token.lower()
        for value in values
        for token in _ATTRIBUTE_WORD_PATTERN.findall(
            _STATE_CLASS_PATTERN.sub("", value)
        )
    }


def _starts_comment_section(heading: _Element, text: str) -> bool:
    """Return whether a heading such as "3 comments" starts its own section after other text on the page."""
    section = heading.parent
    starts_section = (
        section.tag in ("div", "section")
        and section.first_block == heading.first_block > 0
    )
    return (
        starts_section
        and heading.tag != "h1"
        and not section.is_article
        and bool(_COMMENTS_HEADING_PATTERN.fullmatch(text))
    )


class _PageReader(HTMLParser):
    """HTML parser that splits a page into text ``blocks`` and scores its block-level ``elements``, listed in post-order.

    Elements whose numbers are in ``wrapper_numbers`` are treated as article wrappers rather than boilerplate.

    Attributes:
        headings: the tag of each heading block, keyed by block index.
        article_signs: the ``h1`` and ``article`` elements that may belong to the page's main article.
    """

    def __init__(self, wrapper_numbers: Container[int] = ()):
        super().__init__()
        self.blocks: list[str] = []
        self.elements: list[_Element] = []
        self.headings: dict[int, str] = {}
        self.article_signs: list[_Element] = []
        self._wrappers, self._n_tags = wrapper_numbers, 0
        self._open = [_Element("", None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._hidden_inline: list[str] = []
        # An unclosed inline element ends with its enclosing block element.
        self._link_holder: _Element | None = None
        self._hidden_holder: _Element | None = None

    def _describe(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        tokens = _tokenize_attributes(tag, attrs)
        element = _Element(tag, parent, len(self.blocks), self._n_tags)
        element.is_article = tag in ("article", "main") or bool(
            tokens & _ARTICLE_KEYWORDS
        )
        element.in_article = parent.in_article or tag == "article"
        if tag in ("html", "body"):
            return element
        is_directly_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        element.is_hidden = parent.is_hidden or bool(is_directly_hidden)
        if tag == "main" and not element.is_hidden:
            return element

        # An article's header contains its headline; any other header is site boilerplate.
        belongs_to_article = (
            parent.in_article or parent.tag == "main" or tokens & _STORY_KEYWORDS
        )
        if (
            element.is_hidden
            or tag in _NON_ARTICLE_TAGS
            or (tag == "header" or "header" in tokens)
            and not belongs_to_article
        ):
            element.is_furniture, element.may_wrap = True, frozenset()
            return element
        is_likely_boilerplate = (
            tag == "form"
            or attrs.get("aria-hidden") == "true"
            or bool(tokens & _BOILERPLATE_KEYWORDS)
        )
        element.is_furniture = (
            parent.is_furniture
            or is_likely_boilerplate
            and element.number not in self._wrappers
        )
        element.may_wrap = (
            parent.may_wrap - {"article"}
            if tokens & _SECONDARY_CONTENT_KEYWORDS
            else parent.may_wrap
        )
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
        elif tag in _BLOCK_TAGS or tag in _NON_ARTICLE_TAGS:
            self._open.append(element := self._describe(tag, dict(attrs)))
            self._open_tags[tag] += 1
            if tag in element.may_wrap:
                self.article_signs.append(element)
        else:
            self._start_inline(tag, dict(attrs))

    def _start_inline(self, tag: str, attrs: dict[str, str | None]) -> None:
        if self._hidden_inline:
            if tag == self._hidden_inline[0]:
                self._hidden_inline.append(tag)
        # Inside <pre>, a class such as "comment" is only used for syntax highlighting.
        elif (
            attrs
            and not self._open_tags["pre"]
            and self._describe(tag, attrs).is_furniture
        ):
            self._hidden_inline, self._hidden_holder = [tag], self._open[-1]
        elif tag == "a" and (
            "href" in attrs or attrs.keys().isdisjoint({"id", "name"})
        ):
            self._link_holder = self._open[-1]

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            if tag in _BLOCK_TAGS:
                self._end_block()
            while self._close_element().tag != tag:
                pass
        elif tag in self._hidden_inline[:1]:
            self._hidden_inline.pop()
        elif tag == "a":
            self._link_holder = None

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_furniture and not self._hidden_inline:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_holder else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` sections as comments, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        """Flush the buffered text as a block and propagate its score to its ancestors."""
        text = " ".join("".join(self._pieces).split())
        link_chars = self._link_chars
        self._pieces, self._link_chars = [], 0
        if not text:
            return
        container = self._open[-1]
        if container.tag in _HEADING_TAGS:
            if _starts_comment_section(container, text):
                container.parent.is_furniture, container.parent.may_wrap = (
                    True,
                    frozenset(),
                )
                return
            self.headings[len(self.blocks)] = container.tag
        self._open.append(
            _Element("#text", container, len(self.blocks), chars=len(text))
        )
        self._open[-1].link_chars = min(link_chars, len(text))
        self.blocks.append(text)
        self._close_element()
        block_score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",،、，"))
        )
        for weight in _ANCESTOR_WEIGHTS:
            for _ in _ANCESTOR_WEIGHTS:
                container = (
                    container.parent
                    if container.tag in _TEXT_BLOCK_TAGS
                    or container.tag in _PROSE_GROUP_TAGS
                    else container
                )
            container.points += weight * block_score
            if (container := container.parent) is None:
                break

    def _close_element(self) -> _Element:
        element = self._open.pop()
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= element.tag != "#text"
        if element is self._link_holder:
            self._link_holder = None
        if element is self._hidden_holder:
            self._hidden_inline.clear()
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
        if element.chars:
            self.elements.append(element)
        return element

    def read(self, html: str) -> "_PageReader":
        """Parse a whole page, closing any elements left open and dropping a truncated tag or comment."""
        self.feed(html + "\n" * 40)
        self._end_block()
        while self._open:
            self._close_element()
        return self


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the highest-scoring element, expanded to its enclosing article and to ancestors with no other text."""

    def compute_adjusted_score(element: _Element) -> float:
        bonus = _ARTICLE_BONUS * min(element.points, 1) * element.is_article
        return (element.points + bonus) * (1 - element.link_density)

    best = max(
        (element for element in elements if element.points), key=compute_adjusted_score
    )
    while best.parent and (
        best.in_article and best.tag != "article" or best.parent.chars == best.chars
    ):
        best = best.parent
    return best


def _should_include_sibling(
    best: _Element, sibling: _Element, page: _PageReader
) -> bool:
    if sibling.link_density > _MAX_PROSE_LINK_DENSITY:
        return False
    if sibling.tag in _HEADING_TAGS:
        return sibling.first_block < best.first_block
    lacks_headline = best.first_block not in page.headings
    if (
        lacks_headline
        and page.headings.get(sibling.first_block) == "h1"
        and sibling.end_block == best.first_block
    ):
        return True
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return False
    if (
        sibling.tag in _TEXT_BLOCK_TAGS
        or sibling.tag in _PROSE_GROUP_TAGS
        or sibling.tag == "#text"
    ):
        return sibling.chars >= 80 or page.blocks[sibling.end_block - 1].endswith(
            (".", "!", "?", "。")
        )
    return sibling.score >= max(
        _SIBLING_SCORE_RATIO * best.score, min(best.score, _FULL_PARAGRAPH_SCORE)
    )


def _extract_article(page: _PageReader) -> str:
    if not page.blocks:
        return ""
    best = _find_best_container(page.elements)
    if best.link_chars == best.chars:
        return ""
    siblings = (element for element in page.elements if element.parent is best.parent)
    selected = (
        element
        for element in siblings
        if element is best or _should_include_sibling(best, element, page)
    )
    block_indices = {
        index
        for element in selected
        for index in range(element.first_block, element.end_block)
    }
    for menu in (
        element
        for element in page.elements
        if element.is_menu and not element.parent.is_menu
    ):
        block_indices.difference_update(
            range(menu.first_block, menu.end_block) if menu.chars < best.chars else ()
        )
    return "\n\n".join(page.blocks[index] for index in sorted(block_indices))


def _find_wrapper_candidates(page: _PageReader) -> set[int]:
    """Return the element numbers of the first article marker and its ancestors, if all markers are in boilerplate."""
    wrapper_numbers = set()
    markers = page.article_signs
    element = (
        markers[0]
        if markers and all(marker.is_furniture for marker in markers)
        else None
    )
    while element:
        wrapper_numbers.add(element.number)
        element = element.parent
    return wrapper_numbers


def extract_page_text(html: str | None) -> str:
    """Return a page's article text, with one line per block in document order and blank lines between blocks.

    Some sites wrap the article in a form, or in an element with a class such as "content-sidebar-wrap". These pages
    are parsed again with their wrappers allowed, and the second result is used if it is more than twice as long.
    """
    page = _PageReader().read(html or "")
    text = _extract_article(page)
    if wrapper_numbers := _find_wrapper_candidates(page):
        reparsed_text = _extract_article(_PageReader(wrapper_numbers).read(html))
        if len(reparsed_text) > 2 * len(text):
            return reparsed_text
    return text


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with the article text extracted from ``html``.

    Menus, site headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed. A page that is null, empty or contains
    only boilerplate and links yields an empty string. Malformed HTML and pages of any length or nesting depth are
    supported. Ties between containers go to the one that closes first. Rows are processed independently, so duplicate
    rows and empty input need no special handling, and there is no shuffle.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py()) for page in html),
            pa.string(),
            size=len(html),
        )

    return pages.withColumn(
        "text", make_arrow_udf(pages.sparkSession, extract_batch, "string")("html")
    )
