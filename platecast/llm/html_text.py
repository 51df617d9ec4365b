"""Extract the main text of web pages by scoring the elements that contain their paragraphs."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from platecast.llm.steps import text_or_empty

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object option select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_GROUPING_TAGS = frozenset(
    "blockquote dd dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)
_TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "pre"}
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _GROUPING_TAGS | _PROSE_TAGS).union(
    "address article caption center details div dt fieldset figcaption legend main section summary td th".split()
)
# Elements with an optional end tag: start tag -> (open tags it implicitly closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role that indicate reader comments, other boilerplate, and content.
_COMMENT_KEYWORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS.union(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended related
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget
    """.split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Keywords that only describe position or structure, and so do not affect how a label is classified.
_LAYOUT_KEYWORDS = _CONTENT_KEYWORDS.union(
    """area articles bar block body bottom box button buttons col column container form global holder icons inner item
    items left link links list outer page panel posts primary right secondary section site slot stories text thread top
    unit wrap wrapper
    """.split()
)

# Matches a comment, a tag (capturing its slash, name and attributes) or a declaration, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
    | <(?:[!?/][^>]*+>?|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Weights for propagating a paragraph's points to its container and each successive ancestor container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_SENTENCE_CHARS = 25
_MIN_PARAGRAPH_CHARS = 80
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 6
_LINK_DENSITY_THRESHOLD = 0.5
# Score multiplier for a container whose labels only weakly suggest boilerplate.
_PENALTY_FACTOR = 0.5


def main_text_column(column: str = "html") -> Column:
    """Apply :func:`extract_main_text` to each page. Pages are processed independently, so there is no shuffle.

    Null or empty HTML, and pages containing only boilerplate, return an empty string. Invalid UTF-8 bytes are replaced,
    and pages are never truncated. Duplicate pages return the same text, no other column is read, and empty input
    returns no rows.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(page.as_py().decode(errors="replace"))
                for page in pages
            ],
            pa.string(),
        )

    return extract(text_or_empty(column).cast("binary"))


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Each paragraph is scored on its length and comma count, and its points propagate to its ancestors, whose scores are
    discounted by link density. The best container (the first, on a tie) is kept, along with any siblings that appear to
    continue it. Markup may be unclosed, truncated or nested to any depth.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed if their tag or an entire label
    identifies them, like ``share-buttons``. A partial label match, as in ``social-impact``, only lowers the score.
    """
    page = _ParsedPage(html)
    paragraphs = _remove_boilerplate(page)
    if not paragraphs:
        return ""
    _measure(page.elements, paragraphs)
    _score_containers(paragraphs)
    best = _select_best_container(page.elements)
    for element in page.elements:
        if element.parent is best.parent:
            element.kept = element is best or _is_article_continuation(element, best)
        elif element.parent is not None and element.parent.kept:
            element.kept = not element.is_link_list
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element.kept
    )


@dataclass(frozen=True)
class _Labels:
    """The ``words`` in an element's classes, id and role, with flags for labels that clearly identify its type."""

    words: frozenset[str] = frozenset()
    content: bool = False
    furniture: bool = False
    comments: bool = False
    only_furniture: bool = False

    @classmethod
    def of(cls, names: list[str]) -> "_Labels":
        token_sets = [
            frozenset(map(str.lower, _LABEL_WORD_PATTERN.findall(name)))
            for name in names
        ]
        boilerplate_sets = [
            tokens
            for tokens in token_sets
            if tokens & _BOILERPLATE_KEYWORDS
            and tokens - _BOILERPLATE_KEYWORDS <= _LAYOUT_KEYWORDS
        ]
        return cls(
            words=frozenset().union(*token_sets),
            content=any(
                tokens & _CONTENT_KEYWORDS and tokens <= _LAYOUT_KEYWORDS
                for tokens in token_sets
            ),
            furniture=bool(boilerplate_sets),
            comments=any(tokens & _COMMENT_KEYWORDS for tokens in boilerplate_sets),
            only_furniture=any(
                tokens <= _BOILERPLATE_KEYWORDS for tokens in boilerplate_sets
            ),
        )


@dataclass(eq=False)
class _Element:
    """A block element with totals over all descendant paragraphs; ``own_points`` counts only its direct paragraphs."""

    tag: str
    parent: "_Element | None"
    labels: _Labels = _Labels()
    article: "_Element | None" = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0
    own_points: float = 0
    holds_content: bool = False
    holds_title: bool = False
    dropped: bool = False
    in_header: bool = False
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_content(self) -> bool:
        has_content_keyword = (
            self.tag not in _PROSE_TAGS
            and not self.labels.words.isdisjoint(_CONTENT_KEYWORDS)
        )
        return (
            self.tag in ("article", "main")
            or has_content_keyword
            and (self.holds_title or not self.is_furniture)
        )

    @property
    def is_furniture(self) -> bool:
        if self.tag in _HEADING_TAGS or self.tag in _TABLE_PART_TAGS:
            return False
        has_content_marker = self.tag in ("article", "main") or self.labels.content
        return (
            self.tag in _BOILERPLATE_TAGS
            or self.labels.comments
            or self.labels.furniture
            and not has_content_marker
        )

    @property
    def is_doubtful(self) -> bool:
        return (
            not self.labels.words.isdisjoint(_BOILERPLATE_KEYWORDS)
            and not self.is_content
        )

    @property
    def is_link_list(self) -> bool:
        max_link_density = _LINK_DENSITY_THRESHOLD * (
            _PENALTY_FACTOR if self.is_doubtful else 1
        )
        return (
            self.tag in ("div", "section", "ul", "ol")
            and self.link_density > max_link_density
        )

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_PENALTY_FACTOR if self.is_doubtful else 1)
        )


@dataclass
class _Paragraph:
    element: _Element
    text: str
    link_chars: int


@dataclass
class _OpenTag:
    tag: str
    block: _Element
    block_depth: int
    in_link: bool
    unread: bool


class _ParsedPage:
    """The block elements and paragraphs of a page, both in document order."""

    def __init__(self, html: str):
        self.elements = [_Element("body", None)]
        self.paragraphs = []
        self._open = [_OpenTag("body", self.elements[0], 0, False, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._link_chars = 0
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            slash, name, attributes = markup.groups("")
            tag, position = name.lower(), markup.end()
            if slash:
                self._end_tag(tag)
            elif tag in ("br", "hr") and not self._open[-1].unread:
                self._end_paragraph()
            elif tag in _RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif (
                tag in _VOID_TAGS
                or tag in ("", "html", "head", "body")
                or attributes.endswith("/")
                and tag != "a"
            ):
                continue
            else:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._close_from(1)
        self._end_paragraph()

    def _start_tag(self, tag: str, attributes: str) -> None:
        labels, is_hidden, has_href = (
            _parse_attributes(attributes) if attributes else (_Labels(), False, False)
        )
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        parent = self._open[-1]
        block = parent.block
        depth = parent.block_depth
        skip_text = parent.unread or is_hidden or tag in _IGNORED_TAGS
        if tag in _BLOCK_TAGS:
            if not skip_text:
                self._end_paragraph()
            block = _Element(tag, block, labels, block.article)
            depth = len(self._open)
            block.article = block.article or (block if tag == "article" else None)
            self.elements.append(block)
        elif not (self._open_counts["pre"] or self._open_counts["code"]):
            skip_text = skip_text or labels.only_furniture
        in_link = parent.in_link or tag == "a" and has_href
        self._open.append(_OpenTag(tag, block, depth, in_link, skip_text))
        self._open_counts[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_last() != tag:
                pass
        elif tag in _HEADING_TAGS and self._open[-1].block.tag in _HEADING_TAGS:
            self._close_from(self._open[-1].block_depth)

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unread:
            self._pieces.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._open[-1].in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_paragraph(self) -> None:
        """Flush the buffered text as a paragraph of the innermost open block."""
        text = " ".join("".join(self._pieces).split())
        if text:
            self.paragraphs.append(
                _Paragraph(self._open[-1].block, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        innermost_tag = self._open[-1].block.tag
        if (
            innermost_tag == "p"
            or innermost_tag in _HEADING_TAGS
            and tag in _PROSE_TAGS
        ):
            if not any(
                open_tag.tag in _IGNORED_TAGS
                for open_tag in self._open[self._open[-1].block_depth :]
            ):
                self._close_from(self._open[-1].block_depth)
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        depth = (
            self._open[-1].block_depth
            if any(self._open_counts[name] for name in tags_to_close)
            else 0
        )
        while depth and self._open[depth].tag not in scope_tags:
            if self._open[depth].tag in tags_to_close:
                return self._close_from(depth)
            depth = self._open[depth - 1].block_depth

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._close_last()

    def _close_last(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_paragraph()
        tag = self._open.pop().tag
        self._open_counts[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[_Labels, bool, bool]:
    """Return an element's labels, whether it is hidden, and whether it has an ``href``."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return _Labels.of(labels.split()), bool(is_hidden), "href" in values


def _measure(elements: list[_Element], paragraphs: list[_Paragraph]) -> None:
    for element in elements:
        element.chars = element.link_chars = 0
    for paragraph in paragraphs:
        paragraph.element.chars += len(paragraph.text)
        paragraph.element.link_chars += paragraph.link_chars
    for element in reversed(elements[1:]):
        if element.chars:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.holds_content = element.holds_content or element.is_content
            element.parent.holds_content |= element.holds_content
            element.parent.holds_title |= element.holds_title or element.tag == "h1"


def _remove_boilerplate(page: _ParsedPage) -> list[_Paragraph]:
    """Return the non-boilerplate paragraphs. An article header keeps its headings and lead, but not its byline or date."""
    _measure(page.elements, page.paragraphs)
    comment_articles = _find_nested_articles(page)
    for element in page.elements[1:]:
        element.dropped, element.in_header = (
            element.parent.dropped or element in comment_articles,
            element.parent.in_header,
        )
        if element.dropped or not element.is_furniture:
            continue
        if element.parent.article and "header" in (element.tag, *element.labels.words):
            element.in_header = True
        else:
            element.dropped = not _is_article_wrapper(element, page.elements[0])

    def is_title_or_lead(paragraph: _Paragraph) -> bool:
        is_sentence = paragraph.element.tag == "p" and paragraph.text.endswith(
            (".", "!", "?", "。")
        )
        return (
            paragraph.element.tag in _HEADING_TAGS
            or is_sentence
            or len(paragraph.text) >= _MIN_PARAGRAPH_CHARS
        )

    remaining = (
        paragraph for paragraph in page.paragraphs if not paragraph.element.dropped
    )
    return [
        paragraph
        for paragraph in remaining
        if not paragraph.element.in_header or is_title_or_lead(paragraph)
    ]


def _find_nested_articles(page: _ParsedPage) -> set[_Element]:
    """Find articles that follow the prose of an enclosing article, which is how HTML marks up reader comments."""
    nearest_article = {None: None}
    articles_with_prose = set()
    nested_articles = set()
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    for paragraph in page.paragraphs:
        if article := nearest_article[paragraph.element]:
            if nearest_article[article.parent] in articles_with_prose:
                nested_articles.add(article)
            elif (
                paragraph.element.tag not in _HEADING_TAGS
                and len(paragraph.text) >= _MIN_SENTENCE_CHARS
            ):
                articles_with_prose.add(article)
    return nested_articles


def _is_article_wrapper(element: _Element, body: _Element) -> bool:
    """Return whether apparent boilerplate, such as a form or a "with-sidebar" element, actually wraps the article.

    It must contain at least two of: a content element, the title, and most of the page's non-link text.
    """
    if (
        element.tag in _BOILERPLATE_TAGS - {"form"}
        or element.labels.comments
        and not element.holds_title
    ):
        return False
    if (
        element.chars - element.link_chars < _MIN_PARAGRAPH_CHARS
        and element.chars < body.chars
    ):
        return False
    has_most_text = (
        2 * (element.chars - element.link_chars) > body.chars - body.link_chars
    )
    return element.holds_content + element.holds_title + has_most_text >= 2


def _score_containers(paragraphs: list[_Paragraph]) -> None:
    """Propagate paragraph points to ancestor containers, skipping lists, tables and quotes, which only group text."""
    container_cache = {None: None}

    def find_container(element: _Element | None) -> _Element | None:
        path = []
        while element not in container_cache and element.tag in _GROUPING_TAGS:
            path.append(element)
            element = element.parent
        container = container_cache.get(element, element)
        container_cache.update(dict.fromkeys(path, container))
        return container

    for paragraph in paragraphs:
        text, element = paragraph.text, paragraph.element
        points = (
            (len(text) >= _MIN_SENTENCE_CHARS)
            + len(text) / 100
            + sum(map(text.count, ",，、،"))
        )
        is_only_paragraph = (
            element.chars == len(text) and element.parent and not element.is_content
        )
        element = (
            element.parent
            if element.tag in _PROSE_TAGS or is_only_paragraph
            else element
        )
        for weight in _ANCESTOR_WEIGHTS:
            if (element := find_container(element)) is None:
                break
            element.points += weight * points
            element.own_points += points * (weight == 1)
            element = element.parent


def _select_best_container(elements: list[_Element]) -> _Element:
    """Return the top-scoring container or its enclosing article, boosting those marked as content or with the title."""
    title_parents = {
        element.parent for element in elements if element.tag == "h1" and element.chars
    } - {elements[0]}

    def boosted_score(element: _Element) -> float:
        bonus = (10 if element.article else 5 * element.is_content) + 5 * (
            element in title_parents
        )
        return element.score * (1 + bonus / 10) + bonus * (1 - element.link_density)

    best = max((element for element in elements if element.points), key=boosted_score)
    if best.article:
        return best.article
    # An element that only wraps another inherits its points and replaces it in sibling comparisons.
    for element in reversed(elements[1:]):
        if element.chars == element.parent.chars:
            element.parent.points = max(element.parent.points, element.points)
            element.parent.own_points += element.own_points
            best = element.parent if element is best else best
    return best


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling of the best container continues the same article, unlike a list of separate posts."""
    if sibling.tag == "h1":
        return not best.holds_title
    if sibling.link_density > _LINK_DENSITY_THRESHOLD / 2:
        return False
    if best.article:
        return sibling.tag == "article" and sibling.score >= best.score / 2
    if sibling.tag in _PROSE_TAGS or sibling.tag in _GROUPING_TAGS:
        return (
            sibling.chars >= _MIN_PARAGRAPH_CHARS
            or sibling.tag in _HEADING_TAGS
            or best.parent.is_content
        )
    has_same_markup = (
        sibling.tag == best.tag
        and sibling.labels == best.labels
        and (best.labels.words or best.tag == "section")
    )
    points = sibling.own_points * (_PENALTY_FACTOR if sibling.is_doubtful else 1)
    return bool(has_same_markup) or points >= max(
        _SIBLING_SCORE_RATIO * best.score, _MIN_SIBLING_SCORE
    )
