"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
Each ancestor's score is discounted by its link density. The highest-scoring container is kept,
along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav search")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _word_set(
    "address caption dd dt figcaption legend li p pre summary"
)
_GROUPING_TAGS = _word_set(
    "blockquote details dl fieldset figure hgroup ol table tbody tfoot thead tr ul"
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | _word_set(
    "article body center div html main section td th"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | {"br", "hr"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate. Layout keywords can also appear on
# elements that wrap the whole page, e.g. "sidebar-left".
_LAYOUT_HINTS = _word_set("footer header menu nav navbar navigation sidebar")
_BOILERPLATE_HINTS = _LAYOUT_HINTS | _word_set(
    "ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus gdpr masthead modal newsletter notice pager pagination popup promo related "
    "replies reply respond share signup social sponsor sponsored subscribe toolbar topbar"
)
# Keywords that indicate the article itself, the surrounding content area, and the whole page.
_ARTICLE_HINTS = _word_set("article entry post story")
_CONTENT_HINTS = _ARTICLE_HINTS | _word_set("content main")
_PAGE_HINTS = _word_set("layout page single site template")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+(?:reader |leave a )?"
    r"(?:comments?|reply|replies|responses|kommentare?|commentaires?|comentarios?)[\d\W]*+",
    re.IGNORECASE,
)
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, declaration or tag. As in browsers, an unclosed one runs to the end of the
# page. This keeps matching linear, whereas the standard library parser can take quadratic time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?:[!?]|/(?![a-zA-Z]))[^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(f"</{tag}", re.I)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MENU_LINK_DENSITY = 0.8


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the main text of each full HTML page.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed. Null and boilerplate-only pages give an empty string. Markup may be
    malformed or nested to any depth. Ties go to the first container. No shuffle is required,
    and only the HTML column is sent to the Python workers.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "") for html in batch), pa.string()
        )

    return pages.withColumn(output_col, extract_text_udf(html_col))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = _PageParser(html)
    _propagate_boilerplate(page.nodes, page.blocks)
    blocks = [block for block in page.blocks if not block.node.furniture]
    if not blocks:
        return ""

    _score_nodes(page.nodes, blocks)
    best = _find_best_container(page.nodes)
    content_nodes = {best}
    for node in page.nodes:
        is_content_child = node.parent in content_nodes and not _is_menu(node)
        if is_content_child or (
            node.parent is best.parent and _is_content_sibling(node, best)
        ):
            content_nodes.add(node)
    return "\n".join(block.text for block in blocks if block.node in content_nodes)


@dataclass(eq=False, repr=False)
class _Node:
    """A block-level element. ``container`` is the nearest ancestor that can be scored.

    ``furniture`` flags boilerplate, and ``may_wrap`` means it was flagged only by layout hints or
    as a form, so it may still wrap the article. ``lead`` is the tag of the element's first text
    block, and ``has_headline`` is true if any of its text is in an ``h1``.
    """

    tag: str
    parent: "_Node | None" = None
    container: "_Node | None" = None
    classes: str = ""
    furniture: bool = False
    may_wrap: bool = False
    promising: bool = False
    in_article: bool = False
    wraps_article: bool = False
    has_headline: bool = False
    lead: str = ""
    points: float = 0.0
    chars: int = 0
    heading_chars: int = 0
    link_chars: int = 0

    @property
    def receiver(self) -> "_Node":
        return self if self.tag in _CONTAINER_TAGS else self.container

    @property
    def looks_like_article(self) -> bool:
        return self.tag == "article" or (self.promising and self.lead == "h1")

    @property
    def is_whole_article(self) -> bool:
        return (
            self.tag == "article"
            and self.has_headline
            and self.chars > self.heading_chars
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (self.points + ARTICLE_BONUS * self.promising) * (1 - self.link_density)


@dataclass
class _Block:
    node: _Node
    text: str
    link_chars: int


class _PageParser:
    """Parses HTML into block-level nodes (parents first) and blocks of visible text."""

    def __init__(self, html: str):
        self.nodes, self.blocks = [_Node("html")], []
        # One (tag, enclosing block node, hidden flag) entry per open element.
        self._stack = [("", self.nodes[0], False)]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (slash, tag, raw_attrs) = markup.end(), markup.groups()
            if slash:
                self._close(tag.lower())
            elif (
                tag
                and (end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower()))
                and not raw_attrs.endswith("/")
            ):
                position = (
                    end.start()
                    if (end := end_pattern.search(html, position))
                    else len(html)
                )
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        _, node, hidden = self._stack[-1]
        if tag in _BLOCK_TAGS:
            while node.tag == "p" or node.tag in _IMPLIED_END_TAGS.get(tag, ()):
                if hidden and any(self._open[name] for name in _IGNORED_TAGS):
                    break
                self._close(node.tag)
                _, node, hidden = self._stack[-1]
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        # Skip misleading hints: heading ids repeat the heading text, and classes inside code
        # blocks are for syntax highlighting.
        if tag in _HEADING_TAGS:
            attrs.pop("id", None)
        use_hints = (
            tag not in ("html", "body")
            and not self._open["pre"]
            and not self._open["code"]
        )
        hints = _extract_hints(attrs) if use_hints else set()
        hidden = hidden or tag in _IGNORED_TAGS or _is_hidden(attrs)
        if tag in _BLOCK_TAGS:
            node = self._add_node(tag, node, attrs, hints)
        elif hints & _BOILERPLATE_HINTS:
            hidden = True
        self._stack.append((tag, node, hidden))
        self._open[tag] += 1
        if tag in _IGNORED_TAGS and raw_attrs.endswith("/"):
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1][2]:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            if self._open["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _add_node(self, tag: str, parent: _Node, attrs: dict, hints: set[str]) -> _Node:
        node = _Node(tag, parent, parent.receiver, attrs.get("class", ""))
        self.nodes.append(node)
        is_main = "main" in (tag, attrs.get("role"))
        node.promising = tag in _CONTENT_HINTS or bool(hints & _CONTENT_HINTS)
        has_article_hint = bool(hints & _ARTICLE_HINTS) and not hints & _PAGE_HINTS
        node.in_article = (
            parent.in_article or is_main or tag == "article" or has_article_hint
        )
        markers = (hints & _BOILERPLATE_HINTS) | ({tag} & _BOILERPLATE_TAGS)
        if node.in_article:
            markers.discard("header")
        node.furniture = bool(markers)
        node.may_wrap = markers == {"form"} or (
            markers <= _LAYOUT_HINTS and tag not in _BOILERPLATE_TAGS
        )
        # Ancestors of the main element are layout wrappers, regardless of their tags or hints.
        if is_main:
            _mark_article_wrappers(node)
        return node

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = ancestor = self._stack[-1][1]
            self.blocks.append(_Block(node, text, min(self._link_chars, len(text))))
            starts_section = (
                node.tag in _HEADING_TAGS and node.tag != "h1" and not node.parent.lead
            )
            if starts_section and _COMMENTS_HEADING.fullmatch(text):
                node.parent.furniture, node.parent.may_wrap = True, False
            while ancestor and not ancestor.lead:
                ancestor.lead, ancestor = node.tag, ancestor.parent
        self._pieces, self._link_chars = [], 0


def _extract_hints(attrs: dict[str, str]) -> set[str]:
    tokens = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    hint_tokens = (token for token in tokens if not token.startswith(_STATE_PREFIXES))
    return {word.lower() for token in hint_tokens for word in _HINT_WORD.findall(token)}


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


def _mark_article_wrappers(node: _Node | None) -> None:
    while node and not node.wraps_article:
        node.wraps_article, node = True, node.parent


def _propagate_boilerplate(nodes: list[_Node], blocks: list[_Block]) -> None:
    """Propagate the boilerplate flag to descendants, exempting nodes that wrap the article."""
    for article in _find_articles_in_boilerplate(nodes, blocks):
        _mark_article_wrappers(article)
    for node in nodes[1:]:
        node.furniture = node.parent.furniture or (
            node.furniture and not node.wraps_article
        )


def _find_articles_in_boilerplate(
    nodes: list[_Node], blocks: list[_Block]
) -> list[_Node]:
    """Find article-like nodes inside boilerplate when there is no article outside it.

    A node qualifies only if it has more non-link text than all non-boilerplate content combined.
    """
    boilerplate = _collect_subtree_nodes(nodes, lambda node: node.furniture)
    non_link_chars = Counter()
    content_chars = Counter()
    for block in blocks:
        non_link_chars[block.node] += len(block.text) - block.link_chars
        if block.node not in boilerplate:
            content_chars[block.node] = non_link_chars[block.node]
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        content_chars[node.parent] += content_chars[node]
    if any(content_chars[node] and node.looks_like_article for node in nodes):
        return []

    non_layout_boilerplate = _collect_subtree_nodes(
        nodes, lambda node: node.furniture and not node.may_wrap
    )
    non_form_boilerplate = _collect_subtree_nodes(
        nodes, lambda node: node.furniture and node.tag != "form"
    )

    def is_likely_article(node: _Node) -> bool:
        if node in non_layout_boilerplate:
            return (node.tag, node.lead) == ("article", "h1")
        if node in non_form_boilerplate:
            return node.looks_like_article
        return node.promising or node.lead == "h1"

    return [
        node
        for node in boilerplate
        if non_link_chars[node] > content_chars[nodes[0]] and is_likely_article(node)
    ]


def _collect_subtree_nodes(
    nodes: list[_Node], is_root: Callable[[_Node], bool]
) -> set[_Node]:
    subtree_nodes = set()
    for node in nodes:
        if node.parent in subtree_nodes or is_root(node):
            subtree_nodes.add(node)
    return subtree_nodes


def _score_nodes(nodes: list[_Node], blocks: list[_Block]) -> None:
    for block in blocks:
        chars = len(block.text)
        block.node.chars += chars
        block.node.link_chars += block.link_chars
        block.node.has_headline = block.node.tag == "h1"
        points = min(chars / 25, 1) + min(chars / 100, 3) + block.text.count(",")
        ancestor = block.node.receiver
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * points * (1 - block.link_chars / chars)
                ancestor = ancestor.container
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.has_headline |= node.has_headline
        if node.tag in _HEADING_TAGS:
            node.parent.heading_chars += node.chars


def _find_best_container(nodes: list[_Node]) -> _Node:
    """Return the top-scoring container, expanded to its article or ancestors adding only headings.

    If an ``article`` has a headline and a body, containers outside it lose regardless of length.
    """
    article_nodes = _collect_subtree_nodes(nodes, lambda node: node.is_whole_article)
    containers = (node for node in nodes if node.chars and node.tag in _CONTAINER_TAGS)
    best = ancestor = max(
        containers, key=lambda node: (node in article_nodes, node.score)
    )
    while ancestor := ancestor.parent:
        adds_only_headings = ancestor.chars - ancestor.heading_chars == best.chars
        if ancestor.tag == "article" or (adds_only_headings and best.tag != "article"):
            ancestor.points = max(ancestor.points, best.points)
            ancestor.promising |= best.promising
            best = ancestor
    return best


def _is_content_sibling(sibling: _Node, best: _Node) -> bool:
    if best.is_whole_article:
        return False
    if sibling.has_headline and sibling.in_article and not best.has_headline:
        return True
    if sibling.link_density >= 0.25:
        return False
    if best.tag != "article" and sibling.tag not in _CONTAINER_TAGS:
        return True
    if (sibling.tag, sibling.classes) == (best.tag, best.classes):
        same_heading_level = best.lead in _HEADING_TAGS and sibling.lead == best.lead
        if best.classes or best.tag == "section" or same_heading_level:
            return True
    if best.has_headline and best.promising and not sibling.promising:
        return False
    return sibling.points >= max(10, SIBLING_SCORE_RATIO * best.points)


def _is_menu(node: _Node) -> bool:
    return node.tag not in _PARAGRAPH_TAGS and node.link_density > MENU_LINK_DENSITY
