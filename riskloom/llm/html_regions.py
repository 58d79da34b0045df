"""Use page structure to assign blocks to regions: boilerplate, inside the article, or outside it."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import Enum
from functools import lru_cache
from itertools import pairwise

from riskloom.llm.html_blocks import Block, Element, Page

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in id, class and role attributes that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header legal login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popular "
    "popup promo rail recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar trending widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
# Prefixes and suffixes often concatenated with a keyword, as in "pagefooter" or "commentlist".
_AFFIX_PATTERN = re.compile(
    r"^(?:left|main|page|right|site|top|user)|(?:area|bar|block|box|links|list|slot|wrap(?:per)?)$"
)
# Names with these prefixes describe a state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_COMMENTS_TITLE_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ responses|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Titles that mark a container as boilerplate when they appear as its first line.
_BOILERPLATE_TITLE_PATTERN = re.compile(
    _COMMENTS_TITLE_PATTERN.pattern
    + r"|responses|related(?: \w+)?:?|advertisement|sponsored|anzeige|publicité|publicidad",
    re.IGNORECASE,
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Weight of a block's text in the score of its own element and of each successive ancestor.
_ANCESTOR_WEIGHTS = (0.9, 1.0, 0.6, 0.3)
# Extra weight for text next to the headline, so that long comments do not outscore a short article.
_HEADLINE_BONUS = 3
# Above this total length, paragraphs next to the headline are treated as the article body rather than a summary.
_MAX_SUMMARY_CHARS = 600
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Region(Enum):
    FURNITURE = "in a menu, header, footer, sidebar, notice, advert, form or comment"
    ARTICLE = "in the element marked as the article"
    MAIN = "in the main part of a page that marks no article"
    OUTSIDE = "beside the marked article or main part"
    UNMARKED = "on a page that marks neither"


class Layout:
    """A page's regions, headline and body (the element that directly contains the most non-link text)."""

    def __init__(self, page: Page):
        self._page = page
        self._furniture = self._find_furniture()
        blocks = [
            block for block in page.blocks if block.element not in self._furniture
        ]
        self.headline = _find_headline(blocks)
        self._above_headline = (
            _ancestors(self.headline.element) if self.headline else set()
        )
        self._text = self._subtree_totals(
            (block.element, block.plain_length) for block in blocks
        )

        article = self._weightiest(_is_article)
        self._marked_region = Region.ARTICLE if article else Region.MAIN
        content_root = article or self._weightiest(_is_main)
        self._marked = self._within(lambda element: element is content_root)
        # The headline may immediately precede the content root.
        for block, next_block in pairwise(page.blocks):
            if (
                block is self.headline
                and next_block.element in self._marked
                and not block.link_share
            ):
                self._marked.add(block.element)

        body = self._find_body(blocks)
        self.body = self._within(
            lambda element: element is body or self._continues(body, element)
        )

    def region(self, element: Element) -> Region:
        if element in self._furniture:
            return Region.FURNITURE
        if element in self._marked:
            return self._marked_region
        return Region.OUTSIDE if self._marked else Region.UNMARKED

    def _find_furniture(self) -> set[Element]:
        """Find boilerplate by tag, attributes, title or link density, excluding elements that wrap the article."""
        page = self._page
        plain_chars = self._subtree_totals(
            (block.element, block.plain_length) for block in page.blocks
        )
        link_chars = self._subtree_totals(
            (block.element, len(block.text) * block.link_share) for block in page.blocks
        )
        n_links = self._subtree_totals(
            (element, 1) for element in page.elements if element.tag == "a"
        )
        h1_counts = self._subtree_totals(
            (element, 1) for element in page.elements if element.tag == "h1"
        )
        titled_article = max(
            filter(_is_article, h1_counts), key=plain_chars.__getitem__, default=None
        )
        landmarks = {
            element
            for element in page.elements
            if _is_main(element) or element is titled_article
        }
        landmark_counts = self._subtree_totals((element, 1) for element in landmarks)
        landmark_subtrees = self._within(
            lambda element: element in landmarks
            or _matches_keywords(element, ARTICLE_WORDS)
        )
        h2_counts = self._subtree_totals(
            (element, 1) for element in page.elements if element.tag == "h2"
        )
        comments = {
            *_find_comment_sections(page),
            *self._articles_inside(titled_article),
        }
        titled_boilerplate = _find_boilerplate_by_title(page.blocks)
        total_plain_chars = plain_chars[page.elements[0]]

        def is_menu(element: Element) -> bool:
            is_prose = element.holder is not element or (
                element.tag == "p" and element in landmark_subtrees
            )
            is_mostly_links = (
                n_links.get(element, 0) > 1
                and link_chars[element] > 2 * plain_chars[element]
            )
            return (
                is_mostly_links
                and not is_prose
                and plain_chars[element] <= total_plain_chars / 2
            )

        def is_boilerplate(element: Element) -> bool:
            if element.tag in ("html", "body") or element in landmark_counts:
                return False
            if element not in h1_counts and (
                element in titled_boilerplate or element in comments or is_menu(element)
            ):
                return True
            cues = _boilerplate_cues(element.tag, element.names)
            if not cues or (cues == {"header"} and element in landmark_subtrees):
                return False
            if element in h1_counts:
                return (
                    cues <= {"header", "nav"}
                    or plain_chars[element] < total_plain_chars / 4
                )
            if (
                element in h2_counts
                and plain_chars[element] > total_plain_chars / 2
                and _matches_keywords(element, CONTENT_WORDS)
            ):
                return bool(landmarks) or element.tag in BOILERPLATE_TAGS
            return element.tag != "form" or plain_chars[element] < max(
                0.9 * total_plain_chars, 500
            )

        return self._within(is_boilerplate)

    def _articles_inside(self, article: Element | None) -> list[Element]:
        """Return nested articles, treated as comments or teasers, if ``article`` has enough paragraph text itself."""
        other_articles = [
            element
            for element in self._page.elements
            if element.tag == "article" and element is not article
        ]
        if not (article and other_articles):
            return []
        subtree = self._within(lambda element: element is article)
        own_elements = subtree - self._within(
            subtree.intersection(other_articles).__contains__
        )
        own_chars = sum(
            len(b.text)
            for b in self._page.blocks
            if b.element in own_elements and b.element.holder.tag == "p"
        )
        return (
            [other for other in other_articles if other in subtree]
            if own_chars > _MAX_SUMMARY_CHARS / 2
            else []
        )

    def _find_body(self, blocks: Sequence[Block]) -> Element | None:
        n_blocks = self._subtree_totals((block.element, 1) for block in blocks)
        lead_container, n_chars = self._text_beside_headline(blocks, n_blocks)
        if n_chars > _MAX_SUMMARY_CHARS:
            return lead_container
        scores = Counter({lead_container: _HEADLINE_BONUS * n_chars} if n_chars else {})
        for block in blocks:
            element = block.element.holder
            # Blocks separated only by line breaks have no element of their own, so skip the first weight.
            for weight in _ANCESTOR_WEIGHTS[n_blocks[element] > 1 :]:
                if element is not None:
                    scores[element] += weight * block.plain_length
                    element = element.container
        return max(
            scores,
            key=lambda element: scores[element] * self._bonus(element),
            default=None,
        )

    def _text_beside_headline(
        self, blocks: Sequence[Block], n_blocks: Counter
    ) -> tuple[Element | None, float]:
        """Return the container of the paragraphs directly after the headline, and their non-link text length."""
        lead_block = next(
            (
                next_block
                for block, next_block in pairwise(blocks)
                if block is self.headline
            ),
            None,
        )
        if lead_block is None or self.headline.link_share:
            return None, 0
        paragraphs = [block for block in blocks if block.element.holder.tag == "p"]

        def get_wrapper_path(block: Block) -> tuple[Element | None, list[str]]:
            element = block.element.holder.container
            wrappers = []
            while element is not None and n_blocks[element] == 1:
                element, wrappers = element.container, [*wrappers, element.names]
            return element, wrappers

        # Some pages put each paragraph in its own wrapper elements.
        container, wrappers = lead_path = get_wrapper_path(lead_block)
        if (
            wrappers
            and len(
                matching_blocks := [
                    block
                    for block in paragraphs
                    if get_wrapper_path(block) == lead_path
                ]
            )
            > 2
        ):
            return container, sum(block.plain_length for block in matching_blocks)
        container = lead_block.element.holder.container
        # An article can span several <section> elements, so the first one alone is not the body.
        if lead_block.distance > 3 or (
            container and container.tag == "section" and lead_block.distance == 3
        ):
            return None, 0
        return container, sum(
            block.plain_length
            for block in paragraphs
            if block.element.holder.container is container
        )

    def _continues(self, body: Element | None, element: Element) -> bool:
        """Check whether ``element`` continues the body: a sibling with the same tag, ``names`` and headline."""
        if (
            body is None
            or not body.names
            or body in self._above_headline
            or body.parent not in self._above_headline
        ):
            return False
        return (element.parent, element.tag, element.names) == (
            body.parent,
            body.tag,
            body.names,
        )

    def _weightiest(self, is_candidate: Callable[[Element], bool]) -> Element | None:
        """Return the candidate containing the headline, or else the one with the most text, ignoring short teasers."""
        min_chars = self._text[self._page.elements[0]] / 4
        candidates = (
            element for element in self._page.elements if is_candidate(element)
        )
        eligible = [
            e
            for e in candidates
            if e in self._above_headline or self._text[e] > min_chars
        ]
        return max(
            eligible,
            key=lambda element: (element in self._above_headline, self._text[element]),
            default=None,
        )

    def _bonus(self, element: Element) -> float:
        if element.tag in ("html", "body"):
            return 1.0
        keyword_bonus = (
            3.0
            if element.tag != "p" and _matches_keywords(element, ARTICLE_WORDS)
            else 1.0
        )
        return (
            keyword_bonus
            * (1.5 if element in self._above_headline else 1.0)
            * (3.0 if element in self._marked else 1.0)
        )

    def _subtree_totals(
        self, element_values: Iterable[tuple[Element, float]]
    ) -> Counter[Element]:
        totals: Counter[Element] = Counter()
        for element, value in element_values:
            totals[element] = totals.get(element, 0) + value
        for element in self._page.elements[:0:-1]:
            if element in totals:
                totals[element.parent] = totals.get(element.parent, 0) + totals[element]
        return totals

    def _within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching ``predicate`` and all their descendants."""
        selected = set()
        for element in self._page.elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected


def _find_headline(blocks: Sequence[Block]) -> Block | None:
    """Return the first ``<h1>`` block that is not the site name.

    An ``<h1>`` immediately followed by another in a different container is treated as the site name.
    """
    headline = None
    for block in blocks:
        if block.element.holder.tag == "h1" and (
            headline is None or block.distance > 2
        ):
            headline = block
        elif headline:
            break
    return headline


def _find_comment_sections(page: Page) -> Iterator[Element]:
    """Yield comment section headings and their following siblings, up to the next heading of equal or higher rank."""
    headings = (
        block for block in page.blocks if block.element.holder.tag in _HEADING_TAGS[1:]
    )
    comment_headings = {
        block.element.holder
        for block in headings
        if _COMMENTS_TITLE_PATTERN.fullmatch(block.text)
    }
    heading_tag_by_parent: dict[Element, str] = {}
    for element in page.elements if comment_headings else ():
        if element in comment_headings:
            heading_tag_by_parent[element.parent] = element.tag
        elif element.tag in _HEADING_TAGS and element.tag <= heading_tag_by_parent.get(
            element.parent, ""
        ):
            del heading_tag_by_parent[element.parent]
        if element.parent in heading_tag_by_parent:
            yield element


def _find_boilerplate_by_title(blocks: Sequence[Block]) -> set[Element]:
    """Return the containers whose first block is a boilerplate title.

    A block is first in its container if the tree path to the previous block leaves that container.
    """
    return {
        block.element.holder.container
        for previous, block in pairwise(blocks)
        if block.distance > previous.element.depth - block.element.depth + 2
        and _BOILERPLATE_TITLE_PATTERN.fullmatch(block.text)
    }


@lru_cache(maxsize=4096)
def _boilerplate_cues(tag: str, names: str) -> frozenset[str]:
    cues = BOILERPLATE_TAGS & {tag}
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _QUALIFIERS:
            cues |= BOILERPLATE_WORDS.intersection(
                [*words, *(_AFFIX_PATTERN.sub("", word) for word in words)]
            )
            if ARTICLE_WORDS.intersection(words):
                cues -= {"header"}
    return cues


def _matches_keywords(element: Element, keywords: frozenset[str]) -> bool:
    """Check whether ``element`` is marked as an article or has a name whose first word is in ``keywords``."""
    if element.tag in ("html", "body"):
        return False
    return _is_article(element) or not keywords.isdisjoint(_first_words(element.names))


@lru_cache(maxsize=4096)
def _first_words(names: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for name in names.split()
        for word in _NAME_WORD_PATTERN.findall(name)[:1]
    )


def _is_article(element: Element) -> bool:
    return "article" in (element.tag, element.role) or "articleBody" in element.names


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.role)


def _ancestors(element: Element | None) -> set[Element]:
    ancestors = set()
    while element is not None:
        ancestors.add(element)
        element = element.parent
    return ancestors
