"""Analyse a page's layout to adjust markup penalties and locate its core (the main content region)."""

from collections import Counter, defaultdict
from collections.abc import Iterable

from acctrisk.llm import html_markup
from acctrisk.llm.html_blocks import Block, Element, Page
from acctrisk.llm.html_markup import (
    CONTENT_TAGS,
    WEAK_PENALTY,
    LANDMARK_PENALTY,
    LANDMARK_TAGS,
    NO_PENALTY,
    MODERATE_PENALTY,
    Penalty,
    split_name,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that define text structure rather than page layout.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)

# Reduced penalties for wrappers, such as a form or "has-sidebar" element, that appear to enclose the article. The
# landmark variant is high enough that a site name and tagline do not outweigh it.
_FRAME = Penalty(0.0, 1.0)
_LANDMARK_FRAME = Penalty(0.0, 6.0)
# Reduced penalty for an element that starts with a heading. One paragraph outweighs it, but a list of links does not.
_SECTION_PENALTY = Penalty(0.25, 1.5)


class Layout:
    """A page's boilerplate penalties by element (``doubts``) and its main content elements (``core``).

    Each element inherits the highest ``block_cost`` and the ``is_content`` flag from its ancestors.
    """

    def __init__(self, page: Page):
        self._page = page
        self._titled = with_ancestors(
            element for element in page.elements if element.tag in ("h1", "main")
        )
        self._first = _first_block_by_element(page.blocks)
        self._last = _first_block_by_element(reversed(page.blocks))
        self._names = {element: self._reading(element) for element in page.elements}
        self._marked = self._marked_doubts()
        self._apart = {
            element
            for element, penalty in self._marked.items()
            if penalty == LANDMARK_PENALTY
        } - self._titled
        # Non-link text length per element, excluding descendants marked as boilerplate landmarks.
        self._prose = Counter()
        for block in page.blocks:
            self._prose[block.element] += _prose(block)
        for element in reversed(page.elements):
            self._prose[element.parent] += self._prose[element] * (
                element not in self._apart
            )
        self.doubts = {}
        self.block_cost = {None: 0.0}
        self.is_content = {None: False}
        self._weigh_markup()
        self.core = self._core()

    def _reading(self, element: Element) -> html_markup.NameSignals:
        """Classify an element's names, ignoring an id that is inside a heading or only repeats the heading text."""
        if not (element.names or element.anchor) or element.tag in ("html", "body"):
            return html_markup.NO_NAME_SIGNALS
        element_id = "" if element.block().tag in HEADINGS else element.anchor
        if (
            element_id
            and self._is_headed(element)
            and split_name(element_id) == split_name(self._first[element].text)
        ):
            element_id = ""
        return html_markup.classify_names(element.names, element_id)

    def _marked_doubts(self) -> dict[Element, Penalty]:
        boilerplate = self._afterwords() | self._threads()
        return {
            element: (
                LANDMARK_PENALTY
                if element.tag in LANDMARK_TAGS or element in boilerplate
                else signals.doubt
            )
            for element, signals in self._names.items()
        }

    def _weigh_markup(self) -> None:
        """Compute each element's penalty, block cost and content flag.

        A "main" wrapper around an explicitly marked article does not mark the article's siblings as content.
        """
        elements = self._page.elements
        titled = self._titled
        prose_len = self._prose
        signals = self._names
        headers = {
            element
            for element in elements
            if element.tag == "header" or signals[element].is_header
        }
        content = {
            element
            for element in elements
            if element.tag in CONTENT_TAGS or signals[element].is_content
        }
        articles = self._articles()
        bodies = articles or {
            e
            for e in content & titled - headers
            if 5 * prose_len[e] > prose_len[e.parent]
        }
        content -= (
            with_ancestors(body.parent for body in bodies if body.tag not in HEADINGS)
            - articles
        )
        article_ancestors = with_ancestors(articles)
        content_ancestors = with_ancestors(() if articles else content)
        main_elements = articles | {
            element for element in elements if element.tag == "main"
        }
        wrappers = main_elements | with_ancestors(
            element
            for element in main_elements
            if 2 * prose_len[element] > prose_len[None]
        )

        context_len = {None: max(prose_len[None], 1)}
        for element in elements:
            parent = element.parent
            penalty = self._marked[element]
            context_len[element] = context_len[parent] + prose_len[element] * (
                element in self._apart
            )
            if (
                element in headers
                and not self.is_content[parent]
                and element.tag not in HEADINGS
            ):
                penalty = LANDMARK_PENALTY
            elif (
                element.tag == "article"
                and articles
                and element not in article_ancestors
            ):
                penalty = (
                    LANDMARK_PENALTY
                    if articles <= titled
                    else max(penalty, MODERATE_PENALTY)
                )
            if penalty != NO_PENALTY:
                prose_ratio = prose_len[element] / context_len[element]
                penalty = (
                    _FRAME
                    if element in wrappers
                    else self._eased(
                        element, penalty, prose_ratio, element in content_ancestors
                    )
                )
                self.doubts[element] = penalty
            self.block_cost[element] = max(self.block_cost[parent], penalty.per_block)
            self.is_content[element] = not self.block_cost[element] and (
                element in content or self.is_content[parent]
            )

    def _eased(
        self,
        element: Element,
        penalty: Penalty,
        prose_ratio: float,
        contains_content: bool,
    ) -> Penalty:
        """Reduce a penalty based on the element's headings and its fraction of the surrounding prose."""
        is_titled = element in self._titled
        if penalty == LANDMARK_PENALTY:
            return (
                _LANDMARK_FRAME
                if prose_ratio > 0.5 and (is_titled or element.tag == "form")
                else penalty
            )
        if prose_ratio > (
            0.5 if is_titled or contains_content or penalty == WEAK_PENALTY else 0.9
        ):
            return _FRAME
        if self._is_headed(element):
            return (
                _SECTION_PENALTY
                if is_titled or penalty == WEAK_PENALTY
                else WEAK_PENALTY
            )
        return penalty

    def _articles(self) -> set[Element]:
        """Return articles that contain a title, or else those with over half the prose. Skip comment threads."""
        in_thread, articles = {None: False}, set()
        for element in self._page.elements:
            is_thread = self._names[element].is_thread and element not in self._titled
            in_thread[element] = in_thread[element.parent] or is_thread
            if element.tag == "article" and not in_thread[element]:
                articles.add(element)
        total = max(
            sum(self._prose[article] for article in articles), self._prose[None]
        )
        return articles & self._titled or {
            article for article in articles if 2 * self._prose[article] > total
        }

    def _afterwords(self) -> set[Element]:
        """Find trailing headings like "3 comments" and their later siblings, unless a same-level heading follows."""
        trailing_headings = {}
        for block in self._page.blocks:
            heading = block.element.block()
            if heading.tag in HEADINGS and heading.tag != "h1":
                scope = (
                    heading.parent.parent
                    if heading.parent.tag == "section"
                    else heading.parent
                )
                if html_markup.TRAILING_SECTION_PATTERN.fullmatch(block.text):
                    trailing_headings.setdefault((scope, heading.tag), []).append(
                        heading
                    )
                elif self._names[heading.parent].doubt < MODERATE_PENALTY:
                    trailing_headings.pop((scope, heading.tag), None)
        trailing = {
            heading for headings in trailing_headings.values() for heading in headings
        }
        trailing_parents = set()
        for element in self._page.elements if trailing else ():
            if element in trailing or element.parent in trailing_parents:
                trailing.add(element)
                trailing_parents.add(element.parent)
        return trailing

    def _threads(self) -> set[Element]:
        """Find comment threads: elements that come last in their parent and end with several similarly marked posts.

        A post is a byline followed by prose.
        """
        posts = defaultdict(list)
        for element, first in self._first.items():
            last = self._last[element]
            has_byline = (
                not _is_heading(first)
                and not first.ends_sentence
                and 2 * len(first.text) < len(last.text)
            )
            if element.tag in ("div", "article") and has_byline:
                posts[element.parent, element.tag, element.names].append(last)
        return {
            parent
            for (parent, *_), last_blocks in posts.items()
            if len(last_blocks) > 1
            and parent not in self._titled
            and last_blocks[-1] is self._last.get(parent.parent)
            and self._first[parent] is not self._first[parent.parent]
        }

    def _core(self) -> set[Element]:
        """Return the article's containers and their descendants."""
        blocks = [
            block
            for block in self._page.blocks
            if self.block_cost[block.element] < LANDMARK_PENALTY.per_block
        ]
        core = self._containers(blocks) if blocks else set()
        for element in self._page.elements:
            if element.parent in core:
                core.add(element)
        return core

    def _containers(self, blocks: list[Block]) -> set[Element]:
        """Return the container with the highest prose score, plus similar containers under the same title.

        Prose near a title is weighted higher to distinguish an article from a long comment thread. Prose in penalised
        elements is weighted lower.
        """
        container_by_element = {}
        for element in self._page.elements:
            container_by_element[element] = (
                container_by_element[element.container]
                if self._is_part_of_text(element)
                else element
            )
        scores = Counter()
        block_tags = defaultdict(set)
        under_title = set()
        for block in blocks:
            container = container_by_element[block.element.block()]
            block_tags[container].add(block.element.block().tag)
            if "h1" in block_tags[container.container]:
                under_title.add(container)
            prose_score = _prose(block) / (1 + self.block_cost[block.element])
            scores[container] += prose_score * (
                4 if container in self._titled else 1 + (container in under_title)
            )
            if container.container:
                scores[container.container] += 0.6 * prose_score
        best = max(
            scores, key=lambda element: scores[element] * (1 + self.is_content[element])
        )
        if best not in under_title or best in self._titled:
            return {best}
        similar = (
            e
            for e in under_title
            if (e.container, e.tag, e.names) == (best.container, best.tag, best.names)
        )
        return {
            element
            for element in similar
            if block_tags[element] & block_tags[best] - HEADINGS
        } | {best}

    def _is_part_of_text(self, element: Element) -> bool:
        """Return whether an element is a text element (paragraph, list, etc.) or a subsection with a heading."""
        if element.tag == "section" and element not in self._titled:
            return self._is_headed(element) and self._is_headed(element.container)
        return element.tag in _TEXT_TAGS

    def _is_headed(self, element: Element) -> bool:
        return element in self._first and _is_heading(self._first[element])


def with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all of their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _first_block_by_element(blocks: Iterable[Block]) -> dict[Element, Block]:
    """Map each element that has text to the first of ``blocks`` it contains."""
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _is_heading(block: Block) -> bool:
    return block.element.block().tag in HEADINGS


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
