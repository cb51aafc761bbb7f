"""DOM structure heuristics for detecting boilerplate and locating a page's main article."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator

from riskspark.llm.html_blocks import (
    HEADINGS,
    LIST_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    Role,
)

# Score multipliers for elements more likely to contain the article, given equal prose length.
_ROLE_BONUS = {Role.ARTICLE: 3.0, Role.MAIN: 1.5, Role.HINTED: 1.5}
_HEADLINE_BONUS = 4.0
# A sibling with the same tag and style as the top-scoring element is part of the article if it has
# more than this fraction of that element's prose.
_TWIN_SHARE = 0.1
# Headings that introduce comment or related-content sections.
_APPENDIX = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|responses|kommentare|commentaires|comentarios"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*",
    re.I,
)


class Layout:
    """A page's boilerplate (`furniture`) and `article` element sets, including descendants."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._elements, self._root = elements, elements[0]
        self._measure(blocks)
        self.furniture = self._with_descendants(
            {*self._marked(), *self._appendices(blocks)}
        )

        candidates = [block for block in blocks if block.element not in self.furniture]
        self._measure(candidates)
        self._core = self._widened(self._densest(candidates))
        self.article = self._with_descendants({self._core})
        self.headline = self._find_headline(candidates)

    def is_running_text(self, element: Element) -> bool:
        """Return whether this is a text element in the body flow, not in a standalone container."""
        parent = element.parent
        return element.tag in TEXT_TAGS and (
            parent is self._core or self._n_blocks[parent] > 2
        )

    def _measure(self, blocks: list[Block]) -> None:
        self._prose = self._totals((block.element, _prose(block)) for block in blocks)
        self._n_blocks = self._totals((block.element, 1) for block in blocks)
        self._headlines = self._totals(
            (b.element, 1) for b in blocks if b.element.tag == "h1"
        )

    def _marked(self) -> Iterator[Element]:
        """Yield boilerplate elements by role, excluding the article's own header and wrappers."""
        main_counts, article_counts = (
            self._totals((element, 1) for element in self._with_role(role))
            for role in (Role.MAIN, Role.ARTICLE)
        )
        in_article = self._with_descendants(self._with_role(Role.ARTICLE))
        in_content = self._with_descendants(self._with_role(Role.MAIN, Role.HINTED))
        paragraph_parents = {
            element.parent for element in self._elements if element.tag == "p"
        }

        for element in self._with_role(Role.FURNITURE, Role.HEADER, Role.ARTICLE):
            n_headlines = self._headlines[element]
            prose_ratio = self._share_of_prose(element, self._root)
            if element.role is Role.ARTICLE:
                # Treat a nested article as a comment unless it holds all of its parent's prose.
                has_all_prose = self._share_of_prose(element, element.parent) == 1
                is_exempt = element.parent not in in_article or n_headlines
                is_exempt = (
                    is_exempt or has_all_prose and element.parent.role is Role.ARTICLE
                )
            elif element.role is Role.HEADER:
                is_content_header = (
                    element in in_content or element.parent in paragraph_parents
                )
                has_all_headlines = 0 < n_headlines == self._headlines[element.parent]
                is_exempt = (
                    element in in_article or has_all_headlines and is_content_header
                )
            else:
                is_exempt = (
                    n_headlines
                    and prose_ratio > 0.5
                    or article_counts[element]
                    and prose_ratio > 0.99
                )
            if not is_exempt and not main_counts[element]:
                yield element

    def _appendices(self, blocks: list[Block]) -> Iterator[Element]:
        """Yield headings such as "3 comments" and the siblings in their section.

        A section ends at the next heading of the same or a higher level.
        """
        headings = {
            block.element
            for block in blocks
            if block.element.tag in HEADINGS - {"h1"}
            and _APPENDIX.fullmatch(block.text)
        }
        open_levels = {}
        for element in self._elements if headings else ():
            if element in headings:
                open_levels[element.parent] = element.tag
            elif element.tag in HEADINGS and element.tag <= open_levels.get(
                element.parent, ""
            ):
                del open_levels[element.parent]
            if element.parent in open_levels:
                yield element

    def _densest(self, blocks: list[Block]) -> Element:
        """Return the container with the highest prose score.

        Prose counts fully toward its nearest container and half toward that container's parent.
        If the page declares any articles with a headline, only those are considered.
        """
        articles = [
            element for element in self._elements if element.role is Role.ARTICLE
        ]
        if titled_articles := [
            element for element in articles if self._headlines[element]
        ]:
            return max(titled_articles, key=self._prose.__getitem__)

        nearest_container = {None: None}
        for element in self._elements:
            parent_container = nearest_container[element.parent]
            nearest_container[element] = (
                element if self._is_container(element) else parent_container
            )
        scores = Counter({self._root: 0.0})
        tag_counts = Counter()
        for block in blocks:
            container = nearest_container[block.element]
            scores[container] += _prose(block)
            scores[nearest_container[container.parent]] += _prose(block) / 2
            tag_counts[container, block.element.tag] += 1
        del scores[None]

        def weighted_score(element: Element) -> float:
            bonus = _ROLE_BONUS.get(element.role, 1.0)
            if self._headlines[element] and element is not self._root:
                bonus *= _HEADLINE_BONUS
            if tag_counts[element, "h1"] and tag_counts[element, "p"] > 1:
                bonus *= _HEADLINE_BONUS
            return scores[element] * bonus

        return max(scores, key=weighted_score)

    def _is_container(self, element: Element) -> bool:
        """Return whether this is a container, unlike a paragraph, list or single-block wrapper."""
        if element is self._root or element.role in _ROLE_BONUS:
            return element.tag not in HEADINGS and element.tag != "p"
        is_text = (
            element.tag != "td" and element.tag in TEXT_TAGS or element.tag in LIST_TAGS
        )
        return not is_text and self._n_blocks[element] > 1

    def _widened(self, core: Element) -> Element:
        """Expand from one part of an article, such as a section, to the whole article."""
        enclosing = core
        while enclosing and enclosing.role is not Role.ARTICLE:
            enclosing = enclosing.parent
        if (
            enclosing
            or core is self._root
            or self._headlines[core]
            and core.tag != "section"
        ):
            return enclosing or core
        n_similar_siblings = sum(
            self._share_of_prose(element, core) > _TWIN_SHARE
            and self._n_blocks[element] > 1
            for element in self._elements
            if (element.parent, element.tag, element.style)
            == (core.parent, core.tag, core.style)
        )
        return core.parent if n_similar_siblings > 1 and core.tag != "td" else core

    def _find_headline(self, blocks: list[Block]) -> Element | None:
        """Return the article's leading heading, falling back to the last `h1` before it."""
        headline = None
        for block in blocks:
            if block.element in self.article:
                return block.element if block.element.tag in HEADINGS else headline
            if block.element.tag == "h1":
                headline = block.element
        return headline

    def _share_of_prose(self, element: Element, reference: Element) -> float:
        return self._prose[element] / (self._prose[reference] or 1)

    def _with_role(self, *roles: Role) -> set[Element]:
        return {element for element in self._elements if element.role in roles}

    def _with_descendants(self, selected: set[Element]) -> set[Element]:
        for element in self._elements if selected else ():
            if element.parent in selected:
                selected.add(element)
        return selected

    def _totals(self, values: Iterable[tuple[Element, float]]) -> dict[Element, float]:
        """Sum the values over each element's subtree."""
        totals = dict.fromkeys(self._elements, 0)
        for element, value in values:
            totals[element] += value
        for element in self._elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
