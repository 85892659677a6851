"""Extract the main text of web pages by scoring their element trees.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and its score propagates
to its ancestors with decreasing weight. A container's score is discounted by its link density. The article consists
of the highest-scoring container and any siblings that appear to continue it. If that container is an article element
or is inside one, the whole element is selected and the element's siblings are considered instead.
"""

import re
import string
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sparkmarts.llm.arrays import iter_strings
from sparkmarts.llm.page_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextRun,
    parse_page,
)

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie
    cookies copyright disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Tokens that indicate main content, and prefixes of modifier classes, which do not identify an element's purpose.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())
_WORD_BOUNDARY = re.compile(r"[-_:]|(?<=[a-z])(?=[A-Z])")
# Elements that can be part of an article but are never its container.
_CONTENT_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody thead tr ul".split()
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for a container inside an article element or, failing that, with a content token in its class or id.
_ARTICLE_WEIGHT, _NAMED_WEIGHT = 4, 1.5
# Minimum fraction of the best score for siblings with and without the best container's tag and class, respectively.
_ALIKE_SHARE, _UNLIKE_SHARE = 0.2, 0.75
_MENU_LINK_DENSITY = 0.7
# A block counts as prose if it is at least this long or ends with sentence-ending punctuation.
_MIN_PROSE_LENGTH = 80
_SENTENCE_END = re.compile(r"""[.!?…。！？؟।]["'”“’»«)」]*$""")


def extract_main_text(html: Column | str) -> Column:
    """Apply :func:`article_text` to each full page without a shuffle. A null page yields an empty string."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(article_text, iter_strings(pages)), pa.string())

    return extract(html)


def article_text(html: str) -> str:
    """Extract the article, excluding menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments.

    Blocks are returned in document order, one per line, with whitespace collapsed. Duplicate blocks are kept. An empty
    or boilerplate-only page yields an empty string. If containers have equal scores, the first is selected.
    """
    elements, runs = parse_page(html)
    is_boilerplate = _flag_boilerplate(elements, runs)
    blocks = _blocks(elements, [run for run in runs if not is_boilerplate[run.element]])
    tree = _ScoredTree(elements, blocks)
    in_article = tree.article() if blocks else []
    return "\n".join(block.text for block in blocks if in_article[block.element])


@dataclass(frozen=True)
class _Block:
    text: str
    element: int
    link_length: int

    @property
    def points(self) -> float:
        return (
            min(len(self.text) / 25, 1)
            + min(len(self.text) / 100, 3)
            + sum(map(self.text.count, ",，、،"))
        )

    @property
    def is_prose(self) -> bool:
        return len(self.text) >= _MIN_PROSE_LENGTH or bool(
            _SENTENCE_END.search(self.text)
        )


def _blocks(elements: list[Element], runs: list[TextRun]) -> list[_Block]:
    enclosing_blocks = [0]
    for index, element in enumerate(elements[1:], 1):
        enclosing_blocks.append(
            index if element.tag in BLOCK_TAGS else enclosing_blocks[element.parent]
        )
    blocks = []
    for _, block_runs in groupby(runs, lambda run: run.block):
        block_runs = list(block_runs)
        if text := " ".join("".join(run.text for run in block_runs).split()):
            link_length = sum(
                len(" ".join(run.text.split())) for run in block_runs if run.is_link
            )
            blocks.append(
                _Block(text, enclosing_blocks[block_runs[0].element], link_length)
            )
    return blocks


def _tokenize_element_names(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    tokenized_names = (
        [token.lower().rstrip(string.digits) for token in _WORD_BOUNDARY.split(name)]
        for name in names
    )
    return {
        token
        for tokens in tokenized_names
        if tokens[0] not in _MODIFIER_PREFIXES
        for token in tokens
    }


def _subtree_sums(
    elements: list[Element], values: list[tuple[int, float]]
) -> list[float]:
    """Sum the (element index, value) pairs over each element's subtree, including the element itself."""
    totals = [0] * len(elements)
    for index, value in values:
        totals[index] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _flag_boilerplate(elements: list[Element], runs: list[TextRun]) -> list[bool]:
    """Return a mask of boilerplate elements and their descendants.

    Forms, layout containers and unclosed elements that wrap the article are exempt, as is the title in its header.
    """
    text_lengths = _subtree_sums(
        elements, [(run.element, len(run.text.strip())) for run in runs]
    )
    main_counts, article_counts, title_counts, paragraph_counts = (
        _subtree_sums(
            elements,
            [
                (index, 1)
                for index, element in enumerate(elements)
                if element.tag == tag
            ],
        )
        for tag in ("main", "article", "h1", "p")
    )
    flags = [False]
    enclosing_articles = _find_enclosing_elements(elements, "article")
    for index, element in enumerate(elements[1:], 1):
        # Ignore a heading's class and id: they are derived from its text, which may contain any word.
        tokens = (
            set() if element.tag in HEADING_TAGS else _tokenize_element_names(element)
        )
        parent_article = enclosing_articles[element.parent]
        matches_tag_or_role = (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
        )
        is_nested = (
            enclosing_articles[index] == index
            and parent_article
            and title_counts[parent_article] > title_counts[index]
        )
        is_comment = is_nested or tokens & _COMMENT_WORDS
        has_most_content = (
            title_counts[index]
            and paragraph_counts[index]
            and 2 * text_lengths[index] > text_lengths[0]
        )
        may_wrap = not is_comment and (
            not matches_tag_or_role or element.tag == "form" or article_counts[index]
        )
        wraps_article = main_counts[index] or (may_wrap and has_most_content)
        is_boilerplate = (
            bool(matches_tag_or_role or is_comment or tokens & _BOILERPLATE_WORDS)
            and not wraps_article
        )
        flags.append(
            flags[parent_article]
            if element.tag == "h1" and parent_article
            else flags[element.parent] or is_boilerplate
        )
    return flags


class _ScoredTree:
    def __init__(self, elements: list[Element], blocks: list[_Block]) -> None:
        self._elements, self._blocks = elements, blocks
        self._length = _subtree_sums(
            elements, [(block.element, len(block.text)) for block in blocks]
        )
        link_lengths = _subtree_sums(
            elements, [(block.element, block.link_length) for block in blocks]
        )
        self._link_density = [
            link_length / (length or 1)
            for link_length, length in zip(link_lengths, self._length)
        ]
        self._article = _find_enclosing_elements(elements, "article")
        self._main = _find_enclosing_elements(elements, "main")
        self._received = self._points(blocks)
        self._scores = {
            index: self._score(index, bool(self._article[index]))
            for index in self._received
        }

    def article(self) -> list[bool]:
        """Return a mask of the elements in the article. Containers within a ``main`` element take precedence."""
        best = max(
            self._scores, key=lambda index: (self._main[index] > 0, self._scores[index])
        )
        selected = (
            self._article_with_siblings(best)
            if self._article[best]
            else self._with_siblings(best)
        )
        in_article = [0 in selected]
        for index, element in enumerate(self._elements[1:], 1):
            in_article.append(
                (index in selected or in_article[element.parent])
                and not self._is_menu(index)
            )
        return in_article

    def _points(self, blocks: list[_Block]) -> Counter[int]:
        """Propagate block scores to ancestors. A block counts double in its own container if an ``h1`` shares it."""
        title_containers = {
            self._container(block.element)
            for block in blocks
            if self._elements[block.element].tag == "h1"
        }
        scores = Counter()
        for block in blocks:
            container = self._container(block.element)
            block_score = block.points
            scores[container] += block_score * (container in title_containers)
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                scores[container] += weight * block_score
                if not container:
                    break
                container = self._container(self._elements[container].parent)
        return scores

    def _container(self, index: int) -> int:
        while self._elements[index].tag in _CONTENT_BLOCK_TAGS:
            index = self._elements[index].parent
        return index

    def _score(self, index: int, as_article: bool = False) -> float:
        name_weight = (
            _NAMED_WEIGHT
            if _tokenize_element_names(self._elements[index]) & _CONTENT_WORDS
            else 1
        )
        weight = (_ARTICLE_WEIGHT if as_article else name_weight) * (
            1 - self._link_density[index]
        )
        return self._received[index] * weight

    def _with_siblings(self, best: int) -> set[int]:
        """Select the outermost wrapper of ``best`` and any of its siblings that continue the article."""
        wrapper, containers = self._siblings(best)
        return {wrapper} | {
            index
            for index, container in containers.items()
            if self._continues(
                container, best, self._scores.get(container, 0), self._scores[best]
            )
        }

    def _article_with_siblings(self, best: int) -> set[int]:
        """Like :meth:`_with_siblings`, for the article element enclosing ``best``, scored without the article weight.

        The markup identifies the article explicitly, so leading and trailing labels such as "Ad" are trimmed.
        """
        article = self._article[best]
        wrapper, containers = self._siblings(article)
        # An article element's score is the maximum over its containers at any depth.
        max_scores = Counter()
        for index in self._received:
            max_scores[self._article[index]] = max(
                max_scores[self._article[index]], self._score(index)
            )
        prose_counts = _subtree_sums(
            self._elements, [(block.element, block.is_prose) for block in self._blocks]
        )
        tags = [element.tag for element in self._elements]
        title_counts = _subtree_sums(
            self._elements,
            [(block.element, tags[block.element] == "h1") for block in self._blocks],
        )

        def continues_article(index: int) -> bool:
            container = containers[index]
            enclosing_article = self._article[containers[index]]
            if enclosing_article >= index:
                return self._continues(
                    enclosing_article,
                    article,
                    max_scores[enclosing_article],
                    max_scores[article],
                )
            # If the article has no title, a preceding sibling with a title and lead paragraph qualifies at any length.
            if (
                index < wrapper
                and title_counts[index]
                and prose_counts[index]
                and not title_counts[wrapper]
            ):
                return self._link_density[index] < 0.5
            return self._continues(
                container, article, self._score(container), max_scores[article]
            )

        selected = {wrapper} | {
            index
            for index in containers
            if self._length[index] and continues_article(index)
        }
        body = {wrapper} | {
            index
            for index in selected
            if prose_counts[index] or tags[index] not in PARAGRAPH_TAGS
        }
        first = min(body | {index for index in selected if tags[index] in HEADING_TAGS})
        last = max(body)
        return {index for index in selected if first <= index <= last}

    def _siblings(self, element_index: int) -> tuple[int, dict[int, int]]:
        """Return the element's outermost wrapper and a map from it and its siblings to their innermost containers."""
        wrapper = element_index
        while (
            wrapper
            and self._length[self._elements[wrapper].parent] == self._length[wrapper]
        ):
            wrapper = self._elements[wrapper].parent
        if not wrapper:
            return 0, {}
        # Represent each element by the innermost container that holds all of its text.
        containers = list(range(len(self._elements)))
        for index, element in reversed(list(enumerate(self._elements))[1:]):
            if (
                self._length[index] == self._length[element.parent]
                and element.tag not in _CONTENT_BLOCK_TAGS
            ):
                containers[element.parent] = containers[index]
        parent = self._elements[wrapper].parent
        siblings = (
            index
            for index, element in enumerate(self._elements)
            if index and element.parent == parent
        )
        return wrapper, {index: containers[index] for index in siblings}

    def _continues(
        self, index: int, best: int, score: float, best_score: float
    ) -> bool:
        element = self._elements[index]
        best_element = self._elements[best]
        if element.tag in _CONTENT_BLOCK_TAGS:
            return self._link_density[index] < 0.5
        is_similar = element.tag == best_element.tag and element.attributes.get(
            "class"
        ) == best_element.attributes.get("class")
        min_score = (_ALIKE_SHARE if is_similar else _UNLIKE_SHARE) * best_score
        return score >= min_score or (is_similar and element.tag == "section")

    def _is_menu(self, index: int) -> bool:
        is_container = self._elements[index].tag in (
            "div",
            "section",
            "table",
            "ul",
            "ol",
        )
        return is_container and self._link_density[index] > _MENU_LINK_DENSITY


def _find_enclosing_elements(elements: list[Element], tag_or_role: str) -> list[int]:
    """Return the index of each element's nearest ancestor-or-self with the given tag or role, or 0 if there is none."""
    enclosing = [0]
    for index, element in enumerate(elements[1:], 1):
        enclosing.append(
            index
            if tag_or_role in (element.tag, element.attributes.get("role"))
            else enclosing[element.parent]
        )
    return enclosing
