"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density. The second labels
undecided blocks from their nearest decided neighbours. Unambiguous markup is also used: menus and similar elements are
boilerplate, and if a page marks its article, extraction is restricted to it. An element whose name only suggests
boilerplate is excluded only if the rules find no content inside it.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame

from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.html_blocks import HEADING_TAGS, Block, ContentMarker, Page
from firmatlas.llm.words import as_strings

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his in is it not of on or she that the they this to was we
    were which with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie sind und von wir zu
    au avec ce dans de du elle en est et il je la le les ne nous par pas pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y
    ao com da do dos e em mais mas na não o os um uma""".split()
)

_PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote"})
_CONTAINER_TAGS = frozenset({"div", "center"})
_SENTENCE_TERMINATORS = frozenset(".?。।؟")


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds: lengths in characters, densities as fractions of words or characters."""

    short: int = 70
    long: int = 200
    some_stop_words: float = 0.10
    many_stop_words: float = 0.18
    most_links: float = 0.5
    stop_words: Collection[str] = STOP_WORDS


class BlockLabel(Enum):
    """First-pass classification of a block. Only ``CONTENT`` and ``BOILERPLATE`` are final."""

    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    LIKELY = "likely content"
    SHORT = "too short to tell"


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text`` (the content blocks of ``html``, one per line in page order) and ``n_chars`` (its code point count).

    Character references are decoded and whitespace within a block is collapsed to single spaces. Null, empty and
    boilerplate-only pages yield an empty string. Rows are processed independently, with no limit on length or nesting
    depth. Empty input yields empty output.
    """

    def extract_batch(html_batch: pa.Array) -> tuple:
        texts = [extract_page_text(html, rules) for html in as_strings(html_batch)]
        return texts, [len(text) for text in texts]

    return add_arrow_columns(
        pages, [as_string_column("html")], extract_batch, "text string, n_chars bigint"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single HTML page."""
    page = Page(html)
    eligible, marker = _find_eligible_elements(page, rules)
    blocks = _filter_eligible_blocks(page.blocks, eligible) if marker else page.blocks
    tags = [page.elements[block.element].tag for block in blocks]
    candidate_mask = [
        eligible[block.element]
        and block.link_chars <= rules.most_links * len(block.text)
        for block in blocks
    ]
    labels = [
        (
            _classify_block(
                block.text, _has_prose_markup(block.text, tag, marker), rules
            )
            if is_candidate
            else BlockLabel.BOILERPLATE
        )
        for block, tag, is_candidate in zip(blocks, tags, candidate_mask)
    ]
    if not marker and BlockLabel.CONTENT not in labels and any(candidate_mask):
        # A page without long prose can still have main text, so use the best candidate block as a seed.
        scores = [
            (is_candidate, label is BlockLabel.LIKELY, len(block.text))
            for is_candidate, label, block in zip(candidate_mask, labels, blocks)
        ]
        labels[scores.index(max(scores))] = BlockLabel.CONTENT
    content_mask = _resolve_labels_from_neighbours(
        blocks,
        tags,
        labels,
        edge=BlockLabel.CONTENT if marker else BlockLabel.BOILERPLATE,
    )
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _has_prose_markup(text: str, tag: str, marker: ContentMarker) -> bool:
    """Return whether the block is marked up as prose.

    Such a block may be in a language with no stop word list, so low stop word density leaves it undecided.
    """
    if marker is ContentMarker.ARTICLE and tag not in _CONTAINER_TAGS:
        return True
    return (
        tag in _PARAGRAPH_TAGS or marker > ContentMarker.NONE
    ) and not _SENTENCE_TERMINATORS.isdisjoint(text)


def _classify_block(text: str, has_prose_markup: bool, rules: BlockRules) -> BlockLabel:
    if len(text) < rules.short:
        return BlockLabel.SHORT
    words = text.lower().replace(",", " ").replace(".", " ").split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density >= rules.many_stop_words and len(text) >= rules.long:
        return BlockLabel.CONTENT
    return (
        BlockLabel.LIKELY
        if has_prose_markup or stop_word_density >= rules.some_stop_words
        else BlockLabel.BOILERPLATE
    )


def _resolve_labels_from_neighbours(
    blocks: Sequence[Block],
    tags: Sequence[str],
    labels: Sequence[BlockLabel],
    edge: BlockLabel,
) -> Iterator[bool]:
    """Yield whether each block is content. If its neighbours disagree, use the one closer in the DOM tree."""
    inner_depths = [block.kinship for block in blocks[1:]]
    ancestor_depths = [
        min(inner_depths, default=0),
        *inner_depths,
        min(inner_depths, default=0),
    ]
    preceding = _find_nearest_decided_labels(labels, ancestor_depths[:-1], edge)
    following = _find_nearest_decided_labels(
        labels[::-1], ancestor_depths[:0:-1], edge
    )[::-1]
    content_tags = {
        tag for tag, label in zip(tags, labels) if label is BlockLabel.CONTENT
    } & _PARAGRAPH_TAGS
    for tag, label, (prev_label, prev_depth), (next_label, next_depth) in zip(
        tags, labels, preceding, following
    ):
        if label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            yield label is BlockLabel.CONTENT
        elif prev_label is next_label or prev_depth != next_depth:
            yield (
                prev_label if prev_depth > next_depth else next_label
            ) is BlockLabel.CONTENT
        else:
            is_content_heading = (
                tag in HEADING_TAGS and next_label is BlockLabel.CONTENT
            )
            yield edge is BlockLabel.CONTENT or label is BlockLabel.LIKELY or is_content_heading or tag in content_tags


def _find_nearest_decided_labels(
    labels: Sequence[BlockLabel], ancestor_depths: Sequence[int], edge: BlockLabel
) -> list[tuple[BlockLabel, int]]:
    """For each block, return the label of the previous decided block and the depth of their lowest common ancestor."""
    nearest = []
    last_decided = edge
    common_depth = max(ancestor_depths)
    for label, depth in zip(labels, ancestor_depths):
        common_depth = min(common_depth, depth)
        nearest.append((last_decided, common_depth))
        if label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            last_decided, common_depth = label, float("inf")
    return nearest


def _filter_eligible_blocks(
    blocks: Sequence[Block], eligible: Sequence[bool]
) -> list[Block]:
    """Keep the blocks of eligible elements, recomputing the common ancestor depth between adjacent blocks."""
    eligible_blocks, common_depth = [], 0
    for block in blocks:
        common_depth = min(common_depth, block.kinship)
        if eligible[block.element]:
            eligible_blocks.append(
                Block(block.text, block.link_chars, block.element, common_depth)
            )
            common_depth = float("inf")
    return eligible_blocks


def _find_eligible_elements(
    page: Page, rules: BlockRules
) -> tuple[list[bool], ContentMarker]:
    """Return a mask of the elements that may hold content, and the marker that identifies the article, if any.

    A marker is trusted if it covers the headline or at least a quarter of the non-boilerplate, non-link text.
    """
    eligible = _filter_suspect_elements(page, _non_boilerplate_mask(page), rules)
    text_sizes = [
        (block.element, len(block.text) - block.link_chars)
        for block in page.blocks
        if eligible[block.element]
    ]
    for marker in sorted(
        {element.marker for element in page.elements} - {ContentMarker.NONE},
        reverse=True,
    ):
        containers = [0] * len(page.elements)
        for index, element in enumerate(page.elements):
            containers[index] = eligible[index] and (
                index if element.marker is marker else containers[element.parent]
            )
        covered = [
            (containers[i], page.elements[i].tag, size)
            for i, size in text_sizes
            if containers[i] and size
        ]
        has_headline = marker > ContentMarker.NAME and any(
            tag == "h1" for _, tag, _ in covered
        )
        if has_headline or 0 < sum(size for _, size in text_sizes) <= 4 * sum(
            size for *_, size in covered
        ):
            primary_article = (
                _find_primary_article(covered)
                if marker is ContentMarker.ARTICLE
                else None
            )
            return [
                container == primary_article if primary_article else bool(container)
                for container in containers
            ], marker
    return eligible, ContentMarker.NONE


def _find_primary_article(blocks: Sequence[tuple[int, str, int]]) -> int:
    """Return the article with the headline, or else the first one at least half the size of the largest.

    The other articles are assumed to be comments and teasers.
    """
    sizes = Counter()
    for article, _, size in blocks:
        sizes[article] += size
    headline_articles = (article for article, tag, _ in blocks if tag == "h1")
    max_size = max(sizes.values())
    return next(headline_articles, None) or next(
        article for article, size in sizes.items() if 2 * size >= max_size
    )


def _filter_suspect_elements(
    page: Page, eligible: list[bool], rules: BlockRules
) -> list[bool]:
    """Update ``eligible`` in place to exclude suspected boilerplate elements with no content, and return it."""
    if not any(element.suspect for element in page.elements):
        return eligible
    has_content = [False] * len(eligible)
    for block in page.blocks:
        is_prose = eligible[
            block.element
        ] and block.link_chars <= rules.most_links * len(block.text)
        has_content[block.element] |= is_prose and _classify_block(
            block.text, False, rules
        ) in (BlockLabel.CONTENT, BlockLabel.LIKELY)
    for index in range(len(eligible) - 1, 0, -1):
        has_content[page.elements[index].parent] |= has_content[index]
    for index, element in enumerate(page.elements):
        eligible[index] &= eligible[element.parent] and (
            has_content[index] or not element.suspect
        )
    return eligible


def _non_boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the elements outside boilerplate markup.

    An element is not boilerplate if it wraps the main element, or the headline, a paragraph and most of the text.
    """
    elements = page.elements
    sizes = [0] * len(elements)
    has_main = [element.marker is ContentMarker.MAIN for element in elements]
    has_headline, has_paragraph = (
        [element.tag == tag for element in elements] for tag in ("h1", "p")
    )
    for block in page.blocks:
        sizes[block.element] += len(block.text) - block.link_chars
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        sizes[parent] += sizes[index]
        for flags in (has_main, has_headline, has_paragraph):
            flags[parent] |= flags[index]
    eligible = [True] * len(elements)
    for index, element in enumerate(elements):
        wraps_content = has_main[index] or (
            has_headline[index] and has_paragraph[index] and 2 * sizes[index] > sizes[0]
        )
        eligible[index] = eligible[element.parent] and (
            wraps_content or not element.furniture
        )
    return eligible
