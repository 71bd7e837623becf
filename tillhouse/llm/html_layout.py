"""Layout heuristics for locating the article and user comments on a page."""

import re
from collections import Counter
from dataclasses import replace
from itertools import compress

from tillhouse.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Element

# Matches a comment section heading in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments|kommentare|commentaires|comentarios)( ?\(\d+\))?:?",
    re.IGNORECASE,
)
# Score multiplier for an element that contains the headline.
_HEADLINE_FACTOR = 20


def blank_comment_blocks(blocks: list[Block], short_length: int) -> list[Block]:
    """Remove comment text not marked by a class, detected by section heading or author link."""
    half_page_size = sum(len(block.text) for block in blocks) / 2
    cleaned_blocks = []
    comment = None
    seen_headline = False
    seen_body = False
    for block in blocks:
        is_heading = block.element.tag in HEADINGS
        if seen_body and is_heading and _COMMENTS_HEADING.fullmatch(block.text):
            break
        if not (comment and comment.encloses(block.element)):
            is_byline = (
                block.link_density > 0
                and len(block.text) < short_length
                and not is_heading
            )
            container = block.container
            starts_container = (
                seen_body
                and not container.encloses(cleaned_blocks[-1].element)
                and container.size < half_page_size
            )
            comment = (
                container
                if is_byline and starts_container and container.tag in ("div", "li")
                else None
            )
        cleaned_blocks.append(replace(block, text="") if comment else block)
        seen_body |= seen_headline and bool(block.text) and not block.link_density
        seen_headline |= block.is_headline
    return cleaned_blocks


def locate_article(
    blocks: list[Block], weights: list[float]
) -> tuple[list[bool], list[bool]]:
    """Return masks of the article's blocks and of blocks eligible to join it on text quality.

    Explicit article markup takes precedence, falling back to the element with the highest total
    block weight. If a headline confirms it, only matching siblings and the lead are eligible.
    """
    content_elements = {
        element
        for block in compress(blocks, weights)
        for element in _get_content_ancestors(block)
    }
    if articles := {element for element in content_elements if element.tag != "main"}:
        articles = {element for element in articles if element.has_headline} or articles
        article_mask = [
            not articles.isdisjoint(_get_content_ancestors(block)) for block in blocks
        ]
        return _include_headline(blocks, article_mask), [False] * len(blocks)

    eligible_mask = [
        not content_elements or block.element.content is not None for block in blocks
    ]
    candidates = [i for i, weight in enumerate(weights) if weight and eligible_mask[i]]
    if not candidates:
        return [False] * len(blocks), eligible_mask
    headlines = [i for i in candidates if blocks[i].is_headline]
    headline_containers = {
        block.container for i in headlines for block in blocks[i : i + 2]
    }
    scores = Counter()
    for i in candidates:
        container = blocks[i].container
        scores[container] += weights[i] * (
            _HEADLINE_FACTOR if container in headline_containers else 1
        )
    [(article, _)] = scores.most_common(1)

    article_mask = [article.encloses(block.element) for block in blocks]
    if all(article_mask) and len(blocks) > 1 and not content_elements:
        # The container spans the whole page, so count only its own paragraphs and headings.
        article_mask = [
            b.element.tag in PROSE_TAGS and b.container is article for b in blocks
        ]
        return article_mask, [
            not headlines or i >= headlines[0] for i in range(len(blocks))
        ]
    article_start = article_mask.index(True)
    if article_headlines := [
        i for i in headlines if i < article_start or article_mask[i]
    ]:
        lead = range(article_headlines[-1], article_start)
        eligible_mask = [
            i in lead or b.container.is_twin_of(article) for i, b in enumerate(blocks)
        ]
    return _include_headline(blocks, article_mask), eligible_mask


def _get_content_ancestors(block: Block) -> list[Element]:
    """Return up to two nearest content elements that enclose the block, innermost first."""
    inner = block.element.content
    return list(filter(None, (inner, inner and inner.parent.content)))


def _include_headline(blocks: list[Block], article_mask: list[bool]) -> list[bool]:
    """Extend the mask to include a headline that immediately precedes the article."""
    headline_mask = (
        block.is_headline and in_article
        for block, in_article in zip(blocks, [*article_mask[1:], False])
    )
    return [
        in_article or is_title
        for in_article, is_title in zip(article_mask, headline_mask)
    ]
