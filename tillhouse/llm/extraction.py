"""Extract the main text of web pages using two-pass, rule-based boilerplate removal.

The first pass classifies each block independently by length, link density and stop word density.
The second resolves ambiguous blocks using their nearest good or bad neighbours. See
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Comments and notices can resemble article text, and an article can be a single line, so both passes
also use the article's location, taken from the markup or else inferred from the first-pass labels.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import with_struct_fields
from tillhouse.llm.html_blocks import HEADINGS, Block, parse_blocks
from tillhouse.llm.html_layout import locate_article, blank_comment_blocks
from tillhouse.llm.words import sanitize_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple(
    frozenset(words.split())
    for words in (
        """a an and are as at be but by for from had has have he his in is it not of on or she
        that the their they this to was we were which will with you""",
        """als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat
        im in ist mit nach nicht sich sie sind und von war wie wird zu""",
        """à au avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas plus
        pour que qui sa se son sont sur un une vous""",
        """a al como con de del el en es esta ha la las le lo los más no o para pero por que se
        sin su sus un una y""",
    )
)

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"
# Per-character weight of each label when scoring elements to locate the article.
_LABEL_WEIGHTS = {GOOD: 1, NEARLY_GOOD: 0.7, SHORT: 0.2, BAD: 0.1}


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    stop_words: Collection[frozenset[str]] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add ``text`` (the article extracted from ``html``) and ``n_chars`` (its code point count).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null pages and pages without an article yield an empty string.
    Pages are never truncated, and malformed markup never raises. Rows are processed independently,
    without a shuffle: duplicates are preserved and empty input gives empty output. Existing
    ``text`` and ``n_chars`` columns are overwritten, and all other columns pass through.
    """

    @F.arrow_udf("text string, n_chars long")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [extract_article(html.as_py(), thresholds) for html in html_batch]
        columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_chars"])

    return with_struct_fields(pages_df, extract(sanitize_text("html")))


def extract_article(html: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Extract the article text from a single HTML page."""
    blocks = blank_comment_blocks(parse_blocks(html), thresholds.short_length)
    stop_densities = _stop_word_densities(blocks, thresholds.stop_words)
    labels = [
        _classify_block(block, density, False, thresholds)
        for block, density in zip(blocks, stop_densities)
    ]
    weights = [
        (
            _LABEL_WEIGHTS[label] * len(block.text)
            if block.link_density <= thresholds.max_link_density
            else 0
        )
        for block, label in zip(blocks, labels)
    ]
    article_mask, nearby_mask = locate_article(blocks, weights)
    labelled_blocks = [
        (
            block,
            (
                _classify_block(block, density, True, thresholds)
                if in_article
                else label if is_nearby else BAD
            ),
            in_article,
        )
        for block, density, label, in_article, is_nearby in zip(
            blocks, stop_densities, labels, article_mask, nearby_mask
        )
        # Skip empty blocks in the article, such as ads, so they don't separate adjacent paragraphs.
        if block.text or not in_article
    ]
    preceding = _find_preceding_labels(labelled_blocks)
    following = _find_preceding_labels(reversed(labelled_blocks))[::-1]
    return "\n".join(
        block.text
        for (block, label, in_article), *neighbour_labels in zip(
            labelled_blocks, preceding, following
        )
        if _should_keep_block(block, label, in_article, *neighbour_labels)
    )


def _classify_block(
    block: Block, stop_density: float, in_article: bool, thresholds: BlockThresholds
) -> str:
    """Assign a block its first-pass label.

    Inside the article, low stop word density makes a block ambiguous rather than bad.
    """
    max_link_density = (
        thresholds.max_link_density_in_article
        if in_article
        else thresholds.max_link_density
    )
    is_article_headline = in_article and block.is_headline
    if not block.text or (
        block.link_density > max_link_density and not is_article_headline
    ):
        return BAD
    if len(block.text) < thresholds.short_length:
        return BAD if block.link_density and not in_article else SHORT
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) > thresholds.long_length
    ):
        return GOOD
    return (
        NEARLY_GOOD
        if in_article or stop_density >= thresholds.low_stop_density
        else BAD
    )


def _find_preceding_labels(
    labelled_blocks: Iterable[tuple[Block, str, bool]],
) -> list[tuple[str, str]]:
    """Return each block's nearest preceding good/bad label and nearest preceding non-short label.

    The page boundary counts as bad. The article boundary counts as good for blocks inside it.
    """
    preceding = []
    last_definite = BAD
    last_non_short = BAD
    was_in_article = False
    for _, label, in_article in labelled_blocks:
        if in_article != was_in_article:
            last_definite = last_non_short = GOOD if in_article else BAD
        preceding.append((last_definite, last_non_short))
        last_definite = label if label in (GOOD, BAD) else last_definite
        last_non_short = last_non_short if label == SHORT else label
        was_in_article = in_article
    return preceding


def _should_keep_block(
    block: Block, label: str, in_article: bool, preceding: tuple, following: tuple
) -> bool:
    """Decide whether to keep a block based on its own and its neighbours' labels (second pass)."""
    if label in (GOOD, BAD):
        return label == GOOD
    if GOOD not in (preceding[0], following[0]):
        return False
    if label == NEARLY_GOOD or in_article:
        return True
    is_title = (block.is_headline or block.element.tag in HEADINGS) and following[
        0
    ] == GOOD
    return is_title or BAD not in (preceding[1], following[1])


def _stop_word_densities(
    blocks: list[Block], stop_lists: Collection[frozenset[str]]
) -> list[float]:
    """Compute each block's stop word density, using the language with most matches on the page."""
    block_words = [
        block.text.lower().replace(",", " ").replace(".", " ").split()
        for block in blocks
    ]
    match_counts = (
        [sum(map(stop_words.__contains__, words)) for words in block_words]
        for stop_words in stop_lists
    )
    return [
        count / max(len(words), 1)
        for count, words in zip(max(match_counts, key=sum), block_words)
    ]
