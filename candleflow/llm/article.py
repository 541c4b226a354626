"""Structure-based extraction of the main article from a page's non-repeated text.

Repetition-based boilerplate detection misses reader comments and the template of a single-page
host. These rules never compare amounts of text, so a long comment thread is no more likely to be
classified as the article than a short one.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple


class BlockPosition(NamedTuple):
    """A block's index in the page (``number``) and its structural features from the parser."""

    number: int
    slot: int
    article: int
    in_main: bool
    is_title: bool
    is_long: bool


def select_article_blocks(
    blocks: list[BlockPosition], shared_depths: Sequence[int]
) -> list[BlockPosition]:
    """Return the remaining blocks that form the page's article, or all if none is identified.

    ``shared_depths`` is indexed by block number and also includes the removed blocks.
    """
    blocks = [block for block in blocks if block.in_main] or blocks
    article_blocks = [block for block in blocks if block.article]
    titles = [block for block in blocks if block.is_title and not block.article]
    body_candidates = [
        block for block in blocks if not titles or block.number > titles[0].number
    ]
    first_prose = _find_first_prose_block(body_candidates)
    text_start = (
        next((block for block in body_candidates if block.is_long), None)
        if titles
        else first_prose
    )

    # Article elements that have no prose and follow the start of the page's text are teasers.
    if article_blocks and (
        _find_first_prose_block(article_blocks)
        or not text_start
        or text_start.number >= article_blocks[0].number
    ):
        if titled_article_ids := {
            block.article for block in article_blocks if block.is_title
        }:
            return [
                block for block in article_blocks if block.article in titled_article_ids
            ]
        return [*titles[:1], *article_blocks]
    if not titles or not first_prose:
        return blocks
    last_index = max(
        titles[-1].number,
        *(block.number for block in body_candidates if block.slot == first_prose.slot),
    )
    enclosing_range = _find_enclosing_range(titles[0].number, last_index, shared_depths)
    return [block for block in blocks if block.number in enclosing_range]


def _find_first_prose_block(blocks: list[BlockPosition]) -> BlockPosition | None:
    """Return the first long block directly followed by a long block with the same slot, or None."""
    long_pairs = (
        (block, next_block)
        for block, next_block in pairwise(blocks)
        if block.is_long and next_block.is_long
    )
    return next(
        (block for block, next_block in long_pairs if block.slot == next_block.slot),
        None,
    )


def _find_enclosing_range(
    first_index: int, last_index: int, shared_depths: Sequence[int]
) -> range:
    """Return the range of block indices under the lowest common ancestor of two blocks."""
    ancestor_depth = min(shared_depths[first_index + 1 : last_index + 1])
    while first_index and shared_depths[first_index] >= ancestor_depth:
        first_index -= 1
    while (
        last_index + 1 < len(shared_depths)
        and shared_depths[last_index + 1] >= ancestor_depth
    ):
        last_index += 1
    return range(first_index, last_index + 1)
