"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by its length, stop word density
and link density. Blocks with too little evidence remain undecided. In the second
pass they inherit the label of the nearest decided block, because content and
boilerplate both tend to be contiguous (Pomikálek, "Removing Boilerplate and
Duplicate Content from Web Corpora", 2011).

These passes alone cannot distinguish reader comments or sidebars from the article, since all
are prose. The page outline is therefore used to correct labels between the two passes.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise, takewhile
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.frames import map_text_batches, with_struct_fields
from chalkline.llm.html_blocks import HEADINGS, Block, parse_blocks
from chalkline.llm.page_outline import find_ads_and_comments, find_text_under_headline

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we were
    which with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et être il la le les ne par pas pour que qui sur un une à
    al como con del el las lo los no para por se su una y
    """.split())

_CONTENT, _HEADLINE, _BOILERPLATE = _DECIDED = "content", "headline", "boilerplate"
# An inset, such as an ad inside the article, is dropped without passing its label to neighbouring blocks.
_LIKELY = "likely"
_SHORT = "short"
_INSET = "inset"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters. Densities are fractions of a block's words (stop words) or characters (links).
    If ``use_outline`` is false, outline corrections are skipped and only the two passes run.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS
    use_outline: bool = True


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), *, html: str = "html"
) -> DataFrame:
    """Add each page's article as ``text``, along with ``n_blocks`` and ``n_content_blocks``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader
    comments are removed based on their markup, or failing that, their label or position
    relative to the article. Character references are decoded, whitespace is collapsed,
    and blocks are joined with a single space in document order.

    Each row is parsed independently and in full, without a shuffle. A page that is null, empty
    or has no content yields an empty string; a truncated page yields the available text. Existing
    columns are preserved unless they share a name with an output column. Empty input gives empty output.
    """

    def extract_page(page: str) -> dict:
        blocks = list(parse_blocks(page))
        content = [
            block.text
            for block, keep in zip(blocks, classify_blocks(blocks, rules))
            if keep
        ]
        return {
            "text": " ".join(content),
            "n_blocks": len(blocks),
            "n_content_blocks": len(content),
        }

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([extract_page(page) for page in batch.to_pylist()])

    return with_struct_fields(
        pages,
        map_text_batches(
            extract_batch, "text string, n_blocks long, n_content_blocks long", html
        ),
    )


def classify_blocks(
    blocks: Sequence[Block], rules: BlockRules = BlockRules()
) -> list[bool]:
    """Return whether each block of a page is content."""
    labels = [classify_context_free(block, rules) for block in blocks]
    article_indices = ()
    if rules.use_outline:
        labels, article_indices = _apply_outline_corrections(blocks, labels, rules)
    return _classify_by_context(blocks, labels, article_indices)


def classify_context_free(block: Block, rules: BlockRules = BlockRules()) -> str:
    """Label a block as ``content``, ``headline`` or ``boilerplate``, or as ``likely`` or ``short`` if undecided."""
    if block.link_density > rules.max_link_density or "©" in block.text:
        return _BOILERPLATE
    if block.element == "h1":
        return _HEADLINE
    if block.element in HEADINGS:
        return _SHORT
    if len(block.text) < rules.short_length:
        return _BOILERPLATE if block.link_density else _SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return _CONTENT
    return _LIKELY if stop_density >= rules.low_stop_density else _BOILERPLATE


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], article_indices: Container[int]
) -> list[bool]:
    """Classify each undecided block like the previous or next decided block, whichever shares more DOM ancestors.

    If the two are tied and disagree, content extends to the farthest likely block, or all the way to the
    boilerplate for blocks in ``article_indices``. A heading is classified with the block that follows it.
    """
    # Treat the page boundaries as boilerplate at the page's minimum shared depth.
    depths = [block.shared_depth for block in blocks[1:]]
    depths = [min(depths, default=0), *depths, min(depths, default=0)]
    is_content = [label in (_CONTENT, _HEADLINE) for label in labels] + [False]
    decided_indices = [
        -1,
        *(i for i, label in enumerate(labels) if label in _DECIDED),
        len(labels),
    ]
    for prev_idx, next_idx in pairwise(decided_indices):
        undecided_indices = range(prev_idx + 1, next_idx)
        likely_indices = [i for i in undecided_indices if labels[i] == _LIKELY]
        prev_depths = accumulate((depths[i] for i in undecided_indices), min)
        next_depths = list(
            accumulate((depths[i + 1] for i in reversed(undecided_indices)), min)
        )[::-1]
        for i, prev_depth, next_depth in zip(
            undecided_indices, prev_depths, next_depths
        ):
            if prev_depth != next_depth or is_content[prev_idx] == is_content[next_idx]:
                is_content[i] = is_content[
                    prev_idx if prev_depth > next_depth else next_idx
                ]
            else:
                in_content_span = bool(likely_indices) and (
                    i <= likely_indices[-1]
                    if is_content[prev_idx]
                    else i >= likely_indices[0]
                )
                is_content[i] = in_content_span or i in article_indices
            is_content[i] &= labels[i] != _INSET
    last_content_idx = max((i for i, keep in enumerate(is_content) if keep), default=0)
    for i in reversed(range(len(blocks) - 1)):
        if blocks[i].element in HEADINGS and labels[i] == _SHORT:
            is_content[i] = is_content[i + 1] or (
                is_content[i] and i < last_content_idx
            )
    return is_content[:-1]


def _may_be_content(block: Block, rules: BlockRules) -> bool:
    is_headline = block.element == "h1" and (block.article > 0 or block.in_main)
    return not block.furniture and (
        block.link_density <= rules.max_link_density or is_headline
    )


def _apply_outline_corrections(
    blocks: Sequence[Block], labels: Sequence[str], rules: BlockRules
) -> tuple[list[str], Container]:
    """Return the labels corrected using the page outline, and the indices of the article's blocks.

    Blocks in a boilerplate container (``furniture``) or far from the article are boilerplate. Inside the
    article, likely blocks become content and only link density makes a block boilerplate, since tables and
    quotations often lack stop words. If most of the article lacks them, it is assumed to be in another
    language and is still treated as content.
    """
    blocks = _unmark_false_boilerplate(blocks, labels)
    inset_indices = find_ads_and_comments(blocks)
    blocks = [
        block._replace(furniture=1) if i in inset_indices else block
        for i, block in enumerate(blocks)
    ]
    article_indices, nearby_indices = _locate_article(blocks, labels, rules)
    length_by_label = Counter()
    for i in article_indices:
        length_by_label[labels[i]] += len(blocks[i].text) * _may_be_content(
            blocks[i], rules
        )
    prose_length = length_by_label[_CONTENT] + length_by_label[_LIKELY]

    def correct_label(i: int, block: Block, label: str) -> str:
        if i not in article_indices:
            return (
                _BOILERPLATE
                if block.furniture or i not in nearby_indices
                else _SHORT if label == _HEADLINE else label
            )
        if not _may_be_content(block, rules):
            return _INSET if block.furniture else _BOILERPLATE
        if block.element == "h1":
            return _HEADLINE
        if label == _BOILERPLATE:
            return _CONTENT if length_by_label[_BOILERPLATE] > prose_length else _SHORT
        return (
            _SHORT
            if label == _SHORT and length_by_label[_SHORT] < length_by_label.total()
            else _CONTENT
        )

    return [
        correct_label(i, *pair) for i, pair in enumerate(zip(blocks, labels))
    ], article_indices


def _unmark_false_boilerplate(
    blocks: Sequence[Block], labels: Sequence[str]
) -> Sequence[Block]:
    """Clear the ``furniture`` flag of a container, such as a form or "sidebar layout", that only wraps the page.

    A wrapper holds most of the paragraph text plus a title or an article. The flag is left in place if there
    is an article outside it: either text with article markup or prose directly under a headline.
    """
    length_by_container = Counter()
    for block, label in zip(blocks, labels):
        length_by_container[block.furniture] += len(block.text) * (
            block.element == "p" or label in (_CONTENT, _LIKELY)
        )
    titled_containers = {
        block.furniture
        for block in blocks
        if block.element in ("h1", "h2") or block.article
    }
    wrapper = max(titled_containers, key=length_by_container.get, default=0)
    has_article_outside = any(
        (block.article and block.element not in HEADINGS and label != _BOILERPLATE)
        or (
            label in (_CONTENT, _LIKELY)
            and prev_block.element == "h1"
            and not prev_block.furniture
        )
        for prev_block, block, label in zip([*blocks[:1], *blocks], blocks, labels)
        if not block.furniture
    )
    if (
        has_article_outside
        or 2 * length_by_container[wrapper] <= length_by_container.total()
    ):
        return blocks
    return [
        block._replace(furniture=0) if block.furniture == wrapper else block
        for block in blocks
    ]


def _locate_article(
    blocks: Sequence[Block], labels: Sequence[str], rules: BlockRules
) -> tuple[Container, Container]:
    """Return the indices of the article's blocks and of nearby blocks that may qualify as content on their own.

    Without trusted article markup, fall back to the text under the headline. Failing that, use the span from
    the first to the last paragraph of the element with the most prose, and treat all other blocks as nearby.
    A single untrusted article element is treated as a teaser if it has no prose, and as ordinary text otherwise.
    """
    is_usable = [_may_be_content(block, rules) for block in blocks]
    candidates = list(compress(zip(blocks, labels), is_usable))
    prose_lengths = Counter()
    paragraph_lengths = Counter()
    for block, label in candidates:
        if not block.article and "©" not in block.text:
            prose_lengths[block.parent] += len(block.text) * (
                label in (_CONTENT, _LIKELY)
            )
            paragraph_lengths[block.parent] += len(block.text) * (block.element == "p")
    article_blocks = [block for block, _ in candidates if block.article]
    if trusted_ids := _select_trusted_articles(
        article_blocks, (prose_lengths | paragraph_lengths).total()
    ):
        article_indices = {
            i for i, block in enumerate(blocks) if block.article in trusted_ids
        }
        return article_indices, _find_blocks_near_article_markup(
            blocks,
            labels,
            [i for i in article_indices if is_usable[i]],
            max(article_indices) + 1,
        )

    article_ids = {block.article for block in article_blocks}
    is_plain_text = len(article_ids) == 1 and any(
        len(block.text) >= rules.short_length for block in article_blocks
    )
    plain_text_indices = {
        i
        for i, block in enumerate(blocks)
        if is_plain_text and block.article in article_ids
    }
    has_main = any(block.in_main for block, _ in candidates)
    in_scope = [
        (not block.article or i in plain_text_indices)
        and (block.in_main if has_main else "©" not in block.text)
        for i, block in enumerate(blocks)
    ]
    is_usable = list(map(and_, is_usable, in_scope))
    is_long = (
        len(block.text) >= rules.short_length and block.element not in HEADINGS
        for block in blocks
    )
    article_span, nearby_indices = find_text_under_headline(
        blocks, is_usable, list(map(and_, is_usable, is_long))
    )
    if article_span or has_main:
        in_scope_indices = set(compress(range(len(blocks)), in_scope))
        return (
            in_scope_indices.intersection(article_span or in_scope_indices),
            in_scope_indices.intersection(nearby_indices) | plain_text_indices,
        )

    best_parent = max(
        prose_lengths,
        key=lambda parent: prose_lengths[parent] + paragraph_lengths[parent],
        default=None,
    )
    paragraph_indices = [
        i
        for i, block in enumerate(blocks)
        if block.parent == best_parent and block.element == "p"
    ]
    return (
        range(paragraph_indices[0], paragraph_indices[-1] + 1)
        if paragraph_indices
        else ()
    ), range(len(blocks))


def _find_blocks_near_article_markup(
    blocks: Sequence[Block],
    labels: Sequence[str],
    article_indices: Sequence[int],
    end: int,
) -> set[int]:
    """Return the indices of blocks outside article markup that may still be content.

    The article's text is at ``article_indices`` and its markup stops before ``end``. All unmarked blocks
    qualify, unless the article contains the headline and no unmarked multi-paragraph body is longer than it.
    In that case sidebars and notices are excluded by position: only prose that directly continues the
    article's prose qualifies.
    """
    unmarked_indices = {i for i, block in enumerate(blocks) if not block.article}
    prose_indices = {
        i for i, label in enumerate(labels) if label in (_CONTENT, _LIKELY)
    }
    lengths_by_parent = defaultdict(list)
    for i in unmarked_indices & prose_indices:
        lengths_by_parent[blocks[i].parent].append(len(blocks[i].text))
    article_length = sum(len(blocks[i].text) for i in article_indices)
    has_longer_body = any(
        len(lengths) > 1 and sum(lengths) > article_length
        for lengths in lengths_by_parent.values()
    )
    if has_longer_body or all(blocks[i].element != "h1" for i in article_indices):
        return unmarked_indices
    return (
        set()
        if prose_indices.isdisjoint(article_indices)
        else set(
            takewhile(
                (unmarked_indices & prose_indices).__contains__, range(end, len(blocks))
            )
        )
    )


def _select_trusted_articles(
    article_blocks: Sequence[Block], outside_prose_length: int
) -> set[int]:
    """Return the ids of the article elements to trust, since teasers and comments also use article markup.

    Prefer those with both a headline and body text. Otherwise trust all of them, even if there is
    only one, provided their combined text is longer than the prose outside them.
    """
    ids_with_text = {
        block.article for block in article_blocks if block.element not in HEADINGS
    }
    if complete_ids := ids_with_text & {
        block.article for block in article_blocks if block.element == "h1"
    }:
        return complete_ids
    article_ids = {block.article for block in article_blocks}
    return (
        article_ids
        if sum(len(block.text) for block in article_blocks) > outside_prose_length
        else set()
    )
