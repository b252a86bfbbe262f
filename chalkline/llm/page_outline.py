"""Heuristics that use block nesting to locate the article, adverts and comments on pages without semantic markup."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

from chalkline.llm.html_blocks import HEADINGS, Block

# Comment thread titles, advert labels and comment bylines in English, German, French and Spanish.
_THREAD_TITLE_PATTERN = re.compile(
    r"(?:\d+ |readers?'? ?|leser)?(?:comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABEL_PATTERN = re.compile(
    r"(?:advert(?:isement)?|sponsored|anzeige|werbung|publicité|publicidad):?",
    re.IGNORECASE,
)
_COMMENT_BYLINE_PATTERN = re.compile(
    r"\b(?:wrote|says|said|schrieb|sagt|a écrit|dit|escribió|dice) ?:$"
)

_ENTRY_ELEMENTS = frozenset("caption dt figcaption li td th".split())
_MAX_LABEL_LENGTH = 60
_MAX_ADVERT_BLOCKS = 3
_MIN_MENU_LINKS = 3


def find_ads_and_comments(blocks: Sequence[Block]) -> set[int]:
    """Return the indices of advert and reader comment blocks, detected by a label, thread title or byline.

    Comments must follow body text, so a comment count directly below the headline does not start a thread.
    """
    flagged_indices = set()
    idx = 0
    follows_text = False
    byline_indices = _find_comment_bylines(blocks)
    while idx < len(blocks):
        block, end = blocks[idx], idx
        if (
            block.element != "h1"
            and block.element not in _ENTRY_ELEMENTS
            and _ADVERT_LABEL_PATTERN.fullmatch(block.text)
        ):
            end = _find_advert_end(blocks, idx)
        elif follows_text and idx in byline_indices:
            end = _find_element_end(
                blocks, idx, blocks[idx + 1].shared_depth, heading="h2"
            )
        elif follows_text and _is_thread_title(blocks, idx):
            end = _find_element_end(
                blocks, idx, blocks[idx + 1].shared_depth, heading=block.element
            )
        else:
            follows_text = block.element != "h1" and (
                follows_text or block.element not in HEADINGS
            )
        flagged_indices.update(range(idx, end))
        idx = max(end, idx + 1)
    return flagged_indices


def find_text_under_headline(
    blocks: Sequence[Block], is_usable: Sequence[bool], is_prose: Sequence[bool]
) -> tuple[range, range]:
    """Return the index ranges of the text under the page's headline and of the blocks that may also belong to it.

    Both ranges are empty if there is no headline. The text ends with the lowest common ancestor of the
    headline and the first paragraph, unless that element holds only a lead paragraph or the page's main
    content continues after it. If the element spans the whole page, the text ends after the paragraph's
    siblings. If there are several ``h2`` headings, each may introduce only one section of the article.
    """
    prose_length_by_parent = Counter()
    for block in compress(blocks, is_prose):
        prose_length_by_parent[block.parent] += len(block.text)
    candidates = [
        (
            blocks[headline_idx].element,
            has_menu_between,
            -prose_length_by_parent[blocks[first_idx].parent],
            headline_idx,
            first_idx,
        )
        for headline_idx, first_idx, has_menu_between in _iter_section_starts(
            blocks, is_usable, is_prose
        )
        if blocks[headline_idx].element in ("h1", "h2")
    ]
    if not candidates:
        return range(0), range(0)
    *_, headline_idx, first_idx = min(candidates)
    depth = _common_ancestor_depth(blocks, headline_idx, first_idx)
    parent = blocks[first_idx].parent
    end = _find_element_end(blocks, first_idx, depth)

    if headline_idx and _common_ancestor_depth(blocks, 0, headline_idx) >= depth:
        sibling_indices = (
            idx
            for idx in range(first_idx, end)
            if is_prose[idx] and blocks[idx].parent == parent
        )
        last_idx = max(sibling_indices, default=first_idx)
        tail_range = range(
            last_idx,
            _find_element_end(
                blocks,
                last_idx,
                _common_ancestor_depth(blocks, first_idx, max(last_idx, first_idx + 1)),
            ),
        )
        return range(
            headline_idx,
            next((idx for idx in tail_range if not is_usable[idx]), tail_range.stop),
        ), range(headline_idx, end)

    next_idx = next(
        (idx for idx in range(end, len(blocks)) if not blocks[idx].furniture), None
    )
    if next_idx and is_usable[next_idx]:
        block = blocks[next_idx]
        depth = _common_ancestor_depth(blocks, end - 1, next_idx)
        is_lead_only = (
            sum(is_prose[headline_idx:end]) <= 1
            and prose_length_by_parent[block.parent]
            > 1.5 * prose_length_by_parent[parent]
        )
        if block.in_main and (is_prose[next_idx] or block.element == "h2"):
            end = _find_element_end(blocks, next_idx, depth)
        elif is_lead_only and is_prose[next_idx]:
            end = _find_element_end(
                blocks, next_idx, depth + _opens_element(blocks, next_idx)
            )
    return range(headline_idx, end), range(
        len(blocks)
        if blocks[headline_idx].element == "h2" and len(candidates) > 1
        else 0
    )


def _iter_section_starts(
    blocks: Sequence[Block], is_usable: Sequence[bool], is_prose: Sequence[bool]
) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(heading index, text index, has menu between)`` for each heading that is followed by text.

    A menu between the two suggests that the heading is the site name.
    """
    heading_idx, n_links = None, 0
    for idx, block in enumerate(blocks):
        if not is_usable[idx]:
            n_links += block.link_density > 0
        elif block.element in HEADINGS:
            if (
                heading_idx is None
                or n_links >= _MIN_MENU_LINKS
                or block.element <= blocks[heading_idx].element
            ):
                heading_idx, n_links = idx, 0
        elif heading_idx is not None and (
            is_prose[idx] or _is_sibling_paragraph(block, blocks[heading_idx])
        ):
            yield heading_idx, idx, n_links >= _MIN_MENU_LINKS
            heading_idx = None


def _common_ancestor_depth(
    blocks: Sequence[Block], first_idx: int, last_idx: int
) -> int:
    """Return the number of ancestor elements shared by all blocks from ``first_idx`` to ``last_idx``, inclusive."""
    return min(
        (block.shared_depth for block in blocks[first_idx + 1 : last_idx + 1]),
        default=0,
    )


def _find_element_end(
    blocks: Sequence[Block], idx: int, depth: int, heading: str = ""
) -> int:
    """Return the exclusive end index of a block's ancestor at ``depth``, stopping early at a heading of rank ``heading`` or higher."""
    for end in range(idx + 1, len(blocks)):
        if blocks[end].shared_depth < depth or (
            blocks[end].element in HEADINGS and blocks[end].element <= heading
        ):
            return end
    return len(blocks)


def _is_sibling_paragraph(block: Block, heading: Block) -> bool:
    return block.element == "p" and block.parent == heading.parent


def _opens_element(blocks: Sequence[Block], idx: int) -> bool:
    return (
        idx + 1 < len(blocks)
        and blocks[idx + 1].shared_depth > blocks[idx].shared_depth
    )


def _find_advert_end(blocks: Sequence[Block], idx: int) -> int:
    """Return the exclusive end index of an advert: the element its label opens, or just the label if that is too long."""
    if not _opens_element(blocks, idx):
        return idx + 1
    length = _find_element_end(
        blocks[idx : idx + _MAX_ADVERT_BLOCKS + 1],
        0,
        blocks[idx + 1].shared_depth,
        "h1",
    )
    return idx + (length if length <= _MAX_ADVERT_BLOCKS else 1)


def _is_thread_title(blocks: Sequence[Block], idx: int) -> bool:
    """Check whether a block is the title of a comment thread.

    An article section can also be titled "Comments", but its paragraphs are siblings of its heading.
    """
    block = blocks[idx]
    if (
        idx + 1 == len(blocks)
        or block.link_density
        or not _THREAD_TITLE_PATTERN.fullmatch(block.text)
    ):
        return False
    is_section = _is_sibling_paragraph(blocks[idx + 1], block) and not any(
        map(str.isdigit, block.text)
    )
    return block.element in HEADINGS - {"h1"} and not is_section


def _find_comment_bylines(blocks: Sequence[Block]) -> set[int]:
    """Return the indices of the short lines that start a comment.

    A byline needs two of three signals: a linked name or relative timestamp, a suffix such as "wrote:",
    and another candidate byline that opens an adjacent element at the same depth. Absolute dates are
    not a signal, because diary entries have them too.
    """
    signal_counts = {
        idx: bool(block.link_density or block.text.endswith(" ago"))
        + bool(_COMMENT_BYLINE_PATTERN.search(block.text))
        for idx, block in enumerate(blocks)
        if len(block.text) <= _MAX_LABEL_LENGTH
        and block.element not in HEADINGS | _ENTRY_ELEMENTS
        and not (block.furniture or block.text.endswith((".", "!", "?")))
        and _opens_element(blocks, idx)
    }
    byline_indices = {idx for idx, n_signals in signal_counts.items() if n_signals == 2}
    for prev_idx, next_idx in pairwise(
        idx for idx, n_signals in signal_counts.items() if n_signals
    ):
        depth = blocks[prev_idx + 1].shared_depth
        if (
            _common_ancestor_depth(blocks, prev_idx, next_idx - 1)
            == depth
            == blocks[next_idx + 1].shared_depth
        ):
            byline_indices |= {prev_idx, next_idx}
    return byline_indices
