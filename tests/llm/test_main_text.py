import html
import random
import re

import pytest

from chalkline.llm.html_blocks import parse_blocks
from chalkline.llm.main_text import (
    STOP_WORDS,
    BlockRules,
    extract_main_text,
    classify_blocks,
)
from chalkline.llm.queries import page_texts
from tests.llm.corpus import make_documents_df, collect_sorted_by_id, prose
from tests.llm.page_layouts import LAYOUTS, make_page

FIRST, SECOND, ASIDE = (f"The {prose(random.Random(seed), 60)}" for seed in (1, 2, 3))
MEDIUM_SENTENCE = "It is a sentence of the kind that is too short to be sure of and too long to be a label."
NAV_LINKS_HTML = '<div><a href="/a">Home</a> <a href="/b">News</a></div>'


def main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    blocks = list(parse_blocks(page))
    return " ".join(
        block.text
        for block, keep in zip(blocks, classify_blocks(blocks, rules))
        if keep
    )


def reference_two_pass_extraction(blocks: list[tuple[int, str, bool]]) -> str:
    """Extract the main text from ``(container_id, text, is_link)`` blocks using two-pass classification."""

    def classify_block(text: str, is_link: bool) -> bool | str:
        density = sum(word in STOP_WORDS for word in text.lower().split()) / len(
            text.split()
        )
        if is_link or len(text) < 70:
            return not is_link and "short"
        return (density >= 0.18 and len(text) >= 200) or (density >= 0.1 and "likely")

    labels = [False, *(classify_block(*block[1:]) for block in blocks), False]
    container_ids = [None, *(block[0] for block in blocks), None]

    def is_content(index: int) -> bool:
        before = max(i for i in range(index + 1) if labels[i] in (True, False))
        after = min(i for i in range(index, len(labels)) if labels[i] in (True, False))
        neighbour_labels = {
            labels[i]
            for i in (before, after)
            if container_ids[i] == container_ids[index]
        }
        if (
            len(neighbour_labels := neighbour_labels or {labels[before], labels[after]})
            == 1
        ):
            return neighbour_labels.pop()
        return "likely" in (
            labels[index:after] if labels[before] else labels[before : index + 1]
        )

    return " ".join(
        text for index, (_, text, _) in enumerate(blocks, 1) if is_content(index)
    )


def test_two_pass_extraction_matches_reference_without_semantic_markup():
    rng = random.Random(8)
    texts = [
        FIRST,
        SECOND,
        MEDIUM_SENTENCE,
        "Short.",
        "Short.",
        "cheap shoes " * 9 + "now",
    ]
    for _ in range(2000):
        containers = [
            [(rng.choice(texts), rng.random() < 0.2) for _ in range(rng.randint(1, 4))]
            for _ in range(4)
        ]
        templates = {False: "<div>{}</div>", True: "<div><a href=/next/>{}</a></div>"}
        page = "".join(
            f"<div>{''.join(templates[is_link].format(text) for text, is_link in container)}</div>"
            for container in containers
        )
        expected = reference_two_pass_extraction(
            [
                (container_id, *block)
                for container_id, container in enumerate(containers)
                for block in container
            ]
        )
        assert (
            main_text(page, BlockRules(use_outline=False))
            == main_text(page)
            == expected
        )


@pytest.mark.parametrize(
    "page",
    [
        "<form><article><h2>T</h2>{}</article></form>",
        '<div class="content-sidebar-wrap"><article><h2>T</h2>{}</article><aside>About us</aside></div>',
        "<h1>Site</h1><form><article><h1>T</h1>{}</article></form>",
        '<article><h2 id="market-share">T</h2><section id="related-work">{}</section></article>',
        '<article><h1>T</h1><section id="social-history" class="related-work">{}</section></article>',
        '<article><h1>T</h1><section id="informed-consent">{}</section></article>',
        "<article><h1>T</h1>{}<div><a href=/a/>Older post</a> <a href=/b/>Newer post</a></div></article>",
        '<article><h1>T</h1>{}<div><p>Tell others</p><p><a href="/mail">By mail</a></div></article>',
    ],
)
def test_keeps_article_text_despite_misleading_markup_and_drops_menus(page):
    assert (
        main_text(page.format(f"<p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"))
        == f"T {FIRST} {SECOND} End."
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div>{FIRST}</div><div>Short.</div><div>{SECOND}</div>",
            f"{FIRST} Short. {SECOND}",
        ),
        (f"{NAV_LINKS_HTML}<div>Short.</div>{NAV_LINKS_HTML}<div>{FIRST}</div>", FIRST),
        (f"<div>{FIRST}</div><div>Short.</div>{NAV_LINKS_HTML}", FIRST),
        (
            f"<div>{FIRST}</div><div>In.</div><div>{MEDIUM_SENTENCE}</div><div>Out.</div>{NAV_LINKS_HTML}",
            f"{FIRST} In. {MEDIUM_SENTENCE}",
        ),
        (
            f"{NAV_LINKS_HTML}<div>Out.</div><div>{MEDIUM_SENTENCE}</div><div>In.</div><div>{FIRST}</div>",
            f"{MEDIUM_SENTENCE} In. {FIRST}",
        ),
        (
            f"{NAV_LINKS_HTML}<div>{MEDIUM_SENTENCE}</div>{NAV_LINKS_HTML}<div>{FIRST}</div>",
            FIRST,
        ),
        (f"{NAV_LINKS_HTML}<h1>Title</h1><div>{FIRST}</div>", f"Title {FIRST}"),
        (f"<div>{FIRST}</div><div>{'cheap shoes ' * 30}</div>", FIRST),
        (f'<div>{FIRST}</div><div><a href="/x">{SECOND}</a></div>', FIRST),
        (f"<div>{FIRST}</div><div>&copy; {SECOND}</div>", FIRST),
        (
            f"{NAV_LINKS_HTML}<div><p>Hi.<p>{FIRST}<p>Bye.</div>{NAV_LINKS_HTML}",
            f"Hi. {FIRST} Bye.",
        ),
        (
            f"<div><p>{FIRST}</p></div><article>One teaser</article><article>Another</article>",
            FIRST,
        ),
        (
            f"<div>{ASIDE}</div><div><h1>T</h1><p>{FIRST}<p>{SECOND}</div><div><p>{ASIDE}</div>",
            f"T {FIRST} {SECOND}",
        ),
        (
            f"<div><h1>T</h1><div><p>{FIRST}</div><div><p>{SECOND}</div></div><div>{ASIDE}</div>",
            f"T {FIRST} {SECOND}",
        ),
        (
            f"{NAV_LINKS_HTML}<div><h1>題</h1><p>{'文' * 90}</div><div>Imprint</div>",
            f"題 {'文' * 90}",
        ),
        (
            f"<form><nav>Menu</nav><h1>T</h1><p>{FIRST}<footer>End</footer></form>",
            f"T {FIRST}",
        ),
        (
            '<div class="sidebar-left"><main><h1><a href="/">T</a></h1>Text</main>Side</div>',
            "T Text",
        ),
        (f'<header><h1>Site</h1></header><div class="comments"><p>{FIRST}</div>', ""),
        (
            f"<main><article><h1>T</h1>Text</article><div>{FIRST}</div><article>{SECOND}</article></main>",
            "T Text",
        ),
        (
            f"<main><p>{FIRST}<p>End.<article>One teaser</article><article>Two</article></main>",
            f"{FIRST} End.",
        ),
    ],
)
def test_classifies_blocks_and_resolves_ambiguous_ones_from_neighbours(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div><h1>T</h1><p>{FIRST}</p><p>{SECOND}</p></div><article>One teaser</article>",
            f"T {FIRST} {SECOND}",
        ),
        (f"<article>One teaser</article><div><p>{FIRST}</div>", FIRST),
        (
            f"<div><h1>題</h1><p>{'文' * 90}</div><article>One teaser</article>",
            f"題 {'文' * 90}",
        ),
        (
            f"<div><h1>T</h1><p>{FIRST}<article><p>{MEDIUM_SENTENCE}<p>End.</article></div>",
            f"T {FIRST} {MEDIUM_SENTENCE} End.",
        ),
        (
            f"<article><p>{FIRST}<p>{SECOND}</article>{NAV_LINKS_HTML}<p>{FIRST}<p>Imprint",
            f"{FIRST} {SECOND} {FIRST}",
        ),
        (
            f"<article><h1>T</h1>Lead</article>{NAV_LINKS_HTML}<div><p>{FIRST}<p>{SECOND}</div>",
            f"T Lead {FIRST} {SECOND}",
        ),
        (
            f"<article><h1>T</h1><p>{SECOND}</article><p>{FIRST}{NAV_LINKS_HTML}<div><p>{ASIDE}</div>",
            f"T {SECOND} {FIRST}",
        ),
    ],
)
def test_keeps_content_outside_article_element(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "text, is_kept",
    [
        ("Share this", False),
        ("cheap shoes " * 9 + "now", False),
        (MEDIUM_SENTENCE, True),
    ],
)
def test_classifies_blocks_inside_article_by_length_stop_words_and_neighbours(
    text, is_kept
):
    page = f"<article><h1>T</h1><p>{FIRST}{NAV_LINKS_HTML}<p>{text}{NAV_LINKS_HTML}<p>{SECOND}</article>"
    assert main_text(page) == " ".join(["T", FIRST, *[text] * is_kept, SECOND])
    assert main_text(page.replace(NAV_LINKS_HTML, "")) == f"T {FIRST} {text} {SECOND}"


def test_keeps_non_english_headline_and_text_between_links():
    assert (
        main_text(
            f"<article>{NAV_LINKS_HTML}<h1>題</h1>{NAV_LINKS_HTML}<p>{'文' * 90}{NAV_LINKS_HTML}</article>"
        )
        == f"題 {'文' * 90}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label></form>",
        '<div class="cookie-notice">{}</div>',
        "<section id=readerComments><article><p>{}</p></article></section>",
        '<div role="complementary">{}</div>',
        '<div style="display: none">{}</div>',
        '<script>var closing = "</p>"; {}</script>',
        "<STYLE>{}</Style >",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_elements_containing_prose(furniture):
    boilerplate = furniture.format(ASIDE)
    page = f"<header>{ASIDE}</header>{boilerplate}<article><header><h1>T</h1></header><p>One.{boilerplate}<p>Two.</article>{boilerplate}"
    assert main_text(page) == "T One. Two."


@pytest.mark.parametrize(
    "inside, expected",
    [
        ("a&amp;b &lt;p&gt; &#233;&#x1F9D7; &amp;amp;", "a&b <p> é🧗 &amp;"),
        (" un<b>break</b>able\n\t line<br>two&nbsp; ", "unbreakable line two"),
        ('<p title="a > b">1 < 2</p>', "1 < 2"),
        ('<p>See <a href="/x">this</a> as well</p>', "See this as well"),
        ("<p>shown <span hidden>not</span>too", "shown too"),
        ("<ul><li class=ad>Buy<li>item</ul><table><tr><td>1<td>2</table>", "item 1 2"),
        (
            '<pre>x = 1 <span class="hljs-comment"># one</span> <b class="comment">!</b></pre>',
            "x = 1 # one !",
        ),
        ("<svg><title/></svg><p>after", "after"),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ('<p>cut off <a href="/x', "cut off"),
    ],
)
def test_converts_markup_to_plain_text(inside, expected):
    assert (
        main_text(
            f'<body class="has-menu sidebar"><article class="tag-social">{inside}'
        )
        == expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    for seed in range(100):
        page, article = make_page(layout, random.Random(seed), prose)
        assert main_text(page) == article


@pytest.mark.parametrize(
    "article",
    [
        f"<div><div><h1>T</h1><p>{MEDIUM_SENTENCE}</div><div><p>{FIRST}<p>End.</div></div>",
        f"<div><div><h1>T</h1><p>By Jo</div><p>{FIRST}<p>End.</div>",
        f"<main><section><h1>T</h1><p>{FIRST}<p>{MEDIUM_SENTENCE}</section><section><h2>More</h2><p>End.</section></main>",
        f"<main><div><h1>T</h1><p>{FIRST}<p>{SECOND}</div><div><p>{MEDIUM_SENTENCE}</div></main>",
        f"<div><div><h2>One</h2><p>{FIRST}</div><div><h2>Two</h2><p>{SECOND}<p>{MEDIUM_SENTENCE}</div></div>",
        f"<div><h1>T</h1><p>{FIRST}<h2>Comments</h2><p>{SECOND}</div>",
        f"<div><h1>T</h1><h3>3 comments</h3><div><p>{FIRST}</div></div>",
        f"<div><h1>T</h1><p>{FIRST}<div><p>The mayor said:<blockquote>{SECOND}</blockquote></div></div>",
        f"<div><h1>T</h1><p>{FIRST}"
        + f'<div><p>See <a href="/">this</a> as well.<p>{SECOND}</div>' * 2
        + "</div>",
        f"<div><h1>T</h1><p>{FIRST}<table><tr><td>2024-01-02<td>Sponsored<tr><td>2024-01-03<td>Free</table></div>",
        f"<article><h1>T</h1><p>{FIRST}"
        + f"<div><p>3 May 2021<p>{SECOND}</div>" * 2
        + "</article>",
        f"<h1>T</h1><div><p>{FIRST}<p>{SECOND}<ul><li>End</ul></div>",
    ],
)
def test_false_end_markers_do_not_truncate_article(article):
    expected = " ".join(re.sub("<[^>]*>", " ", article).split())
    assert main_text(f"<body>{NAV_LINKS_HTML}{article}<div>Imprint</div>") == expected


@pytest.mark.parametrize(
    "inset",
    [
        "<p>Advertisement</p>",
        f"<div><small>Anzeige</small><p>{ASIDE}</div>",
        f"<div><h2>Comments (1)</h2><p>{ASIDE}</div>",
        f"<section><h2>Reader comments</h2><ol><li>{ASIDE}</ol></section>",
        f"<div><b>jo</b>, 2 days ago<p>{ASIDE}</div>" * 2,
    ],
)
def test_detects_boilerplate_from_text_labels_without_semantic_markup(inset):
    assert (
        main_text(f"<div><h1>T</h1><p>{FIRST}</p>{inset}<p>{SECOND}</p>{inset}</div>")
        == f"T {FIRST} {SECOND}"
    )


def test_site_name_is_not_treated_as_headline():
    page = f"<div><h1>Site</h1>{NAV_LINKS_HTML * 3}</div><div><h2>T</h2><p>{FIRST}<p>End.</div><div><p>{ASIDE}</div>"
    assert main_text(page) == f"T {FIRST} End."


def test_classifies_every_block_in_random_tag_sequences():
    tags = [
        f"<{slash}{name}>"
        for name in "div div p h1 h2 main article nav li".split()
        for slash in ("", "/")
    ]
    fragments = [
        *tags,
        NAV_LINKS_HTML,
        FIRST,
        "Short",
        "2 comments",
        "Sponsored",
        "1.2.2024 jo wrote:",
    ]
    rng = random.Random(5)
    for _ in range(5000):
        blocks = list(
            parse_blocks("".join(rng.choices(fragments, k=rng.randrange(30))))
        )
        assert len(classify_blocks(blocks)) == len(blocks)


def test_handles_null_large_and_malformed_pages(spark):
    long_page = "<article>" + f"<p><b>{FIRST}" * 3000
    pages = [
        None,
        "",
        "<",
        "<div>" * 50_000,
        "<a " * 50_000,
        '<a b="' * 50_001,
        "<!--" * 50_000,
        long_page,
        long_page,
    ]
    rows = collect_sorted_by_id(
        extract_main_text(
            make_documents_df(spark, enumerate(pages)).toDF("page_id", "html")
        )
    )
    assert [row["text"] for row in rows] == [""] * 7 + [" ".join([FIRST] * 3000)] * 2


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = collect_sorted_by_id(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    for page, row in zip(
        pages, collect_sorted_by_id(page_texts(spark, sample_dir)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )
