"""Generate synthetic web pages that embed a known article in common site layouts."""

import random
from collections.abc import Callable

ProseGenerator = Callable[[random.Random, int], str]

# Page templates. Only the first two identify their sections through semantic tags or id/class names.
LAYOUTS = {
    "semantic": (
        '<header><h1>{site}</h1><nav>{menu}</nav></header><div role="dialog">{notice}</div><main><article>{headline}'
        '{opening}<aside>{advert}</aside>{closing}</article><section id="comments">{comments}</section></main>'
        "<aside>{sidebar}</aside><footer>{footer}</footer>"
    ),
    "named": (
        '<div id="header">{site}{menu}</div><div class="cookie-bar">{notice}</div><div id="content"><div class="post">'
        '{headline}{opening}<div class="ad-slot">{advert}</div>{closing}</div><div class="comment-list">{comments}'
        '</div></div><div id="sidebar">{sidebar}</div><div id="footer">{footer}</div>'
    ),
    "nameless": (
        "<div>{menu}</div><div>{notice}</div><div><div>{headline}{opening}<div>{advert}</div>{closing}</div>"
        "<div>{comments}</div></div><div>{sidebar}</div><div>{footer}</div>"
    ),
    "sidebar_first": (
        "<div><h1>{site}</h1>{menu}</div><div><div>{sidebar}</div><div><div>{headline}</div><div>{opening}{closing}"
        "</div><div>{comments}</div></div></div><div>{notice}</div><div>{footer}</div>"
    ),
    "sections": (
        "<div>{menu}</div><div>{headline}<div>{opening}</div><div>{advert}</div><div>{closing}</div></div>"
        "<div>{comments}</div><div>{sidebar}</div><div>{footer}</div>"
    ),
    "table": (
        "<table><tr><td colspan=3>{site}<tr><td>{menu}<td>{headline}{opening}{closing}<td>{sidebar}"
        "<tr><td colspan=3>{comments}<tr><td colspan=3>{footer}</table>"
    ),
    "flat": "{menu}<div>{notice}</div>{headline}{opening}{closing}{comments}{menu}{footer}",
    "comments_in_article": (
        "<div>{menu}</div><article>{headline}{opening}<div>{advert}</div>{closing}<div>{comments}</div></article>"
        "<div>{sidebar}</div><div>{footer}</div>"
    ),
    "all_in_main": (
        "<div>{menu}</div><main><div>{notice}</div><div>{headline}{opening}{closing}</div><div>{comments}</div>"
        "<div>{sidebar}</div></main><div>{footer}</div>"
    ),
}


def make_page(
    layout: str, rng: random.Random, prose: ProseGenerator
) -> tuple[str, str]:
    """Return a page's HTML and its article text. Comments and sidebars resemble the article and may be longer."""
    paragraph_tag = rng.choice(["p", "p", "div"])
    article_parts = []

    def add_element(tag: str, min_words: int, max_words: int) -> str:
        article_parts.append(prose(rng, rng.randint(min_words, max_words)))
        return f"<{tag}>{article_parts[-1]}</{tag}>"

    def add_section() -> str:
        parts = [add_element(paragraph_tag, 30, 120)]
        for kind in rng.choices(
            ["paragraph", "short", "heading", "list", "quote"], k=rng.randint(0, 3)
        ):
            if kind == "list":
                parts.append(
                    f"<ul>{add_element('li', 2, 8)}{add_element('li', 2, 8)}</ul>"
                )
            elif kind == "quote":
                parts.append(f"<blockquote>{add_element('p', 8, 40)}</blockquote>")
            elif kind == "short":
                parts.append(add_element(paragraph_tag, 3, 8))
            else:
                parts.append(
                    (add_element("h2", 2, 6) if kind == "heading" else "")
                    + add_element(paragraph_tag, 15, 120)
                )
        return "".join(parts)

    def make_links(n_links: int, n_words: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/">{prose(rng, n_words)}</a>' for _ in range(n_links)
            )
            + "</ul>"
        )

    def make_comment() -> str:
        return f'<div><div><a href="/u">reader</a> wrote:</div><p>{prose(rng, rng.randint(5, 150))}</p></div>'

    n_comments = rng.randint(0, 5)
    comments_title = rng.choice(
        [
            f"{n_comments} comments",
            "Kommentare",
            "Commentaires",
            "Comentarios",
            prose(rng, 2),
        ]
    )
    page = LAYOUTS[layout].format(
        headline=add_element("h1", 3, 14),
        opening=add_section(),
        closing=add_section(),
        site=f'<a href="/">{prose(rng, 2)}</a>',
        menu=make_links(5, 1),
        notice=f"<p>{prose(rng, 40)}</p><button>OK</button>",
        advert=rng.choice(["", "<div>Advertisement</div>"])
        + f'<a href="/buy">{prose(rng, 8)}</a>',
        comments=(
            f"<h3>{comments_title}</h3>"
            + "".join(make_comment() for _ in range(n_comments))
            if n_comments
            else ""
        ),
        sidebar=f"<h3>{prose(rng, 2)}</h3><p>{prose(rng, rng.randint(10, 60))}</p>{make_links(4, 5)}",
        footer=f"<p>&copy; {prose(rng, 20)}</p>",
    )
    return (
        f"<html><head><title>Site</title></head><body>{page}</body></html>",
        " ".join(article_parts),
    )
