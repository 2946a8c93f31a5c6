"""Labelled example pages for learning what the main text of a page looks like.

Each page is put together from common page parts: one container with the main
text, and menus, notices, adverts, forms, comments and the like around and
inside it.  Words are random letters, since only structure and the look of the
text matter.
"""

from __future__ import annotations

import random

# Containers that hold the main text.
MAIN = (
    "article", "main", 'div class="content"', 'div id="article-body"', 'div class="post-content"',
    'section class="entry"', 'div class="story text"', 'div itemprop="articleBody"', "div", "section",
)
# Containers that hold lists of links.
LINKS = (
    "nav", 'div class="menu"', 'ul class="breadcrumb"', 'div id="navigation"', 'aside class="sidebar"',
    'div class="related links"', 'div class="tags"', 'div class="share social"', 'div class="pagination"',
    "header", "footer",
)
# Containers that hold other text around the main text.
AROUND = (
    "header", "footer", "aside", 'div class="ad"', 'div class="ads advert"', 'div class="banner"',
    'div class="sponsored promo"', 'div class="cookie notice"', 'div class="alert"', 'div id="consent"',
    'div class="sidebar widget"', 'div class="newsletter subscribe"', 'div class="copyright"', 'div class="popup modal"',
    'div class="disclaimer"',
)
# Containers of what readers wrote.
COMMENTS = ('section id="comments"', 'div class="comment"', 'ol class="comment list"', 'div class="replies responses"')
FORMS = ("form", 'form class="search"', 'div class="login"')


def _sentence(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeinorstlhdu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "!", "?", ""] if most < 20 else ["."])


def _inside(rng: random.Random, container: str, body: str) -> str:
    return f"<{container}>{body}</{container.split()[0]}>"


def _part(rng: random.Random, kind: tuple[str, ...]) -> str:
    container = rng.choice(kind)
    if kind is LINKS:
        items = "".join(f'<li><a href="/">{_sentence(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 7)))
        return _inside(rng, container, f"<ul>{items}</ul>")
    if kind is FORMS:
        return _inside(rng, container, f"<p>{_sentence(rng, 2, 9)}</p><label>{_sentence(rng, 1, 3)}</label><input><button>{_sentence(rng, 1, 2)}</button>")
    if kind is COMMENTS:
        return _inside(rng, container, "".join(f"<p>{_sentence(rng, 3, 60)}</p>" for _ in range(rng.randint(1, 5))))
    text = _sentence(rng, 2, 25)
    return _inside(rng, container, text if rng.random() < 0.5 else f"<p>{text}</p>")


def example_pages(count: int = 400, seed: int = 5) -> list[tuple[str, list[str]]]:
    """``count`` pages as (html, blocks of the main text)."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        around = (LINKS, LINKS, AROUND, AROUND, COMMENTS, FORMS)
        before = [_part(rng, kind) for kind in rng.choices(around[:4], k=rng.randint(0, 4))]
        after = [_part(rng, kind) for kind in rng.choices(around, k=rng.randint(0, 4))]
        main = [_sentence(rng, 2, 14), *(_sentence(rng, *rng.choice([(1, 8), (8, 40), (30, 120)])) for _ in range(rng.randint(1, 10)))]
        tags = [rng.choice(["h1", "h2"]), *(rng.choice(["p", "p", "p", "p", "p", "li", "blockquote", "h2", "td", "pre"]) for _ in main[1:])]
        body = [f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, main)]
        if rng.random() < 0.3:
            body.insert(rng.randint(1, len(body)), _part(rng, rng.choice([AROUND[3:7], LINKS, FORMS])))
        html = "".join([*before, _inside(rng, rng.choice(MAIN), "".join(body)), *after])
        pages.append((f"<html><body>{html}</body></html>", main))
    return pages
