"""Labelled example pages for training the main-text extractor.

Pages are put together from parts whose role is known: the article, or one of
the things around it.  Words, sizes, tags and names vary at random, so the
model learns from many layouts.  All text is invented.
"""

from __future__ import annotations

import random
import re

# How pages name their parts, by role.
ARTICLE_NAMES = ("article", "content", "main-content", "post", "post-body", "entry-content",
                 "story", "article-body", "text", "page-content", "main")
ASIDE_NAMES = {
    "nav": ("nav", "menu", "navbar", "breadcrumbs", "navigation", "top-menu", "toc", "pagination"),
    "header": ("header", "masthead", "site-header", "logo", "topbar", "branding"),
    "footer": ("footer", "site-footer", "bottom", "copyright", "legal", "colophon"),
    "aside": ("sidebar", "side", "related", "widget", "rail", "recommended", "popular", "trending"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "sponsor"),
    "notice": ("notice", "cookie", "cookie-banner", "consent", "gdpr", "alert", "popup", "modal"),
    "form": ("form", "signup", "subscribe", "newsletter", "search", "login", "contact-form"),
    "comments": ("comments", "comment", "comment-list", "replies", "discussion", "reviews", "disqus"),
    "share": ("share", "social", "tags", "byline", "share-buttons", "follow"),
}
_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


def _words(draw: random.Random, most: int) -> str:
    n = min(most, max(1, int(draw.expovariate(2 / most))))
    return " ".join("".join(draw.choices("abcdeghilmnorstu", k=draw.randint(1, 9))) for _ in range(n))


def _named(draw: random.Random, tag: str, name: str, inner: str) -> str:
    name = name if draw.random() < 0.8 else f"{name}-{draw.choice(('box', 'wrap', 'block', 'area', '2'))}"
    return f'<{tag} {draw.choice(("class", "id"))}="{name}">{inner}</{tag}>'


def _boilerplate(draw: random.Random, role: str) -> str:
    links = "".join(f"<li><a href='/x'>{_words(draw, 3)}</a></li>" for _ in range(draw.randint(2, 9)))
    paragraphs = "".join(f"<p>{_words(draw, 40)}</p>" for _ in range(draw.randint(1, 6)))
    inner = {"nav": f"<ul>{links}</ul>", "header": f"<h1>{_words(draw, 4)}</h1>",
             "aside": draw.choice((f"<h3>{_words(draw, 4)}</h3><ul>{links}</ul>", paragraphs)),
             "form": f"<label>{_words(draw, 4)}</label><p>{_words(draw, 8)}</p>",
             "comments": f"<h2>{_words(draw, 3)}</h2>" + "".join(
                 f"<div class='comment'>{paragraphs}</div>" for _ in range(draw.randint(1, 5))),
             "share": f"<ul>{links}</ul>"}.get(role) or draw.choice((_words(draw, 40), paragraphs))
    if role in _TAGS and draw.random() < 0.6:
        return f"<{_TAGS[role]}>{inner}</{_TAGS[role]}>" if draw.random() < 0.6 else \
            _named(draw, _TAGS[role], draw.choice(ASIDE_NAMES[role]), inner)
    return _named(draw, draw.choice(("div", "section", "div")), draw.choice(ASIDE_NAMES[role]), inner)


def _article(draw: random.Random) -> str:
    blocks = [f"<h1>{_words(draw, 10)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 12)):
        kind, text = draw.random(), _words(draw, draw.choice((3, 60, 150)))
        if kind < 0.75:
            blocks.append(f"<p>{text}</p>" if draw.random() < 0.8 else f"<p><b>{text}<br>")
        elif kind < 0.82:
            blocks.append(f"<h2>{_words(draw, 8)}</h2>")
        elif kind < 0.88:
            blocks.append(f"<ul>{''.join(f'<li>{_words(draw, 12)}</li>' for _ in range(3))}</ul>")
        elif kind < 0.92:
            blocks.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.95:
            blocks.append(f"<table><tr><td>{_words(draw, 4)}</td><td>{_words(draw, 4)}</td></tr></table>")
        else:
            blocks.append(f"<div>{text}</div>")
    return "".join(re.sub(r"^<(\w+)>", r"<\1 data-main>", block) for block in blocks)


def labelled_page(draw: random.Random) -> str:
    """One page.  The outermost elements of the main text, and no others, have
    the attribute ``data-main``."""
    body = _article(draw)
    for role in ("advert", "share", "comments", "form", "aside"):
        if draw.random() < 0.25:
            extra = _boilerplate(draw, role)
            body = body + extra if draw.random() < 0.7 else extra + body
    shape = draw.random()
    if shape < 0.45:
        body = f"<article>{body}</article>"
    elif shape < 0.6:
        body = f"<main>{body}</main>"
    elif shape < 0.95:
        body = _named(draw, draw.choice(("div", "section", "article")), draw.choice(ARTICLE_NAMES), body)
    before = [_boilerplate(draw, r) for r in ("nav", "header", "advert", "notice", "form")
              if draw.random() < 0.5]
    after = [_boilerplate(draw, r) for r in ("aside", "comments", "advert", "footer", "notice", "share")
             if draw.random() < 0.5]
    page = "".join((*before, body, *after))
    if draw.random() < 0.4:
        page = _named(draw, "div", draw.choice(("page", "wrapper", "container", "layout", "site")), page)
    return f"<html><head><title>{_words(draw, 6)}</title></head><body>{page}</body></html>"
