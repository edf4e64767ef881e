"""Labelled sample pages on which the page model is trained.

The pages are made up: each joins a layout (how the article is marked) with
some of the parts that surround articles, in the spellings that sites use for them.
``data-main`` marks the elements that hold main text.
"""

from __future__ import annotations

import random

# Class or id words of elements around an article, by the kind of part.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager tabs links",
    "header": "header masthead topbar branding banner logo site-header",
    "footer": "footer copyright legal site-footer bottom colophon imprint",
    "aside": "sidebar side aside widget related recommended popular trending more-stories tags rail",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay message toast disclaimer",
    "ad": "ad ads advert advertisement sponsored sponsor promo promoted adsense banner-ad adbox",
    "form": "newsletter subscribe signup login search search-form contact-form subscription",
    "comments": "comments comment replies reply discussion disqus responses reader-comments respond",
    "share": "share social sharing follow social-links",
}
MAIN = "content main article post entry story body text post-content entry-content article-body main-content".split()


def sample_pages(count: int = 400, seed: int = 23) -> list[str]:
    """``count`` pages, the same for the same seed."""
    draw = random.Random(seed)

    def sentence(least: int = 4, most: int = 24) -> str:
        letters = "etaoinshrdlu"
        words = ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(words).capitalize() + draw.choice(["."] * 6 + ["!", "?"])

    def paragraph() -> str:
        text = " ".join(sentence(1 if draw.random() < 0.2 else 4) for _ in range(draw.randint(1, 6)))
        if draw.random() < 0.15:
            text = f'{text} <a href="#">{sentence(1, 4)}</a> {sentence()}'
        return f"<b>{text}</b>" if draw.random() < 0.05 else text

    def links() -> str:
        items = "".join(f'<li><a href="#">{sentence(1, 3)[:-1]}</a></li>' for _ in range(draw.randint(3, 8)))
        return f"<ul>{items}</ul>"

    def around(kind: str) -> str:
        name = draw.choice(AROUND[kind].split())
        mark = f'{draw.choice(["class", "id"])}="{name}"'
        prose = f"<p>{sentence()}</p>" if draw.random() < 0.5 else sentence()
        inner = {
            "nav": links(),
            "header": f"<h1>{sentence(1, 3)[:-1]}</h1>" + (links() if draw.random() < 0.5 else ""),
            "footer": sentence(3, 10) + (links() if draw.random() < 0.3 else ""),
            "aside": f"<h3>{sentence(1, 3)[:-1]}</h3>" + (links() if draw.random() < 0.6 else prose),
            "notice": prose + draw.choice(["", "<button>ok</button>"]),
            "ad": prose if draw.random() < 0.7 else f'<a href="#">{sentence(3, 8)}</a>',
            "form": f"<form><label>{sentence(1, 4)}</label><input></form>",
            "comments": f"<h3>{sentence(1, 2)[:-1]}</h3>"
            + "".join(f'<div class="comment"><p>{paragraph()}</p></div>' for _ in range(draw.randint(1, 5))),
            "share": links(),
        }[kind]
        if kind in ("nav", "header", "footer", "aside") and draw.random() < 0.6:
            return f"<{kind}{' ' + mark if draw.random() < 0.3 else ''}>{inner}</{kind}>"
        if kind == "form" and draw.random() < 0.5:
            return inner
        tag = draw.choice(["div", "div", "section", "aside"])
        return f"<{tag} {mark}>{inner}</{tag}>"

    def block() -> str:
        return draw.choices(
            [
                f"<p data-main>{paragraph()}</p>",
                f"<h2 data-main>{sentence(1, 6)[:-1]}</h2>",
                "<ul data-main>" + "".join(f"<li data-main>{sentence()}</li>" for _ in range(3)) + "</ul>",
                f"<blockquote data-main><p data-main>{paragraph()}</p></blockquote>",
                f"<div data-main>{paragraph()}</div>",
                f"<table data-main><tr data-main><td data-main>{sentence(1, 5)}</td></tr></table>",
                f"<pre data-main>{sentence()}</pre>",
            ],
            [12, 2, 1, 1, 1, 0.5, 0.3],
        )[0]

    def page() -> str:
        if draw.random() < 0.05:
            return f"<html><body data-main>{paragraph()}<br>{paragraph()}</body></html>"
        blocks = [f"<h1 data-main>{sentence(2, 9)[:-1]}</h1>", *(block() for _ in range(draw.randint(1, 12)))]
        if draw.random() < 0.3:
            inner = draw.choice(["ad", "aside", "share", "form", "notice"])
            blocks.insert(draw.randint(1, len(blocks)), around(inner))
        article = "".join(blocks)
        layout, name = draw.random(), draw.choice(MAIN)
        before = [around(kind) for kind in ("notice", "header", "nav", "ad") if draw.random() < 0.6]
        after = [around(kind) for kind in ("share", "comments", "aside", "form", "ad", "footer") if draw.random() < 0.5]
        if layout < 0.45:
            article = f"<article data-main>{article}</article>"
        elif layout < 0.55:
            article = f"<main data-main>{article}</main>"
        elif layout < 0.9:
            article = f'<div {draw.choice(["class", "id"])}="{name}" data-main>{article}</div>'
        body = "".join([*before, article, *after])
        if layout < 0.9 and draw.random() < 0.3:
            body = f'<div class="{draw.choice(["wrapper", "container", "page", "layout"])}">{body}</div>'
        return f"<html><head><title>t</title></head><body{' data-main' if layout >= 0.9 else ''}>{body}</body></html>"

    return [page() for _ in range(count)]
