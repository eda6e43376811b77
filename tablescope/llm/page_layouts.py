"""Labelled page layouts to train the main-text model on.

The pages are made up: random words in the page structures that sites commonly
use, with every block marked as part of the article or not.
"""

from __future__ import annotations

import random
import re

MARK = "data-article"
#: Names that sites give to the containers of an article.
ARTICLE_NAMES = ["content", "article", "post", "entry-content", "story-body", "article-body", "main-content",
                 "post-content", "text", "page-content", "body-copy"]
#: Names for what surrounds or interrupts an article, with the tags it usually comes in.
OTHER_PARTS = {
    "nav menu navbar main-menu breadcrumb breadcrumbs pagination toc site-nav": ["nav", "div", "ul"],
    "header site-header masthead top-bar logo": ["header", "div"],
    "footer site-footer copyright legal colophon": ["footer", "div"],
    "sidebar widget aside related related-posts recommended popular more-stories": ["aside", "div", "section"],
    "ad ads advert advertisement sponsored banner promo": ["div", "aside", "section"],
    "cookie-notice cookie-banner notice alert popup modal consent": ["div", "section"],
    "newsletter subscribe signup login search contact-form": ["form", "div"],
    "comments comment comment-list responses discussion replies": ["section", "div", "ol"],
    "share social social-links tags meta-links": ["div", "ul"],
}


def labelled_pages(count: int, seed: int = 11) -> list[str]:
    """``count`` pages whose blocks carry the attribute ``data-article`` with 1 (article) or 0."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefghijklmnoprstuvwz", k=pick.randint(2, 9))) for _ in range(800)]

    def words(low: int, high: int) -> str:
        return " ".join(pick.choices(vocabulary, k=pick.randint(low, high)))

    def prose(low: int = 1, high: int = 90) -> str:
        text = words(low, high).capitalize() + pick.choice([".", ".", ".", "", "!", ", " + words(2, 9) + "."])
        if pick.random() < 0.15:
            text += f' <a href="/{words(1, 1)}">{words(1, 4)}</a> {words(2, 12)}.'
        return text if pick.random() < 0.85 else f"<b>{words(1, 4)}</b> {text}"

    def named(names: str | list[str], chance: float = 0.85) -> str:
        names = names.split() if isinstance(names, str) else names
        if pick.random() > chance:
            return ""
        return f' {pick.choice(["class", "class", "id"])}="{pick.choice(names)}{pick.choice(["", "", "", " clearfix", " " + words(1, 1)])}"'

    def other(names: str, tag: str | None = None) -> str:
        tag = tag or pick.choice(OTHER_PARTS[names])
        links = "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(pick.randint(2, 12)))
        body = pick.choice([
            f"<ul>{links}</ul>" if tag not in ("ul", "ol") else links, prose(2, 25), f"<p>{prose(3, 60)}</p>",
            f"<h3>{words(1, 4)}</h3><ul>{links}</ul>", f"<p>{words(1, 8)}</p><p>{prose(2, 40)}</p>"])
        if names.startswith("newsletter"):
            body = f'<label>{words(1, 4)}</label><input name="q"><button>{words(1, 2)}</button>' + pick.choice(["", body])
        if names.startswith("comments"):
            item = "li" if tag == "ol" else "div"
            body = "".join(f"<{item}{named('comment reply comment-body')}><b>{words(1, 2)}</b><p>{prose(2, 70)}</p></{item}>"
                           for _ in range(pick.randint(1, 8)))
        # Without a telling tag a part must have a telling name.
        return f'<{tag} {MARK}="0"{named(names, 1 if tag in ("div", "section", "ul", "ol") else 0.5)}>{body}</{tag}>'

    def article() -> str:
        blocks = [f"<h1>{words(2, 12)}</h1>"] if pick.random() < 0.85 else []
        for _ in range(pick.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = pick.random()
            if kind < 0.8:
                blocks.append(f"<p>{prose()}" + pick.choice(["</p>", "</p>", "", "<br>"]))
            elif kind < 0.85:
                blocks.append(f"<h2>{words(1, 8)}</h2>")
            elif kind < 0.9:
                blocks.append("<ul>" + "".join(f"<li>{prose(2, 25)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>")
            elif kind < 0.93:
                blocks.append(f"<blockquote><p>{prose(5, 50)}</p></blockquote>")
            elif kind < 0.95:
                cells = "".join(f"<td>{words(1, 4)}</td>" for _ in range(3))
                blocks.append(f"<table><tr>{cells}</tr><tr>{cells}</tr></table>")
            elif kind < 0.97:
                blocks.append(f"<figure><img src='a.png'><figcaption>{prose(3, 15)}</figcaption></figure>")
            else:
                blocks.append(f"<pre>{words(4, 30)}</pre>")
        for names in pick.sample(list(OTHER_PARTS)[3:], pick.choice([0, 0, 1, 2])):
            blocks.insert(pick.randint(1, len(blocks)), other(names))
        if pick.random() < 0.2:  # no container at all: every block of the article stands in the page by itself
            return "".join(block if f'{MARK}="0"' in block else re.sub(r"^<\w+", rf'\g<0> {MARK}="1"', block) for block in blocks)
        tag = pick.choice(["article", "article", "main", "div", "div", "section"])
        inner = "".join(blocks)
        if pick.random() < 0.3:
            inner = f"<div{named(ARTICLE_NAMES, 0.6)}>{inner}</div>"
        name = named(ARTICLE_NAMES, 0.7 if tag in ("div", "section") else 0.4)
        return f'<{tag} {MARK}="1"{name}>{inner}</{tag}>'

    def page() -> str:
        parts = list(OTHER_PARTS)
        is_plain = pick.random() < 0.15  # nothing but the article
        before = [other(n) for n in pick.sample(parts[:2] + parts[4:7], 0 if is_plain else pick.randint(0, 4))]
        after = [other(n) for n in pick.sample(parts[2:], 0 if is_plain else pick.randint(0, 5))]
        body = [*before, article(), *after]
        if pick.random() < 0.4:
            body = [f"<div{named('wrapper container page row site', 0.8)}>", *body, "</div>"]
        end = pick.choice(["</body></html>", "</body></html>", ""])
        return f"<html><head><title>{words(2, 9)}</title></head><body {MARK}='0'>{''.join(body)}{end}"

    return [page() for _ in range(count)]
