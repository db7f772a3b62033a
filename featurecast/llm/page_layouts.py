"""Labelled web pages, composed from common layouts, to train the extraction model.

No crawl comes with labels, so the pages are put together here from the parts
that sites are built of.  Every part is known to be article or page furniture,
and says so in the attribute ``data-label``.  The words are invented: the model
sees only how long, linked and punctuated a text is.  Class names are left out at
times, as many sites have none that tell.
"""

from __future__ import annotations

from random import Random

CONTENT, FURNITURE = "content", "furniture"

#: Class or id names of elements around an article.
ARTICLE_NAMES = (
    "article", "article-body", "article-content", "blog-post", "body-text", "content", "entry", "entry-content", "main", "main-content",
    "page-content", "post", "post-body", "post-content", "story", "story-body", "text",
)
#: Class or id names of page furniture, by the kind of part.
FURNITURE_NAMES = {
    "menu": ("menu", "nav", "navbar", "navigation", "main-menu", "top-links", "breadcrumbs", "pagination", "toc", "skip-links"),
    "head": ("header", "masthead", "site-header", "top-bar", "branding", "logo"),
    "foot": ("footer", "site-footer", "copyright", "legal", "colophon", "bottom"),
    "side": ("sidebar", "side", "widget", "widget-area", "related", "related-posts", "recommended", "popular", "recent-posts", "more-stories", "tags", "author-links"),
    "notice": ("notice", "cookie-notice", "cookie-banner", "consent", "alert", "gdpr", "popup", "modal", "announcement", "paywall", "disclaimer"),
    "advert": ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "sponsor", "promo", "promotion", "ad-slot", "adsense"),
    "form": ("form", "search", "search-form", "newsletter", "subscribe", "signup", "login", "contact-form", "survey"),
    "comments": ("comments", "comment", "comment-list", "comment-body", "discussion", "replies", "reply", "responses", "reader-comments", "disqus"),
    "share": ("share", "sharing", "social", "social-links", "share-buttons", "follow"),
}


class _Page:
    """Writes one page at random."""

    def __init__(self, random: Random):
        self.random = random

    def pick(self, *options: str) -> str:
        return self.random.choice(options)

    def often(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, least: int, most: int) -> str:
        return " ".join("w" * self.random.randint(2, 9) for _ in range(self.random.randint(least, most)))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 18) + self.pick(".", ".", ".", "?", "!") for _ in range(self.random.randint(1, most)))

    def link(self, text: str) -> str:
        return f'<a href="#">{text}</a>'

    def links(self, tag: str = "li") -> str:
        return "".join(f"<{tag}>{self.link(self.words(1, 6))}</{tag}>" for _ in range(self.random.randint(2, 9)))

    def named(self, tag: str, names: tuple[str, ...], inside: str, label: str) -> str:
        name = f' {self.pick("class", "class", "id")}="{self.pick(*names)}"' if self.often(0.8) else ""
        return f'<{tag}{name} data-label="{label}">{inside}</{tag}>'

    def paragraph(self) -> str:
        kind = self.random.random()
        if kind < 0.6:
            return f"<p>{self.sentences(7)}</p>"
        if kind < 0.7:
            return f"<p>{self.sentences(2)} {self.link(self.words(1, 4))} {self.sentences(2)}</p>"
        if kind < 0.78:
            return f"<{(tag := self.pick('h2', 'h3', 'h4'))}>{self.words(1, 9)}</{tag}>"
        if kind < 0.84:
            return f"<p>{self.words(1, 12)}</p>"
        if kind < 0.9:
            items = "".join(f"<li>{self.pick(self.words(1, 8), self.sentences(2))}</li>" for _ in range(self.random.randint(2, 6)))
            return f"<{(tag := self.pick('ul', 'ol'))}>{items}</{tag}>"
        if kind < 0.93:
            return f"<blockquote><p>{self.sentences(3)}</p></blockquote>"
        if kind < 0.96:
            return f"<figure><figcaption>{self.pick(self.words(2, 9), self.sentences(1))}</figcaption></figure>"
        if kind < 0.98:
            return f"<pre>{self.words(3, 30)}</pre>"
        rows = "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 5)}</td></tr>" for _ in range(self.random.randint(2, 6)))
        return f"<table>{rows}</table>"

    def furniture(self, kind: str) -> str:
        inside = {
            "menu": lambda: f"<ul>{self.links()}</ul>" if self.often(0.8) else self.links("span"),
            "head": lambda: self.link(self.words(1, 3)) + f"<p>{self.words(2, 8)}</p>",
            "foot": lambda: f"&copy; {self.words(1, 4)} &middot; {self.pick(self.words(2, 8), self.sentences(1))}" + (f"<ul>{self.links()}</ul>" if self.often(0.4) else ""),
            "side": lambda: f"<h3>{self.words(1, 4)}</h3>" + (f"<ul>{self.links()}</ul>" if self.often(0.7) else f"<p>{self.sentences(3)}</p>"),
            "notice": lambda: f"<p>{self.sentences(3)}</p>" + (f"<button>{self.words(1, 2)}</button>" if self.often(0.5) else ""),
            "advert": lambda: self.pick(self.sentences(3), self.words(2, 9), f"<p>{self.sentences(2)}</p>", self.link(self.sentences(1))),
            "form": lambda: f"<label>{self.words(1, 3)}</label><input><p>{self.pick(self.words(1, 6), self.sentences(2))}</p><button>{self.words(1, 2)}</button>",
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(self.comment() for _ in range(self.random.randint(1, 5))),
            "share": lambda: self.links("span"),
        }[kind]()
        tags = {"menu": ("nav", "nav", "div"), "head": ("header", "header", "div"), "foot": ("footer", "footer", "div"), "side": ("aside", "aside", "div"), "form": ("form", "form", "div")}
        return self.named(self.pick(*tags.get(kind, ("div", "div", "section", "aside"))), FURNITURE_NAMES[kind], inside, FURNITURE)

    def comment(self) -> str:
        inside = f"<p>{self.sentences(5)}</p>"
        return self.named(self.pick(*["div"] * 6, "li", "li", "li", "article"), FURNITURE_NAMES["comments"], f"<span>{self.words(1, 2)}</span>" * self.often(0.5) + inside, FURNITURE)

    def article(self, bare: bool) -> str:
        write = self.paragraph if self.often(0.85) else lambda: self.sentences(7) + self.pick("<br><br>", "<hr>", "<p>")
        parts = [f"<h1>{self.words(2, 12)}</h1>"] * self.often(0.9) + [write() for _ in range(self.random.choice((1, 2, 4, 8, 12)))]
        for kind in ("advert", "side", "notice", "form", "share", "comments"):
            if self.often(0.2):
                parts.insert(len(parts) if kind in ("share", "comments") else self.random.randint(min(1, len(parts) - 1), len(parts)), self.furniture(kind))
        if parts[0].startswith("<h1") and self.often(0.2):
            parts[0] = f"<header>{parts[0]}</header>"
        inside = "".join(parts)
        if bare:
            return inside
        if self.often(0.3):
            inside = self.named("div", ARTICLE_NAMES, inside, CONTENT)
        return self.named(self.pick("article", "article", "article", "main", "div", "div", "section"), ARTICLE_NAMES, inside, CONTENT)

    def html(self) -> str:
        before = [kind for kind, share in (("notice", 0.25), ("head", 0.5), ("menu", 0.7), ("advert", 0.4), ("form", 0.15)) if self.often(share)]
        after = [kind for kind, share in (("share", 0.2), ("comments", 0.35), ("side", 0.4), ("advert", 0.2), ("form", 0.15), ("menu", 0.2), ("foot", 0.8), ("notice", 0.1)) if self.often(share)]
        bare = self.often(0.2)  # no element of its own around the article
        if self.often(0.15):  # nothing but the article
            before, after, bare = [], [], True
        middle = [self.article(bare) if before or after or self.often(0.5) else self.pick(self.paragraph(), self.sentences(7))]
        if self.often(0.3):
            middle.insert(self.random.randint(0, 1), self.furniture("side"))
        if self.often(0.3):
            middle = [f'<div data-label="{CONTENT if bare else FURNITURE}">{"".join(middle)}</div>']
            bare = False
        body = "".join([*map(self.furniture, before), *middle, *map(self.furniture, after)])
        return f'<html><body data-label="{CONTENT if bare else FURNITURE}">{body}</body></html>'


def labelled_pages(count: int = 600, seed: int = 1) -> list[str]:
    """The same ``count`` pages for the same ``seed``."""
    random = Random(seed)
    return [_Page(random).html() for _ in range(count)]
