"""Labelled example pages on which the main-text extractor is trained.

Each page is put together from common page parts: menus, site headers, notices, adverts,
sidebars, forms, reader comments and footers around an article.  Parts vary in tags, class
names and order, and their text is random syllables, so that only the structure and the shape
of the text can be learned.  Main content carries the attribute ``data-main``.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "an ter mo li sa ren ko ti ver du pe lo na ri es".split()
# Names that sites give to the parts of a page.
PARTS = {
    "menu": (["nav", "div", "ul"], ["menu", "nav", "navigation", "navbar", "breadcrumbs", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "banner", "site-header", "top-bar"]),
    "advert": (["div", "aside", "section", "p"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad"]),
    "notice": (["div", "section", "p"], ["notice", "cookie-notice", "cookies", "alert", "consent", "gdpr", "popup", "newsletter"]),
    "sidebar": (["aside", "div"], ["sidebar", "side", "widget", "related", "trending", "recommended"]),
    "comments": (["section", "div"], ["comments", "comment", "comment-list", "comments-area", "replies", "discussion", "respond", "disqus_thread"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "bottom", "copyright", "legal"]),
    "share": (["div", "ul"], ["share", "social", "tags", "meta", "author-box", "pagination"]),
}
ARTICLES = (["article", "main", "div", "section"], ["content", "article", "post", "entry", "story", "main", "body-text", "", "", ""])

# Names of wrappers around a whole page, which tell of parts elsewhere in it.
WRAPPERS = ["has-sidebar", "sidebar-layout", "header-fixed", "with-comments", "page", "wrapper", "container"]


class PageWriter:
    """Writes random labelled pages; the same seed gives the same pages."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def words(self, low: int, high: int) -> str:
        choose = self.random.choice
        count = self.random.randint(low, high)
        return " ".join("".join(choose(SYLLABLES) for _ in range(self.random.randint(1, 4))) for _ in range(count))

    def sentences(self, high: int) -> str:
        return " ".join(self.words(1, 14).capitalize() + self.random.choice("...!?") for _ in range(self.random.randint(1, high)))

    def links(self) -> str:
        items = [f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(self.random.randint(2, 8))]
        return f"<ul>{''.join(items)}</ul>"

    def inner(self, part: str) -> str:
        """The content of a page part: often plain sentences, as in an article."""
        paragraph = f"<p>{self.sentences(3)}</p>"
        if part in ("menu", "share"):
            return self.links()
        if part == "footer":
            return self.random.choice([f"&copy; {self.words(1, 2)} &middot; {self.sentences(2)}", self.links(), paragraph])
        if part == "comments":
            return "".join(
                f'<div class="comment"><b>{self.words(1, 2)}</b>{paragraph}</div>' for _ in range(self.random.randint(1, 5))
            )
        if part == "notice" and self.random.random() < 0.3:
            return f"<form><label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button></form>"
        return self.random.choice([self.sentences(2), paragraph, f"<h3>{self.words(1, 4)}</h3>{self.links()}", f"<h2>{self.words(1, 4)}</h2>{paragraph}"])

    def part(self, part: str) -> str:
        tags, names = PARTS[part]
        tag = self.random.choice(tags)
        # A telling tag needs no class; others nearly always have one.
        bare = tag in ("nav", "header", "footer", "aside") and self.random.random() < 0.5
        name = "" if bare else f' class="{self.random.choice(names)}"'
        inner = self.links()[4:-5] if tag == "ul" else self.inner(part)
        if tag == "p":
            inner = self.sentences(3)
        return f"<{tag}{name}>{inner}</{tag}>"

    def article(self) -> str:
        choose, chance = self.random.choice, self.random.random
        tag, name = choose(ARTICLES[0]), choose([*ARTICLES[1], self.words(1, 1), self.words(1, 1)])
        title = f"<h1 data-main=1>{choose([self.words(1, 9), self.sentences(2)])}</h1>"
        blocks = [f"<header>{title}</header>" if chance() < 0.15 else title]
        for _ in range(self.random.randint(0, 12)):
            kind = choose(["p"] * 12 + ["h2", "h3", "ul", "blockquote", "pre", "table", "figcaption"])
            text = self.words(1, 6) if kind in ("h2", "h3") else self.sentences(choose([1, 5]))
            if chance() < 0.1:
                text = self.words(1, 2).capitalize() + "."
            if kind == "ul":
                text = "".join(f"<li>{self.words(1, 12)}</li>" for _ in range(3))
            elif kind == "table":
                text = "<tr>" + "".join(f"<td>{self.words(1, 3)}</td>" for _ in range(3)) + "</tr>"
            elif chance() < 0.2:
                text += f' <a href="/x">{self.words(1, 4)}</a> {self.words(1, 3)}.'
            blocks.append(f"<{kind} data-main=1>{text}</{kind}>")
            if chance() < 0.1:
                blocks.append(self.part(choose(["advert", "sidebar", "share", "notice"])))
        if chance() < 0.3:
            blocks.append(self.part("comments"))
        inner = "".join(blocks)
        if chance() < 0.3:
            inner = f'<div class="{self.words(1, 2)}">{inner}</div>'
        return f'<{tag} class="{name}">{inner}</{tag}>'

    def page(self) -> str:
        chance = self.random.random
        before = [self.part(p) for p in ("notice", "header", "menu", "advert", "sidebar") if chance() < 0.5]
        after = [self.part(p) for p in ("share", "advert", "comments", "sidebar", "notice") if chance() < 0.4]
        self.random.shuffle(before)
        body = "".join([*before, self.article(), *after, self.part("footer")])
        if chance() < 0.3:
            body = f'<div class="{self.random.choice(WRAPPERS)}">{body}</div>'
        return f"<html><head><title>{self.words(1, 6)}</title></head><body>{body}</body></html>"


def example_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` labelled pages."""
    writer = PageWriter(seed)
    return [writer.page() for _ in range(count)]
