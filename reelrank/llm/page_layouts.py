"""Synthetic pages in common layouts, for training an extractor without hand-labelled data.

The text is random because the extractor uses only structural features. Regions are marked with
semantic tags, class names or neither, so the decision trees learn to use each signal and to handle
its absence.
"""

from __future__ import annotations

import random
import re

# Maps each region to its semantic tags and commonly used class names.
_REGIONS = {
    "header": ("header", "header site-header masthead topbar page-header top"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination links"),
    "notice": ("div", "cookie-notice consent alert banner popup notice"),
    "advert": ("div aside", "ad ads advert sponsored promo ad-slot content-ad"),
    "sidebar": ("aside", "sidebar side widget rail related-posts popular"),
    "sharing": ("div footer", "share social tags post-meta byline entry-footer"),
    "form": ("form", "newsletter signup search login subscribe"),
    "comments": ("section", "comments comment-list discussion responses post-comments"),
    "comment": ("article li", "comment reply comment-body item"),
    "footer": ("footer", "footer site-footer bottom legal copyright"),
    "article": ("article", "article post entry story content main-content blog-post"),
    "body": ("div section", "entry-content article-body post-text prose inner"),
    "main": ("main", "main content primary column"),
    "page": ("div", "page wrapper container layout row with-sidebar"),
}
_CLASS_ONLY_REGIONS = ("notice", "advert", "sharing", "comments")
_SINGLE_DIV = re.compile(r"\A<div(?: class='x[^>]*)?>((?:(?!<div).)*)</div>\Z")


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text."""
    page = _Page(seed)
    return page.render(), "\n".join(page.main_blocks)


class _Page:
    def __init__(self, seed: int) -> None:
        self.main_blocks: list[str] = []
        self._random = random.Random(seed)
        self._semantic = self._pick(0.0, 0.0, 0.5, 1.0, 1.0)
        self._named = self._pick(0.0, 0.6, 1.0, 1.0)
        self._longest = self._pick(4, 20, 60, 60, 120, 120, 250)
        self._paragraph = "p" if self._chance(0.86) else self._pick("div", "")
        self._has_sections = self._chance(0.25)

    def render(self) -> str:
        top = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        extras = self._some(
            0.35, self._comments, self._sidebar, self._form, self._advert
        )
        main = self._article() if self._chance(0.96) else ""
        if self._chance(0.5):
            main = self._region("main", self._some(0.2, self._menu) + main + extras)
            extras = ""
        columns = [
            self._some(0.2, self._sidebar),
            main + extras,
            self._some(0.4, self._sidebar),
        ]
        bottom = self._some(0.9, self._footer) + self._some(0.2, self._notice)
        if self._chance(0.1):
            body = self._grid([top], columns, [bottom])
        else:
            body = "".join(columns)
            body = (
                top
                + (self._region("page", body) if self._chance(0.4) else body)
                + bottom
            )
        body = self._region("page", body) if self._chance(0.3) else body
        body = f"<form>{body}</form>" if self._chance(0.03) else body
        return (
            f"<html><head></head><body>{body}</body></html>"
            if self._chance(0.9)
            else body
        )

    def _grid(self, *rows: list[str]) -> str:
        """Render a layout table, replacing the regions' plain ``div`` wrappers with cells."""
        cells = (
            "</td><td>".join(_SINGLE_DIV.sub(r"\1", cell) for cell in row)
            for row in rows
        )
        return (
            "<table><tr><td>" + "</td></tr><tr><td>".join(cells) + "</td></tr></table>"
        )

    def _article(self) -> str:
        tag = self._pick("h1", "h1", "h1", "h1", "h1", "h2")
        title = self._main(tag, 1, 12) if self._chance(0.85) else ""
        if title and self._chance(0.2):
            title = f"<header>{title}{self._some(0.3, self._sharing)}</header>"
        n_parts = self._pick(0 if title else 1, 1, 1, 2, 3, 4, 6, 9, 16)
        parts = [self._article_part(is_first=i == 0) for i in range(n_parts)]
        if self._has_sections:
            wrapper = self._pick(
                "<section>{}</section>", "<div>{}</div>", "<div class='x'>{}</div>"
            )
            size = self._pick(1, 1, 2, 4)
            parts = [
                wrapper.format("".join(parts[i : i + size]))
                for i in range(0, n_parts, size)
            ]
        body = "".join(parts)
        body = self._region("body", body) if self._chance(0.3) else body
        footer = self._some(
            0.12, self._sharing, self._comments, self._sidebar, self._form
        )
        if self._chance(0.06):
            return title + body
        if self._chance(0.08):
            return title + self._region("article", body + footer)
        if self._chance(0.06):
            start_tag, end_tag = self._region("article", "\0").split("\0")
            rest = self._several(5, lambda: self._article_part(is_first=True))
            return (
                start_tag
                + title
                + body
                + end_tag
                + self._advert()
                + start_tag
                + rest
                + end_tag
            )
        return self._region("article", title + body + footer)

    def _article_part(self, is_first: bool) -> str:
        if self._paragraph != "p":
            return self._main(self._paragraph, 1, 90) + (
                "" if self._paragraph else "<br><br>"
            )
        draw = 1.0 if is_first else self._random.random()
        if draw < 0.07:
            return self._main(self._pick("h2", "h3"), 1, 8) + self._main(
                "p", 1, self._longest
            )
        if draw < 0.12:
            return f"<ul>{self._several(5, lambda: self._main('li', 1, 25))}</ul>"
        if draw < 0.15:
            return f"<blockquote>{self._main('p', 3, 50)}</blockquote>"
        if draw < 0.18:
            return self._main(self._pick("pre", "blockquote"), 3, 50)
        if draw < 0.20:
            return f"<table>{self._several(3, self._table_row)}</table>"
        if draw < 0.22:
            return f"<figure><img>{self._main('figcaption', 2, 20)}</figure>"
        if draw < 0.30 and self._named >= (1 if self._has_sections else 0.5):
            return self._pick(
                self._advert, self._named_line, self._sidebar, self._notice
            )()
        return self._main("p", 1, self._longest)

    def _named_line(self) -> str:
        """Render boilerplate that differs from article content only by its class name."""
        class_name = self._pick(
            *_REGIONS[self._pick("advert", "notice", "sharing")][1].split()
        )
        template = self._pick(
            "<p class='{}'>{}</p>", "<p><span class='{}'>{}</span></p>"
        )
        return template.format(class_name, self._words(2, 40))

    def _table_row(self) -> str:
        return f"<tr>{self._main('td', 1, 5)}{self._main('td', 1, 9)}</tr>"

    def _header(self) -> str:
        site_name = self._pick(self._link(), self._link(), self._words(1, 4))
        site_name = self._pick(
            f"<h1>{site_name}</h1>", site_name, f"<div>{site_name}</div>"
        )
        tagline = f"<p>{self._words(3, 10)}</p>" if self._chance(0.3) else ""
        return self._region("header", site_name + tagline + self._some(0.4, self._menu))

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _notice(self) -> str:
        text = self._words(5, 40) + self._pick("", self._link(), "<button>OK</button>")
        return self._region("notice", self._pick(text, f"<p>{text}</p>"))

    def _advert(self) -> str:
        text = self._pick(self._words(2, 25), self._words(2, 25), self._link(12))
        return self._region("advert", self._pick(text, text, f"<p>{text}</p>"))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""
        teaser = self._pick(
            "<div>{}<p>{}</p></div>", "<article><h3>{}</h3>{}</article>"
        )
        teasers = self._several(
            3, lambda: teaser.format(self._link(8), self._words(8, 30))
        )
        about = f"<p>{self._words(10, 70)}</p>"
        content = self._pick(self._links(9), self._links(4), teasers, about)
        return self._region("sidebar", heading + content)

    def _sharing(self) -> str:
        return self._region(
            "sharing", self._pick(self._links(1), self._words(1, 4) + self._link())
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>Go</button>"
        return self._region(
            "form", self._pick("", f"<p>{self._words(4, 25)}</p>") + fields
        )

    def _comments(self) -> str:
        start_tag, end_tag = self._region("comment", "\0").split("\0")
        author = self._pick(
            "<div><a href='/'>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""
        )
        paragraph = self._pick("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", " {}")

        def render_comment() -> str:
            text = self._several(2, lambda: paragraph.format(self._words(3, 90)))
            return start_tag + author.format(self._words(1, 3)) + text + end_tag

        heading = f"<h3>{self._words(1, 2)}</h3>" if self._chance(0.6) else ""
        form = self._some(0.3, self._form)
        return self._region(
            "comments", heading + self._several(5, render_comment) + form
        )

    def _footer(self) -> str:
        text = self._words(3, 40)
        return self._region(
            "footer", self._pick(text, f"<p>{text}</p>", self._links(2) + text)
        )

    def _region(self, kind: str, inner_html: str) -> str:
        semantic_tag, class_name = (
            self._pick(*choices.split()) for choices in _REGIONS[kind]
        )
        tag = semantic_tag if self._chance(self._semantic) else "div"
        needs_class = tag == "div" or kind in _CLASS_ONLY_REGIONS
        if self._chance(self._named if needs_class else self._named / 3):
            return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"
        random_class_attr = self._pick("", f" class='x{self._words(1, 2)}'")
        return f"<{tag}{random_class_attr}>{inner_html}</{tag}>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Render and record a block of main text, occasionally including a link."""
        text = html = self._words(min_words, max_words)
        if max_words > 20 and self._chance(0.15):
            link_text = self._words(1, 4)
            text = f"{text} {link_text}"
            html = f"{html} <a href='/'>{link_text}</a>"
        self.main_blocks.append(text)
        class_attr = (
            self._pick(" class='lead'", " class='text'") if self._chance(0.1) else ""
        )
        return f"<{tag}{class_attr}>{html}</{tag}>" if tag else html

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        return self._several(7, lambda: self._link(max_words) + " | ")

    def _link(self, max_words: int = 3) -> str:
        return f" <a href='/'>{self._words(1, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        n_chars = 6 * self._random.randint(min_words, max_words) - self._random.randint(
            0, 2
        )
        chars = self._random.randbytes(n_chars).hex()[:n_chars]
        return " ".join(chars[i : i + 6] for i in range(0, n_chars, 6))

    def _some(self, probability: float, *renderers) -> str:
        """Render each region with the given probability, in random order."""
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(renderer() for renderer in shuffled if self._chance(probability))

    def _several(self, max_count: int, renderer) -> str:
        return "".join(renderer() for _ in range(self._random.randint(1, max_count)))

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
