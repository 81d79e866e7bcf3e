"""Synthetic labelled pages for training the main-text classifier without manual annotation.

Each page places an article among menus, notices, adverts, forms and comments, using a randomly
chosen markup style. The classifier uses no lexical features, so the text is a placeholder: main
text repeats one letter and boilerplate repeats another. That letter also serves as the label.
"""

from __future__ import annotations

from random import Random

MAIN, OTHER = "m", "o"

# Maps each page section to its semantic HTML tag and common class names.
_PAGE_SECTIONS = {
    "article": (
        "article",
        ["post", "entry-content", "story", "article-body", "content"],
    ),
    "main": ("main", ["main", "content", "site-main"]),
    "header": ("header", ["header", "site-header", "masthead", "top"]),
    "headline": ("header", ["entry-header", "article-header", "titles"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs", "pagination"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "rail"]),
    "footer": ("footer", ["footer", "site-footer", "copyright", "entry-footer"]),
    "notice": (
        "div",
        ["cookie-notice", "consent", "alert", "ad", "promo", "sponsored-content"],
    ),
    "form": ("form", ["newsletter", "search", "login"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "reply"]),
}
_GENERIC_CLASS_NAMES = ["box", "col", "container", "inner", "row", "wrapper"]


def generate_synthetic_pages(count: int, seed: int = 0) -> list[str]:
    return [_LayoutGenerator(Random(f"{seed} {i}")).page() for i in range(count)]


class _LayoutGenerator:
    """Page generator for one site, with its own rates of semantic tags and descriptive classes."""

    def __init__(self, rng: Random):
        self.random = rng
        self.semantic = rng.choice([0, 0, 0.6, 1, 1])
        self.named = rng.choice([0, 0, 0.6, 1, 1])
        self.avoids_paragraphs = rng.random() < 0.1

    def page(self) -> str:
        if self._chance(0.03):
            return self._wrapped(
                self._words(40, MAIN) if self._chance(0.4) else self._article()
            )
        column = self._some(self._notice, self._menu, chance=0.2) + self._article()
        column += self._some(
            self._comments, self._form, self._notice, self._sidebar, chance=0.3
        )
        column = (
            self._part("main", column) if self._chance(0.4) else self._wrapped(column)
        )
        columns = [column, self._some(self._sidebar, self._notice, chance=0.4)]
        self.random.shuffle(columns)
        if not self.semantic and self._chance(0.2):
            cells = "".join(f"<td>{cell}" for cell in (self._links(1), *columns))
            rows = f"<tr><td>{self._remark(4)}<tr>{cells}<tr><td>{self._remark()}"
            columns = [f"<table>{rows}</table>"]
        top = self._some(self._header, self._menu, self._notice, chance=0.6)
        bottom = self._some(self._footer, chance=0.85) + self._some(
            self._notice, chance=0.2
        )
        body = top + self._wrapped("".join(columns)) + bottom
        if self._chance(0.1):
            wrapper = self.random.choice(
                ["<form>{}</form>", "<div class=has-sidebar>{}</div>"]
            )
            return wrapper.format(body)
        return self._wrapped(body)

    def _article(self) -> str:
        if self.semantic + self.named >= 1 and self._chance(0.04):
            return self._part("article", "")
        blocks = [self._content() for _ in range(self._size(5, 1.0))]
        if self._chance(0.1):
            blocks = [self._words(30, MAIN, spread=1.2) + "<br>" for _ in blocks]
        if self._chance(0.25):
            tag = self.random.choice(["section", "div"])
            size = self._size(3)
            groups = (
                "".join(blocks[i : i + size]) for i in range(0, len(blocks), size)
            )
            blocks = [f"<{tag}>{group}</{tag}>" for group in groups]
        for make_section in (self._notice, self._sidebar, self._form, self._menu):
            if self._chance(0.15):
                blocks.insert(
                    self.random.randint(0, len(blocks)), make_section(identifiable=True)
                )
        if self._chance(0.1):
            blocks.insert(self.random.randint(0, len(blocks)), self._advert())
        body = "".join(blocks)
        if self._chance(0.25):
            body = (
                f"<div class=entry-content>{body}</div>"
                if self.named
                else f"<div>{body}</div>"
            )
        if self._chance(0.12):
            return self._title() + body
        for make_trailer in (self._footer, self._comments):
            body += make_trailer(identifiable=True) if self._chance(0.15) else ""
        return self._part("article", self._title() + body)

    def _title(self) -> str:
        tag = self.random.choices(["h1", "h2", "div", None], [14, 3, 1, 3])[0]
        title = f"<{tag}>{self._words(7, MAIN)}</{tag}>" if tag else ""
        return (
            self._part("headline", title)
            if tag == "h1" and self._chance(0.25)
            else title
        )

    def _content(self) -> str:
        def make_items(tag: str, num_words: int) -> str:
            return "".join(
                f"<{tag}>{self._words(num_words, MAIN)}</{tag}>"
                for _ in range(self._size(3))
            )

        prose = self._words(30, MAIN, spread=1.2)
        if self._chance(0.25):
            tag = self.random.choice(["a", "a", "b"])
            prose += f" <{tag}>{self._words(3, MAIN)}</{tag}> {self._words(8, MAIN)}"
        block_weights = {
            f"<p>{prose}</p>": 60,
            f"<div>{prose}</div>": 600 if self.avoids_paragraphs else 3,
            f"<h2>{self._words(4, MAIN)}</h2>": 7,
            f"<ul>{make_items('li', 9)}</ul>": 5,
            f"<table><tr>{make_items('th', 2)}</tr><tr>{make_items('td', 3)}</tr></table>": 3,
            f"<blockquote><p>{prose}</p></blockquote>": 3,
            f"<pre>{prose}</pre>": 2,
            f"<figure><figcaption>{self._words(8, MAIN)}</figcaption></figure>": 2,
            f"<p><a>{self._words(5, MAIN)}</a></p>": 1,
        }
        return self.random.choices(list(block_weights), list(block_weights.values()))[0]

    def _header(self) -> str:
        tag = self.random.choice(["a", "div", "h1", "p"])
        site_name = f"<{tag}>{self._words(3)}</{tag}>"
        return self._part(
            "header",
            site_name + self._some(self._menu, self._remark, self._form, chance=0.3),
        )

    def _menu(self, identifiable: bool = False) -> str:
        return self._part("menu", self._links(1), identifiable)

    def _sidebar(self, identifiable: bool = False) -> str:
        def make_teaser() -> str:
            return self._part(
                "article", f"<h3><a>{self._words(6)}</a></h3>{self._remark()}"
            )

        heading = f"<h3>{self._words(2)}</h3>" if self._chance(0.6) else ""
        body = self._some(
            make_teaser, make_teaser, self._remark, lambda: self._links(5), chance=0.35
        )
        return self._part("sidebar", heading + (body or self._links(5)), identifiable)

    def _footer(self, identifiable: bool = False) -> str:
        return self._part(
            "footer", self._some(lambda: self._links(2)) + self._remark(), identifiable
        )

    def _notice(self, identifiable: bool = False) -> str:
        link = f" <a>{self._words(2)}</a>" if self._chance(0.4) else ""
        return self._part("notice", self._remark() + link, identifiable)

    def _form(self, identifiable: bool = False) -> str:
        fields = self._some(self._remark) + f"<label>{self._words(2)}</label><input>"
        if self._chance(0.7):
            return f"<form>{fields}</form>"
        return self._part("form", fields, identifiable)

    def _comments(self, identifiable: bool = False) -> str:
        author = self.random.choice(
            ["", "<a>{0}</a>", "<div><a>{0}</a> {0}</div>", "<b>{0}</b>"]
        )
        template = author + self.random.choice(
            ["{text}", "<div>{text}</div><a>{0}</a>"]
        )
        posts = [
            template.format(self._words(2), text=self._remark(25))
            for _ in range(self._size(3))
        ]
        heading = f"<h3>{self._words(2)}</h3>" if self._chance(0.6) else ""
        comments_html = "".join(self._part("comment", post) for post in posts)
        return self._part("comments", heading + comments_html, identifiable)

    def _links(self, num_words: int) -> str:
        links = [
            f"<a>{self._words(num_words, spread=0.4)}</a>"
            for _ in range(1 + self._size(4))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return "".join(
            map(self.random.choice(["{} | ", "{}<br>", "<div>{}</div>"]).format, links)
        )

    def _advert(self) -> str:
        return f"<div><a>{self._words(8)}</a></div>"

    def _remark(self, num_words: int = 14) -> str:
        return self.random.choice(["{}", "<p>{}</p>"]).format(self._words(num_words))

    def _part(self, section: str, inner_html: str, identifiable: bool = False) -> str:
        """Wrap a section's HTML. ``identifiable`` ensures a semantic tag or descriptive class."""
        semantic_tag, class_names = _PAGE_SECTIONS[section]
        tag = semantic_tag if self._chance(self.semantic) else "div"
        is_descriptive = (
            self._chance(self.named) or identifiable and tag in ("div", "section")
        )
        class_name = self.random.choice(
            class_names if is_descriptive else _GENERIC_CLASS_NAMES
        )
        return f"<{tag} class={class_name}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        depth = self.random.choice([0, 0, 0, 1, 2])
        return "<div>" * depth + inner_html + "</div>" * depth

    def _some(self, *builders, chance: float = 0.5) -> str:
        fragments = [build() for build in builders if self._chance(chance)]
        self.random.shuffle(fragments)
        return "".join(fragments)

    def _words(self, num_words: int, letter: str = OTHER, spread: float = 0.7) -> str:
        return letter * self._size(6 * num_words, spread)

    def _size(self, median: int, spread: float = 0.6) -> int:
        return max(round(median * self.random.lognormvariate(0, spread)), 1)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
