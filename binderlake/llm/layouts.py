"""Synthetic training pages for when no labelled data is available: articles embedded in common page layouts.

The content model ignores the words themselves, so the pages use filler text and vary in structure: semantic
tags; descriptive, misleading, opaque or missing class names and IDs; and boilerplate in and around the article.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from binderlake.llm.dom import HINT_WORDS, Hint

_SEMANTIC_TAGS = {
    Hint.CONTENT: ("article", "article", "main"),
    Hint.HEADER: ("header",),
    Hint.DETAILS: ("div", "p", "footer"),
    Hint.FOOTER: ("footer",),
    Hint.MENU: ("nav",),
    Hint.ASIDE: ("aside", "aside", "section"),
    Hint.NOTICE: ("div", "aside", "p", "section"),
    Hint.ADVERT: ("div", "aside", "p", "figure"),
    Hint.COMMENTS: ("section", "div", "ol"),
}
_SELF_DESCRIBING_TAGS = ("article", "main", "header", "footer", "nav", "aside")


def generate_pages(spark: SparkSession, num_pages: int = 1_500) -> DataFrame:
    """Generate a deterministic DataFrame of ``num_pages`` pages with ``html`` and ``main_text`` columns."""
    return spark.createDataFrame(
        pa.Table.from_pylist([generate_page(seed) for seed in range(num_pages)])
    )


def generate_page(seed: int) -> dict[str, str]:
    """Generate a page with a random layout, and return its HTML and article text."""
    generator = _PageGenerator(seed)
    return {"html": generator.page(), "main_text": "\n".join(generator.blocks)}


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.blocks: list[str] = []
        self.markup = self.choice(
            ("semantic", "semantic", "named", "named", "opaque", "bare")
        )
        self.telling = self.markup in ("semantic", "named")
        self.in_table = not self.telling and self.chance(0.25)
        self.topical = self.chance(0.35)
        self.plain_names = False
        self.paragraph_tag = self.choice(("p",) * 7 + ("div", "br"))

    def page(self) -> str:
        if self.chance(0.03):
            return self.some(0.8, self.site_header, self.menu) + (
                self.footer() if self.telling else ""
            )
        if self.chance(0.04):
            paragraphs = "".join(self.paragraph() for _ in range(self.randint(1, 2)))
            return self.choice((paragraphs, self.box(Hint.CONTENT, paragraphs)))
        if self.chance(0.08):
            return self.article(boxed=self.chance(0.4))
        top = self.some(0.7, self.site_header, self.menu) + self.some(
            0.4, self.notice, self.advert
        )
        before_article = self.some(0.2, self.sidebar, self.menu, self.advert)
        middle = before_article + self.article(
            boxed=not (self.telling or self.in_table) or self.chance(0.8)
        )
        middle += self.some(0.4, self.comments, self.sidebar, self.advert, self.form)
        bottom = self.some(0.3, self.sidebar, self.notice) + self.some(0.9, self.footer)
        if self.in_table:
            return f"<table><tr><td>{top}<tr><td>{self.links()}<td>{middle}<tr><td>{self.filler(9)}{bottom}</table>"
        if self.chance(0.5):
            middle = self.box(self.choice((Hint.NONE, Hint.CONTENT)), middle)
        body = top + middle + bottom
        return self.choice(
            (body, body, body, self.box(Hint.NONE, body), f"<form>{body}</form>")
        )

    def article(self, boxed: bool) -> str:
        tag = self.choice(("h1", "h1", "h1", "h1", "h2", ""))
        title = tag and f"<{tag}>{self.content(10)}</{tag}>"
        if title and self.telling and self.chance(0.3):
            title = self.box(Hint.HEADER, title + self.some(0.5, self.details))
        template = self.choice(
            (
                "<section>{}</section>",
                self.box(Hint.NONE, "{}"),
                self.box(Hint.CONTENT, "{}"),
            )
        )
        wrappers = self.choice(
            (["{}"], ["{}"], [template], [template] * self.randint(2, 3))
        )
        num_chapters = self.choice((0, 1, 2, 3)) * self.topical
        body = "".join(
            wrapper.format(self.passage())
            for wrapper in wrappers
            if not num_chapters or self.chance(0.7)
        )
        body += "".join(self.chapter() for _ in range(num_chapters))
        # Boilerplate inside the article needs plain class names to be distinguishable from a chapter.
        self.plain_names = True
        extras = (
            self.some(0.25, self.details, self.comments, self.sidebar, self.footer)
            if self.telling
            else ""
        )
        self.plain_names = False
        if (
            not boxed
            or wrappers[0] != "{}"
            and title.startswith("<h1")
            and self.chance(0.1)
        ):
            return title + body
        return self.box(
            Hint.CONTENT,
            self.some(0.1, self.menu)
            + title
            + body
            + extras
            + self.some(0.1, self.form),
        )

    def chapter(self) -> str:
        heading = f"<h2>{self.content(6)}</h2>" if self.chance(0.7) else ""
        return self.by_topic(
            self.choice(("section", "section", "div")), heading + self.passage()
        )

    def passage(self) -> str:
        boilerplate = (
            (self.advert, self.notice, self.menu)
            if self.telling
            else (self.menu, self.form)
        )
        count = self.choice((0, 1, 2, 3, 5, 9))
        rest = (
            self.some(0.05, *boilerplate)
            + self.some(0.25, self.structure)
            + self.paragraph()
            for _ in range(count)
        )
        return self.paragraph() + "".join(rest)

    def paragraph(self) -> str:
        text = self.content(self.choice((3, 15, 60, 60, 150)))
        tag = self.paragraph_tag
        if self.topical and self.chance(0.15):
            return self.by_topic(self.choice(("p", "p", "h2", "pre")), text)
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def structure(self) -> str:
        template = self.choice(
            (
                "<h2>{}</h2>",
                "<h3>{}</h3>",
                "<pre>{}</pre>",
                "<blockquote><p>{}</p></blockquote>",
                "<ul><li>{}</li><li>{}</li></ul>",
                "<ol><li><p>{}</p><ul><li>{}</ul><li>{}</ol>",
                "<figure><img src=x><figcaption>{}</figcaption></figure>",
                "<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table>",
                "<div><p>{}</p></div>",
            )
        )
        return template.format(
            *(
                self.content(self.choice((4, 12, 40)))
                for _ in range(template.count("{}"))
            )
        )

    def content(self, max_words: int) -> str:
        self.blocks.append(text := self.filler(max_words))
        link_length = self.choices(
            (0, len(text) // 10, len(text) // 2, len(text)), (80, 12, 5, 3)
        )[0]
        return f"<a href=x>{text[:link_length]}</a>{text[link_length:]}"

    def site_header(self) -> str:
        template = self.choice(
            (
                "<h1><a href=x>{}</a></h1>",
                "<a href=x>{}</a>",
                "<div>{}</div>",
                "<p>{}</p>",
            )
        )
        return self.box(
            Hint.HEADER,
            template.format(self.filler(6)) + self.some(0.3, self.menu, self.form),
        )

    def menu(self) -> str:
        return self.box(Hint.MENU, self.links())

    def links(self) -> str:
        links = [
            f"<a href=x>{self.filler(self.choice((2, 8)))}</a>"
            for _ in range(self.randint(2, 4))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.5)
            else " | ".join(links)
        )

    def sidebar(self) -> str:
        return self.box(
            Hint.ASIDE,
            f"<h3>{self.filler(3)}</h3>{self.choice((self.links, self.prose))()}",
        )

    def comments(self) -> str:
        template = self.box(
            self.choice((Hint.COMMENTS, Hint.NONE)),
            self.choice(("<b>{}</b>{}", "<h4>{}</h4>{}", "{1}")),
        )
        if self.markup == "semantic" and self.chance(0.4):
            template = "<article><p>{}</p>{}</article>"
        posts = "".join(
            template.format(self.filler(3), self.prose())
            for _ in range(self.choice((1, 2, 3, 10)))
        )
        return self.box(
            Hint.COMMENTS, self.choice(("", f"<h2>{self.filler(2)}</h2>")) + posts
        )

    def footer(self) -> str:
        return self.box(
            Hint.FOOTER,
            self.choice((self.prose(), self.filler(40))) + self.some(0.3, self.links),
        )

    def notice(self) -> str:
        return self.box(
            Hint.NOTICE,
            self.filler(30)
            + self.choice(("", " <a href=x>ok</a>", "<button>ok</button>")),
        )

    def advert(self) -> str:
        return self.box(
            Hint.ADVERT,
            self.choice(("{}", "{}", "<a href=x>{}</a>")).format(self.filler(50)),
        )

    def details(self) -> str:
        return self.box(
            Hint.DETAILS, self.choice(("{}", "<a href=x>{}</a>")).format(self.filler(6))
        )

    def form(self) -> str:
        return f"<form>{self.some(0.5, self.prose)}<input name=x><button>{self.filler(2)}</button></form>"

    def prose(self) -> str:
        return f"<p>{self.filler(self.choice((10, 60)))}</p>"

    def box(self, hint: Hint, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element that signals ``hint`` as far as the page's markup style allows."""
        tag = (
            self.choice(_SEMANTIC_TAGS[hint])
            if hint and self.markup == "semantic"
            else "div"
        )
        if self.markup == "bare" or tag in _SELF_DESCRIBING_TAGS and self.chance(0.7):
            return f"<{tag}>{inner_html}</{tag}>"
        if not (hint and self.telling):
            return f'<{tag} class="c{self.randrange(999)}">{inner_html}</{tag}>'
        name = self.choice(HINT_WORDS[hint].split())
        use_variant = tag == "div" and not self.plain_names and self.chance(0.3)
        attr_template = (
            self.choice(('id="{}"', 'id="acme-{}"', 'class="acme-{}"'))
            if use_variant
            else 'class="{}"'
        )
        return f"<{tag} {attr_template.format(name)}>{inner_html}</{tag}>"

    def by_topic(self, tag: str, inner_html: str) -> str:
        """Wrap article content in an element whose topic-based ID or class contains a boilerplate keyword."""
        keyword = self.choice(
            HINT_WORDS[self.choice(list(Hint)[Hint.HEADER :])].split()
        )
        is_anchor = (
            tag in ("section", "h2")
            and keyword not in HINT_WORDS[Hint.COMMENTS].split()
        )
        attr_template = self.choice(
            (
                'id="{}-topic"',
                'id="{}"' if is_anchor else 'id="topic-{}"',
                'class="{}-topic"',
            )
        )
        return f"<{tag} {attr_template.format(keyword)}>{inner_html}</{tag}>"

    def some(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self.sample(builders, len(builders))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def filler(self, max_words: int) -> str:
        return "".join(self.choices(ascii_lowercase, k=self.randint(3, 6 * max_words)))
