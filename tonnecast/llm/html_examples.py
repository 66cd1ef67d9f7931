"""Synthetic labelled pages for training the text extractor when the user provides no labelled data.

The classifier only uses counts and markup, so the pages consist of filler words. They vary the length and order
of common page components, and their markup is often uninformative or misleading.
"""

from itertools import batched
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tonnecast.session import create_local_dataframe

# Relative weights for marking up a page component with a semantic tag, a class name, or a plain div.
_MARKUP_STYLE_WEIGHTS = ((1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (2, 1, 2))
_MISLEADING_WRAPPERS = (
    '<div class="sidebar-right">{}</div>',
    '<div id="page-header">{}</div>',
    "<form>{}</form>",
)

# Choices for an article's maximum words per paragraph, and its maximum number of blocks after the first paragraph.
_PARAGRAPH_WORD_COUNTS = (4, 15, 40, 80, 80, 150, 150, 400)
_EXTRA_BLOCK_COUNTS = (1, 4, 12, 12, 25)


class _PageGenerator:
    """Generates one random page and records its main-text blocks in ``article``."""

    def __init__(self, seed: int):
        self.dice = Random(seed)
        self.habit = _MARKUP_STYLE_WEIGHTS[seed % len(_MARKUP_STYLE_WEIGHTS)]
        self.article = []

    def maybe(self, probability: float, html: str) -> str:
        return html if self.dice.random() < probability else ""

    def filler(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * self.dice.randint(min_words, max_words))

    def part(self, tag: str, class_name: str, inner_html: str) -> str:
        class_div = f'<div class="{class_name}">{inner_html}</div>'
        variants = [
            f"<{tag}>{inner_html}</{tag}>" if tag else class_div,
            class_div,
            f"<div>{inner_html}</div>",
        ]
        return self.dice.choices(variants, self.habit)[0]

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.filler(1, max_words)}</a>'

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.dice.randint(2, 6))]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.dice.choice([list_html, f"<div>{' | '.join(links)}</div>"])

    def main_block(self, tag: str, min_words: int, max_words: int) -> str:
        self.article.append(text := self.filler(min_words, max_words, "main"))
        words = text.split()
        n_linked = (
            self.dice.randint(0, len(words) // 2) if self.dice.random() < 0.2 else 0
        )
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def main_text(self, has_article_tag: bool) -> str:
        """Generate the article HTML. Very short articles are only allowed when an ``<article>`` tag identifies them."""
        paragraph_tag = self.dice.choice(["p", "p", "p", "div"])
        max_words = self.dice.choice(
            _PARAGRAPH_WORD_COUNTS if has_article_tag else _PARAGRAPH_WORD_COUNTS[3:]
        )
        boilerplate_templates = ['<div class="ad">{}</div>', "<aside><p>{}</p></aside>"]
        factory_weights = {
            lambda: self.main_block(paragraph_tag, max_words // 4, max_words): 20,
            lambda: self.main_block(paragraph_tag, 1, 15): 8,
            lambda: self.main_block(self.dice.choice(["h2", "h2", "h3"]), 1, 8): 3,
            lambda: self.main_block(self.dice.choice(["blockquote", "pre"]), 5, 50): 2,
            lambda: "<ul>"
            + "".join(self.main_block("li", 1, 20) for _ in range(3))
            + "</ul>": 2,
            lambda: "<table><tr>"
            + "".join(self.main_block("td", 1, 6) for _ in range(3))
            + "</tr></table>": 1,
            lambda: self.dice.choice(boilerplate_templates).format(
                self.filler(2, 50)
            ): 2,
        }

        def sample_blocks(max_blocks: int) -> list[str]:
            count = self.dice.randint(0, max_blocks)
            return [
                factory()
                for factory in self.dice.choices(
                    list(factory_weights), list(factory_weights.values()), k=count
                )
            ]

        headline = (
            self.main_block(self.dice.choice(["h1", "h1", "h2"]), 1, 14)
            if self.dice.random() < 0.85
            else ""
        )
        blocks = [
            self.main_block(paragraph_tag, max_words // 4, max_words),
            *sample_blocks(self.dice.choice(_EXTRA_BLOCK_COUNTS)),
        ]
        layout_weights = {
            "".join(blocks): 7,
            f"<div>{''.join(blocks)}</div>": 2,
            "".join(
                f"<section>{''.join(group)}</section>"
                for group in batched(blocks, self.dice.randint(1, 5))
            ): 1,
        }
        [body] = self.dice.choices(list(layout_weights), list(layout_weights.values()))
        while self.dice.random() < 0.15:
            section = [
                self.main_block("h2", 1, 6),
                self.main_block(paragraph_tag, max_words // 4, max_words),
                *sample_blocks(2),
            ]
            body += f"<section>{''.join(section)}</section>"
        return headline + body + self.maybe(0.2, self.links(8))

    def comments(self) -> str:
        templates = [
            "<div><div>{}</div><p>{}</p></div>",
            "<div><b>{}</b> {}</div>",
            "<p>{}</p><p>{}</p>",
            "<p>{1}</p>",
        ]
        template = self.dice.choice(
            templates + ["<article><p>{1}</p></article>"] * self.habit[0]
        )

        def generate_comment() -> str:
            author = self.dice.choice([self.link(2), self.filler(1, 5)])
            return template.format(author, self.filler(3, 70)) + self.maybe(
                0.3, self.link(1)
            )

        heading = self.maybe(0.7, f"<h3>{self.filler(1, 3)}</h3>")
        inner_html = heading + "".join(
            generate_comment() for _ in range(self.dice.randint(1, 4))
        )
        # Without an author, only the class name distinguishes comments from article paragraphs.
        return (
            f'<div class="comments">{inner_html}</div>'
            if "{1}" in template
            else self.part("", "comments", inner_html)
        )

    def page(self) -> str:
        if self.dice.random() < 0.02:
            return self.main_block(
                self.dice.choice(["p", "span"]), 1, self.dice.choice([3, 300])
            )
        cookie_notice = self.part(
            "", "cookie", f"<p>{self.filler(5, 60)} {self.maybe(0.6, self.link(3))}</p>"
        )
        site_title = self.dice.choice([self.link(3), f"<h1>{self.filler(1, 3)}</h1>"])
        tagline = self.maybe(0.6, f"<p>{self.filler(2, 12)}</p>")
        header = self.maybe(0.6, self.part("header", "masthead", site_title + tagline))
        menu = self.maybe(0.8, self.part("nav", "menu", self.links(2)))
        advert = self.maybe(
            0.5,
            self.part(
                "", "advert", f"{self.filler(1, 30)} {self.maybe(0.5, self.link(4))}"
            ),
        )
        about = self.maybe(0.5, f"<p>{self.filler(8, 50)}</p>")
        sidebar = self.maybe(
            0.5,
            self.part(
                "aside",
                "sidebar",
                f"<h3>{self.filler(1, 3)}</h3>{about}{self.links(10)}",
            ),
        )
        form = self.maybe(
            0.2,
            f"<form><p>{self.filler(4, 25)}</p><button>{self.filler(1, 2)}</button></form>",
        )
        footer_text = self.dice.choice(["{}", "<p>{}</p>"]).format(self.filler(3, 45))
        footer = self.maybe(
            0.8,
            self.part("footer", "footer", self.maybe(0.4, self.links(2)) + footer_text),
        )
        if self.habit == _MARKUP_STYLE_WEIGHTS[0] and self.dice.random() < 0.1:
            return self.dice.choice(
                [f"<nav>{self.filler(1, 9)}</nav>", header + menu + advert + footer]
            )

        has_article_tag = self.dice.choices([True, False, False], self.habit)[0]
        article_html = self.main_text(has_article_tag)
        comments = self.maybe(0.45, self.comments())
        nested_comments, trailing_comments = (
            (comments, "") if self.dice.random() < 0.3 else ("", comments)
        )
        content = (
            "<article>{}</article>" if has_article_tag else "<div>{}</div>"
        ).format(article_html + nested_comments) + trailing_comments
        if self.dice.random() < 0.4:
            content = self.part("main", "content", content)
        grid = self.dice.choice(
            [
                "{}{}",
                "{}{}",
                "<div>{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        columns = grid.format(*self.dice.sample([sidebar, content], 2))
        if self.dice.random() < 0.15 and len(article_html) > 1500:
            columns = self.dice.choice(_MISLEADING_WRAPPERS).format(columns)
        parts = (
            [header, menu + advert, columns, form + footer]
            if self.dice.random() < 0.9
            else [content]
        )
        parts.insert(self.dice.randint(0, len(parts)), self.maybe(0.4, cookie_notice))
        return f"<html><body>{''.join(parts)}</body></html>"


def generate_example_pages(
    spark: SparkSession, n_pages: int = 1500, first_seed: int = 0
) -> DataFrame:
    """Return a deterministic DataFrame of synthetic pages with ``html`` and ``main_text`` columns."""
    generators = map(_PageGenerator, range(first_seed, first_seed + n_pages))
    pages = (
        (generator.page(), " ".join(generator.article)) for generator in generators
    )
    return create_local_dataframe(spark, pages, "html string, main_text string")
