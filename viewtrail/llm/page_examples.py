"""Generate training data for the block labeller without manual annotation.

Real pages are weakly labelled from their markup. To cover layouts missing from the sample, its text
is also used to build synthetic pages with random layouts. Their labels are known by construction,
so their class names can be as misleading as real ones. Both sets are augmented with copies stripped
of element names and semantic tags, so that the labeller learns to rely on context.
"""

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

import numpy as np

from viewtrail.llm.lstm import Example
from viewtrail.llm.page_blocks import Element, Page, parse_page
from viewtrail.llm.page_features import block_vectors
from viewtrail.llm.page_labels import CONTENT, ZONE_WORDS, labels_from_markup

# Main-content marker. The generator prefixes all text with it, then removes it from boilerplate.
MAIN_MARK = "\ue000"

SEMANTIC_TAGS = {
    "article",
    "aside",
    "dialog",
    "footer",
    "header",
    "main",
    "menu",
    "nav",
    "section",
}
FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()
# Generic words that can appear in the class names of any page zone.
GENERIC_NAMES = """
    area block body bottom box col container inner item left list page right row section site slot
    text top wrap wrapper
""".split()
# Names that indicate boilerplate even on an article section, where other names may be its topic.
BOILERPLATE_ONLY_NAMES = "ad ads advert comment comments newsletter sidebar".split()


def training_examples(
    pages: Sequence[Page], n_synthetic: int, rng: Random
) -> Iterator[Example]:
    """Yield block features and labels for the full `pages` and `n_synthetic` generated pages."""
    words = [
        word for page in pages for block in page.blocks for word in block.text.split()
    ]
    generator = _SyntheticPageGenerator(
        [word for word in words if len(word) < 40] or FILLER, rng
    )
    labelled = [(page, labels_from_markup(page)) for page in pages]
    for page, labels in labelled + [
        _parse_marked_page(generator.page()) for _ in range(n_synthetic)
    ]:
        for variant in (
            (page, _strip_markup_hints(page, rng)) if rng.random() < 0.5 else (page,)
        ):
            yield block_vectors(variant), labels


def _parse_marked_page(html: str) -> tuple[Page, np.ndarray]:
    """Parse a synthetic page, label its blocks by `MAIN_MARK` and remove the markers."""
    page = parse_page(html)
    labels = np.array([MAIN_MARK in block.text for block in page.blocks], int)
    for block in page.blocks:
        block.text = block.text.replace(MAIN_MARK, "") or "-"
        block.link_chars = min(block.link_chars, len(block.text))
    return page, labels


def _strip_markup_hints(page: Page, rng: Random) -> Page:
    """Copy `page`, dropping names and replacing semantic tags with `div` on some or all elements."""
    strip_rate = rng.choice((0.3, 1.0, 1.0))

    def strip_hints(element: Element) -> Element:
        return Element(
            "div" if element.tag in SEMANTIC_TAGS else element.tag, element.parent
        )

    elements = [
        strip_hints(elem) if rng.random() < strip_rate else elem
        for elem in page.elements
    ]
    return Page(elements, page.blocks)


class _SyntheticPageGenerator:
    """Generates HTML pages with random layouts, tagging their main content with `MAIN_MARK`."""

    def __init__(self, words: list[str], rng: Random):
        self.words, self.random = words, rng

    def page(self) -> str:
        layouts = self.sectioned_page, self.table_page, self.bare_page
        return f"<body>{self.random.choices(layouts, (14, 2, 1))[0]()}</body>"

    def sectioned_page(self) -> str:
        top = self.some(self.notice, self.header, self.menu, self.advert, self.form)
        columns = [
            self.some(self.menu, self.advert, chance=0.15)
            + self.zone(CONTENT, "article", "article", "div", body=self.article())
            + self.some(self.extras, self.comments, self.advert, self.form)
        ]
        columns.insert(self.random.randrange(2), self.some(self.sidebar))
        tag = self.random.choice(("main", "div", "span"))
        classes = self.random.choice(("", self.neutral(), self.name(CONTENT)))
        wrapper = self.element(
            tag, classes + self.some(self.state, chance=0.2), "".join(columns)
        )
        return (
            top + wrapper + self.some(self.footer, chance=0.9) + self.some(self.notice)
        )

    def table_page(self) -> str:
        cells = [self.zone(CONTENT, "td", body=self.article())]
        cells.insert(
            self.random.randrange(2), self.zone("menu", "td", body=self.links())
        )
        rows = (
            self.zone("header", "td", body=self.some(self.line, self.links)),
            "".join(cells) + self.some(lambda: f"<td>{self.sidebar()}"),
            self.some(lambda: f"<td>{self.comments()}", chance=0.3),
            self.zone(
                "footer", "td", body=self.some(self.line, self.links, chance=0.7)
            ),
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>{self.some(self.footer, chance=0.3)}"

    def bare_page(self) -> str:
        return self.article(interruptions=0)

    def article(self, interruptions: float = 0.1) -> str:
        title = f"<h1>{self.text(1, 12)}</h1>"
        title = self.random.choice(
            (title, title, title, f"<header>{title}</header>", "")
        )
        boilerplate = (
            self.advert,
            self.extras,
            self.sidebar,
            self.form,
            self.notice,
            self.menu,
        )
        parts = [self.paragraph()]
        for _ in range(int(self.random.expovariate(1 / 6))):
            is_boilerplate = self.random.random() < interruptions
            parts.append(
                self.random.choice(boilerplate)()
                if is_boilerplate
                else self.article_part()
            )
        tag = self.random.choice(("span", "span", "span", "div", "div", "section"))
        classes = self.random.choice(("", "", "", self.neutral(), self.name(CONTENT)))
        ending = self.some(
            self.footer, self.extras, self.comments, chance=interruptions
        )
        return title + self.element(tag, classes, "".join(parts)) + ending

    def chapter(self) -> str:
        """Generate an article section whose class name uses a zone keyword as its topic."""
        topics = [
            w
            for w in " ".join(ZONE_WORDS.values()).split()
            if w not in BOILERPLATE_ONLY_NAMES
        ]
        class_name = self.padded(self.random.choice(topics))
        return self.element(
            "section",
            class_name,
            self.some(self.heading) + self.several(self.paragraph),
        )

    def article_part(self) -> str:
        match self.random.randrange(20):
            case 0 | 1:
                level = self.random.randint(2, 6)
                return f"<h{level}>{self.text(1, 8)}</h{level}>{self.paragraph()}"
            case 2:
                outer, inner = self.random.choice(
                    (("ul", "li"), ("ol", "li"), ("dl", "dd"))
                )
                return f"<{outer}>{self.several(lambda: f'<{inner}>{self.text(1, 25)}')}</{outer}>"
            case 3:
                rows = self.several(
                    lambda: f"<tr><th>{self.text(1, 3)}<td>{self.text(1, 9)}"
                )
                return f"<table><tbody>{rows}</tbody></table>"
            case 4:
                tag = self.random.choice(("blockquote", "section", "div"))
                return f"<{tag}>{self.paragraph()}</{tag}>"
            case 5:
                tag = self.random.choice(("pre", "div", "blockquote"))
                return f"<{tag}>{self.text(2, 80)}</{tag}>"
            case 6:
                return f"<figure><figcaption>{self.text(2, 20)}</figcaption></figure>"
            case 7 | 8:
                return self.chapter()
        return self.paragraph()

    def paragraph(self) -> str:
        link = (
            f" {self.link()} {self.text(1, 30)}" if self.random.random() < 0.2 else ""
        )
        return f"<p>{self.text(1, 200)}{link}{self.random.choice('.... ')}</p>"

    def header(self) -> str:
        site_name = self.random.choice(
            (self.link(), f"<h1>{self.text(1, 4)}</h1>", self.line())
        )
        body = site_name + self.some(self.line, self.menu, self.form)
        return self.zone("header", "header", "div", body=body)

    def menu(self) -> str:
        return self.zone("menu", "nav", "div", body=self.links())

    def notice(self) -> str:
        return self.zone(
            "notice", "dialog", "div", "div", body=self.line() + self.some(self.link)
        )

    def advert(self) -> str:
        body = self.random.choice((self.line, self.line, self.link))()
        return self.zone("advert", "div", body=body)

    def form(self) -> str:
        body = f"{self.some(self.heading, self.line)}<label>{self.text(1, 4)}</label>"
        return self.zone("form", "form", body=body)

    def extras(self) -> str:
        body = (
            self.some(self.heading)
            + self.random.choice((self.links, self.teasers, self.line))()
        )
        return self.zone("extras", "div", "div", "div", "section", body=body)

    def sidebar(self) -> str:
        body = self.some(
            self.heading, self.links, self.paragraph, self.teasers, self.advert
        )
        return self.zone("sidebar", "aside", "div", body=body or self.line())

    def comments(self) -> str:
        tag = self.random.choice(("div", "article", "li", "div class=comment", "span"))
        author = self.random.choice((self.heading, self.link, str))
        entries = self.several(
            lambda: f"<{tag}>{author()}{self.paragraph()}</{tag.split()[0]}>"
        )
        outer_tag = self.random.choice(("div", "section"))
        body = self.some(self.heading) + entries
        classes = self.padded("comments") if tag == "span" else self.name("comments")
        return self.element(outer_tag, classes, body).replace(MAIN_MARK, "")

    def footer(self) -> str:
        body = self.some(self.links, self.paragraph) + self.line()
        return self.zone("footer", "footer", "div", body=body)

    def teasers(self) -> str:
        return self.several(
            lambda: f"<article><h3>{self.link()}</h3>{self.line()}</article>", 3
        )

    def links(self) -> str:
        if self.random.random() < 0.3:
            return self.several(lambda: f"{self.link()} | ")
        return f"<ul>{self.several(lambda: f'<li>{self.link()}', 7)}</ul>"

    def heading(self) -> str:
        level = self.random.randint(2, 4)
        return f"<h{level}>{self.text(1, 4)}</h{level}>"

    def line(self) -> str:
        return self.random.choice(("{}", "{}.", "<p>{}</p>", "<p>{}.</p>")).format(
            self.text(2, 60)
        )

    def link(self) -> str:
        return f"<a>{self.text(1, 7)}</a>"

    def zone(self, zone: str, *tags: str, body: str) -> str:
        """Wrap `body` in one of `tags` with a class for `zone`, optional on semantic tags."""
        tag = self.random.choice(tags)
        has_class = tag in ("div", "section", "td") or self.random.random() < 0.5
        classes = self.name(zone) if has_class else ""
        if zone == CONTENT:
            return self.element(
                tag, classes + self.some(self.state, self.state, chance=0.3), body
            )
        return self.element(tag, classes, body.replace(MAIN_MARK, ""))

    def element(self, tag: str, classes: str, body: str) -> str:
        return f"<{tag} class='{classes}'>{body}</{tag}>"

    def name(self, zone: str) -> str:
        """Generate classes for `zone`, e.g. `comments`, `site-footer`, `post-share` or `ad box`."""
        word, prefix = (
            self.random.choice(ZONE_WORDS[key].split()) for key in (zone, CONTENT)
        )
        class_name = (
            f"{prefix}-{word}" if self.random.random() < 0.1 else self.padded(word)
        )
        return class_name + self.some(lambda: f" {self.neutral()}", chance=0.2)

    def state(self) -> str:
        """Generate a modifier class that only refers to another zone, such as `has-sidebar`."""
        word = self.random.choice(self.random.choice(list(ZONE_WORDS.values())).split())
        return " " + "-".join(self.random.sample([word, self.invented()], 2))

    def padded(self, word: str) -> str:
        return (
            "-".join(self.random.sample([word, self.neutral()], 2))
            if self.coin()
            else word
        )

    def neutral(self) -> str:
        return self.random.choice(GENERIC_NAMES) if self.coin() else self.invented()

    def invented(self) -> str:
        return "".join(self.random.choices("qxz", k=3))

    def coin(self) -> bool:
        return self.random.random() < 0.5

    def some(self, *builders, chance: float = 0.5) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < chance
        )

    def several(self, builder, max_count: int = 4) -> str:
        return "".join(builder() for _ in range(self.random.randint(1, max_count)))

    def text(self, min_words: int, max_words: int) -> str:
        n_words = round(
            min_words * (max_words / min_words) ** self.random.betavariate(2, 1.5)
        )
        start = self.random.randrange(len(self.words))
        return MAIN_MARK + escape(
            " ".join(
                self.words[i % len(self.words)] for i in range(start, start + n_words)
            )
        )
