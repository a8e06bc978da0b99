"""Synthetic training pages with known main text, generated from common web page components.

Crawled pages are unlabelled, and those with explicit article markup cover few of the hard cases. The generator
surrounds a placeholder article with menus, notices, ads, sidebars, forms and comments, whose markup uses semantic tags,
descriptive classes, misleading classes or no hints at all. Placeholder text is sufficient because the text features
depend only on length and punctuation.
"""

import string
from random import Random

# Candidate HTML tags and CSS class names for each page component.
_PAGE_COMPONENTS = {
    "wrapper": (
        "div",
        "page wrapper container row layout content main has-sidebar content-sidebar-wrap",
    ),
    "column": ("main div", "main content primary column main-content"),
    "article": (
        "article article main",
        "article content post entry story main-content post-body",
    ),
    "title": ("header", "entry-header article-header title headline"),
    "body": ("div section", "entry-content article-body text prose section chapter"),
    "masthead": ("header", "header masthead site-header topbar brand main-header"),
    "menu": ("nav", "nav menu navbar breadcrumb main-menu pagination"),
    "notice": (
        "dialog aside div section",
        "cookie-banner consent notice alert modal-content",
    ),
    "advert": ("aside div", "ad advert sponsored promo banner in-article-ad"),
    "sidebar": ("aside", "sidebar widgets rail sidebar-content"),
    "links": ("nav aside footer div", "related share social related-posts post-tags"),
    "teaser": ("article div", "teaser card post item"),
    "form": ("form div section", "newsletter search login subscribe"),
    "comments": ("section div", "comments discussion responses post-comments"),
    "comment": ("article div blockquote", "comment reply comment-body post item"),
    "footer": ("footer", "footer site-footer legal copyright footer-content"),
}


def compose_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._uses_tags, self._uses_names, self._uses_codes = (
            self._chance(prob) for prob in (0.4, 0.45, 0.6)
        )
        self._stop_rate = self._random.choice((0, 0.05, 0.15, 0.15, 0.3))
        self._is_terse, self._is_sparse = self._chance(0.15), self._chance(0.2)
        self._has_article = self._chance(0.8 if self._is_sparse else 0.97)
        self.main_text: list[str] = []

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob

    def _count(self, median: float, sigma: float = 0.6) -> int:
        return max(1, round(median * self._random.lognormvariate(0, sigma)))

    def _pick(self, choices: str) -> str:
        return self._random.choice(choices.split())

    def _some(self, *parts: tuple) -> str:
        """Render each ``(probability, function)`` pair with its given probability and concatenate the HTML."""
        return "".join(render() for prob, render in parts if self._chance(prob))

    def _furniture(self, *parts: tuple) -> str:
        return self._some(
            *(
                (prob * (0.25 if self._is_sparse else 1), render)
                for prob, render in parts
            )
        )

    def _words(self, median: float, sigma: float = 0.6) -> str:
        """Generate about ``median`` words of placeholder text, with a random prefix to keep texts distinct."""
        count = (
            self._count(min(median, 3))
            if self._is_terse
            else self._count(median, sigma)
        ) - 1
        commas = int(count * self._stop_rate + self._random.random())
        prefix = "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 8))
        )
        return (
            prefix
            + " lorem," * commas
            + " ipsum" * (count - commas)
            + "." * self._chance(0.8 if median > 8 else 0.3)
        )

    def _element(self, tags: str, inner: str, css_class: str = "") -> str:
        tag = self._pick(tags)
        return (
            f'<{tag} class="{css_class}">{inner}</{tag}>'
            if css_class
            else f"<{tag}>{inner}</{tag}>"
        )

    def _part(self, component: str, inner: str, force_class: bool = False) -> str:
        """Wrap ``inner`` in the markup for a page component.

        About one in eight components gets no descriptive class even on a page that uses them, and a few get the class
        of another component.
        """
        tags, css_classes = _PAGE_COMPONENTS[component]
        if not self._has_article:
            # On a page without an article, an unmarked component would be mistaken for one.
            use_tag = self._uses_tags and "div" not in tags
            return (
                self._element(tags, inner)
                if use_tag
                else self._element("div", inner, self._pick(css_classes))
            )
        css_class = (
            f"c{self._random.randrange(40)}"
            if self._uses_codes or self._uses_names
            else ""
        )
        if force_class or (self._uses_names and self._chance(0.88)):
            css_class = self._pick(css_classes)
        elif self._chance(0.04):
            css_class = self._pick(_PAGE_COMPONENTS["column"][1])
        if component == "article" and self._chance(0.06):
            css_class += self._random.choice(
                (" has-comments", " no-ads", " with-sidebar")
            )
        return self._element(
            tags if self._uses_tags and self._chance(0.88) else "div", inner, css_class
        )

    def _link(self, median_words: float = 1.5) -> str:
        return f'<a href="/">{self._words(median_words)}</a>'

    def _links(self, median_words: float = 1.5) -> str:
        links = [self._link(median_words) for _ in range(self._count(4))]
        if self._chance(0.3):
            return self._some((0.3, lambda: self._words(1.5))) + self._random.choice(
                (" | ", " ", " > ")
            ).join(links)
        outer_tag, inner_tag = self._random.choice(
            (("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p"))
        )
        return self._element(
            outer_tag, "".join(self._element(inner_tag, link) for link in links)
        )

    def _label(self) -> str:
        return self._element("h2 h3 h3 h4 div p", self._words(2))

    def _blurb(self, link_share: float = 0.3) -> str:
        texts = [self._words(18, 0.9) for _ in range(self._count(1.1))]
        texts[-1] += self._some((link_share, lambda: " " + self._link(2)))
        return (
            "<br>".join(texts)
            if self._chance(0.4)
            else "".join(self._element("p", text) for text in texts)
        )

    def _menu(self) -> str:
        return (
            self._part("menu", self._links())
            if self._chance(0.85)
            else self._element("div p", self._links())
        )

    def _related(self) -> str:
        return self._part(
            "links",
            self._some((0.5, self._label)) + self._links(self._random.choice((1.2, 6))),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb()
            + self._some((0.5, lambda: self._element("button", self._words(1)))),
        )

    def _advert(self, force_class: bool = False, link_share: float = 0.5) -> str:
        if self._uses_names and self._chance(0.1):
            return self._element(
                "p span", self._words(14), self._pick(_PAGE_COMPONENTS["advert"][1])
            )
        return self._part(
            "advert",
            self._some((0.2, self._label)) + self._blurb(link_share),
            force_class,
        )

    def _form(self) -> str:
        intro = self._some((0.4, self._label), (0.6, self._blurb))
        fields = (
            f"<label>{self._words(2)}</label><input><button>{self._words(1)}</button>"
        )
        if self._chance(0.6):
            return self._element("form", intro + fields)
        return self._part("form", intro + self._element("form", fields))

    def _teasers(self) -> str:
        return "".join(
            self._part("teaser", f"<h3>{self._link(6)}</h3>{self._blurb()}")
            for _ in range(self._count(3))
        )

    def _sidebar(self) -> str:
        parts = (
            (0.4, self._label),
            (0.5, self._blurb),
            (0.6, self._related),
            (0.25, self._teasers),
            (0.3, self._advert),
        )
        return self._part("sidebar", self._some(*parts, (0.15, self._form)))

    def _comments(self, force_class: bool = False) -> str:
        byline = self._random.choice(
            ("{}", "<div>{}</div>", "<h4>{}</h4>", '<p><a href="/">{}</a></p>', "")
        )
        reply = self._some((0.35, self._link))
        is_list = self._chance(0.25)
        bodies = [
            byline.format(self._words(2.5)) + self._blurb(0.05) + reply
            for _ in range(self._count(3.5, 0.8))
        ]
        if self._chance(0.3):
            bodies = [body + self._element("p", self._words(60)) for body in bodies]
        thread = "".join(
            self._element("li", body) if is_list else self._part("comment", body)
            for body in bodies
        )
        inner = self._some((0.6, self._label)) + (
            self._element("ol", thread) if is_list else thread
        )
        return self._part(
            "comments", inner + self._some((0.25, self._form)), force_class
        )

    def _masthead(self) -> str:
        logo = self._element(
            "h1 div div div p h2",
            self._link(2) if self._chance(0.6) else self._words(2),
        )
        tagline = 0.4, lambda: self._element("p div", self._words(9))
        return self._part(
            "masthead", logo + self._some(tagline, (0.5, self._menu), (0.2, self._form))
        )

    def _footer(self) -> str:
        return self._part("footer", self._some((0.4, self._links)) + self._blurb())

    def _main(
        self,
        median: float,
        sigma: float = 0.6,
        link_share: float = 0.0,
        wholly: float = 0.0,
    ) -> str:
        """Generate and record a block of main text, which may be partly or fully wrapped in a link."""
        text = self._words(median, sigma)
        self.main_text.append(text)
        link_fraction = 1 if self._chance(wholly) else self._random.uniform(0, 0.65)
        link_end = round(len(text) * link_fraction) if self._chance(link_share) else 0
        return (
            f'<a href="/">{text[:link_end]}</a>{text[link_end:]}' if link_end else text
        )

    def _insert(self) -> str:
        """Generate main content other than a paragraph, such as a heading, list, quote or table."""

        def render_items(tag: str, median: float) -> str:
            return "".join(
                self._element(tag, self._main(median, 0.8, 0.1))
                for _ in range(self._count(3, 0.5))
            )

        renderers = (
            lambda: self._element("h2 h3", self._main(5)),
            lambda: self._element("h2 h3", self._main(5)),
            lambda: self._element(
                "ul ol", render_items("li", self._random.choice((4, 12, 30)))
            ),
            lambda: self._element("blockquote pre", self._main(25)),
            lambda: self._element("blockquote", render_items("p", 25)),
            lambda: self._element(
                "figure", f"<img><figcaption>{self._main(9)}</figcaption>"
            ),
            lambda: self._element(
                "table",
                "".join(
                    f"<tr>{render_items('td', 2)}</tr>" for _ in range(self._count(2.5))
                ),
            ),
            lambda: self._element("dl", render_items("dd", 10)),
        )
        return self._random.choice(renderers)()

    def _interruption(self) -> str:
        """Generate in-article boilerplate.

        Blocks that would otherwise be indistinguishable from the article get a link, descriptive class or semantic tag.
        """
        renderers = (
            lambda: self._advert(True, 0.2),
            lambda: self._advert(link_share=1),
            lambda: self._part(
                self._pick("notice sidebar links form comment"), self._blurb(), True
            ),
            lambda: self._element(
                "aside aside footer nav", self._some((0.2, self._label)) + self._blurb()
            ),
            self._related,
            self._form,
        )
        return self._random.choice(renderers)() + "<br>"

    def _body(self) -> list[str]:
        markup = self._random.choice(
            [["<p>{}</p>"]] * 7
            + [["<div>{}</div>"], ["{}<br>"], ["<p>{}", "<div>{}</div>"]]
        )
        if self._chance(0.06):
            markup = [self._part("body", self._random.choice(("{}", "<p>{}</p>")))]
        length = self._count(35)
        link_share = self._random.choice((0, 0, 0.2, 0.7))
        extras = (self._random.choice((0, 0.2, 0.5)), self._insert), (
            self._random.choice((0, 0.2)),
            self._interruption,
        )
        # A container holding only a link would be indistinguishable from an ad.
        full_link_prob = 0.15 if markup == ["<p>{}</p>"] else 0
        blocks = [
            self._some(*extras)
            + self._random.choice(markup).format(
                self._main(length, 1.1, link_share, full_link_prob)
            )
            for _ in range(self._count(2 if self._is_sparse else 5, 0.9))
        ]
        if self._chance(0.2):
            size = self._count(3)
            section = self._part("body", "{}")
            blocks = [
                section.format("".join(blocks[start : start + size]))
                for start in range(0, len(blocks), size)
            ]
            return [block + self._some(extras[1]) for block in blocks]
        return blocks

    def _title(self) -> str:
        title = self._element(
            "h1 h1 h1 h1 h1 h2", self._main(8, link_share=0.12, wholly=1)
        )
        lead = 0.3, lambda: self._element("p", self._main(18))
        return (
            self._part("title", title + self._some(lead))
            if self._chance(0.2)
            else title
        )

    def _article(self) -> str:
        title = self._some((0.6 if self._is_sparse else 0.92, self._title))
        body = "".join(self._body())
        body = self._part("body", body) if self._chance(0.25) else body
        body += self._some(
            (0.25, self._related), (0.15, lambda: self._comments(self._chance(0.5)))
        )
        if self._chance(0.4 if self._is_sparse else 0.12):
            return title + (self._part("article", body) if self._chance(0.5) else body)
        return self._part("article", self._some((0.1, self._menu)) + title + body)

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.25):
            inner = self._part("wrapper", inner)
        return inner

    def html(self) -> str:
        before = self._furniture(
            (0.2, self._menu), (0.2, self._advert), (0.08, self._notice)
        )
        article = self._wrapped(self._article()) if self._has_article else ""
        after = (
            (0.15, self._advert),
            (0.2, self._related),
            (0.08, self._teasers),
            (0.5, self._comments),
        )
        column = before + article + self._furniture(*after, (0.15, self._form))
        column = self._part("column", column) if self._chance(0.5) else column
        columns = [
            self._furniture((0.25, self._sidebar)),
            column,
            self._furniture((0.6, self._sidebar)),
        ]
        top = self._furniture(
            (0.25, self._notice),
            (0.65, self._masthead),
            (0.6, self._menu),
            (0.25, self._advert),
        )
        bottom = self._furniture(
            (0.1, self._advert), (0.85, self._footer), (0.2, self._notice)
        )
        if self._chance(0.1):
            rows = (
                "".join(f"<td>{cell}</td>" for cell in cells)
                for cells in ([top], columns, [bottom])
            )
            return "<table>{}</table>".format(
                "".join(f"<tr>{row}</tr>" for row in rows)
            )
        page = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return self._element("form", page) if self._chance(0.02) else page
