"""Generate labelled synthetic pages to train the extractor on layouts that a single crawl may not cover.

Each block is labelled by the page section it was generated for, regardless of that section's class or ID. The names
are those used by real sites, and some are deliberately misleading: article content can have boilerplate keywords.
All text consists of numbered placeholders, except for headings that match their section's name.
"""

from random import Random

# Common class names for each page section.
CLASS_NAMES = {
    "menu": "nav, main-menu, navbar, site-navigation, breadcrumbs, pagination, topbar",
    "header": "header, site-header, masthead",
    "footer": "footer, site-footer, copyright, colophon, foot",
    "sidebar": "sidebar, side, widget, related, related-posts, recommended, trending, share, sharing, social-share",
    "notice": "notice, cookie-notice, cookies, consent, gdpr, alert, modal, popup, disclaimer",
    "advert": "ad, ads, ad-slot, advert, adverts, advertisement, adsbygoogle, banner, sponsor, sponsored, promo",
    "form": "newsletter, newsletter-box, subscribe, signup, login, search-form",
    "comments": "comments, comments, comments-area, reader-comments, comment, comment-list, replies, respond, disqus",
    "article": "article, post, entry, story, articleBody",
    "main": "main, content, main-content",
    "content": "content, entry-content, article-body, story-text, prose",
}
# Class names that indicate boilerplate outside an article, but rarely inside one.
WRAPPER_CLASS_NAMES = {
    "comments": "discussion, responses",
    "sidebar": "social, aside",
    "notice": "paywall",
}
# State classes for an article or its text, and the headings from which section IDs are derived.
PAGE_STATE_CLASSES = "comments-open, comment-enabled, sidebar-left, ads-on, ad-free, share-enabled, paywall, nav-closed"
TEXT_STATE_CLASSES = "paywall, paywall-content, premium paywall"
SECTION_HEADINGS = """Discussion, Discussion, General discussion, Side effects, The other side, Social context, Responses,
    Search methods, Related work, Form and function, Results, Background"""
HEADING_TEMPLATES = "History of {}, {} in practice, {} design, Costs of {}, The first {}, {} theory, Why {} matters, {} abroad"

# Semantic HTML tags for page sections.
LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
    "main": "main",
}


class SyntheticPage:
    """A randomly generated page, with its markup in ``html`` and its main content text in ``main_blocks``.

    Sections are identified by semantic tags, by class names, or not at all. Unmarked pages may use a table layout.
    """

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._texts = 0
        self._in_article = False
        self.main_blocks = []
        self._style = self._random.choice(
            ("elements", "elements", "classes", "classes", "bare")
        )
        self._in_cells = self._style == "bare" and self._chance(0.3)
        before = self._some(
            (self._notice, 0.4),
            (self._header, 0.7),
            (self._menu, 0.7),
            (self._advert, 0.4),
        )
        after = self._some(
            (self._sidebar, 0.5),
            (self._advert, 0.3),
            (self._footer, 0.9),
            (self._notice, 0.2),
        )
        middle = self._some(
            (self._sidebar, 0.2),
            (self._article, 0.95),
            (self._comments, 0.5),
            (self._form, 0.3),
        )
        page = (
            before
            + (self._part("main", middle) if self._chance(0.5) else middle)
            + after
        )
        self.html = self._random.choice(
            ("{}", "{}", "<div>{}</div>", "<form>{}</form>")
        ).format(page)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *options) -> str:
        return "".join(
            build() for build, probability in options if self._chance(probability)
        )

    def _several(self, build, min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _one_of(self, choices: str) -> str:
        return self._random.choice(choices.split(",")).strip()

    def _state(self, choices: str, probability: float) -> str:
        return (
            self._one_of(choices)
            if self._style != "bare" and self._chance(probability)
            else ""
        )

    def _words(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        self._texts += 1
        count = round(min_words * (max_words / min_words) ** self._random.random())
        separators = self._random.choices(
            (" ", ". "), (1, self._random.choice((0, 0.08)) * period_prob), k=count - 1
        )
        return "".join(
            f"w{self._texts:04d}{separator}"
            for separator in [*separators, "." * self._chance(period_prob)]
        )

    def _kept(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        period_prob: float = 0.0,
        class_name: str = "",
    ) -> str:
        self.main_blocks.append(text := self._words(min_words, max_words, period_prob))
        link_chars = self._random.randrange(len(text) // 2) if self._chance(0.25) else 0
        suffix = ""
        if tag == "p" and self._style != "bare" and self._chance(0.08):
            self.main_blocks.append(suffix := self._words(1, max_words, period_prob))
            class_name = self._state(TEXT_STATE_CLASSES, 0.3)
            suffix = (
                f' <span class="{class_name}">{suffix}</span>'
                if class_name
                else f" {self._small_print('span ins a')} {suffix}"
            )
        return f'<{tag} class="{"" if suffix else class_name}"><a href="/">{text[:link_chars]}</a>{text[link_chars:]}{suffix}</{tag}>'

    def _small_print(self, tags: str = "p p span ins") -> str:
        section = self._random.choice(
            (
                "advert",
                "advert",
                "advert",
                "notice",
                "sidebar",
                "form",
                "footer",
                "comments",
            )
        )
        tag = self._random.choice(tags.split())
        return f'<{tag} class="{self._one_of(CLASS_NAMES[section])}">{self._words(1, 50, 0.6)}</{tag}>'

    def _other(
        self,
        min_words: int,
        max_words: int,
        period_prob: float = 0.0,
        tags: str = "p p div",
    ) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(tags.split()),
            self._words(min_words, max_words, period_prob),
        )

    def _part(
        self, section: str, inner_html: str, state_class: str = "", caption: float = 0.0
    ) -> str:
        wrapper_classes = (
            WRAPPER_CLASS_NAMES.get(section)
            if not self._in_article and self._chance(0.2)
            else None
        )
        class_name = (
            ""
            if self._style == "bare" or self._chance(0.05)
            else self._one_of(wrapper_classes or CLASS_NAMES[section])
        )
        if self._chance(caption):
            heading = f"{class_name.replace('-', ' ') * self._chance(0.7)} {self._words(1, 2)}"
            inner_html = "<{0}>{1}</{0}>{2}".format(
                self._random.choice(("h2", "h3", "h4")), heading, inner_html
            )
        if (
            section in LANDMARK_TAGS
            and (section == "form" or self._style == "elements")
            and self._chance(0.85)
        ):
            return f'<{LANDMARK_TAGS[section]} class="{state_class}">{inner_html}</{LANDMARK_TAGS[section]}>'
        if self._in_cells and section not in ("main", "content"):
            return f"<table><tr><td>{inner_html}</table>"
        return '<{0} class="{1} {2}">{3}</{0}>'.format(
            "section" if self._chance(0.3) else "div",
            class_name,
            state_class,
            inner_html,
        )

    def _links(self, max_words: int = 3) -> str:
        template, container_tag = self._random.choice(
            (
                ("<li>{}</li>", "ul"),
                ("{} ", "div"),
                ("{} | ", "p"),
                ("<p>{}</p>", "div"),
            )
        )
        links = self._several(
            lambda: template.format(f'<a href="/">{self._words(1, max_words)}</a>'),
            2,
            6,
        )
        return f"<{container_tag}>{links}</{container_tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        subheader = self._some(
            (lambda: self._other(3, 14, 0.5), 0.5), (self._menu, 0.6)
        )
        return self._part("header", self._other(1, 3, tags="h1 h2 div p") + subheader)

    def _footer(self) -> str:
        line = self._random.choice(("{}", "<p>{}</p>")).format(
            "© " * self._chance(0.6) + self._words(2, 30, 0.7)
        )
        return self._part("footer", self._some((self._links, 0.5)) + line)

    def _sidebar(self) -> str:
        teasers = self._some(
            (lambda: self._links(10), 0.8), (lambda: self._other(8, 60, 0.9), 0.5)
        )
        return self._part("sidebar", teasers, caption=0.6)

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._other(6, 50, 0.9)
            + self._other(1, 2, tags="button") * self._chance(0.6),
        )

    def _advert(self) -> str:
        template = self._random.choice(("{}", "<p>{}</p>", '<a href="/">{}</a>'))
        return self._part("advert", template.format(self._words(2, 40, 0.7)))

    def _form(self) -> str:
        fields = (
            self._other(1, 3, tags="label")
            + "<input>"
            + self._other(1, 2, tags="button")
        )
        return self._part(
            "form", self._other(5, 25, 0.8) * self._chance(0.5) + fields, caption=0.6
        )

    def _comments(self) -> str:
        templates = [
            "<div>{}</div>",
            "<li>{}</li>",
            "{}",
            '<div><div class="content">{}</div></div>',
        ]
        template = self._random.choice(
            templates + ["<article>{}</article>"] * (self._style == "elements")
        )
        has_author = self._chance(0.7)
        thread = self._several(
            lambda: template.format(
                self._other(1, 4) * has_author + self._other(4, 70, 0.8)
            ),
            1,
            5,
        )
        return self._part("comments", thread, caption=0.6)

    def _box(self) -> str:
        """Generate boilerplate with the same structure as an article section."""
        element_id = self._one_of(
            CLASS_NAMES[
                self._random.choice(
                    ("comments", "comments", "sidebar", "form", "advert")
                )
            ]
        )
        heading = (
            f"{element_id.replace('-', ' ') * self._chance(0.7)} {self._words(1, 2)}"
        )
        paragraphs = self._several(lambda: self._other(8, 70, 0.8, "p"), 1, 3)
        return '<{0} id="{1}"><h2>{2}</h2>{3}</{0}>'.format(
            self._one_of("section, div"), element_id, heading, paragraphs
        )

    def _article(self) -> str:
        paragraph_tag = self._random.choice(("p", "p", "p", "p", "div"))
        boilerplate_prob, state_class, self._in_article = (
            0 if self._style == "bare" else 0.08,
            self._state(TEXT_STATE_CLASSES, 0.1),
            True,
        )

        def build_passage() -> str:
            text = self._some(
                (lambda: self._kept(self._random.choice(("h2", "h3")), 1, 8), 0.15),
                (
                    lambda: self._kept(
                        paragraph_tag,
                        20,
                        150,
                        0.9,
                        state_class * (paragraph_tag == "p"),
                    ),
                    1,
                ),
                (
                    lambda: self._kept(
                        paragraph_tag, 1, 15, 0.8, state_class * (paragraph_tag == "p")
                    ),
                    0.3,
                ),
                (
                    lambda: f"<ul>{self._several(lambda: self._kept('li', 1, 20, 0.4), 2, 5)}</ul>",
                    0.08,
                ),
                (
                    lambda: f"<ol>{self._several(lambda: self._kept('li', 1, 20, 0.4), 2, 5)}</ol>",
                    0.03,
                ),
                (
                    lambda: f"<table><tr>{self._several(lambda: self._kept('td', 1, 6), 2, 6)}</table>",
                    0.04,
                ),
                (
                    lambda: f"<blockquote>{self._kept('p', 5, 40, 0.8)}</blockquote>",
                    0.04,
                ),
                (
                    lambda: self._kept(
                        self._random.choice(("blockquote", "pre", "figcaption")),
                        3,
                        40,
                        0.5,
                    ),
                    0.1,
                ),
                (self._advert, boilerplate_prob),
                (self._small_print, 2 * boilerplate_prob),
                *(
                    (build, boilerplate_prob / 2)
                    for build in (self._sidebar, self._form, self._notice)
                ),
            )
            cue_word = self._one_of(
                self._random.choice(list(CLASS_NAMES.values()))
            ).split("-")[0]
            if topic := self._state(SECTION_HEADINGS, 0.15) or self._state(
                HEADING_TEMPLATES, 0.12
            ).format(cue_word):
                self.main_blocks.append(
                    heading := f"{topic * self._chance(0.8)} {self._words(1, 2)}".strip()
                )
                templates = ['<section id="{}"><h2>{}</h2>{}</section>'] * 2 + [
                    '<div id="{}"><h3>{}</h3>{}</div>'
                ]
                template = self._random.choice([*templates, '<h2 id="{}">{}</h2>{}'])
                return template.format(topic.lower().replace(" ", "-"), heading, text)
            return f"<section>{text}</section>" if self._chance(0.08) else text

        title = self._kept(
            self._random.choice(("h1", "h1", "h1", "h2")), 2, 14, 0.2
        ) * self._chance(0.9)
        title = (
            f"<header>{title}</header>"
            if self._style == "elements" and self._chance(0.25)
            else title
        )
        body = self._several(build_passage, 1, self._random.choice((2, 5, 9)))
        body = (
            self._part("content", body, self._state(TEXT_STATE_CLASSES, 0.4))
            if self._chance(0.4)
            else body
        )
        trailer = self._some(
            (self._box, 4 * boilerplate_prob),
            (self._footer, boilerplate_prob),
            (self._comments, 3 * boilerplate_prob),
        )
        self._in_article = False
        return self._part(
            "article", title + body + trailer, self._state(PAGE_STATE_CLASSES, 0.2)
        )
