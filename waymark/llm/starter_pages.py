"""Synthetic labelled pages in common layouts, to train an extractor until real labels exist.

The text is random, because the model only uses structure. A page marks its components with
semantic tags, with class names, or not at all, and may simulate a language whose boilerplate
phrases are unknown. Even a marked-up page may leave its comments unmarked and name its sections
after their topics.
"""

import html
import random

# Maps each page component to its semantic tag and its common class or id names.
PAGE_COMPONENTS = {
    "menu": ("nav", "menu navbar main-nav site-navigation breadcrumbs topbar"),
    "header": ("header", "header site-header masthead page-top banner"),
    "footer": ("footer", "footer site-footer page-foot copyright legal"),
    "sidebar": ("aside", "sidebar side-column widget-area right-rail"),
    "notice": ("div", "cookie-banner consent notice modal gdpr-alert"),
    "advert": ("div", "ad ads advert ad-container sponsored promo-box article-ad"),
    "related": (
        "aside",
        "related related-posts recommended share social-links post-tags",
    ),
    "form": ("form", "newsletter subscribe-box signup login-form"),
    "comments": ("section", "comments comment-list discussion post-comments responses"),
    "comment": ("article", "comment comment-body reply item"),
    "article": ("article", "post entry story content article main-content"),
    "article head": ("header", "entry-header post-head article-header title"),
    "article body": ("section", "entry-content post-body article-text prose"),
    "article foot": ("footer", "entry-footer post-footer article-foot"),
    "main": ("main", "main content primary page-body"),
    "wrapper": ("div", "wrapper container page row has-sidebar layout-with-menu site"),
}
# Article section topics, most of which overlap with the names of boilerplate components.
SECTION_TOPICS = """discussion legal social-impact related-work consent responses copyright side-effects
    popular-culture rail-links methods history results""".split()
BOILERPLATE_NOTICES = (
    "We use cookies to improve this site.",
    "Advertisement",
    "Sponsored",
    "Subscribe to our newsletter.",
    "Read our privacy policy.",
)
AUTHORED_POST_TEMPLATES = (
    "<p>{author}</p><p>{text}</p>",
    "<b>{author}</b><p>{text}</p>",
    "<div>{author}</div><div>{text}</div>",
    "{author}: {text}",
)


def generate_starter_pages(count: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` synthetic pages as (HTML, main text) pairs."""
    return [_PageGenerator(random.Random(f"{seed}/{i}")).write() for i in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._draws = rng
        self._style = rng.choice(["semantic", "named", "plain", "plain"])
        self._is_foreign = self._chance(0.4)
        self._in_table = self._style != "semantic" and self._chance(0.2)
        self._main_text: list[str] = []

    def write(self) -> tuple[str, str]:
        site = self._words(1, 3)
        headline = self._words(1, 10)
        title = self._draws.choice(
            [headline, f"{headline} | {site}", f"{site}: {headline}", site]
        )
        article = self._article(headline) + self._some(
            0.3, self._related, self._comments
        )
        if self._chance(0.5):
            article = self._part(
                "main", self._some(0.15, self._menu, self._advert) + article
            )
        columns = [
            self._some(0.2, self._sidebar),
            article,
            self._some(0.4, self._sidebar),
        ]
        before = self._some(
            0.5, self._notice, lambda: self._header(site), self._menu, self._advert
        )
        after = self._some(
            0.2, self._comments, self._form, self._advert
        ) + self._footer(site)
        if self._in_table:
            body = f"<table><tr><td>{before}<tr><td>{'<td>'.join(columns)}<tr><td>{after}</table>"
        else:
            body = before + self._wrapped("".join(columns)) + after
        body = self._wrapped(body + self._some(0.1, self._notice))
        if self._chance(0.05):
            body = f'<form method="post"><input type="hidden">{body}</form>'
        page = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
        return page, "\n".join(self._main_text)

    def _article(self, headline: str) -> str:
        header = self._content(self._draws.choice(["h1", "h1", "h1", "h2"]), headline)
        if self._chance(0.2):
            header, self._main_text = "", []
        if self._chance(0.2):
            header += self._content("p", self._words(2, 25))
        if header and self._chance(0.25):
            header = self._part("article head", header)
        paragraph_tag = self._draws.choices(
            ["p", "div", "br"], [8, 1, 6 if self._in_table else 1]
        )[0]
        n_sections = self._draws.choice([1, 1, 1, 2, 3])
        sections = [self._section(paragraph_tag) for _ in range(n_sections)]
        if self._chance(0.4):
            sections = [self._part("article body", section) for section in sections]
        if self._chance(0.25):
            sections += [
                self._chapter(paragraph_tag) for _ in range(self._draws.randint(1, 3))
            ]
        footer = self._some(0.2, self._false_chapter)
        footer += self._some(0.12, self._article_foot, self._related, self._comments)
        article = header + "".join(sections) + footer + self._some(0.05, self._imprint)
        omit_container = self._chance(0.6 if self._in_table else 0.1)
        if omit_container:
            return article
        return self._part("article", article) + self._some(
            0.25, self._unmarked_comments
        )

    def _section(self, paragraph_tag: str) -> str:
        n_blocks = self._draws.choice([0, 1, 2, 3, 5, 8, 12])
        boilerplate_builders = (
            self._advert,
            self._related,
            self._form,
            self._notice,
            self._sidebar,
        )
        return self._content(paragraph_tag, self._prose()) + "".join(
            self._some(0 if self._style == "plain" else 0.03, *boilerplate_builders)
            + self._block(paragraph_tag)
            for _ in range(n_blocks)
        )

    def _chapter(self, paragraph_tag: str) -> str:
        topic = self._draws.choice(SECTION_TOPICS)
        heading = self._content("h2", self._title(topic))
        body = self._section(paragraph_tag)
        if self._chance(0.4):
            return heading.replace("<h2>", f'<h2 id="{topic}">') + body
        return f'<section id="{topic}">{heading}{body}</section>'

    def _false_chapter(self) -> str:
        topic = self._draws.choice(SECTION_TOPICS)
        topic, body = self._draws.choice(
            [(topic, self._links(8)), (topic, self._posts(AUTHORED_POST_TEMPLATES))]
            + [("comments", f"<p>{self._prose()}</p>")]
        )
        return f'<section id="{topic}"><h2>{self._title(topic)}</h2>{body}</section>'

    def _title(self, topic: str) -> str:
        return (
            topic.replace("-", " ").capitalize()
            if self._chance(0.7)
            else self._words(1, 5)
        )

    def _block(self, paragraph_tag: str) -> str:
        def build_items(tag: str, max_words: int) -> str:
            count = self._draws.randint(2, 4)
            return "".join(
                self._content(tag, self._words(1, max_words)) for _ in range(count)
            )

        match self._draws.randrange(20):
            case 0 | 1:
                return self._content(
                    self._draws.choice(["h2", "h3"]), self._words(1, 7)
                )
            case 2:
                return f"<ul>{build_items('li', 15)}</ul>"
            case 3:
                return f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 6)}</tr></table>"
            case 4:
                return f"<blockquote>{self._content('p', self._prose())}</blockquote>"
            case 5:
                return f"<figure><img>{self._content('figcaption', self._words(2, 15))}</figure>"
            case 6 if self._chance(0.4):
                return self._content(
                    "p", f"{self._draws.choice(BOILERPLATE_NOTICES)} {self._prose()}"
                )
            case _:
                return self._content(paragraph_tag, self._prose())

    def _content(self, tag: str, text: str) -> str:
        self._main_text.append(text)
        words = html.escape(text).split()
        if self._chance(0.2):
            words[0], link_end = f'<a href="/">{words[0]}', min(len(words), 3) - 1
            words[link_end] += "</a>"
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _header(self, site: str) -> str:
        tag = self._draws.choice(["h1", "div", "p"])
        name = f'<a href="/">{site}</a>' if self._chance(0.7) else site
        tagline = f"<p>{self._words(3, 12)}</p>" if self._chance(0.4) else ""
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{tagline}{self._some(0.5, self._menu)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _footer(self, site: str) -> str:
        line = f"{self._draws.choice(['&copy;', 'Copyright', ''])} {site} {self._words(1, 25)}"
        if self._chance(0.2):
            return self._imprint()
        return self._part(
            "footer", self._some(0.4, lambda: self._links(2)) + self._loose(line)
        )

    def _imprint(self) -> str:
        return "<hr>" + self._loose(f"&copy; {self._words(1, 15)}")

    def _article_foot(self) -> str:
        return self._part("article foot", self._links(2) + self._some(0.4, self._label))

    def _sidebar(self) -> str:
        about = self._some(0.5, lambda: self._loose(self._prose()))
        links = self._links(8) if self._style == "plain" or self._chance(0.7) else ""
        return self._part(
            "sidebar", self._label() + about + links + self._some(0.2, self._advert)
        )

    def _related(self) -> str:
        return self._part("related", self._some(0.6, self._label) + self._links(9))

    def _advert(self) -> str:
        text = self._words(2, 30)
        if self._style == "plain" or self._chance(0.3):
            sponsored_text = f"{self._say('Sponsored')} {text}"
            text = self._draws.choice([f'<a href="/">{text}</a>', sponsored_text])
        return self._part("advert", self._loose(text))

    def _notice(self) -> str:
        phrase = self._say(self._draws.choice(BOILERPLATE_NOTICES))
        button = self._some(0.5, lambda: "<button>OK</button>")
        return self._part(
            "notice", self._loose(f"{phrase} {self._words(2, 25)}") + button
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 2)}</label><input><button>OK</button>"
        return self._part("form", self._loose(self._words(2, 20)) + fields)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = f"{self._words(1, 2)} {self._say('wrote:')}"
            parts = [self._loose(author), f"<p>{self._prose()}</p>", reply_link]
            text_only = self._style != "plain" and self._chance(0.4)
            return parts[1] if text_only else self._part("comment", "".join(parts))

        count = self._draws.choice([1, 2, 3, 6])
        heading = self._some(0.7, lambda: f"<h3>{count} {self._say('comments')}</h3>")
        reply_link = self._some(0.5, lambda: '<a href="/">Reply</a>')
        thread = "".join(build_comment() for _ in range(count))
        return self._part("comments", heading + thread + self._some(0.3, self._form))

    def _unmarked_comments(self) -> str:
        thread = self._some(0.2, self._label) + self._posts(
            (*AUTHORED_POST_TEMPLATES, "<p>{text}</p>")
        )
        return f"<div>{thread}</div>" if self._chance(0.6) else thread

    def _posts(self, templates: tuple[str, ...]) -> str:
        template = self._draws.choice(templates)
        count = self._draws.choice([1, 2, 2, 3, 6])
        posts = (
            template.format(author=self._words(1, 3), text=self._prose())
            for _ in range(count)
        )
        return "".join(f"<div>{post}</div>" for post in posts)

    def _links(self, max_words: int) -> str:
        count = self._draws.randint(2, 5)
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(count)]
        if self._chance(0.4):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _part(self, component: str, inner_html: str) -> str:
        tag, names = PAGE_COMPONENTS[component]
        name = self._draws.choice(names.split())
        if self._style == "plain":
            name = f"c{self._draws.randrange(100)}"
        if self._style != "semantic":
            tag = "div"
        elif (
            tag not in ("div", "section") or component == "article body"
        ) and self._chance(0.6):
            name = ""
        attribute = "id" if name and self._chance(0.3) else "class"
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._part("wrapper", self._wrapped(inner_html))
            if self._chance(0.35)
            else inner_html
        )

    def _say(self, phrase: str) -> str:
        return self._words(1, 3) if self._is_foreign else phrase

    def _label(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else f" {text} "

    def _prose(self) -> str:
        return self._words(1, self._draws.choice([5, 30, 60, 120])) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._draws.randint(min_words, max_words)
        return " ".join(f"w{self._draws.randrange(100_000)}" for _ in range(count))

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
