"""Labelled web pages to learn from, made up by rules.

Pages combine the usual frames of web sites (menus, headers, footers, sidebars,
notices, adverts, forms, reader comments) with an article, in many layouts.
All words are invented, so a model learns from structure and not from topics.
"""

from __future__ import annotations

import random

#: Stands before each text that belongs to the main text; a character that no page uses.
MAIN_MARK = "\ue000"
#: Kinds of frames: the elements that hold them, and names given to these elements.
FRAMES = {
    "menu": ("nav div ul", "nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager skip"),
    "header": ("header div", "header masthead topbar branding logo banner tagline"),
    "footer": ("footer div", "footer copyright colophon legal bottom imprint"),
    "sidebar": ("aside div section", "sidebar widget related recommended popular trending secondary rail archives tags"),
    "notice": ("div section aside", "cookie consent gdpr notice alert popup modal overlay disclaimer paywall privacy"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored sponsor promo promotion banner adsense"),
    "form": ("form div", "form search subscribe newsletter signup login contact"),
    "comments": ("section div ol", "comments comment replies reply responses discussion disqus respond reviews"),
    "share": ("div ul", "share sharing social follow byline buttons"),
}
#: Elements and names around main text.
MAIN = ("article main div section", "article content post entry story body text main prose single")
#: Names that tell nothing, given to both.
NEUTRAL = "wrapper container row col inner block box page section site grid left right clearfix module item list".split()
SYLLABLES = "ba ke li mo nu ra se ti vo za fe gu hi jo pa qui ter lan dor mis".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!", "?"])


def _named(rng: random.Random, names: str, chance: float) -> str:
    """Attributes that name an element, at times with neutral names before or after."""
    chosen = [rng.choice(names.split())] if rng.random() < chance else []
    chosen += rng.sample(NEUTRAL, rng.choice([0, 0, 1, 2]))
    rng.shuffle(chosen)
    if not chosen:
        return ""
    return f' {rng.choice(["class", "class", "id"])}="{rng.choice(["-", " ", "_"]).join(chosen)}"'


def _frame(rng: random.Random, kind: str) -> str:
    tags, names = FRAMES[kind]
    tag = rng.choice(tags.split())
    # A plain element says what it is only by its name.
    attributes = _named(rng, names, 0.5 if tag in ("nav", "header", "footer", "aside", "form") else 1.0)
    rows = []
    for _ in range(rng.randint(1, 5)):
        text = _words(rng, 1, rng.choice([3, 12, 50]))
        if kind == "menu" or rng.random() < 0.3:
            text = f'<a href="/x">{text}</a>'
        inner = rng.choice(["li", "p", "div", "span", "h3"] if kind != "form" else ["label", "p", "button", "legend"])
        rows.append(f"<{inner}>{text}</{inner}>")
    return f"<{tag}{attributes}>{''.join(rows)}</{tag}>"


def _paragraphs(rng: random.Random) -> str:
    rows = []
    for _ in range(rng.randint(1, 9)):
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "li", "pre", "td", "div", "figcaption", "dd"])
        text = MAIN_MARK + _words(rng, 1, rng.choice([3, 15, 80, 80]))
        if rng.random() < 0.1:
            text = f'{text} <a href="/x">{_words(rng, 1, 4)}</a>'
        around = {"li": "ul", "td": "table", "dd": "dl", "figcaption": "figure"}.get(tag)
        row = f"<{tag}>{text}</{tag}>"
        rows.append(f"<{around}>{row}</{around}>" if around else row)
    return "".join(rows)


def labelled_page(rng: random.Random) -> str:
    """The html of a page, each block of its main text marked."""
    tag = rng.choice(["article", *MAIN[0].split(), ""])
    title = f"<h1>{MAIN_MARK}{_words(rng, 2, 12)}</h1>" if rng.random() < 0.8 else ""
    if tag == "article" and rng.random() < 0.2:
        title = f"<header>{title}</header>"
    article = [title, _paragraphs(rng)]
    for kind in rng.sample(["advert", "share", "comments", "sidebar", "form", "notice", "footer"], rng.choice([0, 0, 1, 2])):
        article += [_frame(rng, kind), _paragraphs(rng)][: rng.choice([1, 2])]
    before = [_frame(rng, kind) for kind in rng.sample(["header", "menu", "notice", "advert", "form"], rng.randint(0, 4))]
    after = [_frame(rng, kind) for kind in rng.sample(list(FRAMES), rng.randint(0, 5))]
    opening, closing = (f"<{tag}{_named(rng, MAIN[1], 0.7)}>", f"</{tag}>") if tag else ("", "")
    page = "".join([*before, opening, *article, closing, *after])
    around = rng.choice(["", "div", "main"])
    return f"<body><{around}{_named(rng, 'page', 0.3)}>{page}</{around}></body>" if around else f"<body>{page}</body>"


def labelled_pages(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
